"""Hard negatives against brute force. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewloom.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, cluster string"


def _brute(rows, positives, negatives, low, high):
    kept = {}
    for vec_id, v, label, *_ in rows:
        if vec_id is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            kept[vec_id] = min(kept.get(vec_id, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in kept.items()}
    out = []
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [(n, i) for n, i, same in scored if not same and low * -p <= 100 * -n <= high * -p]
            out += [(a, positive, r + 1, i, -p, -n) for r, (n, i) in enumerate(fit[:negatives])]
    return sorted(out)


def _rows():
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(6, 8))
    kinds = rng.choice(6, 300, p=[0.4, 0.3, 0.1, 0.1, 0.05, 0.05])
    vectors = (0.4 * centres[kinds] + 0.1 * rng.normal(size=(300, 8))).astype(np.float32)
    rows = [(i, v.tolist(), int(k if i % 7 else (k + 1) % 6), "clash", "clash") for i, (k, v) in enumerate(zip(kinds, vectors))]
    rows += [(400 + i, rows[20][1], i % 2, None, None) for i in range(40)]
    odd = [(500, None, 1), (510, [0.1, None], 1), (520, [float("nan")] * 8, 1), (530, [float("inf")] * 8, 1),
           (540, [0.5] * 8, None), (None, [0.5] * 8, 1), (550, [0.0] * 8, 1), (560, [0.7, 0.2], 2), (570, [], 2),
           (580, [0.3] * 8, 3), (580, [0.3] * 8, 3), (590, [0.3] * 8, 3), (590, [0.1] * 8, 2)]
    return rows + [(*r, None, None) for r in odd]


@pytest.mark.parametrize("block", [1 << 13, 7])
def test_negatives_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "WALKERS", block)
    rows, is_anchor = spark.createDataFrame(_rows(), SCHEMA), "vec_id % 10 = 0"
    got = hard_negatives.mine(rows, F.expr(is_anchor), positives=4, negatives=3, low_percent=40, high_percent=90)
    assert sorted(tuple(r) for r in got.collect()) == _brute(_rows(), 4, 3, 40, 90)
    assert hard_negatives.mine(rows.limit(0), F.expr(is_anchor)).count() == 0
    assert hard_negatives.mine(rows, F.lit(False)).count() == 0


def test_the_shared_bound_holds_and_ends_walks_early():
    rng = np.random.default_rng(3)
    rows = np.floor(256 * rng.normal(size=(4000, 6)))
    members = np.floor(256 * (rng.normal(size=6) + 0.05 * rng.normal(size=(20, 6))))
    order, bound = hard_negatives.shared_order(members, rows)
    scores = members @ rows[order].T
    reach = np.linalg.norm(members, axis=1)[:, None] * bound
    assert (scores <= reach + 1e-6 * np.abs(reach) + 1e-6).all()
    third = np.sort(scores, axis=1)[:, -3]
    assert ((reach >= third[:, None]).sum(1) < 1000).all()


def test_large_components_are_multiplied_as_whole_numbers():
    a, b = np.array([[2.0**30, 1.0]]), np.array([[2.0**30, 1.0]])
    assert hard_negatives._products(a, b)[0, 0] == 2**60 + 1
