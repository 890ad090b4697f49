"""Repeated passages and near duplicates against brute force. All texts are made up for the tests."""

import hashlib
import random

import pytest

from viewloom.llm import simhash_dedup, suffix_dedup

SCHEMA = "doc_id bigint, text string, kept string"


def _texts():
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefghiéß") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passage, long = prose(60), prose(4000)
    texts = [prose(80), passage, prose(20) + passage + prose(20), passage[3:], "", None, "x", long, long[500:9000],
             "ab" * 300, prose(30) + passage[:150] + "!" + passage[150:]]
    return [(i, t, "clash") for i, t in enumerate(texts)]


def _brute(rows, width):
    seen, out = set(), {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(data[i:i + width])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowd, many", [(4000, 64), (1, 1)])
def test_repeats_match_brute_force(spark, monkeypatch, crowd, many):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "MANY_PHRASES", many)
    rows = _texts()
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} \
        == _brute(rows, 100)


def test_equal_rows_and_null_ids_have_defined_results(spark):
    text = "word " * 3 + "".join(map(str, range(200)))
    rows = [(1, text, None), (1, text, None), (None, text, None)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    first, last = [r for r in got if r["doc_id"] == 1], [r for r in got if r["doc_id"] is None]
    assert first[0] == first[1] and last[0]["n_removed"] == len(text) > first[0]["n_removed"]
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprint_links_are_exact(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres
                     for _ in range(15)})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for radius in (2, 3):
        links = simhash_dedup.link_fingerprints(spark.createDataFrame(signed, "fp bigint"), radius)
        found = simhash_dedup.components(links).collect()
        label = {p: p for p in prints}
        for _ in prints:
            label = {p: min(label[q] for q in prints if (p ^ q).bit_count() <= radius) for p in prints}
        groups = {}
        for p in prints:
            groups.setdefault(label[p], set()).add(p)
        got = {}
        for r in found:
            got.setdefault(r["label"], set()).add(r["node"] % (1 << 64))
        assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_near_duplicate_groups_of_odd_rows(spark):
    rows = [(4, "a b c d", None), (2, "A B C D", None), (9, None, None), (7, " ", None), (2, "A B C D", None)]
    got = simhash_dedup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(2, 2), (2, 2), (4, 2), (7, 7), (9, 7)]
    assert {r["fp"] for r in got if r["doc_id"] > 4} == {0}
    assert simhash_dedup.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
