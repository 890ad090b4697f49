"""Similar documents against brute force. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from viewloom.llm import jaccard_join

SCHEMA = "doc_id bigint, text string, owner string, n string"


def _brute(rows, k, percent):
    sets = []
    for _, text, *_ in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
        sets.append({tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, *_), g in zip(rows, group):
        least[g] = min((x for x in (least.get(g), doc_id) if x is not None), default=None)
    return sorted(((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group)), key=str)


def _rows():
    rng = random.Random(13)

    def prose(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    line, base = prose(40), prose(100)
    texts += [line + prose(rng.randint(1, 30)) for _ in range(60)]
    # Near copies on both sides of the limit.
    for source in (base, texts[3] + base, line):
        for _ in range(60):
            words = list(source)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
            texts.append(words)
    texts += [["w1"], ["w1", "w2"], ["W1", "w2"], ["w1", "w2", "w3", "w4"], ["É", "x", "y", "z"], ["é", "x", "y", "z"], ["w1"] * 500]
    joined = [(" " if i % 3 else "\n\t").join(t) for i, t in enumerate(texts)]
    rows = [(7 * i % 1009, t, "clash", None) for i, t in enumerate(joined + ["", None, " \n", "", joined[70].upper()])]
    return rows + [rows[5], rows[5], (None, joined[5], None, None), (None, "only without an id", None, None), (None, None, None, None)]


@pytest.mark.parametrize("at_once", [1 << 22, 600])
def test_groups_are_exact(spark, monkeypatch, at_once):
    monkeypatch.setattr(jaccard_join, "COUNTED_AT_ONCE", at_once)
    rows = _rows()
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute(rows, 4, 85)


def test_other_settings_and_an_empty_table(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = jaccard_join.similar_documents(docs, shingle_words=2, percent=60)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute(rows, 2, 60)
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_the_limit_itself_links(spark):
    whole = [f"a{i}" for i in range(103)]
    rows = [(1, " ".join(whole)), (2, " ".join(whole[:88])), (3, " ".join(whole[:87]))]
    sets = [100, 85, 84]
    got = {r["doc_id"]: r for r in jaccard_join.similar_documents(spark.createDataFrame(rows[:2], "doc_id long, text string")).collect()}
    assert [got[i]["n_shingles"] for i in (1, 2)] == sets[:2] and got[2]["component_id"] == 1
    rows = [rows[0], rows[2]]
    got = {r["doc_id"]: r for r in jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[3]["n_shingles"] == sets[2] and got[3]["component_id"] == 3


def test_filters_keep_all_similar_members_and_few_others():
    rng = np.random.default_rng(2)
    base = rng.choice(10**6, 200, replace=False)
    sets = [np.concatenate([base[10:], [10**6 + i]]) for i in range(5)] + [rng.choice(10**6, 200, replace=False) for _ in range(50)]
    sets[20] = np.concatenate([base[:20], sets[20][20:]])
    group = jaccard_join.Group(np.array([len(s) for s in sets]), [s << 44 for s in sets], 85)
    assert set(group.candidates(0, np.ones(len(sets), bool))) == {0, 1, 2, 3, 4}
