"""Ranked search against the same ranking in SQL. All texts are made up for the tests."""

import random

import duckdb
import numpy as np
import pytest

from viewloom.llm import lexical_search

DOCS = "doc_id bigint, text string, item_id string, score string"


def _expected(docs, items):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in docs])
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    return sorted(con.execute(lexical_search.RANKED_DOCUMENTS_SQL).fetchall())


def _corpus():
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(40_000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(700)]
    texts += [texts[3]] * 40 + [" ".join(words), "w1 " * 5000, "Été-été ÉTÉ", "W1,w2;W3\x00w1", "", None, "!?", "x"]
    docs = [(7 * i % 1009, t, "clash", "clash") for i, t in enumerate(texts)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(12)]
    items += [(20, texts[3]), (21, "été x"), (22, ""), (23, None), (24, "never seen"), (25, "w1 w1 W1 w900 w2"), (25, "w1 w1 W1 w900 w2")]
    return docs, items


@pytest.mark.parametrize("grid_docs, grid_points", [(1 << 13, 1 << 21), (5, 1 << 21), (1 << 13, 100)])
def test_ranking_is_exact(spark, monkeypatch, grid_docs, grid_points):
    monkeypatch.setattr(lexical_search, "DOCS_IN_GRID", grid_docs)
    monkeypatch.setattr(lexical_search, "POINTS_IN_GRID", grid_points)
    docs, items = _corpus()
    got = lexical_search.search(spark.createDataFrame(docs, DOCS).repartition(3),
                                spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(tuple(r) for r in got.collect()) == _expected(docs, items)


def test_items_in_several_blocks_rank_alike(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)
    docs, items = _corpus()
    got = lexical_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(tuple(r) for r in got.collect()) == _expected(docs, items)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (2, "a b"), (9, "c d e")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (1, "e"), (None, "c")], "item_id bigint, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in lexical_search.search(docs, items, k=2).collect()]
    assert sorted(got, key=str) == [(1, 1, 2), (1, 1, 9), (1, 2, 4), (None, 1, 9)]
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def test_the_descent_leaves_out_ranges_that_cannot_win():
    n = 1 << 12
    treap = lexical_search.Treap(np.zeros(n, int), np.arange(n), np.arange(n) % 1000 + 1)
    seen = []
    halves = treap.halves
    treap.halves = lambda cells, level, rows: seen.append(len(cells)) or halves(cells, level, rows)
    best = lexical_search.Best(2)
    lexical_search.descend(treap, np.arange(n), np.array([0]), np.array([3]), best)
    assert best.ids.tolist() == [999, 1999] and sum(seen) < n // 8
