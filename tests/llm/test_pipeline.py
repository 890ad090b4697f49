"""Stages of the corpus pipeline on documents without ids or with repeated ones. All texts are made up."""

import random

import corpus_pipeline
from viewloom.session import run_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "s", len(t)) for i, t in rows], DOCS)


def _kept(docs):
    return sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())


def test_decisions_reach_only_their_own_document(spark):
    prose = [". ".join(_text(100 * i + k, 12).capitalize() for k in range(12)) + "." for i in range(300)]
    flawed = [" ".join(w + "###" for w in _text(-i - 1, 140).split()) for i in range(30)]
    good = corpus_pipeline.keep_good_texts(spark, _docs(spark, [(None, t) for t in prose + flawed]), "")
    assert _kept(good) == sorted((0, t) for t in prose)
    item, clean = _text(1), _text(2)
    folder = run_folder(spark, "test-benchmark")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = _docs(spark, [(None, item), (None, clean), (7, item), (7, clean)])
    assert _kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == [(0, clean), (7, clean)]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c = _text(3), _text(4), _text(5)
    docs = _docs(spark, [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (1, c)])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert _kept(kept) == sorted([(1, a), (0, b), (1, c)])


def test_mixture_takes_documents_without_ids_each_for_itself(spark):
    texts = [_text(i, 5 + i) for i in range(30)]
    mixed = corpus_pipeline.mix_to_targets(spark, _docs(spark, [(None, t) for t in texts]), "").collect()
    words = sum(len(t.split()) for t in texts)
    assert sum(r["words"] for r in mixed) == round(1.5 * words)
    assert all(r["words"] == len(r["text"].split()) for r in mixed)
