"""The other text operators on small tables. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewloom.llm import (decontamination, language_id, mixing, quality, quotations, sketches, toxicity,
                          warc)
from viewloom.session import run_folder

DOCS = "doc_id bigint, text string, source string, size string"


def _words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_mixing_meets_every_target(spark):
    rng = random.Random(2)
    rows = [(i, _words(rng, rng.randint(0, 60)), rng.choice(["a", "b", "b", "b", None]), "clash") for i in range(400)]
    rows += [(1000, None, "z", None), (1001, "", "z", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    taken, target, size = {}, {}, {}
    for r in got:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values())) and size["z"] == 0
    copies = mixing.mixture(docs).groupBy("source").agg(F.sum("words").alias("n"),
                                                        F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("m"))
    assert {r["source"]: r["n"] for r in copies.collect()} == {s: n for s, n in taken.items() if n}
    assert copies.where("n <> m").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_leaks_are_found_whole_and_edited_only(spark):
    rng = random.Random(3)
    item, other = _words(rng, 70), _words(rng, 40)
    words = item.split()
    edited = " ".join([*words[:2], "changed", *words[3:]])
    broken = " ".join(w if i % 6 else "changed" for i, w in enumerate(words))
    docs = spark.createDataFrame([
        (1, f"{_words(rng, 90)}. {item.upper()}! {_words(rng, 30)}", None, None), (2, f"{_words(rng, 9)} {edited}", None, None),
        (3, broken, None, None), (4, None, None, None), (5, "", None, None), (6, _words(rng, 900), None, None)], DOCS)
    benchmark = spark.createDataFrame([(10, item), (11, other), (12, None), (13, "")], "item_id bigint, text string")
    leaks = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(leaks) == {(1, 10), (2, 10)} and leaks[1, 10]["first_word"] == 90
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(4)
    text = _words(rng, 3000)
    half = " ".join(text.split()[:1500])
    df = spark.createDataFrame([(text, half)], "a string, b string").select(
        sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"))
    row = df.select(sketches.containment(F.col("b"), F.col("a")), sketches.containment(F.col("a"), F.col("b")),
                    sketches.merge(F.col("a"), F.col("b")) == F.col("a")).first()
    assert row[0] > 0.98 and abs(row[1] - 0.5) < 0.1 and row[2]
    rows = [(5, "one two", None, None), (1, None, None, None), (3, "é" * 9, None, None)]
    got = {r["doc_id"]: r for r in sketches.compare_with_edits(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1]["fingerprint"] == "" and got[3]["n_chars"] == 9 and got[1]["near_edited"] == 1.0
    assert sketches.compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0


def test_sentences_are_found_in_longer_texts(spark):
    rng = random.Random(41)
    books = [_words(rng, 600) for _ in range(200)]
    rows = [(b, " ".join(b.split()[300:312]), _words(rng, 12)) for b in books]
    inside, apart = sketches.sketch(F.col("inside")), sketches.sketch(F.col("apart"))
    book = sketches.sketch(F.col("book"))
    got = spark.createDataFrame(rows, "book string, inside string, apart string").select(
        (F.size(inside) == 0).alias("empty"), sketches.containment(inside, book).alias("found"),
        sketches.containment(apart, book).alias("other")).collect()
    assert sum(r["found"] == 1.0 for r in got) >= 190 and all(r["found"] == 1.0 or r["empty"] for r in got)
    assert all(r["other"] == 0.0 for r in got)


def test_code_lengths_are_those_of_the_context_trees(spark):
    rng = random.Random(6)
    rows = [(i, _words(rng, 40, letters), lang) for i in range(60)
            for letters, lang in [(("abcdefg", "x"), ("efghijk", "y"))[i % 2]]]
    rows += [(100, "", "x"), (101, None, "x"), (102, "12 34", None), (103, "gaga bed", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.identify(docs, F.col("doc_id") < 40).collect()}
    assert all(got[i]["lang_pred"] == "xy"[i % 2] for i in range(40, 60))
    assert {got[i]["lang_pred"] for i in (100, 101, 102)} == {"und"} and got[103]["lang_pred"] == "x"
    trees = language_id.ContextTrees(language_id.count_grams(docs.where("lang is not null and text is not null")))
    # All symbols after one context share out the whole probability, at most.
    context = np.arange(64) + (5 << 18) + (1 << 12) + (2 << 6)
    row = trees.table()[context]
    bits = np.where(row[:, None] >= 0, trees.seen[row], trees.escape[context >> 6] + trees.shorter[context % 64 ** 3])
    assert (np.exp2(-bits).sum(0) <= 1 + 1e-5).all()
    assert language_id.identify(docs.limit(0), F.lit(True)).count() == 0


def test_grammar_marks_matches():
    matcher = toxicity.Matcher(["dolt"])

    def kinds(text):
        return [toxicity.KINDS[i] for i in np.flatnonzero(matcher.counts(text))]
    insult = toxicity.INSULT
    assert kinds("A dolt.") == [insult] and kinds("You are a dolt") == [insult | toxicity.AIMED]
    assert kinds("This is not a dolt, fine") == [insult | toxicity.DENIED]
    assert kinds("She said: he is a dolt.") == [insult | toxicity.REPORTED]
    assert kinds("doltish. You said") == [] and kinds("") == []


def test_threats_need_a_target_as_object():
    # Sentences made up for the test.
    matcher = toxicity.Matcher([])

    def threats(text):
        return [toxicity.KINDS[i] - toxicity.THREAT for i in np.flatnonzero(matcher.counts(text))]
    for text in ("I will kill you.", "Ich werde dich töten!", "je vais te tuer", "Kill yourself", "We hurt people like you"):
        assert threats(text) == [toxicity.AIMED], text
    for text in ("The frost will kill the tomatoes.", "You should kill the process", "Kill it, you know why", "killer whales"):
        assert threats(text) == [], text
    assert threats("I would never hurt you") == [toxicity.AIMED | toxicity.DENIED]
    assert threats("He said: I will kill you") == [toxicity.AIMED | toxicity.REPORTED]


def test_learned_words_cover_their_endings_only():
    matcher = toxicity.Matcher(["grumbol*"])
    assert [matcher.symbol(w) == toxicity.INSULT for w in ("grumbol", "grumbols", "grumbolen", "grumbolist", "grumble")] \
        == [True, True, True, False, False]


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(7)
    rows = [(i, _words(rng, 40) + (" grumbol " if i % 4 == 0 else " ") + _words(rng, 40), None, None) for i in range(400)]
    rows += [(900, None, None, None), (901, "", None, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(got[i]["predicted"] == (i % 4 == 0) for i in range(300, 400))
    assert got[900]["predicted"] == got[901]["predicted"] == 0
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score between 0 and 1").count() == len(rows)


def test_quality_tells_flawed_texts(spark):
    rng = random.Random(8)

    def text(i):
        prose = ". ".join(_words(rng, 12).capitalize() for _ in range(12)) + "."
        return {0: prose.upper().replace(" ", "!! "), 1: " ".join(w + "###" for w in prose.split()), 2: "spam " * 90}.get(i % 20, prose)
    rows = [(i, text(i), None, None) for i in range(600)] + [(900, None, None, None), (901, "", None, None)]
    got = {r["doc_id"]: r for r in quality.score_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i]["keep"] == (i % 20 > 2) for i in range(600))
    assert not got[900]["keep"] and got[901]["score"] == 0
    assert quality.score_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a.example/ b", page), (2, None, page), (3, "u", page), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", "x\r\n\r\n" * 400_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string") \
        .select("*", *[F.lit("clash").alias(c) for c in ("id", "digest", "same", "refers_to", "payload")])
    index = warc.write_archives(pages, run_folder(spark, "test-warc"))
    got = {r["page_id"]: r for r in warc.read_archives(index).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None, 7: None}
    assert [got[i]["payload_bytes"] for i in range(1, 8)] == [1800, 1800, 1800, 5, 5, 0, 2_000_000]
    assert got[1]["payload_digest"] == got[3]["payload_digest"] and got[1]["record_type"] == "revisit"


def test_replies_are_ordered_by_their_quotes(spark):
    messages = [("t", 1, "user", "How do I sort?\nBy name."), ("t", 2, "helper", "> how do I  sort\nUse order."),
                ("t", 3, "user", ">> How do I sort?\n> Use order.\nThanks"), ("t", 4, "user", "> By name.\nOr by date?"),
                ("t", 5, "user", "> never said\nAlone"), ("s", 1, None, None), ("s", 1, None, None)]
    rows = quotations.reply_order(spark.createDataFrame(messages, "thread string, message_id bigint, role string, text string"))
    got = {(r["thread"], r["message_id"]): r for r in rows.collect()}
    assert len(got) == 6 and got["s", 1]["text"] == "" and got["t", 3]["text"] == "Thanks"
    assert {k[1]: (r["parent_id"], r["root_id"], r["depth"]) for k, r in got.items() if k[0] == "t"} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (1, 1, 1), 5: (None, 5, 0)}
    chain = [("c", i, "user", f"> line {i - 1}\nline {i}") for i in range(1, 40)]
    deep = quotations.reply_order(spark.createDataFrame(chain, "thread string, message_id bigint, role string, text string"))
    assert {(r["message_id"], r["root_id"], r["depth"]) for r in deep.collect()} == {(i, 1, i - 1) for i in range(1, 40)}


def test_different_messages_with_one_id_or_none_all_stay(spark):
    # These messages are made up for the test.
    messages = [("t", 1, "user", "Where is it?"), ("t", 1, "user", "Who was it?"), ("t", 1, "user", None),
                ("t", 1, "user", ""), ("t", 2, "helper", "> Who was it?\nMe"), ("t", 2, "helper", "> Who was it?\nMe"),
                ("t", None, "user", "> Who was it?\nLate"), ("t", None, "user", "Lost"), (None, None, None, None)]
    rows = quotations.reply_order(spark.createDataFrame(
        messages, "thread string, message_id bigint, role string, text string")).collect()
    got = {r["text"]: r for r in rows if r["text"]}
    assert len(rows) == 8 and len(got) == 5
    assert got["Me"]["parent_version"] == got["Me"]["root_version"] == got["Who was it?"]["version"]
    assert all((got[t]["root_version"], got[t]["depth"]) == (got[t]["version"], 0) for t in ("Late", "Lost", "Where is it?"))


def test_a_repeated_line_is_quoted_from_its_latest_writer(spark):
    # These messages are made up for the test.
    messages = [("t", 1, "user", "Yes."), ("t", 2, "helper", "> Yes.\nGo on?"), ("t", 3, "user", "> Go on?\nYes."),
                ("t", 4, "helper", "> Yes.\nGo on?"), ("t", 5, "user", "> Go on?\n> Yes.\nYes."), ("t", 6, "user", "Yes.")]
    rows = quotations.reply_order(spark.createDataFrame(
        messages, "thread string, message_id bigint, role string, text string")).collect()
    assert {r["message_id"]: (r["parent_id"], r["depth"]) for r in rows} == {
        1: (None, 0), 2: (1, 1), 3: (2, 2), 4: (3, 3), 5: (4, 4), 6: (None, 0)}


def test_quotes_wrapped_anew_find_their_parent(spark):
    # These messages are made up for the test.
    first = "The pump in the cellar runs day and night. Since Monday it has also made a noise\nlike a kettle"
    messages = [("t", 1, "user", first), ("t", 2, "helper", "Which pump do you mean, the old one or the new one next to it?"),
                ("t", 3, "helper", "> The pump in the cellar\n> runs day and night. Since\n> Monday it has also\n> made a noise like\n> a kettle\nOil it."),
                ("t", 4, "user", ">> The pump in the\n>> cellar runs day and night.\n> Which pump do you mean, the old\n> one or the new one next to it?\nThe old one."),
                ("t", 5, "user", "> The pump in\nOne\n> do you mean\nTwo")]
    rows = quotations.reply_order(spark.createDataFrame(
        messages, "thread string, message_id bigint, role string, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in rows} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
