"""Removal of repeated passages by a suffix order built from prefix-free parsing.

A passage repeats if a string of ``width`` bytes also starts earlier in the
corpus.  Sorting every suffix of the corpus would find all of them, but moves
every byte ``width`` times.  Prefix-free parsing sorts phrases instead:

1. A rolling hash picks trigger strings: in each window of ``width`` bytes the
   KMER-byte string with the least hash.  Equal windows have equal triggers, so
   the windows between two triggers form a phrase, and a repeated passage is
   cut into the same phrases wherever it stands.
2. The dictionary holds each distinct phrase (with the bytes its windows reach
   over) once, at its first place.  All later places repeat it as a whole.
3. Two different phrases share a window only if they share the trigger.  For
   those few, the dictionary's suffixes are sorted by their first ``width``
   bytes and then by place in the corpus: every suffix but the first of a run
   of equal ones repeats an earlier string.  Suffixes are cut there since longer
   ones cannot change the answer, and places take the part of the parse's order.

Every task first settles what its own texts decide, so a phrase or suffix in
very many documents reaches the shuffle about once per task.  Suffixes meet by
trigger; where very many phrases have one trigger, they meet by their own bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.llm.hashing import BASE, SpanHasher, chunks, mix, rolling, text_bytes
from viewloom.session import materialize

LOG2_KMER = 5
KMER = 1 << LOG2_KMER
# Bytes of text whose phrases a task settles among themselves before the shuffle.
SETTLED_AT_ONCE = 64 << 20
# From this many phrases with one trigger in one task, their suffixes are sorted in any case.
MANY_PHRASES = 64
# From this many phrases with one trigger in the corpus, their suffixes are spread one by one.
CROWD = 4000
# Suffixes sorted at a time within a task.
SORTED_AT_ONCE = 200_000

# What is known of a phrase: nothing yet; an earlier place has it; an earlier place may have some
# of its windows; or it only tells others that its trigger has several phrases.
ASK, REPEAT, SORT, ANNOUNCE = range(4)

PHRASES = "key bigint, phrase bigint, doc_id bigint, at bigint, n int, state int"
SPANS = "trigger bigint, doc_id bigint, at bigint, n int, state int"
CONTEXTS = "key bigint, doc_id bigint, at bigint, n int, context binary"
REPEATS = "doc_id bigint, at bigint, n int"


def phrases(data: np.ndarray, offsets: np.ndarray, width: int):
    """Runs of windows with one trigger: (text number, first window, windows, trigger hash, phrase hash)."""
    lengths = np.diff(offsets)
    kmer = rolling(data, LOG2_KMER)
    reach = width - KMER + 1
    if len(kmer) < reach:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    least = (kmer & ~np.uint64(0xFFFFFFFF)) | np.arange(len(kmer), dtype=np.uint64)
    span = 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Windows lie within one text; a run ends where the trigger or the text changes.
    valid = np.zeros(len(data) + 1, np.int8)
    long = lengths >= width
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - width + 1, -1)
    valid = np.cumsum(valid[:len(trigger)]).astype(bool)
    change = np.r_[True, trigger[1:] != trigger[:-1]]
    change[offsets[:-1][long]] = True
    first = np.flatnonzero(change & valid)
    stop = np.r_[valid, False]
    ends = np.flatnonzero(stop[:-1] & (np.r_[change[1:], True] | ~stop[1:])) + 1
    text = np.searchsorted(offsets, first, side="right") - 1
    hashes = SpanHasher(data)(first, ends + width - 1)
    return text, first - offsets[text], ends - first, kmer[trigger[first]], hashes


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    fresh = np.zeros(len(keys[0]), bool)
    fresh[:1] = True
    for k in keys:
        fresh[1:] |= k[1:] != k[:-1]
    return fresh


def _ordered(*keys: np.ndarray) -> np.ndarray:
    """Row order by the last key first; of rows equal in all keys (copies of one row) only one stays."""
    order = np.lexsort(keys)
    return order[_runs(*[k[order] for k in keys])]


def _spread(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A key that deals rows evenly over tasks."""
    return mix(doc.view(np.uint64) * BASE + at.view(np.uint64)).view(np.int64)


def _settle_in_task(held: list) -> pa.RecordBatch:
    """Settle phrases that repeat within the task, and those whose trigger has very many phrases."""
    trigger, phrase, doc, at, n = (np.concatenate(x) for x in zip(*held))
    order = _ordered(at, doc, phrase, trigger)
    trigger, phrase, doc, at, n = (x[order] for x in (trigger, phrase, doc, at, n))
    heads, fresh = _runs(trigger), _runs(trigger, phrase)
    group, place = np.cumsum(heads) - 1, np.cumsum(fresh)
    many = fresh & (np.bincount(group, fresh)[group] > MANY_PHRASES)
    state = np.where(fresh, np.where(many, SORT, ASK), REPEAT)
    key = np.where(state == ASK, trigger, _spread(doc, at))
    told = np.flatnonzero(many & (place - place[heads][group] < 2))
    rows = [np.r_[key, trigger[told]], np.r_[np.where(many, trigger, np.where(fresh, phrase, 0)), phrase[told]],
            np.r_[doc, doc[told]], np.r_[at, at[told]], np.r_[n, n[told]],
            np.r_[state, np.full(len(told), ANNOUNCE)].astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in rows],
                                      names=["key", "phrase", "doc_id", "at", "n", "state"])


def _parse(width: int):
    def run(batches):
        held, size = [], 0
        for b in batches:
            doc, version = np.asarray(b.column(0)), np.asarray(b.column(1))
            data, offsets = text_bytes(b.column(2))
            for i, j in chunks(offsets):
                part = offsets[i:j + 1]
                text, at, n, trigger, phrase = phrases(data[part[0]:part[-1]], part - part[0], width)
                held.append((trigger.view(np.int64), phrase.view(np.int64), doc[i:j][text],
                             (version[i:j][text] << 32) | at, n.astype(np.int32)))
                size += int(part[-1] - part[0])
                if size > SETTLED_AT_ONCE:
                    yield _settle_in_task(held)
                    held, size = [], 0
        if held:
            yield _settle_in_task(held)
    return run


def _settle_dictionary(batches):
    """Compare all phrases with one trigger; those that share nothing with others are dropped."""
    held = [[np.asarray(c) for c in b.columns] for b in batches]
    if not held:
        return
    trigger, phrase, doc, at, n, state = (np.concatenate(x) for x in zip(*held))
    known = (state == REPEAT) | (state == SORT)
    order = np.flatnonzero(~known)
    order = order[_ordered(at[order], doc[order], phrase[order], trigger[order])]
    fresh, group = _runs(trigger[order], phrase[order]), np.cumsum(_runs(trigger[order])) - 1
    several = np.bincount(group, fresh)[group] > 1 if len(order) else fresh
    found = np.where(~fresh, REPEAT, np.where(several, SORT, ASK))
    keep = (state[order] == ASK) & (found != ASK)
    rows = np.r_[np.flatnonzero(known), order[keep]]
    state = np.r_[state[known], found[keep]].astype(np.int32)
    trigger = np.r_[phrase[known], trigger[order[keep]]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (np.where(state == SORT, trigger, 0), doc[rows], at[rows], n[rows], state)],
        names=["trigger", "doc_id", "at", "n", "state"])


def _pieces(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The pieces of a byte array as a binary column."""
    ends = np.cumsum(length)
    flat = data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)]
    return pa.Array.from_buffers(pa.binary(), len(start), [
        None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))])


def _first_of_equal(suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes by bytes, then as given; and which of that order start a run of equal ones."""
    order = np.argsort(suffix, kind="stable")
    return order, _runs(suffix[order])


def _contexts(width: int):
    """The bytes that the windows of phrases to be sorted reach over, under the key where equals meet."""
    def run(batches):
        for b in batches:
            b = b.filter(pa.compute.is_valid(b.column(2)))
            data, offsets = text_bytes(b.column(1))
            spans = b.column(2).flatten()
            row = np.repeat(np.arange(len(b)), np.asarray(pa.compute.list_value_length(b.column(2))))
            at, n, trigger = (np.asarray(spans.field(c)) for c in ("at", "n", "trigger"))
            crowded = np.asarray(spans.field("crowded").cast(pa.int8())).astype(bool)
            doc = np.asarray(b.column(0))[row]
            for i in range(0, len(at), 1 << 14):
                few = np.flatnonzero(~crowded[i:i + (1 << 14)]) + i
                start = offsets[row[few]] + (at[few] & 0xFFFFFFFF)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger[few]), pa.array(doc[few]), pa.array(at[few]), pa.array(n[few]),
                     _pieces(data, start, n[few].astype(np.int64) + width - 1)],
                    names=["key", "doc_id", "at", "n", "context"])
            many = np.flatnonzero(crowded)
            many = many[_ordered(at[many], doc[many])]
            for i in range(0, len(many), SORTED_AT_ONCE // width):
                some = many[i:i + SORTED_AT_ONCE // width]
                count = n[some].astype(np.int64)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place = np.repeat(at[some], count) + step
                start = np.repeat(offsets[row[some]], count) + (place & 0xFFFFFFFF)
                windows = np.lib.stride_tricks.sliding_window_view(data, width)[start]
                order, first = _first_of_equal(np.ascontiguousarray(windows).view(f"S{width}").ravel())
                who, place, start = np.repeat(doc[some], count)[order], place[order], start[order]
                key = np.where(first, SpanHasher(data)(start, start + width).view(np.int64),
                               _spread(who, place))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(who), pa.array(place), pa.array(first.astype(np.int32)),
                     _pieces(data, start, np.where(first, width, 0))],
                    names=["key", "doc_id", "at", "n", "context"])
    return run


def _sort_suffixes(width: int):
    """Sort the dictionary's suffixes that meet in a task; all but the first of equal ones repeat."""
    def run(batches):
        held = [[np.asarray(c) for c in b.columns[:4]] + list(text_bytes(b.column(4).cast(pa.large_binary())))
                for b in batches if len(b)]
        if not held:
            return
        key, doc, at, n = (np.concatenate(x) for x in list(zip(*held))[:4])
        data = np.concatenate([h[4] for h in held])
        base = np.cumsum([0] + [len(h[4]) for h in held])
        start = np.concatenate([h[5][:-1] + s for h, s in zip(held, base)])
        settled = n == 0
        yield _repeats(doc[settled], at[settled], np.ones(int(settled.sum()), np.int32))
        order = _ordered(at, doc, key)
        order = order[n[order] > 0]
        heads = np.r_[np.flatnonzero(_runs(key[order])), len(order)]
        total = np.r_[0, np.cumsum(n[order].astype(np.int64))]
        i = 0
        while i < len(heads) - 1:
            j = max(i + 1, int(np.searchsorted(total[heads], total[heads[i]] + SORTED_AT_ONCE, "right")) - 1)
            some = order[heads[i]:heads[j]]
            some = some[np.lexsort((at[some], doc[some]))]
            count = n[some].astype(np.int64)
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            windows = np.lib.stride_tricks.sliding_window_view(data, width)[np.repeat(start[some], count) + step]
            ranked, first = _first_of_equal(np.ascontiguousarray(windows).view(f"S{width}").ravel())
            later = np.sort(ranked[~first])
            who, place = np.repeat(doc[some], count)[later], (np.repeat(at[some], count) + step)[later]
            # Neighbouring windows become one span.
            head = np.flatnonzero(_runs(place - np.arange(len(place)), who))
            yield _repeats(who[head], place[head], np.diff(np.r_[head, len(place)]).astype(np.int32))
            i = j
    return run


def _repeats(doc, at, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(at), pa.array(n)], names=["doc_id", "at", "n"])


def _cut(width: int):
    """Remove the spans (window starts with counts) from each text; describe or keep the rest."""
    def run(batches):
        for b in batches:
            data, offsets = text_bytes(b.column(1))
            rows = []
            for i, spans in enumerate(b.column(2).to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                edge = np.zeros(len(text) + 1, np.int32)
                if spans:
                    at = np.array([s["at"] for s in spans], np.int64) & 0xFFFFFFFF
                    n = np.array([s["n"] for s in spans], np.int64)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + n + width - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                runs = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                kept = text[~gone].tobytes() if runs else text.tobytes()
                rows.append((len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore")))
            columns = list(zip(*rows)) if rows else [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(3)] + [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "version", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def _by_text(spans: DataFrame, *fields: str) -> DataFrame:
    return spans.groupBy("doc_id", F.shiftright("at", 32).alias("version")) \
        .agg(F.collect_list(F.struct(*fields)).alias("spans"))


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Each text with its list of spans or null.  All joins read the texts alike, so they share one shuffle."""
    return texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans", "version")


def repeated_spans(texts: DataFrame, width: int = 100) -> DataFrame:
    """(doc_id, at, n): the n strings of ``width`` bytes from ``at`` on also start earlier.

    ``texts`` has doc_id, version and text.  The low 32 bits of ``at`` are the
    byte offset, the high bits the text's version.
    """
    parsed = texts.mapInArrow(_parse(width), PHRASES)
    spans = materialize(parsed.repartition("key").mapInArrow(_settle_dictionary, SPANS), "spans")
    open_ = spans.where(F.col("state") == SORT)
    # Stored on its own, this small table leaves the join free to split a crowd over tasks.
    crowds = materialize(open_.groupBy("trigger").count().where(F.col("count") > CROWD)
                         .select("trigger", F.lit(True).alias("crowded")), "crowds")
    open_ = open_.join(crowds, "trigger", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    contexts = _with_spans(texts, _by_text(open_, "at", "n", "trigger", "crowded")) \
        .mapInArrow(_contexts(width), CONTEXTS)
    return (spans.where(F.col("state") == REPEAT).select("doc_id", "at", "n")
            .union(contexts.repartition("key").mapInArrow(_sort_suffixes(width), REPEATS)))


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Cut every passage of at least ``width`` bytes that also starts earlier in the corpus.

    ``docs`` has doc_id and text; earlier means a smaller doc_id, or the same
    document and an earlier start.  Overlapping passages count, and all are judged
    on the texts as given.  Returns one row per row of ``docs``: doc_id, version,
    n_bytes, n_removed, n_spans (removed runs), kept_sha256 and kept, the
    remaining text without broken characters at the cuts.  Null texts are empty; a
    null doc_id stands after all others.
    Equal rows are one document and get equal results; different texts with one
    doc_id are told apart by ``version``, a hash of the text, and ordered by it.
    """
    last = F.lit(2**63 - 1)
    texts = docs.select(F.coalesce("doc_id", last).alias("doc_id"),
                        F.pmod(F.xxhash64("text"), F.lit(2**31)).alias("version"), "text")
    spans = _by_text(repeated_spans(texts, width), "at", "n")
    cut = _with_spans(texts, spans).mapInArrow(
        _cut(width), "doc_id bigint, version bigint, n_bytes bigint, n_removed bigint, "
                     "n_spans bigint, kept_sha256 string, kept string")
    return cut.withColumn("doc_id", F.nullif("doc_id", last))


def repeats_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """What repeats of 100 bytes and more cost every document of the folder, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).drop("version", "kept")
