"""Ranked lexical search: the best documents of a corpus for each of many query texts.

Terms and documents span a grid whose points hold how much a term counts for a
document.  Each task builds a K2-treap over its documents: a quadtree, kept as
child masks and first-child offsets, whose cells hold the largest value below
them.  A query goes down all of its term rows together, from the whole document
range to its halves, best upper bound first, and stops when no range left can
beat the documents found.  The result is exact.
"""

from __future__ import annotations

from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewloom.llm.hashing import SpanHasher, chunks, text_bytes, word_spans
from viewloom.session import materialize

# Bytes that separate terms: all of ASCII but letters and digits.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

# Queries searched for in one pass over the documents, and their characters: this bounds what tasks hold.
QUERIES_AT_ONCE = 5000
CHARACTERS_AT_ONCE = 8_000_000
# Documents, and about how many grid points, of one treap.
DOCS_IN_GRID = 1 << 13
POINTS_IN_GRID = 1 << 21

FOUND = "query int, item_id bigint, doc_id bigint, score bigint"


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of the texts, and the number of terms before each text (n+1 values)."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, GAPS)
    return SpanHasher(data)(starts, ends), first


def _counted(keys: np.ndarray, of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, key) pairs in order and how often each occurs; keys are below ``width``."""
    pairs, times = np.unique(of.astype(np.int64) * max(width, 1) + keys, return_counts=True)
    return pairs // max(width, 1), pairs % max(width, 1), times


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, times): each document's terms that are in the sorted ``vocabulary``.

    Documents without any term are left out; those without one of the vocabulary stay.
    """
    def run(batches):
        for b in batches:
            texts = b.column(1)
            size = np.r_[0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(False))]
            for i, j in chunks(size):
                h, first = terms(texts.slice(i, j - i))
                spot = np.minimum(np.searchsorted(vocabulary, h), max(len(vocabulary) - 1, 0))
                known = vocabulary[spot] == h if len(vocabulary) else np.zeros(len(h), bool)
                of = np.repeat(np.arange(j - i), np.diff(first))[known]
                of, term, times = _counted(spot[known], of, len(vocabulary))
                ends = np.searchsorted(of, np.arange(j - i + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (term, times)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(i, j - i), pa.array(np.diff(first).astype(np.int64)), *lists],
                    names=["doc_id", "n_terms", "terms", "times"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_terms bigint, terms array<int>, times array<int>").where("n_terms > 0")


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the 32 bits."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


# For a mask of four children: how many of them come before each one.
BEFORE = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)], np.int32)


class Treap:
    """Quadtree over (row, column) points; cell 0 stands for "no points", cell 1 for the whole grid."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        code = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(code)
        code, most, mask = code[order], values[order].astype(np.int64), np.zeros(len(code), np.uint8)
        levels = [(most, mask, np.zeros(len(code), np.int64))]
        for _ in range(self.height):
            quarter = np.left_shift(1, (code & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
            code = code >> np.uint64(2)
            first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
            code, most = code[first], np.maximum.reduceat(most, first)
            levels.append((most, np.bitwise_or.reduceat(quarter, first), first))
        levels.reverse()
        start, firsts = 1, []
        for most, _, first in levels:
            start += len(most)
            firsts.append(first + start)
        self.most = np.concatenate([[0], *[x[0] for x in levels]])
        self.mask = np.concatenate([np.zeros(1, np.uint8), *[x[1] for x in levels]])
        self.first = np.concatenate([[0], *firsts])

    def halves(self, cells: np.ndarray, level: np.ndarray, rows: np.ndarray):
        """The cells one level down, for each term row in ``rows``, in both halves of each document range."""
        quarter = ((rows >> (level - 1)[:, None]) & 1) * 2
        mask, first = self.mask[cells], self.first[cells]
        for half in (0, 1):
            q = quarter + half
            yield np.where((mask >> q) & 1, first + BEFORE[mask, q], 0)


class Best:
    """The k highest scores found so far, equal ones by ascending document id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def can_enter(self, bounds: np.ndarray, smallest_id: np.ndarray) -> np.ndarray:
        if len(self.ids) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (smallest_id < self.ids[-1]))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def descend(treap: Treap, doc_ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Search one treap, whose columns are the ascending ``doc_ids``, for the term rows of one query."""
    cells = np.ones((1, len(rows)), np.int64)
    start, level = np.zeros(1, np.int64), np.full(1, treap.height)
    bound = np.full(1, np.iinfo(np.int64).max)
    done = 0
    while len(bound):
        # The most promising ranges go down together; more at a time the longer the search takes.
        take = 8 + done // 16
        split = np.argpartition(-bound, take)[:take] if len(bound) > take else np.arange(len(bound))
        rest = np.ones(len(bound), bool)
        rest[split] = False
        parts = [(cells[rest], start[rest], level[rest], bound[rest])]
        below = level[split] - 1
        for half, found in enumerate(treap.halves(cells[split], level[split], rows)):
            at = start[split] + (half << below)
            upper = treap.most[found] @ weights
            good = upper > 0
            good[good] = best.can_enter(upper[good], doc_ids[at[good]])
            leaf = good & (below == 0)
            if leaf.any():
                best.add(upper[leaf], doc_ids[at[leaf]])
            inner = good & (below > 0)
            parts.append((found[inner], at[inner], below[inner], upper[inner]))
        cells, start, level, bound = (np.concatenate(x) for x in zip(*parts))
        open_ = best.can_enter(bound, doc_ids[start])
        cells, start, level, bound = cells[open_], start[open_], level[open_], bound[open_]
        done += len(split)


def _grids(batches):
    """Batches of postings regrouped so that each list makes one treap."""
    held, docs, points = [], 0, 0
    for b in batches:
        inside = np.asarray(b.column(2).offsets)
        first = 0
        while first < len(b):
            room = inside[first] + POINTS_IN_GRID - points
            last = int(np.searchsorted(inside, room, side="right")) - 1
            last = min(max(last, first + 1), len(b), first + DOCS_IN_GRID - docs)
            held.append(b.slice(first, last - first))
            docs, points = docs + last - first, points + int(inside[last] - inside[first])
            first = last
            if docs >= DOCS_IN_GRID or points >= POINTS_IN_GRID or first < len(b):
                yield held
                held, docs, points = [], 0, 0
    if held:
        yield held


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The k best documents of each task for each of a bounded table of items."""
    h, first = terms(items.column("text").combine_chunks())
    vocabulary, of_term = np.unique(h, return_inverse=True)
    of, term, times = _counted(of_term, np.repeat(np.arange(len(items)), np.diff(first)), len(vocabulary))
    points = materialize(postings(docs, vocabulary), "postings")
    size = points.agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in points.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    weight = np.array([floor(1000 * log((2 * size["docs"] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    # Neighbouring rows hold terms of like frequency, so that a cell's maximum says much about each.
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[np.argsort(holders, kind="stable")] = np.arange(len(vocabulary))
    starts = np.searchsorted(of, np.arange(len(items) + 1))
    queries = []
    for i, item_id in enumerate(items.column("item_id").to_pylist()):
        t = term[starts[i]:starts[i + 1]]
        used = (weight[t] > 0) & (holders[t] > 0)
        queries.append((item_id, row_of[t[used]], (weight[t] * times[starts[i]:starts[i + 1]])[used]))
    n_docs, n_terms = size["docs"], size["terms"]

    def run(batches):
        best = [Best(k) for _ in queries]
        for held in _grids(batches):
            table = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()
            ids = table.column("doc_id").to_numpy()
            lists = table.column("terms").combine_chunks()
            per_doc = np.diff(np.asarray(lists.offsets))
            if not per_doc.sum():
                continue
            length = 75 + 25 * table.column("n_terms").to_numpy() * n_docs // n_terms
            tf = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            value = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, per_doc))
            treap = Treap(row_of[lists.flatten().to_numpy()], np.repeat(np.arange(len(ids)), per_doc), value)
            # Ranges may reach beyond the last document.
            ids = np.r_[ids, np.full(max((1 << treap.height) - len(ids), 0), np.iinfo(np.int64).max)]
            for (_, rows, weights), found in zip(queries, best):
                if len(rows):
                    descend(treap, ids, rows, weights, found)
        for i, ((item_id, _, _), found) in enumerate(zip(queries, best)):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(found.ids), pa.int32()), pa.array([item_id] * len(found.ids), pa.int64()),
                     pa.array(found.ids), pa.array(found.scores)], names=["query", "item_id", "doc_id", "score"])

    return points.mapInArrow(run, FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; documents with score 0 never
    appear, equal scores come in ascending doc_id.  A term is a run of letters,
    digits and non-ASCII characters; only A-Z are lower-cased.  Terms weigh more
    the fewer documents hold them, and count more in shorter documents.
    Null texts have no terms.  Documents without an id take no part; repeated
    rows of documents count each.  Repeated rows of items are one item, while rows
    with the same item_id and different texts are ranked each for itself.
    Items are searched for in blocks, so that a task holds a bounded number of them.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    size = items.agg(F.count("*").alias("n"), F.sum(F.char_length("text")).alias("chars")).first()
    blocks = max(-(-size["n"] // QUERIES_AT_ONCE), -(-(size["chars"] or 0) // CHARACTERS_AT_ONCE))
    found = [_search_block(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow(), k)
             .withColumn("block", F.lit(b)) for b in range(blocks)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best_first = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best_first)) \
        .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents of the folder for every benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"),
                  spark.read.parquet(f"{root}/benchmark.parquet"))


# The same ranking, written over the tables documents and benchmark.
RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
sizes AS (SELECT count(*) AS docs, sum(len(terms))::BIGINT AS terms FROM texts WHERE len(terms) > 0),
held AS (SELECT doc_id, n, term, count(*) AS times
         FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM texts) GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2.0 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
            FROM held, sizes GROUP BY term, docs),
wanted AS (SELECT item_id, term, count(*) AS times FROM (
             SELECT item_id, unnest(regexp_extract_all(
                 translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                 '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
             FROM (SELECT DISTINCT item_id, text FROM benchmark)) GROUP BY ALL),
scores AS (
  SELECT item_id, doc_id,
         sum(wanted.times * weight * ((1000000000 * held.times)
             // (1000 * held.times + 12 * (75 + (25 * n * docs) // sizes.terms))))::BIGINT AS score
  FROM wanted JOIN weights USING (term) JOIN held USING (term), sizes GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
