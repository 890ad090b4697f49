"""Benchmark decontamination: documents that hold a benchmark item, whole or slightly changed.

Windows of a document that are as long as an item get a SimHash over their word
shingles.  An index of eight blocks of the 64 bits finds all items within the
radius: of the differing bits at most an eighth, rounded down, can lie in every
block, so one block is that close.  The weighted shingle similarity of window and
item then decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.llm.hashing import SpanHasher, chunks, mix, text_bytes, word_spans

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts with a weighted similarity of 0.8 differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 23
BLOCKS = 8
# Items searched for in one pass over the documents; this bounds what every task holds, to about 2 KB an item.
ITEMS_AT_ONCE = 50_000
# Windows fingerprinted at once.
PIECE = 1 << 13

# Bytes that separate words: all of ASCII but letters and digits.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LEAKS = "doc_id bigint, item_id bigint, first_word int, n_words int, bits int, similarity double"


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the five words from each word on, and the number of words before each text.

    Near its end a text has no full shingle: those places hold a hash of its last
    words, which only the whole of a text that short uses.
    """
    starts, ends, first = word_spans(data, offsets, GAPS)
    word = SpanHasher(data)(starts, ends)
    last = np.repeat(first[1:], np.diff(first))
    h = np.zeros(len(word), np.uint64)
    for k in range(SHINGLE_WORDS):
        at = np.arange(len(word)) + k
        inside = at < last
        h[inside] = mix(h[inside] * np.uint64(31) + word[at[inside]])
    return h, first


def _bits(h: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(h).view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").astype(np.int32)


def _pack(votes: np.ndarray, n) -> np.ndarray:
    return np.packbits(2 * votes > n, axis=1, bitorder="little").view(np.uint64).ravel()


def running_votes(h: np.ndarray) -> np.ndarray:
    """How many shingles before each place have each bit."""
    votes = np.zeros((len(h) + 1, 64), np.int32)
    np.cumsum(_bits(h), axis=0, out=votes[1:])
    return votes


def window_similarities(h: np.ndarray, size: int, item: np.ndarray) -> np.ndarray:
    """Similarity to ``item`` of every ``size`` shingles in a row.

    It is the shared weight over the total weight, where a shingle weighs as much as it occurs.
    """
    kinds, times = np.unique(item, return_counts=True)
    spot = np.minimum(np.searchsorted(kinds, h), len(kinds) - 1)
    at = np.flatnonzero(kinds[spot] == h)
    order = np.argsort(spot[at], kind="stable")
    at, kind = at[order], spot[at][order]
    # A shingle adds nothing to windows in which the item's number of it came before.
    enough = np.arange(len(at)) - times[kind]
    same = (enough >= 0) & (kind[np.maximum(enough, 0)] == kind)
    first = np.maximum(np.where(same, at[np.maximum(enough, 0)] + 1, 0), at - size + 1)
    windows = len(h) - size + 1
    change = np.bincount(np.minimum(first, windows), minlength=windows + 1) \
        - np.bincount(np.minimum(at + 1, windows), minlength=windows + 1)
    shared = np.cumsum(change)[:windows]
    return shared / (size + len(item) - shared)


class BlockIndex:
    """Fingerprints of items, found by the values of their blocks of bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        values = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, BLOCKS)
        every = np.arange(256, dtype=np.uint8)[:, None]
        # For each block and value, the items whose block differs in few enough bits.
        self.near = [np.bitwise_count(every ^ values[:, b]) <= RADIUS // BLOCKS for b in range(BLOCKS)]

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``prints``, item, distance) of all pairs within the radius."""
        values = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, BLOCKS)
        found = np.zeros((len(prints), len(self.prints)), bool)
        for b in range(BLOCKS):
            found |= self.near[b][values[:, b]]
        window, item = np.nonzero(found)
        distance = np.bitwise_count(prints[window] ^ self.prints[item])
        close = distance <= RADIUS
        return window[close], item[close], distance[close]


class ItemIndex:
    """The shingles of benchmark items, and a block index for each length of item."""

    def __init__(self, items: pa.Table):
        data, offsets = text_bytes(pa.array([t.lower() for t in items.column("text").to_pylist()], pa.string()))
        h, first = shingles(data, offsets)
        some = np.diff(first) > 0
        self.ids, self.words = np.asarray(items.column("item_id"))[some], np.diff(first)[some]
        self.shingles = [h[a:max(b - SHINGLE_WORDS + 1, a + 1)] for a, b in zip(first, first[1:]) if b > a]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))
        sizes = np.array([len(s) for s in self.shingles], int)
        self.by_size = {}
        for size in np.unique(sizes).tolist():
            items = np.flatnonzero(sizes == size)
            prints = np.concatenate([_pack(running_votes(self.shingles[i])[-1:], size) for i in items])
            self.by_size[size] = items, BlockIndex(prints)

    def knows(self, h: np.ndarray) -> np.ndarray:
        """Which shingles are in any item."""
        return self.known[np.minimum(np.searchsorted(self.known, h), len(self.known) - 1)] == h


def _apart(starts: np.ndarray, alike: np.ndarray, size: int) -> list[int]:
    """The most similar windows of which no two share a shingle; of equals, the earlier."""
    free, chosen = np.ones(starts[-1] - starts[0] + 1, bool), []
    for i in np.lexsort((starts, -alike)).tolist():
        at = starts[i] - starts[0]
        if free[at]:
            free[max(at - size + 1, 0):at + size] = False
            chosen.append(i)
    return sorted(chosen)


def leaks_in_text(index: ItemIndex, h: np.ndarray):
    """(item, first word, distance, similarity) of every passage of one text that is an item.

    ``h`` has a shingle for each word.  Windows with too few shingles of any item
    can't be similar enough, so they get no fingerprint.
    """
    full = h[:max(len(h) - SHINGLE_WORDS + 1, 1)]
    known = np.r_[0, np.cumsum(index.knows(full))]
    if not known[-1]:
        return
    found = {}
    for begin in range(0, len(full), PIECE):
        votes = None
        for length, (_, blocks) in index.by_size.items():
            size = min(length, len(full))
            enough = SIMILARITY / (1 + SIMILARITY) * (size + length) - 1e-6
            before = known[begin:begin + PIECE + size]
            at = np.flatnonzero(before[size:] - before[:-size] >= enough)
            if not len(at):
                continue
            if votes is None:
                votes = running_votes(full[begin:begin + PIECE + max(index.by_size)])
            window, item, distance = blocks.search(_pack(votes[at + size] - votes[at], size))
            found.setdefault(length, []).append((at[window] + begin, item, distance))
    for length, parts in found.items():
        items, size = index.by_size[length][0], min(length, len(full))
        window, item, distance = (np.concatenate(x) for x in zip(*parts))
        for i in np.unique(item).tolist():
            at, bits = window[item == i], distance[item == i]
            alike = window_similarities(full[at[0]:at[-1] + size], size, index.shingles[items[i]])[at - at[0]]
            at, bits, alike = (x[alike >= SIMILARITY] for x in (at, bits, alike))
            for k in _apart(at, alike, size) if len(at) else ():
                yield int(items[i]), int(at[k]), int(bits[k]), float(alike[k])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) hold items of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, first_word, n_words, bits and similarity, one row for
    each passage, also where an item is repeated.  Repeated documents give repeated
    rows; repeated items count once.  Case and punctuation do not count.  Null and wordless texts
    match nothing; an item with fewer than five words matches as a whole.
    The items are searched for in blocks, so a task holds a bounded number of them.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    found = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        table = part.toArrow()

        def search(batches, table=table):
            index = ItemIndex(table)
            for b in batches:
                rows = []
                data, offsets = text_bytes(b.column(1))
                for i, j in chunks(offsets):
                    h, first = shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                    if not len(h) or not len(index.known):
                        continue
                    texts = np.unique(np.searchsorted(first, np.flatnonzero(index.knows(h)), "right") - 1)
                    for t in texts.tolist():
                        for item, at, bits, alike in leaks_in_text(index, h[first[t]:first[t + 1]]):
                            rows.append((b.column(0)[i + t].as_py(), int(index.ids[item]), at,
                                         int(index.words[item]), bits, alike))
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64())
                columns = list(zip(*rows)) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=[f.split()[0] for f in LEAKS.split(", ")])

        leaks = docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(search, LEAKS)
        found = leaks if found is None else found.union(leaks)
    return docs.sparkSession.createDataFrame([], LEAKS) if found is None else found


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents of the folder."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"),
                      spark.read.parquet(f"{root}/benchmark.parquet"))
