"""Near-duplicate groups by SimHash fingerprints, found by meeting in the middle.

Two fingerprints within an even radius r have a common variant at r/2 flipped
bits from both.  An odd radius is made even by leaving out one of three blocks
of bits in turn: whatever the differing bits are, one block holds at least one
of them.  Every distinct fingerprint emits its variants, equal variants meet by
a shuffle, and each meeting pair is verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.llm.components import components
from viewloom.session import materialize

SEED = 42
PIECE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, each repeat counted; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    spans = list(zip(starts, ends[k - 1:].tolist()))
    for i in range(0, len(spans), PIECE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i:i + PIECE]], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * votes > len(spans), bitorder="little")
    return int(set_bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp bigint) of every row; only A-Z are lower-cased, words end at ASCII blanks."""
    def run(batches):
        for b in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in b.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))],
                                             names=["doc_id", "fp"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fp bigint")


def variant_masks(radius: int) -> list[tuple[int, np.ndarray]]:
    """(bits kept, flips) per left-out block; the flips are all within half the even radius."""
    if radius % 2:
        edges = (0, 21, 42, 64)
        blocks = [range(a, b) for a, b in zip(edges, edges[1:])]
    else:
        blocks = [range(0)]
    out = []
    for left_out in blocks:
        free = [b for b in range(64) if b not in left_out]
        flips = [sum(1 << b for b in c) for n in range(radius // 2 + 1) for c in combinations(free, n)]
        out.append((sum(1 << b for b in free), np.array(flips, np.uint64)))
    return out


def _forest(fps: np.ndarray, radius: int):
    """Links that connect what is within the radius among distinct fingerprints, one per join."""
    left = fps
    while len(left) > 1:
        edge, left = left[:1], left[1:]
        while len(edge) and len(left):
            near = np.bitwise_count(left ^ edge[0]) <= radius
            for f in left[near]:
                yield edge[0], f
            edge, left = np.concatenate((edge[1:], left[near])), left[~near]


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) between distinct fingerprints (fp bigint) whose components are exact.

    Every pair within the radius is joined by a path of links that are
    themselves within the radius.  The fingerprints that share a variant yield
    at most one link each, never all their pairs.
    """
    masks = variant_masks(radius)

    def emit(batches):
        for b in batches:
            fps = np.asarray(b.column(0)).view(np.uint64)
            for i in range(0, len(fps), 4096):
                part = fps[i:i + 4096, None]
                for kept, flips in masks:
                    keys = ((part & np.uint64(kept)) ^ flips).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)),
                         pa.array(np.repeat(part[:, 0], len(flips)).view(np.int64))],
                        names=["variant", "fp"])

    def meet(batches):
        held = [(np.asarray(b.column(0)), np.asarray(b.column(1)).view(np.uint64)) for b in batches]
        if not held:
            return
        key, fp = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((fp, key))
        key, fp = key[order], fp[order]
        fresh = np.r_[True, (key[1:] != key[:-1]) | (fp[1:] != fp[:-1])]
        key, fp = key[fresh], fp[fresh]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[first, len(key)])
        two = first[size == 2]
        two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= radius]
        links = {*zip(fp[two].tolist(), fp[two + 1].tolist())}
        for a, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
            links.update((int(u), int(v)) for u, v in _forest(fp[a:a + n], radius))
        if links:
            u, v = np.array(sorted(links), np.uint64).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (u, v)], names=["u", "v"])

    return (distinct.mapInArrow(emit, "variant bigint, fp bigint").repartition("variant")
            .mapInArrow(meet, "u bigint, v bigint").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) of every row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``radius`` bits.  Null and blank texts have fingerprint 0
    and link like any other.  Repeated rows give repeated results; a null
    doc_id never names a component unless all of its members are null.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    labels = components(link_fingerprints(nodes.select("fp"), radius))
    grouped = nodes.join(labels, nodes.fp == labels.node, "left") \
        .select("fp", "least", F.coalesce("label", "fp").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    by_print = materialize(grouped.join(smallest, "label").select("fp", "component_id"), "groups")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the folder."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")
