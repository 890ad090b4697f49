"""Jaccard join of documents on word n-grams, with the documents that links connect.

Shingles are ordered by how few documents hold them.  Two sets that are similar
enough share a shingle among the first few of each, so only these prefixes are
joined.  Length, the places of the first common shingle, and the spread of the
rest then rule out most pairs; the others are verified once, on the whole sets.

Documents with equal sets are one member.  The members that share a prefix shingle
meet at the smallest of them, so near copies, which share very many shingles, meet
a few times instead of once for each.  Only links that connect something new leave
a task, never all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.llm.components import components
from viewloom.llm.hashing import SpanHasher, chunks, mix, text_bytes, word_spans
from viewloom.session import materialize

SHINGLE_WORDS = 4
PERCENT = 85
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

# Shingles that one task counts or compares at a time.
COUNTED_AT_ONCE = 1 << 22

NUMBERS = pa.list_(pa.int64())
DEALT = ["part", "shingles", "owners", "owner", "shared"]


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order of text and hash, and the n+1 places where texts begin.

    Only A-Z are lower-cased, words end at ASCII blanks; a text with fewer than k words is one shingle.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    word = SpanHasher(data)(starts, ends)
    n_words = np.diff(first)
    width = np.minimum(n_words, k)
    of = np.repeat(np.arange(len(texts)), n_words)
    full = np.flatnonzero(np.arange(len(word)) + width[of] <= first[1:][of])
    of = of[full]
    h = width[of].astype(np.uint64)
    for i in range(k):
        inside = i < width[of]
        h[inside] = mix(h[inside] * np.uint64(31) + word[full[inside] + i])
    order = np.lexsort((h, of))
    h, of = h[order], of[order]
    fresh = np.r_[True, (h[1:] != h[:-1]) | (of[1:] != of[:-1])][:len(h)]
    return h[fresh], np.searchsorted(of[fresh], np.arange(len(texts) + 1))


def _owners(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's whole set."""
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(h))]
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _texts(batch: pa.RecordBatch):
    """(first row, texts) of a batch in pieces of bounded size; a longer text is alone."""
    texts = batch.column(batch.schema.get_field_index("text"))
    size = np.r_[0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(False))]
    for i, j in chunks(size):
        yield i, texts.slice(i, j - i)


def _prefix(n, percent: int):
    """How many of n shingles, first in any order that all sets follow, hold one that a similar set has too."""
    return F.floor((100 - percent) * n / 100) + 1


def measure(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Set size, set hash and lowest shingle hashes, twice the prefix, of every document."""
    def run(batches):
        for b in batches:
            for at, texts in _texts(b):
                h, first = shingle_sets(texts, k)
                size = np.diff(first)
                lowest = np.minimum(2 * ((100 - percent) * size // 100 + 1), size)
                low = np.arange(len(h)) - np.repeat(first[:-1], size) < np.repeat(lowest, size)
                ends = np.r_[0, np.cumsum(lowest)].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(at, len(texts)), b.column(2).slice(at, len(texts)), pa.array(size),
                     pa.array(_owners(h, first)), pa.ListArray.from_arrays(ends, h[low].view(np.int64))],
                    names=["doc_id", "text_key", "n_shingles", "owner", "lowest"])

    return docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id bigint, text_key bigint, n_shingles bigint, owner bigint, lowest array<bigint>")


def _distinct_pairs(h: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (shingle, owner) pairs in order, and where each shingle's begin."""
    order = np.lexsort((owner, h))
    h, owner = h[order], owner[order]
    fresh = np.r_[True, (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])][:len(h)]
    h, owner = h[fresh], owner[fresh]
    return h, owner, np.flatnonzero(np.r_[True, h[1:] != h[:-1]][:len(h)])


def count_shared(measured: DataFrame, partitions: int) -> DataFrame:
    """(owner, shared): at least how many of a set's lowest shingles other sets have among theirs.

    A task passes on two holders of a shingle at most, so that a frequent one never
    meets in one task as a whole: of all further holders it is known that they share it.
    """
    parts = 8 * partitions

    def counts(owner):
        """One row with all owners and how often each occurs."""
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in np.unique(owner, return_counts=True)]
        return pa.RecordBatch.from_arrays(lists, names=["owner", "shared"])

    def deal(batches):
        def send(held):
            h, owner = (np.concatenate(x) for x in zip(*held))
            h, owner, start = _distinct_pairs(h, owner)
            nth = np.arange(len(h)) - np.repeat(start, np.diff(np.r_[start, len(h)]))
            known = counts(owner[nth > 1])
            h, owner = h[nth < 2], owner[nth < 2]
            part = h.view(np.uint64) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            part = part[order]
            start = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
            ends = np.r_[start, len(part)].astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, x[order]) for x in (h, owner)]
            yield pa.RecordBatch.from_arrays([pa.array(part[start].astype(np.int32)), *lists, *[pa.nulls(len(start), NUMBERS)] * 2],
                                             names=DEALT)
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int32()), *[pa.nulls(1, NUMBERS)] * 2, *known.columns], names=DEALT)
        held, n = [], 0
        for b in batches:
            lists = b.column(1)
            held.append((lists.flatten().to_numpy(), np.repeat(b.column(0).to_numpy(), np.diff(np.asarray(lists.offsets)))))
            n += len(held[-1][0])
            if n > COUNTED_AT_ONCE:
                yield from send(held)
                held, n = [], 0
        if n:
            yield from send(held)

    def count(batches):
        held = [(b.column(1).flatten().to_numpy(), b.column(2).flatten().to_numpy()) for b in batches]
        if held:
            h, owner, start = _distinct_pairs(*(np.concatenate(x) for x in zip(*held)))
            holders = np.diff(np.r_[start, len(h)])
            yield counts(owner[np.repeat(holders, holders) > 1])

    lists = "owner array<bigint>, shared array<bigint>"
    dealt = materialize(measured.select("owner", "lowest").mapInArrow(
        deal, f"part int, shingles array<bigint>, owners array<bigint>, {lists}"), "dealt")
    met = dealt.where("part is not null").select("part", "shingles", "owners").repartition(partitions, "part").mapInArrow(count, lists)
    return met.union(dealt.where("part is null").select("owner", "shared")) \
        .select(F.explode(F.arrays_zip("owner", "shared")).alias("x")).groupBy(F.col("x.owner").alias("owner")) \
        .agg(F.sum("x.shared").alias("shared"))


def possible_partners(measured: DataFrame, percent: int, partitions: int) -> DataFrame:
    """The text_key of the texts that may have a similar one.

    In order of their hashes too, at most a prefix less one of a set's shingles is
    missing from a similar set. So of the lowest shingles, twice the prefix, half are shared.
    """
    smallest = F.ceil(percent * F.col("n_shingles") / 100)
    prefix = _prefix(smallest, percent)
    sets = measured.where("n_shingles > 0").select("owner", "text_key", (F.least(prefix, smallest - prefix) + 1).alias("needed"))
    return sets.join(count_shared(measured, partitions), "owner").where("shared >= needed").select("text_key").distinct()


def ordered_sets(docs: DataFrame, partners: DataFrame, k: int, percent: int) -> DataFrame:
    """(owner, n, shingles) of the texts of ``partners``: the shingles that others hold too, rarest first."""
    def run(batches):
        for b in batches:
            for _, texts in _texts(b):
                h, first = shingle_sets(texts, k)
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(_owners(h, first)), pa.array(np.diff(first).astype(np.int32)),
                     pa.ListArray.from_arrays(first.astype(np.int32), h.view(np.int64))], names=["owner", "n", "shingles"])
                # Copies are passed on once.
                yield rows.take(pa.array(np.unique(rows.column(0).to_numpy(), return_index=True)[1]))

    texts = docs.select("text").join(partners, F.xxhash64("text") == F.col("text_key"), "left_semi")
    sets = materialize(texts.mapInArrow(run, "owner bigint, n int, shingles array<bigint>").dropDuplicates(["owner"]), "sets")
    entries = sets.select("owner", "n", F.explode("shingles").alias("shingle"))
    holders = entries.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    return entries.join(holders, "shingle").groupBy("owner", "n").agg(rarest_first.alias("shingles")) \
        .select("owner", "n", F.col("shingles.shingle").alias("shingles")) \
        .where(100 * F.size("shingles") >= percent * F.col("n"))


def _need(n, m, percent: int):
    """The least intersection with which sets of n and m shingles are similar enough."""
    return -(-percent * (n + m) // (100 + percent))


class Group:
    """Sets that may be similar; finds links between those of its members that ask and all others."""

    def __init__(self, n: np.ndarray, sets: list[np.ndarray], percent: int):
        self.n, self.sets, self.percent = n.astype(np.int64), sets, percent
        self.size = np.array([len(s) for s in sets])
        first_shared = self.n - self.size
        prefix = np.maximum(self.n - -(-percent * self.n // 100) + 1 - first_shared, 0)
        self.prefix = np.minimum(prefix, self.size)
        token = np.concatenate([s[:p] for s, p in zip(sets, self.prefix)])
        member = np.repeat(np.arange(len(sets)), self.prefix)
        place = np.arange(len(token)) - np.repeat(np.cumsum(self.prefix) - self.prefix, self.prefix)
        order = np.argsort(token, kind="stable")
        self.token, self.member, self.place = token[order], member[order], place[order]
        part = (np.concatenate(sets).view(np.uint64) >> np.uint64(60)).astype(np.int64)
        self.spread = np.bincount(np.repeat(np.arange(len(sets)), self.size) * 16 + part,
                                  minlength=16 * len(sets)).reshape(-1, 16)

    def candidates(self, x: int, open_: np.ndarray) -> np.ndarray:
        """Members that share a prefix shingle with x and pass the length, positional and suffix filters."""
        mine = self.sets[x][:self.prefix[x]]
        low, high = np.searchsorted(self.token, mine), np.searchsorted(self.token, mine, side="right")
        times = high - low
        at = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        # Entries come in x's order, so the first of each member is the first common shingle.
        other, first = np.unique(self.member[at], return_index=True)
        my_place, place = np.repeat(np.arange(len(mine)), times)[first], self.place[at[first]]
        fits = open_[other]
        other, my_place, place = other[fits], my_place[fits], place[fits]
        n, m = self.n[x], self.n[other]
        need = _need(n, m, self.percent)
        fits = (100 * np.minimum(n, m) >= self.percent * np.maximum(n, m)) \
            & (np.minimum(self.size[x] - my_place, self.size[other] - place) >= need)
        other, need = other[fits], need[fits]
        return other[np.minimum(self.spread[other], self.spread[x]).sum(1) >= need]

    def links(self, asks: np.ndarray, label: np.ndarray):
        """Yield pairs of members that connect different labels; ``label`` tells who is connected already."""
        done = np.zeros(len(self.sets), bool)
        for x in np.flatnonzero(asks).tolist():
            done[x] = True
            other = self.candidates(x, ~done & (label != label[x]))
            if not len(other):
                continue
            mine = np.sort(self.sets[x])
            theirs = np.concatenate([self.sets[c] for c in other])
            spot = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
            common = np.add.reduceat((mine[spot] == theirs).astype(np.int64), np.cumsum(self.size[other]) - self.size[other])
            for c in other[common >= _need(self.n[x], self.n[other], self.percent)].tolist():
                if label[c] != label[x]:
                    yield x, c
                    label[label == label[c]] = label[x]


def _meet(rows: DataFrame, percent: int, partitions: int) -> DataFrame:
    """Links (u, v) within the groups of ``rows`` (meeting, owner, n, shingles, asks, linked)."""
    def group(table: pa.Table):
        owner = table.column("owner").to_numpy()
        # Who is there twice, as asking and as asked, asks.
        order = np.lexsort((~table.column("asks").to_numpy(), owner))
        order = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        if len(order) < 2:
            return []
        table, owner = table.take(pa.array(order)).combine_chunks(), owner[order]
        lists = table.column("shingles").combine_chunks()
        ends, flat = np.asarray(lists.offsets), lists.values.to_numpy()
        sets = [flat[a:b] for a, b in zip(ends, ends[1:])]
        label = np.where(table.column("linked").to_numpy(), -1, np.arange(len(owner)))
        found = Group(table.column("n").to_numpy(), sets, percent).links(table.column("asks").to_numpy(), label)
        return [(owner[x], owner[c]) for x, c in found]

    def run(batches):
        def finish(held):
            links = group(pa.Table.from_batches(held))
            if links:
                u, v = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(u)), pa.array(np.ascontiguousarray(v))],
                                                 names=["u", "v"])
        held, now = [], None
        for b in batches:
            meeting = b.column(0).to_numpy()
            start = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1]][:len(meeting)]).tolist()
            for i, j in zip(start, [*start[1:], len(b)]):
                if meeting[i] != now and held:
                    yield from finish(held)
                    held = []
                now = meeting[i]
                held.append(b.slice(i, j - i))
        if held:
            yield from finish(held)

    return rows.select("meeting", "owner", "n", "shingles", "asks", "linked").repartition(partitions, "meeting") \
        .sortWithinPartitions("meeting").mapInArrow(run, "u bigint, v bigint")


def link_sets(near: DataFrame, percent: int, partitions: int) -> DataFrame:
    """Links (u, v) between similar sets (owner, n, shingles) that connect all that are connected."""
    prefix = F.greatest(_prefix(F.col("n"), percent) - F.col("n") + F.size("shingles"), F.lit(0))
    entries = near.select("owner", F.explode(F.slice("shingles", F.lit(1), prefix.cast("int"))).alias("shingle"))
    smallest = entries.groupBy("shingle").agg(F.min("owner").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = materialize(entries.join(smallest.drop("n"), "shingle").select("leader", "owner").distinct(), "members")
    sized = members.join(near, "owner")
    blocks = sized.groupBy("leader").agg((F.floor(F.sum(F.size("shingles")) / COUNTED_AT_ONCE) + 1).cast("int").alias("blocks"))
    blocks = materialize(blocks, "blocks")
    yes, no = F.lit(True), F.lit(False)

    small = sized.join(blocks.where("blocks = 1"), "leader") \
        .select(F.col("leader").alias("meeting"), "owner", "n", "shingles", yes.alias("asks"), no.alias("linked"))
    links = _meet(small, percent, partitions)
    if blocks.where("blocks > 1").isEmpty():
        return links

    # The members of a large group are split over tasks. First all are compared with its smallest member.
    # Those linked to it are connected, so afterwards only the others ask.
    def spread(rows, every, by):
        """Each row in its own block of ``by`` and in all blocks of ``every``."""
        own = F.pmod(F.xxhash64("owner"), F.col(by)).cast("int")
        return rows.withColumn("_own", own).withColumn("_all", F.explode(F.sequence(F.lit(0), F.col(every) - 1)))

    large = materialize(sized.join(blocks.where("blocks > 1"), "leader").withColumn("one", F.lit(1)), "large")
    asked = spread(large, "one", "blocks").withColumn("meeting", F.xxhash64("leader", "_own")).select("*", no.alias("asks"))
    asking = spread(large.where("owner = leader"), "blocks", "one") \
        .withColumn("meeting", F.xxhash64("leader", "_all")).select("*", yes.alias("asks"))
    to_leader = materialize(_meet(asked.union(asking).withColumn("linked", no), percent, partitions), "links")
    linked = to_leader.select(F.col("u").alias("leader"), F.col("v").alias("owner"), yes.alias("linked")) \
        .union(large.where("owner = leader").select("leader", "owner", yes))
    large = large.join(linked, ["leader", "owner"], "left").withColumn("linked", F.coalesce("linked", no))
    rest = large.where("not linked").groupBy("leader") \
        .agg((F.floor(F.sum(F.size("shingles")) / COUNTED_AT_ONCE) + 1).cast("int").alias("asking_blocks"))
    large = materialize(large.join(rest, "leader"), "large")
    asked = spread(large, "asking_blocks", "blocks").withColumn("meeting", F.xxhash64("leader", "_all", "_own"))
    asking = spread(large.where("not linked"), "blocks", "asking_blocks") \
        .withColumn("meeting", F.xxhash64("leader", "_own", "_all"))
    others = _meet(asked.withColumn("asks", no).union(asking.withColumn("asks", yes)), percent, partitions)
    return links.union(to_leader).union(others)


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text, ...).

    Documents link when their sets of word shingles share at least ``percent`` per
    cent of all shingles of the two.  ``component_id`` is the smallest doc_id
    reachable over links.  Null, empty and blank texts have no shingles and link with
    nothing.  Repeated rows give repeated results; a null doc_id never names a
    component unless all of its members are null.  Shingles are compared by 64-bit hashes.
    """
    measured = materialize(measure(docs, shingle_words, percent), "sizes")
    sizes = measured.select("doc_id", "n_shingles", "owner")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // COUNTED_AT_ONCE))
    partners = materialize(possible_partners(measured, percent, partitions), "partners")
    near = materialize(ordered_sets(docs, partners, shingle_words, percent), "near")
    labels = components(link_sets(near, percent, partitions))
    classes = sizes.where("n_shingles > 0").groupBy("owner").agg(F.min("doc_id").alias("least"))
    grouped = classes.join(labels, classes.owner == labels.node, "left") \
        .select("owner", "least", F.coalesce("label", "owner").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("least").alias("component"))
    by_owner = materialize(grouped.join(smallest, "label").select("owner", "component"), "groups")
    none = F.col("n_shingles") == 0
    return sizes.join(by_owner, "owner", "left") \
        .select("doc_id", "n_shingles", F.when(none, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


def similar_documents_of_folder(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents among all documents of the folder."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
