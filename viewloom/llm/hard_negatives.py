"""Hard negatives for contrastive training: for anchors and their positives, the closest rows of other labels.

Anchors are clustered by direction.  For a cluster, all rows are sorted once by an
upper bound of their inner product with any of its members: the row's angle to the
cluster's centre, less the widest angle of a member.  Each member walks down that
shared list until the bound certifies that nothing further can enter its result.
The result is exact.

Anchors and rows meet in a grid of blocks of bounded size, one task for each pair of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewloom.session import materialize

# Components are compared as whole numbers of 1/256.
SCALE = 256
ANCHORS_IN_BLOCK = 1 << 13
ROWS_IN_BLOCK = 1 << 16
# Anchors that the cluster centres are fitted on; all are then assigned. Centres only affect speed.
SAMPLE = 10_000
MOST_CLUSTERS = 256
WALKERS = 512

FOUND = "anchor_id bigint, list_id bigint, vec_id bigint, score bigint"
EVERYTHING = 2**62


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Scaled vectors, one to a row; those shorter than the longest end in zeros."""
    lists = column.combine_chunks()
    ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    size = np.diff(ends)
    out = np.zeros((len(lists), max(int(size.max(initial=0)), width)))
    out[np.repeat(np.arange(len(lists)), size), np.arange(len(values)) - np.repeat(ends[:-1], size)] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floats are exact below 2**53."""
    if len(a) and len(b) and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


class Lists:
    """The k best (score, vec_id) within a range of scores, for many lists; ties by smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores = np.full((len(low), k), -EVERYTHING)
        self.ids = np.full((len(low), k), np.iinfo(np.int64).max)

    def needed(self) -> np.ndarray:
        """A row below this score can't enter a list."""
        return np.maximum(self.low, self.scores[:, -1])

    def offer(self, at: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer the rows ``ids`` to the lists ``at``; scores and allowed have a row for each list."""
        last, last_id = self.scores[at, -1][:, None], self.ids[at, -1][:, None]
        good = allowed & (scores >= self.low[at][:, None]) & (scores <= self.high[at][:, None]) \
            & ((scores > last) | ((scores == last) & (ids < last_id)))
        of, col = np.nonzero(good)
        touched = np.unique(of)
        of = np.r_[of, np.repeat(touched, self.k)]
        score = np.r_[scores[good], self.scores[at[touched]].ravel()]
        vec_id = np.r_[ids[col], self.ids[at[touched]].ravel()]
        order = np.lexsort((vec_id, -score, of))
        of = of[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        order, of, place = order[place < self.k], of[place < self.k], place[place < self.k]
        self.scores[at[of], place], self.ids[at[of], place] = score[order], vec_id[order]


def shared_order(members: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by the bound that holds for all members, and the bounds per unit of a member's length."""
    def unit(x):
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    centre = unit(unit(members).sum(0, keepdims=True))[0]
    widest = np.arccos(np.clip(unit(members) @ centre, -1, 1)).max()
    apart = np.arccos(np.clip(unit(rows) @ centre, -1, 1)) - widest
    bound = np.linalg.norm(rows, axis=1) * np.cos(np.maximum(apart, 0))
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """Fill the lists of a block of anchors from a block of rows."""
    a = _matrix(anchors.column("vector"))
    x = _matrix(rows.column("vector"), a.shape[1])
    a = np.pad(a, ((0, 0), (0, x.shape[1] - a.shape[1])))
    anchor_id, label = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    row_id, row_label = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    wanted = anchors.column("lists").combine_chunks()
    owner = np.repeat(np.arange(len(anchors)), np.diff(np.asarray(wanted.offsets)))
    list_id, low, high = (x.to_numpy(zero_copy_only=False) for x in wanted.flatten().flatten())
    best = Lists(low, high, k)
    cluster, length = anchors.column("cluster").to_numpy(), np.linalg.norm(a, axis=1)
    for c in np.unique(cluster):
        members = np.flatnonzero(cluster == c)
        order, bound = shared_order(a[members], x)
        for i in range(0, len(members), WALKERS):
            active = np.flatnonzero(np.isin(owner, members[i:i + WALKERS]))
            at, step = 0, 64
            while len(active) and at < len(order):
                part = order[at:at + step]
                who, of = np.unique(owner[active], return_inverse=True)
                fits = (label[who][:, None] == row_label[part]) == same_label
                fits &= anchor_id[who][:, None] != row_id[part]
                best.offer(active, _products(a[who], x[part])[of], fits[of], row_id[part])
                at, step = at + step, min(2 * step, 1024)
                if at < len(order):
                    # A little more than the bound makes up for rounding.
                    reach = length[owner[active]] * bound[at]
                    active = active[reach + 1e-6 * (1 + np.abs(reach)) >= best.needed()[active]]
    of, place = np.nonzero(best.scores > -EVERYTHING)
    return pa.table({"anchor_id": anchor_id[owner[of]], "list_id": list_id[of],
                     "vec_id": best.ids[of, place], "score": best.scores[of, place]})


def fit_centres(sample: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Centres of the directions of a sample, by spherical k-means from evenly spaced first centres."""
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    centres = unit[np.linspace(0, len(unit) - 1, clusters).astype(int)]
    for _ in range(rounds):
        near = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def _clustered(anchors: DataFrame) -> DataFrame:
    """Anchors with their cluster and a block of bounded size; large clusters span several blocks."""
    n = anchors.count()
    sample = anchors.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    centres = fit_centres(_matrix(sample.column("vector")), min(max(int(n ** 0.5) // 4, 1), MOST_CLUSTERS))

    def assign(batches):
        for b in batches:
            v = _matrix(pa.chunked_array([b.column("vector")]), centres.shape[1])
            near = np.argmax(v[:, :centres.shape[1]] @ centres.T, axis=1) if len(v) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(near.astype(np.int32))],
                                             names=[*b.schema.names, "cluster"])

    near = materialize(anchors.mapInArrow(assign, "vec_id bigint, label bigint, vector array<double>, cluster int"), "anchors")
    sizes = near.groupBy("cluster").count()
    sizes = sizes.withColumn("before", F.sum("count").over(Window.orderBy("cluster")) - F.col("count"))
    place = F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("count"))
    # There are at most MOST_CLUSTERS sizes.
    return near.join(F.broadcast(sizes), "cluster") \
        .withColumn("anchor_block", F.floor(place / ANCHORS_IN_BLOCK).cast("int")).drop("count", "before")


def _best_rows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows of every list of every anchor, over all blocks."""
    blocks = [r[0] for r in anchors.select("anchor_block").distinct().collect()]
    row_blocks = max(-(-rows.count() // ROWS_IN_BLOCK), rows.sparkSession.sparkContext.defaultParallelism)
    left = anchors.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    right = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int")) \
        .withColumn("anchor_block", F.explode(F.lit(blocks).cast("array<int>")))

    def meet(some_anchors: pa.Table, some_rows: pa.Table) -> pa.Table:
        return walk(some_anchors, some_rows, k, same_label)

    found = left.groupBy("anchor_block", "row_block").cogroup(right.groupBy("anchor_block", "row_block")) \
        .applyInArrow(meet, FOUND)
    best = Window.partitionBy("anchor_id", "list_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that are clearly less close.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` picks the anchors.  An
    anchor's positives are its ``positives`` closest other rows of the same label;
    closeness is the inner product of the vectors in whole steps of 1/256.  A negative
    scores between ``low_percent`` and ``high_percent`` of the positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; equal scores come in ascending id, and a pair without negatives
    has no row.  Rows with a null id, label or vector, or a component that is null or
    not finite, take no part.  Of rows that share a vec_id, the one with the smallest
    label and vector does.  Of two vectors the shorter counts as ending in zeros.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), is_anchor.alias("is_anchor"),
                         vector.alias("vector")) \
        .where("vec_id is not null and label is not null and vector is not null").where(finite)
    rows = materialize(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
                       .select("vec_id", "row.*"), "vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    if anchors.isEmpty():
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, "
                                                     "negative_id bigint, positive_score bigint, negative_score bigint")
    anchors = materialize(_clustered(anchors), "clustered_anchors")

    one_list = F.array(F.struct(F.lit(0).cast("bigint").alias("id"), F.lit(-EVERYTHING).alias("low"),
                                F.lit(EVERYTHING).alias("high")))
    closest = materialize(_best_rows(anchors.withColumn("lists", one_list), rows, positives, True)
                          .select("anchor_id", F.col("vec_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), "positives")
    between = F.struct(F.col("positive_id").alias("id"),
                       F.expr(f"({low_percent} * positive_score + 99) div 100").alias("low"),
                       F.expr(f"({high_percent} * positive_score) div 100").alias("high"))
    lists = closest.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(between).alias("lists"))
    found = _best_rows(anchors.join(lists, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), rows,
                       negatives, False)
    return found.withColumnRenamed("list_id", "positive_id").join(closest, ["anchor_id", "positive_id"]) \
        .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score"))
