"""Mixing sources to target weights by hash-random order and exact cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Ranges of the random key per source: a source's documents are ordered within
# a range, so no task sorts more than one 4096th of a source.
RANGES = 4096


def source_targets(sizes: DataFrame, weights=(5.0, 2.0, 1.0), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    The sources, in code-point order with null last, take the weights in turn.
    Together they get ``share`` times all sizes, none more than ``most`` times
    its own; what a source cannot take goes to the others by weight.  The
    sources that stop at their limit are those with the least limit per weight,
    so running sums over that order give the level at which all others stand.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    by_level = Window.orderBy("level", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    full = F.lit(share) * F.sum("source_size").over(everywhere)
    rest = full - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    leveled = (sizes.withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * F.lit(float(most)))
               .withColumn("level", F.col("limit") / F.col("weight"))
               .withColumn("per_weight", rest / F.sum("weight").over(onward))
               # Sources below the level are full; it is highest where the first one is not.
               .withColumn("stand", F.max(F.when(F.col("per_weight") <= F.col("level"),
                                                 F.col("per_weight"))).over(everywhere)))
    target = F.least(F.col("limit"), F.coalesce(F.col("stand") * F.col("weight"), F.col("limit")))
    return leveled.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column | None = None, seed: int = 7,
                also: tuple[str, ...] = (), **shares) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``docs`` has doc_id, source and text; the result has doc_id, source, size,
    source_size, target and taken.  Each source's documents stand in
    a hash-random order; the source is repeated whole as often as its target
    allows, and the rest is cut at the exact word of that order.  Texts that
    are null or blank have size 0 and are never taken; a null source is a source
    of its own; repeated rows are counted each.  Columns named in ``also`` are
    passed on, and order documents that share an id.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint") \
        if size is None else size
    key = F.xxhash64(F.lit(seed), "doc_id")
    rows = materialize(docs.select("doc_id", "source", size.alias("size"), key.alias("key"),
                                   F.pmod(F.shiftrightunsigned(key, 52), F.lit(RANGES)).alias("range"), *also),
                       "sizes")
    ranges = materialize(rows.groupBy("source", "range").agg(F.sum("size").alias("in_range")), "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("in_range").alias("source_size")),
                             **shares)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("start", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)))
              .select(F.col("source").alias("s"), F.col("range").alias("r"), "start"))
    own = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *also) \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("before", F.coalesce(F.sum("size").over(own), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
              .withColumn("before", F.col("before") + F.col("start")).drop("s", "r", "start"))
    goal = F.round("target").cast("bigint")
    rounds = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    rest = goal - rounds * F.col("source_size")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return (placed.join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (rounds * F.col("size") + part).cast("bigint").alias("taken"), *also))


def mixture(docs: DataFrame, **shares) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, ``copy`` (from 0) and ``words`` taken of it.

    A document that the mix takes more than once stands there once per copy.
    The one document of a source at which its target ends is cut after its last
    word taken; blanks between the words of that copy become single spaces.
    Columns of ``docs`` that are named copy or words are replaced.  Different texts
    with one doc_id, or without any, are taken each for itself; of rows equal in doc_id,
    source and text, each is taken as often as the first of them.
    """
    version = F.xxhash64("text")
    took = mix_sources(docs.withColumn("_version", version), also=("_version",), **shares).where("taken > 0") \
        .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "_version") \
        .agg(F.max("size").alias("_size"), F.max("taken").alias("_taken"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) \
        & (version == F.col("_version"))
    each = docs.join(took, same).drop("_id", "_source", "_version").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1)))
    words = F.least(F.col("_size"), F.col("_taken") - F.col("copy") * F.col("_size"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})")), 1,
                               words.cast("int")), " ")
    return (each.withColumn("words", words)
            .withColumn("text", F.when(F.col("words") < F.col("_size"), cut).otherwise(F.col("text")))
            .drop("_size", "_taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources takes of every document of the folder."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet")).drop("source")
