"""Corpus preparation: from raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, sf_dir) and works on what the one before kept.
``run`` writes every stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.llm.decontamination import find_leaks
from viewloom.llm.mixing import mixture
from viewloom.llm.quality import score_quality
from viewloom.llm.simhash_dedup import near_duplicate_groups
from viewloom.llm.suffix_dedup import remove_repeats
from viewloom.session import materialize


def _key() -> Column:
    """What a decision on a document is brought back by: ids may be missing or stand for several texts."""
    return F.xxhash64("doc_id", "text")


def _by_key(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def _matching(docs: DataFrame, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose key is a doc_id of ``found`` (or is not, with left_anti)."""
    return docs.join(found.select(F.col("doc_id").alias("_key")), _key() == F.col("_key"), how)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _matching(docs, score_quality(_by_key(docs)).where("keep"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id; a missing id comes last."""
    rows = docs.groupBy(_key().alias("_key"), F.col("doc_id").alias("_id")).agg(F.count("*").alias("n"))
    groups = near_duplicate_groups(_by_key(docs)).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_key", "n")).alias("first")
    chosen = materialize(groups.join(rows, "_key").groupBy("component_id").agg(first)
                         .select(F.col("first._key").alias("doc_id"), "first.n"), "chosen")
    # Rows that repeat both id and text have one key; only these few are compared as a whole.
    repeated = _matching(docs, chosen.where("n > 1")).groupBy(_key()) \
        .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return _matching(docs, chosen.where("n = 1")).union(repeated)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that lose all their text go."""
    # Texts without an id get one of their own, beyond the usual ids, so that they come last.
    own_id = F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62))
    kept = remove_repeats(docs.select(own_id.alias("doc_id"), "text")).where("n_removed > 0") \
        .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.min("kept").alias("_kept"))
    same = (own_id == F.col("_id")) & (F.pmod(F.xxhash64("text"), F.lit(2**31)) == F.col("_version"))
    cut = docs.join(kept, same, "left").withColumn("text", F.coalesce("_kept", "text")) \
        .withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars"))
                    .otherwise(F.char_length("_kept").cast(docs.schema["n_chars"].dataType)))
    return cut.where("_kept is null or trim(_kept) <> ''").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _matching(docs, materialize(find_leaks(_by_key(docs), benchmark), "leaks"), "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: a row for each copy that its source's target takes."""
    return mixture(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
