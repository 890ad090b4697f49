"""Document fingerprints: all shingle hashes below a fixed fraction of the hash range.

What a text keeps depends on its shingles alone, so sketches of parts merge by
union, and the share of one sketch found in another estimates containment even
between a sentence and a book.  Half of all hashes are kept: fewer would leave many
sentences without any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewloom.session import materialize

BLANKS = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
ONE_IN = 2


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, one_in: int = ONE_IN) -> Column:
    """Sorted distinct 32-bit shingle hashes in the lowest 1/one_in of the range, as array<int>.

    A text with fewer words is one shingle.  A null or blank text has an empty sketch,
    and so has a short one whose few hashes all lie above the limit: nothing can be
    said about its likeness to other texts.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")
    codes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        return F.when(F.size(h) < shingle_words, F.array(F.xxhash64(h))).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - shingle_words, F.lit(0))),
                        lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(shingle_words)])))

    limit = -2**31 + 2**32 // one_in

    def keep(s: Column) -> Column:
        short = F.transform(s, lambda x: F.shiftright(x, 32).cast("int"))
        return F.array_sort(F.array_distinct(F.filter(short, lambda x: x < F.lit(limit))))

    # Binding an array by a one-element transform computes it once for all its uses.
    kept = F.transform(F.array(codes), lambda h: F.when(F.size(h) == 0, F.array().cast("array<int>"))
                       .otherwise(keep(shingles(h))))
    return F.get(kept, F.lit(0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has; 0 for an empty sketch."""
    return F.when(F.size(a) == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have (0 to 1); 0 between empty sketches."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(0.0)) \
        .otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def merge(*sketches: Column) -> Column:
    """The sketch of texts taken together."""
    return F.array_sort(reduce(F.array_union, sketches))


def as_text(kept: Column) -> Column:
    """A sketch as hexadecimal digits, 8 for each hash."""
    return F.array_join(F.transform(kept, lambda h: F.lower(F.lpad(F.hex(h.cast("bigint").bitwiseAND(F.lit(2**32 - 1))), 8, "0"))), "")


def next_ids(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id): the following id in ascending order; after the last, the first.

    Ids are sorted over tasks by ranges; only each range's first id is looked at
    across ranges.
    """
    ranged = materialize(ids.select("doc_id").distinct().repartitionByRange("doc_id")
                         .withColumn("part", F.spark_partition_id()), "ids")
    heads = ranged.groupBy("part").agg(F.min("doc_id").alias("head"))
    in_order = Window.orderBy("part")
    after = heads.select("part", F.coalesce(F.lead("head").over(in_order), F.min("head").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    own = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("own", own).join(F.broadcast(after), "part") \
        .select("doc_id", F.coalesce("own", "after").alias("next_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Sketch every text and an edited copy of it, and compare them and the next document.

    The edited copy has the last quarter of its characters replaced by the first
    as many of the next document in ascending doc_id.  Null texts are empty, and
    rows with a null doc_id, which have no next one, are left out.  Rows that
    repeat a doc_id are each compared with the same next text.  Equal texts are fully
    alike; otherwise a text with an empty fingerprint is like no other.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), sketch(text).alias("sketch"))
    quarters = docs.select("doc_id", F.floor(F.char_length(text) / 4).alias("quarter"))
    pairs = next_ids(docs.where("doc_id is not null")).join(
        quarters.groupBy("doc_id").agg(F.max("quarter").alias("quarter")), "doc_id")
    following = (pairs.withColumnRenamed("doc_id", "id").join(texts, F.col("next_id") == F.col("doc_id"))
                 .select("id", F.substring("text", F.lit(1), F.col("quarter").cast("int")).alias("head"),
                         F.col("sketch").alias("next_sketch"), F.xxhash64("text").alias("next_hash"))
                 .groupBy("id").agg(F.min(F.struct("head", "next_sketch", "next_hash")).alias("n")))
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - quarter),
                      F.substring("n.head", F.lit(1), quarter))

    def near(same: str, other: str) -> Column:
        return F.when(F.col(same), F.lit(1.0)).otherwise(likeness(F.col("sketch"), F.col(other)))
    return (texts.join(following, F.col("doc_id") == F.col("id"))
            .select("doc_id", n_chars.cast("bigint").alias("n_chars"), "sketch", "n.next_sketch",
                    (F.xxhash64("text") == F.col("n.next_hash")).alias("next_same"), (edited == F.col("text")).alias("edit_same"),
                    edited.alias("edited"))
            .select("*", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    sketch(F.col("edited")).alias("edited_sketch"))
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
                    as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                    near("edit_same", "edited_sketch").alias("near_edited"),
                    near("next_same", "next_sketch").alias("near_next")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document of the folder, compared with an edited copy and the next text."""
    return compare_with_edits(spark.read.parquet(f"{root}/documents.parquet"))
