"""Reading the raw user export, which arrives as unquoted comma-separated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewloom.schemas import USER_FIELDS, USER_HEADER_TOKEN


def split_fields(lines: DataFrame, header_token: str = USER_HEADER_TOKEN) -> DataFrame:
    """Add ``is_header``, ``fields`` (every comma splits; quotes mean nothing) and ``n_fields``."""
    return (lines
            .withColumn("is_header", F.col("line").contains(header_token))
            .withColumn("fields", F.split(F.col("line"), ",", -1))
            .withColumn("n_fields", F.size("fields")))


def field_columns(fields_col: str = "fields") -> list:
    """The sixteen named fields as text; null past the end of a short line."""
    return [F.get(F.col(fields_col), i).alias(name) for i, name in enumerate(USER_FIELDS)]


def scan_user_lines(lines: DataFrame, header_token: str = USER_HEADER_TOKEN) -> DataFrame:
    """Header lines dropped, each other line split into the sixteen string fields.

    Pieces past the sixteenth are ignored; nothing is validated.
    """
    split = split_fields(lines, header_token).where(~F.col("is_header"))
    return split.select("source_file", "line_no", *field_columns())


def read_text_export(spark, path: str) -> DataFrame:
    """Read export files as lines with their file name and 1-based line number.

    A large file is read as several blocks by different tasks.  A line's
    number is the number of lines in earlier blocks of its file plus its place
    in its own block; only the per-block line counts (one row per block) are
    ranked per file, so no task ever holds a whole file.
    """
    from pyspark.sql.window import Window
    raw = (spark.read.text(path)
           .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"),
                   F.input_file_block_start().alias("block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line")))
    blocks = raw.groupBy("source_file", "block").agg(F.count("*").alias("n"),
                                                      F.min("_pos").alias("first_pos"))
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("source_file", "block", "first_pos",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (raw.join(offsets, ["source_file", "block"])
            .select("source_file",
                    (F.col("offset") + F.col("_pos") - F.col("first_pos") + 1).cast("bigint")
                    .alias("line_no"),
                    "line"))
