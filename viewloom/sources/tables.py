"""Access to the raw input tables stored as Parquet.

The dimension exports hold each record once; a re-sent file part would repeat
whole rows, which ``collapse_copies`` removes (a shuffle on the natural key,
so it is off unless asked for).  The history is different: a repeated view is
data, so it is never collapsed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Natural key of each raw table whose copies are redundant.
COPY_KEYS = {
    "user_lines": ("source_file", "line_no"),
    "video_catalog": ("video_id",),
    "view_quotas": ("user_id",),
    "category_feed": ("etag",),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               collapse_copies: bool = False) -> DataFrame:
    """Read one raw table; optionally keep one row per natural key of a keyed table."""
    df = spark.read.parquet(table_path(root, name))
    key = COPY_KEYS.get(name)
    if key and collapse_copies:
        df = df.dropDuplicates(list(key))
    return df


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The observed watch history, one row per logged view (repeats kept)."""
    return spark.read.parquet(table_path(root, "watch_events"))
