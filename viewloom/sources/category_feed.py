"""The category feed: JSON documents with a nested list of category items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.schemas import FEED_SCHEMA


def scan_category_feed(feed: DataFrame) -> DataFrame:
    """One row per item of every feed document, with its 1-based place in the list."""
    return (feed
            .select(F.col("etag").alias("doc_etag"), F.posexplode("items").alias("pos", "item"))
            .select("doc_etag",
                    (F.col("pos") + 1).cast("int").alias("item_position"),
                    F.col("item.id").alias("item_id"),
                    F.col("item.snippet.title").alias("title"),
                    F.col("item.snippet.assignable").alias("assignable")))


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON feed documents, one in each file."""
    return spark.read.schema(FEED_SCHEMA).json(path, multiLine=True)


# DuckDB statement stating what ``scan_category_feed`` returns.
SCAN_CATEGORY_FEED_SQL = """
SELECT etag AS doc_etag, CAST(pos AS INTEGER) AS item_position, item.id AS item_id,
  item.snippet.title AS title, item.snippet.assignable AS assignable
FROM (SELECT etag, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos
      FROM (SELECT DISTINCT ON (etag) * FROM category_feed))
"""
