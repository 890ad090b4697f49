"""Loading a delivery of raw files into typed tables, and describing what was loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from viewloom.operators.cleaning import clean_users, clean_videos
from viewloom.schemas import CATALOG_SCHEMA, QUOTA_SCHEMA
from viewloom.sources.category_feed import read_feed_json, scan_category_feed
from viewloom.sources.files import read_csv, snapshot
from viewloom.sources.user_lines import read_text_export


@dataclass
class Delivery:
    """Where the files of a delivery lie."""
    users: str
    videos: str
    quotas: str
    categories: str

    @classmethod
    def under(cls, folder: str) -> "Delivery":
        """A delivery with one subfolder for each kind of file."""
        return cls(*[f"{folder.rstrip('/')}/{kind}" for kind in ("users", "videos", "quotas", "categories")])


def read_delivery(spark: SparkSession, files: Delivery) -> dict[str, DataFrame]:
    """The raw tables of a delivery: export lines, catalog, quotas and category feed.

    Catalog and quotas have one row to a line, so that several tasks read a large file.
    """
    return {"user_lines": read_text_export(spark, files.users),
            "video_catalog": read_csv(spark, files.videos, CATALOG_SCHEMA, line_breaks=False),
            "view_quotas": read_csv(spark, files.quotas, QUOTA_SCHEMA, line_breaks=False),
            "category_feed": read_feed_json(spark, files.categories)}


def load_delivery(spark: SparkSession, files: Delivery, out: str) -> dict[str, DataFrame]:
    """Write the clean users and videos, quotas and category items under ``out``; returns them as stored."""
    raw = read_delivery(spark, files)
    loaded = {"users": clean_users(raw["user_lines"]), "videos": clean_videos(raw["video_catalog"]),
              "quotas": raw["view_quotas"].drop("_c0"), "category_items": scan_category_feed(raw["category_feed"])}
    return {name: snapshot(spark, df, f"{out}/{name}") for name, df in loaded.items()}


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, nulls, different values and, for text, all characters.

    Equal values of a column are counted together before the shuffle.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame(
        [(name, f.name, isinstance(f.dataType, StringType)) for name, df in tables.items() for f in df.schema.fields],
        "dataset string, column_name string, is_text boolean")
    found = None
    for name, df in tables.items():
        cells = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]) \
            .unpivot([], df.columns, "column_name", "value").withColumn("dataset", F.lit(name))
        found = cells if found is None else found.union(cells)
    values = found.groupBy("dataset", "column_name", "value").agg(F.count("*").alias("n"))
    per_column = values.groupBy("dataset", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_values"), F.sum(F.char_length("value") * F.col("n")).alias("characters"))

    def filled(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")
    return (columns.join(per_column, ["dataset", "column_name"], "left")
            .select("dataset", "column_name", *[filled(c).alias(c) for c in ("row_count", "null_count", "distinct_values")],
                    F.when(F.col("is_text"), filled("characters")).alias("characters")))


def _profile_sql() -> str:
    """DuckDB statement of ``profile_columns`` over what the raw tables themselves give."""
    from viewloom.operators import cleaning
    from viewloom.schemas import CATEGORY_ITEM_SCHEMA, CLEAN_USER_SCHEMA, CLEAN_VIDEO_SCHEMA
    from viewloom.sources.category_feed import SCAN_CATEGORY_FEED_SQL
    tables = (("users", cleaning.CLEAN_USERS_SQL, CLEAN_USER_SCHEMA),
              ("videos", cleaning.CLEAN_VIDEOS_SQL, CLEAN_VIDEO_SCHEMA),
              ("quotas", "SELECT * FROM view_quotas", QUOTA_SCHEMA),
              ("category_items", SCAN_CATEGORY_FEED_SQL, CATEGORY_ITEM_SCHEMA))
    parts = []
    for name, sql, schema in tables:
        for f in schema.fields:
            if f.name == "_c0":
                continue
            size = f"coalesce(sum(length({f.name})), 0)" if isinstance(f.dataType, StringType) else "NULL"
            parts.append(f"SELECT '{name}' AS dataset, '{f.name}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_values, "
                         f"{size} AS characters FROM t_{name}")
    return "WITH " + ", ".join(f"t_{n} AS ({s})" for n, s, _ in tables) + " " + " UNION ALL ".join(parts)


RAW_FILES_PROFILE_SQL = _profile_sql()
