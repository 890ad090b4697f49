"""Jobs that store tables: partitioned history, CSV round trips, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from viewloom.operators.history import view_month
from viewloom.sources.files import read_csv, write_csv, write_parquet
from viewloom.schemas import CLEAN_VIDEO_SCHEMA


def store_history_by_month(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Write the history partitioned by view month; return row counts per stored partition.

    Each task writes the months it holds (no shuffle), so a busy month is
    spread over many files rather than one task.  The counts are read back
    from the stored table.
    """
    write_parquet(history.withColumn("view_month", view_month()), path, ["view_month"])
    schema = history.schema.add(StructField("view_month", StringType()))
    stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy("view_month").agg(F.count("*").alias("row_count"))


def csv_round_trip(spark: SparkSession, videos: DataFrame, path: str) -> DataFrame:
    """Write clean videos as CSV with a header and read them back under the video schema."""
    write_csv(videos, path)
    return read_csv(spark, path, CLEAN_VIDEO_SCHEMA)
