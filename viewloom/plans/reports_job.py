"""Viewing-report job: enrich the history once, then write the ten reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.operators import enrich, reports
from viewloom.sources.files import write_parquet, write_single_csv


def run_viewing_reports(spark: SparkSession, history: DataFrame, users: DataFrame,
                        videos: DataFrame, profiles: DataFrame, out: str) -> DataFrame:
    """Write the ten reports under ``out/statistical/query_N``.

    The history is enriched once and consumed by a single grouping-sets
    aggregation that yields every count the reports need (one pass over the
    fact table, only the needed columns).  That small count table is stored
    under ``out/counts``; each report is derived from it and written as one CSV
    file with a header.  Returns all report rows as one long table.
    """
    if "logged_at" not in history.columns:
        history = history.withColumn("logged_at", F.lit(None).cast("timestamp"))
    enriched = enrich.enrich_history(history, users, videos, profiles)
    write_parquet(reports.report_counts(enriched), f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    built = reports.viewing_reports_from_counts(counts)
    described = {"query_1": users.select("user_id", "first", "last", "location"),
                 "query_5": videos.select("video_id", "title")}
    for name, (df, order) in built.items():
        df = reports.describe(df, described[name]) if name in described else df
        write_single_csv(df.drop("month_no"), f"{out}/statistical/{name}", order)
    return reports.stack_reports(built)
