"""Small summaries that stand for the whole history: viewers by day, watch times by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**13 registers: a standard error of about 1.2 per cent, also after merging.
VIEWER_REGISTERS = 13
# Rank error of about 0.5 per cent.
QUANTILE_ITEMS = 800


def daily_viewers(history: DataFrame, videos: DataFrame) -> DataFrame:
    """A sketch of the different viewers of each day and video category.

    Sketches of one day and category from several parts of the history merge to that
    of the whole.  Videos outside ``videos`` form a group with a null category; rows
    without a date are left out.
    """
    dated = history.where("view_date is not null").select("view_date", "wh_video_id", "wh_user_id")
    return dated.join(videos.select(F.col("video_id").alias("wh_video_id"), "category"), "wh_video_id", "left") \
        .groupBy("view_date", "category").agg(F.hll_sketch_agg("wh_user_id", F.lit(VIEWER_REGISTERS)).alias("viewers"))


def trailing_ranges(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For every day that has viewers, the range of ``days`` days that ends with it."""
    return summaries.select(F.date_sub("view_date", days - 1).alias("first_day"),
                            F.col("view_date").alias("last_day")).distinct()


def range_viewers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated different viewers of each category in each range (first_day, last_day), both ends included.

    Only the daily sketches are read, however many views they stand for.  A category
    without a view in a range has no row; ranges may overlap and repeat.
    """
    by_day = summaries.groupBy("view_date", "category").agg(F.hll_union_agg("viewers").alias("viewers"))
    days = ranges.select("first_day", "last_day").where("first_day <= last_day").distinct() \
        .withColumn("view_date", F.explode(F.sequence("first_day", "last_day")))
    return by_day.join(days, "view_date").groupBy("first_day", "last_day", "category") \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).cast("double").alias("viewers"))


def watch_time_quantiles(history: DataFrame, videos: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """Views of each category and the minutes that given shares of them do not exceed.

    ``shares`` maps column names to shares; by default p10, p50 and p90.  Views
    without a watch time of 0 or more are left out, repeats count, and videos outside
    ``videos`` form a group with a null category.  Each video's views are summed up in
    a sketch before the catalog joins, so a viral video travels as one row per task.
    """
    shares = shares or {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    timed = history.where((F.col("view_duration") >= 0) & ~F.isnan("view_duration"))
    per_video = timed.groupBy(F.col("wh_video_id").alias("video_id")).agg(
        F.count("*").alias("views"), F.kll_sketch_agg_double("view_duration", F.lit(QUANTILE_ITEMS)).alias("times"))
    per_category = per_video.join(videos.select("video_id", "category"), "video_id", "left").groupBy("category").agg(
        F.sum("views").alias("views"), F.kll_merge_agg_double("times", F.lit(QUANTILE_ITEMS)).alias("times"))
    return per_category.select("category", "views", *[
        F.kll_sketch_get_quantile_double("times", F.lit(share)).alias(name) for name, share in shares.items()])


# Exact results in DuckDB, which the estimates are held against.
RANGE_VIEWERS_SQL = """
WITH days AS (SELECT DISTINCT view_date AS last_day FROM watch_events WHERE view_date IS NOT NULL)
SELECT (last_day - 27)::DATE AS first_day, last_day, category, count(DISTINCT wh_user_id) AS viewers
FROM days JOIN watch_events ON view_date BETWEEN last_day - 27 AND last_day LEFT JOIN vids ON video_id = wh_video_id
GROUP BY ALL
"""
WATCH_TIME_RANKS_SQL = """
SELECT q.category, q.views, count(*) AS n, q.share, avg((view_duration < q.value)::INT) AS below,
  avg((view_duration <= q.value)::INT) AS upto
FROM q JOIN (SELECT category, view_duration FROM watch_events LEFT JOIN vids ON video_id = wh_video_id
             WHERE view_duration >= 0 AND NOT isnan(view_duration)) h ON h.category IS NOT DISTINCT FROM q.category
GROUP BY ALL
"""
