"""Trending videos of a month, named before the month begins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewloom.session import materialize


def _month(day: str) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def trending_forecast(history: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` videos forecast for each month, and how many viewers each then had.

    Months run from the one after the earliest view to the one after the latest, for
    which actual_viewers is null.  A forecast uses only what was logged before its month:
    the different viewers of each earlier month, a month counting half of the next.
    Views without a date count for the month in which they were logged; equal scores
    go by smaller video_id.

    A viewer's views of one video and month are first counted as one, so later steps
    carry a row per video and month.
    """
    viewers = history.where("wh_video_id is not null") \
        .groupBy(F.col("wh_video_id").alias("video_id"), "wh_user_id", _month("view_date").alias("viewed")) \
        .agg(F.min("logged_at").alias("logged_at")) \
        .groupBy("video_id", "viewed", _month("logged_at").alias("known")).agg(F.count("wh_user_id").alias("viewers"))
    viewers = materialize(viewers, "monthly_viewers")
    first, last = viewers.agg(F.min("viewed"), F.max("viewed")).first()
    first, last = F.lit(first).cast("int"), F.lit(last).cast("int")

    # Halving is exact in binary, so months can be weighed from one end for all forecasts at once.
    weight = F.pow(F.lit(2.0), F.least("viewed", "known") - last)
    in_order = Window.partitionBy("video_id").orderBy("known")
    scores = viewers.where("known is not null").groupBy("video_id", "known").agg(F.sum(F.col("viewers") * weight).alias("more")) \
        .select("video_id", F.sum("more").over(in_order).alias("score"), (F.greatest("known", first) + 1).alias("since"),
                F.least(F.lead("known").over(in_order), last + 1).alias("until"))
    monthly = scores.where("since <= until").select("video_id", "score", F.explode(F.sequence("since", "until")).alias("viewed"))
    best_first = Window.partitionBy("viewed").orderBy(F.desc("score"), "video_id")
    listed = monthly.withColumn("predicted_rank", F.row_number().over(best_first)).where(F.col("predicted_rank") <= top)
    actual = viewers.where("viewed is not null").groupBy("video_id", "viewed").agg(F.sum("viewers").alias("actual"))
    return listed.join(actual, ["video_id", "viewed"], "left").select(
        F.date_format(F.make_date(F.floor(F.col("viewed") / 12).cast("int"), F.col("viewed") % 12 + 1, F.lit(1)), "yyyy-MM")
        .alias("month"), "predicted_rank", "video_id",
        F.when(F.col("viewed") <= last, F.coalesce("actual", F.lit(0))).alias("actual_viewers"))


TRENDING_FORECAST_SQL = """
WITH views AS (
  SELECT wh_video_id AS video_id, wh_user_id, logged_at, date_trunc('month', view_date)::DATE AS viewed,
         date_trunc('month', logged_at)::DATE AS logged
  FROM watch_events),
months AS (
  SELECT unnest(generate_series((SELECT min(viewed) FROM views) + INTERVAL 1 MONTH,
                                (SELECT max(viewed) FROM views) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month),
known AS (
  SELECT month, video_id, viewed, min(logged) AS logged, wh_user_id
  FROM months JOIN views ON logged_at < month GROUP BY month, video_id, viewed, wh_user_id),
scored AS (
  SELECT month, video_id, sum(power(0.5::DOUBLE, date_diff('month', least(viewed, logged), month))) AS score
  FROM known GROUP BY month, video_id),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, video_id) AS predicted_rank
  FROM scored QUALIFY predicted_rank <= 100),
actual AS (SELECT video_id, viewed, count(DISTINCT wh_user_id) AS viewers FROM views GROUP BY video_id, viewed)
SELECT strftime(l.month, '%Y-%m') AS month, predicted_rank, l.video_id,
       CASE WHEN l.month <= (SELECT max(viewed) FROM views) THEN coalesce(viewers, 0) END AS actual_viewers
FROM listed l LEFT JOIN actual a ON a.video_id = l.video_id AND a.viewed = l.month
"""
