"""Live trends, trendsetters and the next category."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from viewloom.operators import audience, next_view
from viewloom.plans.inputs import Inputs
from viewloom.schemas import HISTORY_SCHEMA


def test_a_viewer_weighs_half_after_the_half_life(spark):
    day = dt.date(2021, 5, 9)
    daily = spark.createDataFrame([(1, day, 4), (2, day - dt.timedelta(7), 8), (3, day - dt.timedelta(14), 8), (4, day, 1)],
                                  "video_id bigint, view_date date, viewers bigint")
    videos = spark.createDataFrame([(1, "One")], "video_id bigint, title string")
    got = audience.trending_now(daily, videos, top=3).collect()
    assert sorted(map(tuple, got)) == [(1, "One", 4.0, 1), (2, None, 4.0, 1), (3, None, 2.0, 3)]


def _history(spark, rows):
    """Rows of (user, video, day of January), made up for the tests."""
    return spark.createDataFrame([(u, v, d and dt.date(2021, 1, d), 1.0, dt.datetime(2021, 1, d or 1)) for u, v, d in rows],
                                 HISTORY_SCHEMA)


def test_last_views_teach_nothing_about_themselves(spark):
    videos = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "video_id bigint, category string")
    rows = [(u, v, d) for u in range(20) for d, v in enumerate([1, 2, 1, 2, 1], start=1)]
    rows += [(30, 1, 2), (31, 4, 2), (32, 9, 1), (33, 3, 1), (33, 3, 1)]
    got = {r["user_id"]: tuple(r)[1:] for r in next_view.next_category(_history(spark, rows), videos).collect()}
    # Equal counts of a and b: what follows b decides, and after the last a comes b again only if it leads.
    assert got[0] == ("a", "a", "a") and got[30][:2] == ("a", "a") and got[33][0] == "c" and 31 not in got and 32 not in got
    changed = [(u, 3 if d == 5 else v, d) for u, v, d in rows]
    other = {r["user_id"]: r["predicted_category"] for r in next_view.next_category(_history(spark, changed), videos).collect()}
    assert other == {u: r[1] for u, r in got.items()}


def test_forecasts_are_as_good_as_the_most_frequent_category(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.1")
    got = next_view.next_category(i.history, i.videos)
    views = i.history.distinct().join(i.videos, F.col("wh_video_id") == F.col("video_id")).where("category is not null")
    back = F.expr("row_number() over (partition by wh_user_id order by logged_at desc, wh_video_id desc)")
    earlier = views.withColumn("back", back).where("back > 1").groupBy("wh_user_id", "category").count() \
        .groupBy("wh_user_id").agg(F.min(F.struct(-F.col("count"), "category")).alias("most"))
    row = got.join(earlier, F.col("user_id") == F.col("wh_user_id")).agg(
        F.avg((F.col("predicted_category") == F.col("actual_category")).cast("int")),
        F.avg((F.col("most.category") == F.col("actual_category")).cast("int"))).first()
    assert row[0] > row[1] - 0.005
