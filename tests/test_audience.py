"""Monthly trends, category audiences and the profile of synthesized histories."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same_rows
from viewloom import queries as Q
from viewloom.operators import audience, bayes


def test_ranks_with_ties_and_gaps(spark):
    # Views made up for the test; one has no date.
    day = dt.date
    views = [(1, 7, day(2021, 1, 5)), (1, 7, day(2021, 1, 6)), (2, 7, day(2021, 1, 9)), (1, 8, day(2021, 1, 1)),
             (3, 9, day(2021, 1, 1)), (1, 8, day(2021, 2, 1)), (1, 7, None)]
    history = spark.createDataFrame(views, "wh_user_id bigint, wh_video_id bigint, view_date date")
    videos = spark.createDataFrame([(8, "Eight")], "video_id bigint, title string")
    found = audience.trending_by_month(history, videos)
    # The history is read once; ranks and last month's ranks come from the stored numbers of viewers.
    assert "wh_user_id" not in found._jdf.queryExecution().toString()
    assert {tuple(r) for r in found.collect()} == {
        ("2021-01", 7, None, 2, 1, None), ("2021-01", 8, "Eight", 1, 2, None), ("2021-01", 9, None, 1, 2, None),
        ("2021-02", 8, "Eight", 1, 1, 2)}


@pytest.mark.parametrize("name, sql", [("trending_by_month", audience.TRENDING_BY_MONTH_SQL),
                                       ("category_audience", audience.CATEGORY_AUDIENCE_SQL),
                                       ("viewer_profiles", audience.VIEWER_PROFILES_SQL),
                                       ("watch_recommendations", bayes.WATCH_RECOMMENDATIONS_SQL)])
def test_against_sql(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(Q, f"q_{name}")(spark, sf001), duck_sf001, sql)


def test_profile_of_each_viewer(spark):
    # Users, videos and views made up for the test; video 5 has no record, user 3 no views, user 9 no record.
    day = dt.date
    users = spark.createDataFrame([(1, "Yoga", "US"), (2, "Yoga", "UK"), (3, "Chess", "US")],
                                  "user_id bigint, interest string, location string")
    videos = spark.createDataFrame([(1, "Yoga", "US"), (2, "Chess", "US")],
                                   "video_id bigint, category string, country string")
    history = spark.createDataFrame(
        [(1, 1, day(2021, 1, 2), 4.0), (1, 1, day(2021, 1, 2), 4.0), (1, 2, None, -3.0), (1, 2, day(2021, 1, 1), None),
         (1, 5, day(2021, 3, 1), 2.0), (2, 5, None, None), (9, 1, day(2021, 1, 1), 1.0)],
        "wh_user_id bigint, wh_video_id bigint, view_date date, view_duration double")
    assert {tuple(r) for r in audience.viewer_profiles(history, users, videos).collect()} == {
        (1, 5, 3, 10.0, 3, day(2021, 1, 1), day(2021, 3, 1), "Chess", 0.5, 1.0),
        (2, 1, 1, 0.0, 0, None, None, None, None, None), (3, 0, 0, 0.0, 0, None, None, None, None, None)}


def test_recommendations_skip_all_that_was_watched(spark):
    # One profile of 30 test videos made up for the test, of which the user watched the first 25.
    scored = spark.createDataFrame([(1, "US", "short", "Yoga", "720p", 30, 25, -1.0, -2.0)],
                                   "user_id bigint, country string, duration_bucket string, category string, "
                                   "max_available_resolution string, n_videos bigint, watched bigint, "
                                   "p_watch double, p_not double")
    videos = spark.range(1, 31).selectExpr(
        "id AS video_id", "concat('Video ', id) AS title", "'US' AS country", "'short' AS duration_bucket",
        "'Yoga' AS category", "'720p' AS max_available_resolution", "timestamp'2020-12-01 00:00:00' AS posted_on")
    history = spark.range(1, 26).selectExpr("1L AS wh_user_id", "id AS wh_video_id")
    rows = bayes.recommend(scored, history.union(history), videos, n=3).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 26, "Video 26", 1.0), (1, 2, 27, "Video 27", 1.0),
                                        (1, 3, 28, "Video 28", 1.0)]
