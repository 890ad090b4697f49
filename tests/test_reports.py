"""Viewing reports, enrichment and history operators against SQL, plus tie-breaking."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same_rows, norm_rows
from viewloom import queries as Q
from viewloom.operators import enrich, history, reports

REPORTS = [
    ("report_top_users", reports.REPORT_TOP_USERS_SQL),
    ("report_by_location", reports.REPORT_BY_LOCATION_SQL),
    ("report_top_categories_us", reports.REPORT_TOP_CATEGORIES_US_SQL),
    ("report_top_durations", reports.REPORT_TOP_DURATIONS_SQL),
    ("report_top_videos", reports.REPORT_TOP_VIDEOS_SQL),
    ("report_top_resolutions", reports.REPORT_TOP_RESOLUTIONS_SQL),
    ("report_bottom_categories_female", reports.REPORT_BOTTOM_CATEGORIES_FEMALE_SQL),
    ("report_bottom_categories_female_normalized",
     reports.REPORT_BOTTOM_CATEGORIES_FEMALE_NORMALIZED_SQL),
    ("report_by_month", reports.REPORT_BY_MONTH_SQL),
    ("report_by_category", reports.REPORT_BY_CATEGORY_SQL),
    ("report_by_occupation", reports.REPORT_BY_OCCUPATION_SQL),
    ("report_distinct_viewers", reports.REPORT_DISTINCT_VIEWERS_SQL),
    ("enrich_history", enrich.ENRICH_HISTORY_SQL),
    ("orphan_views", enrich.ORPHAN_VIEWS_SQL),
    ("history_dedupe", history.HISTORY_DEDUPE_SQL),
    ("history_month_partitions", history.HISTORY_MONTH_PARTITIONS_SQL),
    ("viewing_reports", reports.VIEWING_REPORTS_SQL),
]


@pytest.mark.parametrize("name, sql", REPORTS)
def test_against_sql(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(Q, f"q_{name}")(spark, sf001), duck_sf001, sql)


def test_report_order_is_by_count_then_key(spark, sf001, duck_sf001):
    got = [tuple(r) for r in Q.q_report_by_occupation(spark, sf001).collect()]
    want = duck_sf001.execute(reports.REPORT_BY_OCCUPATION_SQL).fetchall()
    assert got == [tuple(r) for r in want]


@pytest.fixture(scope="module")
def tiny(spark):
    # Users, videos and views made up for the test: ties, nulls and unknown ids.
    users = spark.createDataFrame(
        [(1, "Ann", "Lee", "US", "F", "Cook", "HD"), (2, "Bo", "Kim", "US", "f", "Cook", "ED"),
         (3, "Cy", "Ng", "UK", "F", None, "SD")],
        "user_id bigint, first string, last string, location string, gender string, "
        "occupation string, resolution_preference string")
    videos = spark.createDataFrame(
        [(10, "A", "Music", "short"), (11, "B", "Gaming", "short"), (12, "C", "Art", "tiring")],
        "video_id bigint, title string, category string, duration_bucket string")
    d = dt.date(2021, 3, 1)
    views = spark.createDataFrame(
        [(1, 10, d), (1, 10, d), (2, 11, d), (2, 11, d), (3, 12, d), (3, 99, d), (9, 10, None)],
        "wh_user_id bigint, wh_video_id bigint, view_date date")
    return users, videos, views


def test_ties_break_by_key_with_nulls_last(tiny):
    users, videos, views = tiny
    rows = [tuple(r) for r in reports.report_by_category(views, videos).collect()]
    assert rows == [("Music", 3), ("Gaming", 2), ("Art", 1), (None, 1)]
    top = [tuple(r) for r in reports.report_top_users(views, users, k=2).collect()]
    assert top == [(1, "Ann", "Lee", "US", 2), (2, "Bo", "Kim", "US", 2)]


def test_female_spellings(tiny):
    users, videos, views = tiny
    strict = [tuple(r) for r in reports.report_bottom_categories_female(views, users, videos)
              .collect()]
    assert strict == [("Art", 1), (None, 1), ("Music", 2)]
    loose = [tuple(r) for r in reports.report_bottom_categories_female(
        views, users, videos, normalize=True).collect()]
    assert loose == [("Art", 1), (None, 1), ("Gaming", 2), ("Music", 2)]


def test_small_reports(tiny):
    users, videos, views = tiny

    def rows(df):
        return [tuple(r) for r in df.collect()]
    assert rows(reports.report_by_location(views, users)) == [("US", 4), ("UK", 2), (None, 1)]
    assert rows(reports.report_by_occupation(views, users)) == [("Cook", 4), (None, 3)]
    assert rows(reports.report_top_resolutions(views, users)) == [("ED", 2), ("HD", 2), ("SD", 2)]
    assert rows(reports.report_top_durations(views, videos)) == [("short", 5), ("tiring", 1), (None, 1)]
    assert rows(reports.report_by_month(views)) == [("March", 6)]
    assert set(rows(enrich.orphan_views(views, users, videos))) == {("user", 9, 1), ("video", 99, 1)}


def test_all_reports_from_one_pass(tiny):
    users, videos, views = tiny
    enriched = views.join(enrich.user_dimension(users.withColumn("index", users["user_id"])), "wh_user_id", "left") \
        .join(enrich.video_dimension(videos), "wh_video_id", "left")
    built = reports.viewing_reports_from_counts(reports.report_counts(enriched))
    got = {}
    for r in reports.stack_reports(built).orderBy("report", "position").collect():
        got.setdefault(r["report"], []).append((r["group_value"], r["count"]))
    assert got == {
        "query_1": [("1", 2), ("2", 2), ("3", 2), ("9", 1)], "query_2": [("US", 4), ("UK", 2), (None, 1)],
        "query_3": [("Gaming", 2), ("Music", 2)], "query_4": [("short", 5), ("tiring", 1), (None, 1)],
        "query_5": [("10", 2), ("11", 2), ("12", 1), ("99", 1)], "query_6": [("ED", 2), ("HD", 2), ("SD", 2)],
        "query_7": [("Art", 1), (None, 1), ("Music", 2)], "query_8": [("March", 6)],
        "query_9": [("Music", 3), ("Gaming", 2), ("Art", 1), (None, 1)], "query_10": [("Cook", 4), (None, 3)]}
    titled = reports.describe(built["query_5"][0], videos.select("video_id", "title"))
    assert {tuple(r) for r in titled.collect()} == {(10, "A", 2), (11, "B", 2), (12, "C", 1), (99, None, 1)}


def test_only_exact_repeats_are_replays(spark):
    # Log rows made up for the test; the second differs from the others in its log time.
    day, log = dt.date(2021, 3, 1), dt.datetime(2021, 3, 2)
    rows = [(1, 10, day, None, log), (1, 10, day, None, log + dt.timedelta(seconds=1)), (1, 10, day, None, log)]
    df = spark.createDataFrame(rows, "wh_user_id bigint, wh_video_id bigint, view_date date, view_duration double, "
                                     "logged_at timestamp")
    assert sorted((r["logged_at"], r["copies"]) for r in history.history_dedupe(df).collect()) == [
        (log, 2), (log + dt.timedelta(seconds=1), 1)]


def test_top_videos_keeps_unknown_videos(tiny):
    users, videos, views = tiny
    rows = norm_rows(reports.report_top_videos(views, videos).collect())
    assert (99, None, 1) in rows and (10, "A", 2) in rows


def test_approx_distinct_viewers_close_to_exact(spark, sf001):
    from pyspark.sql import functions as F
    h = spark.read.parquet(f"{sf001}/watch_events.parquet")
    exact = h.groupBy(F.col("wh_video_id").alias("video_id")).agg(
        F.count_distinct("wh_user_id").alias("exact"))
    both = reports.approx_distinct_viewers(h).join(exact, "video_id").collect()
    assert len(both) == h.select("wh_video_id").distinct().count()
    for r in both:
        if r["exact"] <= 100:
            assert abs(r["approx_viewers"] - r["exact"]) <= 1
        assert abs(r["approx_viewers"] - r["exact"]) <= 0.1 * r["exact"]


def test_viewers_are_told_apart_in_as_many_tasks_as_the_history_needs(spark, monkeypatch):
    monkeypatch.setattr(history, "VIEWS_PER_TASK", 3)
    # Views made up for the test: 12 users watch 3 videos, the last of which is unknown.
    views = spark.createDataFrame([(u, v) for u in range(12) for v in (1, 2, 3)], "wh_user_id bigint, wh_video_id bigint")
    videos = spark.createDataFrame([(1, "Chess", 0.0, 0.0, ""), (2, "Chess", 0.0, 0.0, "")],
                                   "video_id bigint, category string, lat double, long double, url string")
    found = reports.report_distinct_viewers(views, videos)
    assert "hashpartitioning(wh_user_id" in (plan := found._jdf.queryExecution().toString()) and ", 12), REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in found.collect()] == [("Chess", 12), (None, 12)]
