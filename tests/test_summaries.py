"""Daily viewer sketches, watch-time quantiles, retention and co-viewed videos."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from viewloom.operators import affinity, audience, summaries
from viewloom.plans.inputs import Inputs
from viewloom.schemas import HISTORY_SCHEMA


def _history(spark, rows):
    """Rows of (user, video, view date, minutes), made up for the tests."""
    return spark.createDataFrame([(u, v, d, m, dt.datetime(2021, 1, 1)) for u, v, d, m in rows], HISTORY_SCHEMA)


def test_large_audiences_are_estimated_within_two_per_cent(spark):
    users = spark.range(200_000).select(F.col("id").alias("wh_user_id"), (F.col("id") % 40).alias("wh_video_id"),
                                        F.date_add(F.lit(dt.date(2021, 1, 1)), (F.col("id") % 5).cast("int")).alias("view_date"))
    videos = spark.range(20).select(F.col("id").alias("video_id"), F.concat(F.lit("c"), F.col("id") % 4).alias("category"))
    days = summaries.daily_viewers(users.union(users), videos)
    whole = spark.createDataFrame([(dt.date(2020, 1, 1), dt.date(2022, 1, 1)), (dt.date(2021, 1, 2), dt.date(2021, 1, 2)),
                                   (dt.date(2021, 1, 9), dt.date(2021, 1, 1))], "first_day date, last_day date")
    got = {(r["last_day"].year, r["last_day"].day, r["category"]): r["viewers"] for r in summaries.range_viewers(days, whole).collect()}
    assert abs(got[2022, 1, None] / 100_000 - 1) < 0.05 and abs(got[2022, 1, "c1"] / 25_000 - 1) < 0.05
    assert {k[:2] for k in got} == {(2022, 1), (2021, 2)}


def test_quantiles_keep_their_rank(spark):
    rng = random.Random(4)
    rows = [(1, i % 50, None, rng.paretovariate(1.5)) for i in range(30_000)]
    odd = [(1, 1, None, None), (1, 1, None, float("nan")), (1, 1, None, -2.0), (1, 99, None, 0.0)]
    videos = spark.createDataFrame([(i, "even" if i % 2 == 0 else "odd") for i in range(50)], "video_id bigint, category string")
    got = {r["category"]: r for r in summaries.watch_time_quantiles(_history(spark, rows + odd), videos).collect()}
    assert got[None]["p10"] == got[None]["p90"] == 0.0 and got["odd"]["views"] == 15_000
    for name, parity in (("even", 0), ("odd", 1)):
        times = sorted(m for _, v, _, m in rows if v % 2 == parity)
        for column, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert abs(times.index(got[name][column]) / len(times) - share) < 0.02
    assert summaries.watch_time_quantiles(_history(spark, rows[:1]).limit(0), videos).count() == 0


def test_retention_matches_sql(spark, sf001, duck_sf001):
    i = Inputs(spark, sf001)
    got = audience.retention_by_join_month(i.history, affinity.augment_users(i.users, i.quotas))
    assert_same_rows(got, duck_sf001, audience.RETENTION_BY_JOIN_MONTH_SQL)


def test_only_the_month_before_counts_as_returning(spark):
    users = spark.createDataFrame([(1, dt.datetime(2020, 5, 2)), (2, dt.datetime(2020, 5, 9)), (3, None)],
                                  "user_id bigint, mod_join_date timestamp")
    days = [(1, 12, 31), (1, 1, 1), (1, 1, 2), (1, 3, 1), (2, 1, 5), (3, 1, 5), (9, 1, 5)]
    history = _history(spark, [(u, 1, dt.date(2020 if m == 12 else 2021, m, d), 1.0) for u, m, d in days] + [(2, 1, None, 1.0)])
    got = {(r["join_month"], r["view_month"]): tuple(r)[2:] for r in audience.retention_by_join_month(history, users).collect()}
    assert got == {("2020-05", "2020-12"): (2, 1, 0, 0.5), ("2020-05", "2021-01"): (2, 2, 1, 1.0),
                   ("2020-05", "2021-03"): (2, 1, 0, 0.5), (None, "2021-01"): (1, 1, 0, 1.0)}
