"""Audience segments and the forecast of trending videos."""

import datetime as dt
import math

import numpy as np

from tests.helpers import assert_same_rows
from viewloom.operators import segments, trend_forecast
from viewloom.plans.inputs import Inputs
from viewloom.schemas import HISTORY_SCHEMA


def test_forecast_matches_sql(spark, sf001, duck_sf001):
    assert_same_rows(trend_forecast.trending_forecast(Inputs(spark, sf001).history), duck_sf001,
                     trend_forecast.TRENDING_FORECAST_SQL)


def test_forecasts_are_as_good_as_last_months_list(spark, sf001, duck_sf001):
    forecast = {}
    for r in trend_forecast.trending_forecast(Inputs(spark, sf001).history).collect():
        forecast.setdefault(r["month"], set()).add(r["video_id"])
    true = {}
    for month, video in duck_sf001.execute("""
            SELECT strftime(view_date, '%Y-%m') AS month, wh_video_id FROM watch_events WHERE view_date IS NOT NULL
            GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY month ORDER BY count(DISTINCT wh_user_id) DESC, wh_video_id)
            <= 100""").fetchall():
        true.setdefault(month, set()).add(video)
    months = sorted(true)
    ours = np.mean([len(forecast[m] & true[m]) / 100 for m in months[1:]])
    assert ours > np.mean([len(true[a] & true[b]) / 100 for a, b in zip(months, months[1:])]) - 0.02


def test_later_log_rows_change_no_earlier_forecast(spark):
    # Rows of (user, video, view date, log date), made up for the test.
    day = dt.date
    rows = [(1, 7, day(2021, 1, 5), day(2021, 1, 5)), (2, 8, day(2021, 1, 6), day(2021, 2, 3)),
            (3, 8, day(2021, 1, 6), day(2021, 2, 3)), (4, 9, None, day(2021, 1, 9)), (4, 7, day(2021, 3, 1), day(2021, 3, 1))]
    history = spark.createDataFrame([(u, v, d, 1.0, dt.datetime(l.year, l.month, l.day)) for u, v, d, l in rows], HISTORY_SCHEMA)
    got = sorted(map(tuple, trend_forecast.trending_forecast(history).collect()))
    assert got == [("2021-02", 1, 7, 0), ("2021-02", 2, 9, 0), ("2021-03", 1, 8, 0), ("2021-03", 2, 7, 1), ("2021-03", 3, 9, 0),
                   ("2021-04", 1, 7, None), ("2021-04", 2, 8, None), ("2021-04", 3, 9, None)]
    assert trend_forecast.trending_forecast(history.limit(0)).count() == 0


def test_segments_are_settled_and_described(spark, sf001):
    i = Inputs(spark, sf001)
    viewers, described = segments.audience_segments(i.history, i.videos)
    categories = sorted({r["category"] for r in described.collect()})
    shares = {r["user_id"]: r["shares"] for r in segments.category_shares(i.history, i.videos, categories).collect()}
    rows = viewers.collect()
    assert len(rows) == len(shares) and {r["segment"] for r in rows} == set(range(1, 9))
    x, of = np.array([shares[r["user_id"]] for r in rows]), np.array([r["segment"] for r in rows])
    means = np.array([x[of == k].mean(0) for k in range(1, 9)])
    apart = np.linalg.norm(x[:, None] - means, axis=2)
    assert np.allclose(apart[np.arange(len(x)), of - 1], [r["distance"] for r in rows])
    assert (apart.min(1) > apart[np.arange(len(x)), of - 1] - 1e-9).mean() >= 0.99
    for r in described.collect():
        assert math.isclose(r["mean_share"], means[r["segment"] - 1][categories.index(r["category"])], abs_tol=1e-9)
        assert r["users"] == (of == r["segment"]).sum()
    again = segments.audience_segments(i.history, i.videos)[0].collect()
    assert {r["user_id"]: r["segment"] for r in again} == {r["user_id"]: r["segment"] for r in rows}


def test_every_different_profile_can_have_its_segment(spark):
    # Each user watches one or two categories; made up for the test.
    videos = spark.createDataFrame([(v, f"c{v}") for v in range(5)], "video_id bigint, category string")
    views = [(u, v) for u in range(40) for v in {u % 5, (u % 10) // 2} if u % 10 != 9]
    history = spark.createDataFrame([(u, v, dt.date(2021, 1, 1), 1.0, dt.datetime(2021, 1, 1)) for u, v in views], HISTORY_SCHEMA)
    profiles = {frozenset({u % 5, (u % 10) // 2}) for u in range(40) if u % 10 != 9}
    got = segments.audience_segments(history, videos, segments=len(profiles))[0].collect()
    assert len({r["segment"] for r in got}) == len(profiles) and max(r["distance"] for r in got) < 1e-9
    few = segments.audience_segments(history, videos, segments=20)[0].collect()
    assert len({r["segment"] for r in few}) == len(profiles)
    assert segments.audience_segments(history.limit(0), videos)[0].count() == 0
