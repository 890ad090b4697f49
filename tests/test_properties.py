"""Property tests: generated dirty lines against a plain-Python statement of the rules,
and results that must not change with skew handling or partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import norm_rows
from viewloom.operators import cleaning, enrich, reports

# Field values made up for the test: valid ones and typical corruptions.
CHOICES = [
    ["7", "", "x"],
    ["2005-09-07 12:34:41", "2019-05-05", "2020-01-01 00:00:00", "2011-08-28T10:18:48",
     "2019-13-01 00:00:00", "abc"],
    ["Brisa", ""], ["Thoru", '"Thoru', ""],
    ["36", "5", "80", "4", "81", "30.5", "-30", ""],
    ["M", "F", "f", "FEMALE", "Female", "O", "MALE", "Male", "m", ""],
    ["Upholsterer", ""], ["UK", "US", "Canada", "us", " US", "X9Q", ""],
    ["53.08"], ["-1.93"], ["300007", "abc"],
    ["0.44", "0", "1", "-0.01", "1.01", "abc", "NaN", ""],
    ["0.88", "0", "1", "-500", "abc", ""],
    ["ED", ""], ["Travel Vlogs", ""],
    ["http://tubeland.example/user=1", "https://tubeland.example/user=1",
     "http://elsewhere.example/user=1", ""],
]


def python_reason(line: str) -> str | None:
    """The user rules in plain Python, first broken rule or None."""
    if "toleration_level" in line:
        return "header"
    f = line.split(",")
    if len(f) != 16:
        return "field_count"
    if any(x == "" for x in f[1:]):
        return "empty_field"
    if "http://tubeland.example/user=" not in f[15]:
        return "url"

    def unit(x):
        try:
            v = float(x)
        except ValueError:
            return False
        return 0 <= v <= 1
    if not (unit(f[11]) and unit(f[12])):
        return "unit_interval"
    if f[7] not in ("Canada", "US", "UK"):
        return "location"
    try:
        age = int(f[4].strip())
    except ValueError:
        age = None
    if age is None or not 5 <= age <= 80:
        return "age"
    p = f[1].split("-")
    try:
        ok = len(p) >= 3 and int(p[0]) < 2020 and 1 <= int(p[1]) <= 12 and ":" in p[2]
    except ValueError:
        ok = False
    if not ok:
        return "join_date"
    if f[5] not in ("M", "F", "O", "MALE", "Female", "f", "FEMALE"):
        return "gender"
    return None


line_strategy = st.one_of(
    st.tuples(*[st.sampled_from(c) for c in CHOICES]).map(",".join),
    st.tuples(*[st.sampled_from(c) for c in CHOICES[:10]]).map(",".join),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_strategy, min_size=1, max_size=60))
def test_rules_match_plain_python(spark, lines):
    df = spark.createDataFrame([("g.csv", i + 1, x) for i, x in enumerate(lines)],
                               "source_file string, line_no bigint, line string")
    got = {r["line_no"]: r["reason"] for r in cleaning.user_quarantine(df).collect()}
    kept = cleaning.clean_users(df).count()
    want = {i + 1: python_reason(x) for i, x in enumerate(lines)}
    assert got == {k: v for k, v in want.items() if v is not None}
    assert kept == sum(v is None for v in want.values())


def _skewed_history(spark):
    # A history made up for the test: video 4 holds a third of all rows, user 1 another third.
    d = dt.date(2021, 5, 1)
    rows = []
    for i in range(9000):
        video = 4 if i % 3 == 0 else 10 + i % 50
        user = 1 if i % 3 == 1 else 100 + i % 400
        rows.append((user, video, d, 1.0, dt.datetime(2021, 5, 1) + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, "wh_user_id bigint, wh_video_id bigint, view_date date, "
                                       "view_duration double, logged_at timestamp")


def test_results_do_not_change_with_skew_handling(spark):
    history = _skewed_history(spark)
    users = spark.createDataFrame(
        [(u, "Ann", "Lee", 30, "F", "Cook", "US" if u % 2 else "UK", "HD")
         for u in [1, *range(100, 500)]],
        "user_id bigint, first string, last string, age int, gender string, occupation string, "
        "location string, resolution_preference string")
    videos = spark.createDataFrame([(v, f"t{v}", "Music" if v % 2 else "Chess", "short")
                                    for v in [4, *range(10, 60)]],
                                   "video_id bigint, title string, category string, "
                                   "duration_bucket string")
    profiles = spark.createDataFrame([("Music", 30, 5.0)], "category string, target_age int, "
                                                           "sd double")
    for c in ("join_date", "lat", "long", "location_bias", "toleration_level", "interest", "url"):
        users = users.withColumn(c, F.lit(None).cast(
            "string" if c in ("join_date", "interest", "url") else "double"))
    for c in ("country", "lat", "long", "duration", "max_available_resolution", "posted_on",
              "url"):
        videos = videos.withColumn(c, F.lit(None).cast(
            "double" if c in ("lat", "long") else "int" if c == "duration"
            else "timestamp" if c == "posted_on" else "string"))

    def run():
        e = enrich.enrich_history(history, users, videos, profiles)
        return (norm_rows(e.groupBy("category", "location").count().collect()),
                norm_rows(reports.report_top_categories_us(history, users, videos).collect()),
                norm_rows(reports.approx_distinct_viewers(history).collect()))
    base = run()
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        skewed = run()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert skewed == base
    assert abs(dict((r[0], r[1]) for r in base[2])[4] - 400) <= 0.02 * 400
