"""Keyed random draws: distribution laws and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewloom import queries as Q
from viewloom.functions.random import keep_with_probability, normal, uniform
from viewloom.operators import affinity, synth


def test_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 20000).withColumn("z", normal(7, "t", F.col("id")))
    a = {r["id"]: r["z"] for r in df.collect()}
    b = {r["id"]: r["z"] for r in df.repartition(13).collect()}
    assert a == b


def test_uniform_and_normal_moments(spark):
    df = spark.range(0, 200000).select(uniform(3, "u", F.col("id")).alias("u"),
                                       normal(3, "n", F.col("id")).alias("z"))
    row = df.agg(F.avg("u"), F.min("u"), F.max("u"), F.avg("z"), F.stddev("z")).first()
    assert abs(row[0] - 0.5) < 0.005 and 0 < row[1] and row[2] < 1
    assert abs(row[3]) < 0.01 and abs(row[4] - 1) < 0.01


def test_view_date_offsets(spark):
    picks = spark.range(0, 50000).selectExpr("id AS user_id", "id * 7 AS video_id")
    d = picks.select(F.datediff(affinity.view_date(), F.lit(affinity.VIEW_DATE_BASE)).alias("o"))
    row = d.agg(F.avg("o"), F.avg(F.col("o").between(80, 119).cast("double"))).first()
    assert abs(row[0] - 99.5) < 0.5
    assert abs(row[1] - 0.954) < 0.01


def test_quota_split_laws(spark):
    users = spark.range(0, 20000).selectExpr("id AS user_id")
    q = synth.quota_split(users, mean=100.0)
    bad = q.where((F.col("views_from_low") < 0) | (F.col("views_from_mid") < 0)
                  | (F.col("views_from_high") < 0)
                  | (F.col("views_from_low") + F.col("views_from_mid") + F.col("views_from_high")
                     != F.col("views_req_for_user"))
                  | (F.col("views_from_low") > 0.1 * F.col("views_req_for_user"))
                  | (F.col("views_from_mid") <= 0.3 * F.col("views_req_for_user") - 1)
                  | (F.col("views_from_mid") > 0.4 * F.col("views_req_for_user")))
    assert bad.count() == 0
    assert abs(q.agg(F.avg("views_req_for_user")).first()[0] - 100) < 1


def test_assign_interest_laws(spark):
    profiles = spark.createDataFrame(
        [("A", 20, 5.0), ("B", 30, 5.0), ("C", 60, 2.0), ("D", None, 5.0)],
        "category string, target_age int, sd double")
    users = spark.range(0, 30000).selectExpr("id AS user_id", "CAST(15 + id % 3 * 10 AS INT) AS age")
    got = synth.assign_interest(users, profiles).join(users, "user_id")
    shares = {(r["age"], r["interest"]): r["count"]
              for r in got.groupBy("age", "interest").count().collect()}
    # age 15: fits A (10..30); age 25: fits A and B; age 35: fits B (20..40) only.
    assert set(k for k in shares if k[0] == 15) == {(15, "A")}
    assert set(k for k in shares if k[0] == 25) == {(25, "A"), (25, "B")}
    assert abs(shares[(25, "A")] / 10000 - 0.5) < 0.1
    assert set(k for k in shares if k[0] == 35) == {(35, "B")}
    lonely = synth.assign_interest(spark.range(0, 4000).selectExpr("id AS user_id",
                                                                   "CAST(90 AS INT) AS age"),
                                   profiles)
    picked = {r["interest"]: r["count"] for r in lonely.groupBy("interest").count().collect()}
    assert set(picked) == {"A", "B", "C", "D"}


def test_keep_all_and_none(spark):
    df = spark.range(0, 100)
    assert df.where(keep_with_probability(1.0, 1, "k", F.col("id"))).count() == 100
    assert df.where(keep_with_probability(0.0, 1, "k", F.col("id"))).count() == 0


def test_category_dimension(spark, sf001):
    cats = Q.q_category_dimension(spark, sf001)
    rows = {r["category"]: r for r in cats.collect()}
    assert "Shorts" not in rows and rows["Café Culture"]["cat_code"] == "CAFÉ"
    assert all(18 <= r["target_age"] <= 79 and 5 <= r["sd"] <= 30 for r in rows.values())
    assert len({r["cat_code"] for r in rows.values()}) == len(rows)


def test_category_code_collision_fails(spark):
    import pytest
    # Feed documents made up for the test: two titles with one code.
    feed = spark.createDataFrame(
        [("k", "e1", [("k", "e", "1", ("c", "Comedy", True)), ("k", "e", "2", ("c", "Comet", True))])],
        "kind string, etag string, items array<struct<kind string, etag string, id string, "
        "snippet struct<channelId string, title string, assignable boolean>>>")
    with pytest.raises(synth.CategoryCodeCollision):
        synth.category_dimension(feed)


def test_inject_noise_rates(spark, sf001):
    from viewloom.plans.inputs import Inputs
    videos = Inputs(spark, sf001).videos
    noisy = synth.inject_noise(videos, key="video_id", rate=0.2)
    n = noisy.count()
    changed = noisy.alias("n").join(videos.alias("c"), "video_id").where(
        ~F.col("n.title").eqNullSafe(F.col("c.title"))).count()
    assert n == videos.count() and 0.1 * n < changed < 0.3 * n


def _name_source(spark):
    # Made-up people for the test: they only supply names and coordinates.
    return spark.createDataFrame([
        (1, "Ana", "Moreno", "Baker", "US", 38.0, -97.0), (2, "Ben", "Okafor", None, "US", 39.0, -96.0),
        (3, "Chloe", "Tremblay", "Diver", "Canada", 56.0, -106.0),
        (4, "Dev", "Patel", "Baker", "UK", 54.0, -2.0),
        (5, None, "Nguyen", "Diver", "UK", 55.0, -3.0), (6, "Eva", None, "Baker", None, None, None),
    ], "user_id long, first string, last string, occupation string, location string, lat double, long double")


def _profiles(spark):
    return spark.createDataFrame([("Music", 25, 8.0), ("Gaming", 20, 5.0), ("News", 60, 10.0)],
                                 "category string, target_age int, sd double")


def test_synth_users_laws_and_cleaning_round_trip(spark):
    from viewloom.operators import cleaning
    from viewloom.schemas import MAX_AGE, MIN_AGE, USER_FIELDS, USER_GENDERS
    n = 20000
    users = synth.synth_users(spark, n, _name_source(spark), _profiles(spark), seed=5)
    assert tuple(users.columns) == USER_FIELDS
    s = users.agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("ids"),
                  F.min("index").alias("i0"), F.max("index").alias("i1"),
                  F.avg("age").alias("age"), F.avg("location_bias").alias("bias"),
                  F.avg("toleration_level").alias("tol"),
                  F.avg((F.col("location") == "US").cast("int")).alias("us"),
                  F.count_if(F.col("first").isNull() | F.col("interest").isNull()
                             | F.col("lat").isNull()).alias("nulls"),
                  F.min("join_date").alias("j0"), F.max("join_date").alias("j1")).first()
    assert s["n"] == s["ids"] == n and (s["i0"], s["i1"]) == (0, n - 1)
    assert abs(s["age"] - 29.5) < 0.3 and abs(s["bias"] - 0.3) < 0.01
    assert abs(s["tol"] - 5 / 6) < 0.01 and abs(s["us"] - 0.5) < 0.02
    assert s["nulls"] == 0 and "2004-01-01" <= s["j0"] and s["j1"] < "2019-12-31"
    firsts = {r["first"] for r in users.select("first").distinct().collect()}
    assert firsts == {"Ana", "Ben", "Chloe", "Dev", "Eva"}
    # Export lines of the generated users pass cleaning unless the age breaks a rule.
    kept = {r["user_id"] for r in cleaning.clean_users(synth.as_export_lines(users))
            .select("user_id").collect()}
    want = {r["user_id"] for r in users.where(
        F.col("gender").isin(*USER_GENDERS) & F.col("age").between(MIN_AGE, MAX_AGE))
        .select("user_id").collect()}
    assert kept == want and 0.9 * n < len(kept) <= n


def test_synth_videos_laws_and_cleaning(spark):
    from viewloom.operators import cleaning
    from viewloom.schemas import VIDEO_COLUMNS
    n = 20000
    titles = spark.createDataFrame([("Late Shift",), ("Two Cooks",), (None,)], "title string")
    videos = synth.synth_videos(spark, n, _name_source(spark), titles, _profiles(spark), seed=5)
    assert tuple(videos.columns) == VIDEO_COLUMNS
    bands = {b: (lo, hi) for b, _, lo, hi in synth.DURATION_BUCKETS}
    rows = videos.groupBy("duration_bucket").agg(
        F.count("*").alias("n"), F.min("duration").alias("lo"),
        F.max("duration").alias("hi")).collect()
    weights = {b: w for b, w, _, _ in synth.DURATION_BUCKETS}
    for r in rows:
        assert bands[r["duration_bucket"]][0] <= r["lo"] and r["hi"] <= bands[r["duration_bucket"]][1]
        assert abs(r["n"] / n - weights[r["duration_bucket"]]) < 0.015
    cats = {r["category"] for r in videos.select("category").distinct().collect()}
    assert cats == {"Music", "Gaming", "News"}
    assert {r["title"] for r in videos.select("title").distinct().collect()} == {"Late Shift", "Two Cooks"}
    # Every generated video is complete and on the site, so cleaning keeps all of them.
    raw = videos.withColumn("_c0", F.col("video_id") - 1).select("_c0", *VIDEO_COLUMNS)
    assert cleaning.clean_videos(raw).count() == n
