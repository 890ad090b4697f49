"""Affinity tiers and quota picks: class-level computation against brute force."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from viewloom import queries as Q
from viewloom.operators import affinity
from viewloom.session import materialize


@pytest.mark.parametrize("name, sql", [
    ("augment_users", affinity.AUGMENT_USERS_SQL),
    ("augment_videos", affinity.AUGMENT_VIDEOS_SQL),
    ("affinity_tier_counts", affinity.AFFINITY_TIER_COUNTS_SQL),
    ("affinity_class_scores", affinity.AFFINITY_CLASS_SCORES_SQL),
    ("quota_pick", affinity.QUOTA_PICK_SQL),
    ("quota_pick_inclusive", affinity.QUOTA_PICK_INCLUSIVE_SQL),
    ("history_view_duration", affinity.HISTORY_VIEW_DURATION_SQL),
    ("history_view_duration_long_buckets", affinity.HISTORY_VIEW_DURATION_LONG_BUCKETS_SQL),
])
def test_against_brute_force_sql(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(Q, f"q_{name}")(spark, sf001), duck_sf001, sql)


def _brute_force(users, videos, inclusive):
    picks, counts = set(), {}
    for u in users:
        tiers = {}
        for v in videos:
            band = (v["target_age"] is not None and v["sd"] is not None
                    and v["target_age"] - v["sd"] < u["age"] < v["target_age"] + v["sd"])
            tenths = 5 * (u["interest"] == v["category"]) + 4 * (u["location"] == v["country"]) \
                + band
            tier = "low" if tenths < 2 else "mid" if tenths < 5 else "high"
            tiers.setdefault(tier, []).append(v["video_id"])
        for tier, ids in tiers.items():
            counts[(u["user_id"], tier)] = len(ids)
            q = u[f"views_from_{tier}"]
            if q is None:
                continue
            n = q if inclusive else q - 1
            picks |= {(u["user_id"], vid, tier) for vid in sorted(ids)[:max(n, 0)]}
    return picks, counts


def test_small_hand_case(spark):
    # Users and videos made up for the test, covering every weight and null profiles.
    users = [dict(user_id=i, age=age, interest=interest, location=loc, toleration_level=0.5,
                  views_from_low=ql, views_from_mid=qm, views_from_high=qh)
             for i, (age, interest, loc, ql, qm, qh) in enumerate(itertools.product(
                 (20, 35, 60), ("Music", "Chess"), ("US", "UK", "Canada"),
                 (0, 2), (3,), (None, 4)))]
    profiles = {"Music": (30, 10.0), "Chess": (None, 5.0), "Yoga": (50, 12.5)}
    videos = [dict(video_id=100 + i, category=c, country=k, duration=10, duration_bucket="short",
                   target_age=profiles[c][0], sd=profiles[c][1])
              for i, (c, k, _) in enumerate(itertools.product(
                  ("Music", "Chess", "Yoga"), ("US", "UK"), range(3)))]
    u_df = spark.createDataFrame(users, "user_id bigint, age int, interest string, location string,"
                                        " toleration_level double, views_from_low int,"
                                        " views_from_mid int, views_from_high int")
    v_df = spark.createDataFrame(videos, "video_id bigint, category string, country string,"
                                         " duration int, duration_bucket string, target_age int,"
                                         " sd double")
    for inclusive in (False, True):
        want_picks, want_counts = _brute_force(users, videos, inclusive)
        got = {(r["user_id"], r["video_id"], r["weight_bucket"])
               for r in affinity.quota_pick(u_df, v_df, inclusive=inclusive).collect()}
        assert got == want_picks
    got_counts = {(r["user_id"], r["weight_bucket"]): r["videos"]
                  for r in affinity.affinity_tier_counts(u_df, v_df).collect()}
    assert got_counts == want_counts


def test_pick_counts_follow_quota(spark, sf001):
    aug_u, aug_v = Q._augmented(spark, sf001)
    picks = affinity.quota_pick(aug_u, aug_v).groupBy("user_id", "weight_bucket").count()
    tiers = affinity.affinity_tier_counts(aug_u, aug_v)
    quotas = aug_u.select("user_id", F.explode(F.map_from_arrays(
        F.array(*[F.lit(t) for t in affinity.TIERS]),
        F.array(*[F.col(f"views_from_{t}") for t in affinity.TIERS]))).alias("weight_bucket", "q"))
    joined = (tiers.join(quotas, ["user_id", "weight_bucket"])
              .join(picks, ["user_id", "weight_bucket"], "left").fillna(0, ["count"]))
    expected = F.when(F.col("q").isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.least(F.col("videos"), F.col("q") - 1)))
    bad = joined.where(F.col("count") != expected)
    assert bad.count() == 0
    per_user = tiers.groupBy("user_id").agg(F.sum("videos").alias("n")).select("n").distinct()
    assert [r[0] for r in per_user.collect()] == [aug_v.count()]


def test_a_huge_quota_lengthens_only_its_own_signatures_lists(spark, sf001):
    aug_users, aug_videos = (materialize(df) for df in Q._augmented(spark, sf001))
    # A catalog of twenty times the size, so that no list runs out of videos.
    aug_videos = aug_videos.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(19)))) \
        .withColumn("video_id", F.col("video_id") * 20 + F.col("copy")).drop("copy")

    def sizes(users):
        lists = affinity.signature_pick_lists(affinity.signature_quotas(users), aug_videos)
        return {tuple(r)[:3]: r["count"] for r in lists.groupBy(*affinity.SIGNATURE).count().collect()}
    one = aug_users.where("views_from_mid > 0").agg(F.min(F.struct("user_id", *affinity.SIGNATURE)).alias("u")).first()["u"]
    huge = aug_users.withColumn("views_from_mid", F.when(F.col("user_id") == one["user_id"], 5000)
                                .otherwise(F.col("views_from_mid")))
    before, after = sizes(aug_users), sizes(huge)
    assert {k for k in after if after[k] != before.get(k)} == {tuple(one)[1:]}
    assert after[tuple(one)[1:]] > before[tuple(one)[1:]]
