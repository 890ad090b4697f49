"""History synthesis job: sample users and videos, pick quotas, date and time each view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.functions.random import keep_with_probability
from viewloom.operators import affinity
from viewloom.sources.files import snapshot, write_parquet


def synthesize_history(aug_users: DataFrame, aug_videos: DataFrame, seed: int = 60,
                       long_buckets=affinity.LONG_BUCKETS_AS_WRITTEN) -> DataFrame:
    """Picked views with a synthetic date and duration (one row per picked pair)."""
    picks = affinity.quota_pick(aug_users, aug_videos)
    return picks.select(F.col("user_id").alias("wh_user_id"), F.col("video_id").alias("wh_video_id"),
                        affinity.view_date(seed).alias("view_date"),
                        affinity.view_duration(long_buckets).alias("view_duration"))


def run_history_generation(spark: SparkSession, users: DataFrame, videos: DataFrame,
                           quotas: DataFrame, profiles: DataFrame, out: str,
                           user_fraction: float = 1.0, video_fraction: float = 1.0,
                           sample_seed: int = 1, date_seed: int = 60) -> DataFrame:
    """Write sampled users (user/), videos (video/) and the history (wh/) under ``out``.

    Samples are decided per key by a seeded hash and stored before use, so a
    retry or rerun sees the same users and videos.  Returns the stored history.
    """
    sampled_users = users.where(keep_with_probability(user_fraction, sample_seed, "users",
                                                      F.col("user_id")))
    sampled_videos = videos.where(keep_with_probability(video_fraction, sample_seed, "videos",
                                                        F.col("video_id")))
    users_s = snapshot(spark, sampled_users, f"{out}/user")
    videos_s = snapshot(spark, sampled_videos, f"{out}/video")
    aug_users = affinity.augment_users(users_s, quotas)
    aug_videos = affinity.augment_videos(videos_s, profiles)
    history = synthesize_history(aug_users, aug_videos, date_seed)
    write_parquet(history, f"{out}/wh")
    return spark.read.parquet(f"{out}/wh")


def history_profile(aug_users: DataFrame, aug_videos: DataFrame) -> DataFrame:
    """Per user: videos on offer and synthesized views in each affinity tier, and minutes watched."""
    offers = affinity.affinity_tier_counts(aug_users, aug_videos).groupBy("user_id").agg(
        *[F.sum(F.when(F.col("weight_bucket") == t, F.col("videos"))).alias(f"{t}_videos") for t in affinity.TIERS])
    picks = affinity.quota_pick(aug_users, aug_videos)
    views = picks.withColumn("minutes", affinity.view_duration()).groupBy("user_id").agg(
        *[F.count_if(F.col("weight_bucket") == t).alias(f"{t}_views") for t in affinity.TIERS],
        F.count("*").alias("views"), F.sum("minutes").alias("minutes_watched"))
    counts = [f"{t}_{what}" for what in ("videos", "views") for t in affinity.TIERS]
    return (aug_users.select("user_id").join(offers, "user_id", "left").join(views, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (*counts, "views")],
                    F.coalesce("minutes_watched", F.lit(0.0)).cast("double").alias("minutes_watched")))
