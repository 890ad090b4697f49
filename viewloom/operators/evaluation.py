"""Evaluation of the watch model: confusion counts, metrics and trending-video overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewloom.operators.bayes import PROFILE, split_videos
from viewloom.operators.history import broadcast_catalog, history_tasks
from viewloom.schemas import TRAIN_CUTOFF_EPOCH


def trending_videos(summary: DataFrame, history: DataFrame, users: DataFrame,
                    videos: DataFrame, n: int = 100,
                    cutoff: int = TRAIN_CUTOFF_EPOCH) -> DataFrame:
    """Test videos ranked by actual viewers and by predicted viewers, top ``n`` with ties.

    ``summary`` is the model's ``bayes.profile_summary`` and ``users`` are those
    that it scores.  Actual viewers of a video are the users who watched it,
    predicted viewers those predicted to watch its profile.  Ranks are computed
    per list with a literal bound, so each task keeps only its local top rows
    before the final ranking.
    """
    test = split_videos(videos, cutoff).where(F.col("split") == "test")
    # Only views of test videos move, once, to the users who watched them.
    pairs = (history.select(F.col("wh_user_id").alias("user_id"), F.col("wh_video_id").alias("video_id"))
             .join(broadcast_catalog(test.select("video_id"), videos), "video_id", "left_semi")
             .repartition(history_tasks(history), "user_id").distinct())
    actual = (pairs.join(users.select("user_id").distinct(), "user_id", "left_semi")
              .groupBy("video_id").agg(F.count("*").alias("viewers")))
    per_profile = summary.select(F.struct(*PROFILE).alias("profile"), "viewers")
    forecast = test.select("video_id", F.struct(*PROFILE).alias("profile")).join(per_profile, "profile") \
        .select("video_id", "viewers")
    lists = (actual.select(F.lit("actual").alias("list"), "video_id", "viewers")
             .unionByName(forecast.select(F.lit("predicted").alias("list"), "video_id", "viewers"))
             .where(F.col("viewers") > 0))
    ranked = lists.withColumn(
        "rank", F.rank().over(Window.partitionBy("list").orderBy(F.desc("viewers"))))
    return ranked.where(F.col("rank") <= F.lit(n)).select(
        "list", "video_id", F.col("viewers").cast("bigint").alias("viewers"),
        F.col("rank").cast("int").alias("rank"))


def trending_overlap(trending: DataFrame, divisor: int = 100) -> DataFrame:
    """Share of videos in both lists (over a fixed divisor) and both list lengths."""
    per_video = trending.groupBy("video_id").agg(
        F.max(F.when(F.col("list") == "actual", 1).otherwise(0)).alias("a"),
        F.max(F.when(F.col("list") == "predicted", 1).otherwise(0)).alias("p"))
    return per_video.agg(
        (F.coalesce(F.sum(F.col("a") * F.col("p")), F.lit(0)) / F.lit(float(divisor)))
        .alias("overlap"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_actual"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("n_predicted"))


def metrics_sentence(accuracy, precision, recall, trending) -> str:
    """The one-line text result of an experiment; numbers in plain decimal form."""
    def num(x) -> str:
        if x is None:
            return "null"
        text = f"{float(x):.17f}".rstrip("0")
        return text + "0" if text.endswith(".") else text
    return (f"Predicting watch history. Accuracy is {num(accuracy)}, precision is "
            f"{num(precision)}, recall is {num(recall)}. Predicting trending. "
            f"Accuracy is {num(trending)}")
