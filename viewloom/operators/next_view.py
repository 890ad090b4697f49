"""What users watch next, learned from the order of their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewloom.operators.history import HISTORY_COLUMNS
from viewloom.session import materialize

# A user's own views count one each; what others watch after the same category counts as this many.
OTHERS_WEIGHT = 1.0
# Views that the overall popularity counts for, where few have gone on from a category.
BACK_OFF = 50.0


def _forecast(known: DataFrame, latest: DataFrame, categories: DataFrame) -> DataFrame:
    """(user_id, category): the likeliest next category of every user of ``latest``.

    ``known`` are the views learned from (user_id, category, previous); ``latest`` has
    each user's last known category, or null.  A category's score is the user's own
    views of it plus the share of views that follow the last category and are of this
    one, smoothed by overall popularity.
    """
    popular = known.groupBy("category").agg(F.count("*").alias("views"))
    popular = materialize(categories.join(popular, "category", "left")
                          .select("category", F.coalesce("views", F.lit(0)).alias("views"), "videos"), "popular")
    total = popular.agg(F.sum("views")).first()[0] or 1
    steps = known.where("previous is not null").groupBy("previous", "category").agg(F.count("*").alias("steps"))
    steps = materialize(steps, "steps")
    gone_on = steps.groupBy("previous").agg(F.sum("steps").alias("gone_on"))

    # Of the categories that a user never watched, the likeliest successor and the most popular one may win.
    successor = steps.groupBy("previous").agg(F.min(F.struct(-F.col("steps"), F.col("category").alias("category"))).alias("s")) \
        .select("previous", F.col("s.category").alias("category"))
    favourite = popular.orderBy(F.desc("views"), F.desc("videos"), "category").first()
    none = F.lit(0).cast("bigint").alias("own")
    candidates = known.groupBy("user_id", "category").agg(F.count("*").alias("own")) \
        .union(latest.join(successor, "previous").select("user_id", "category", none)) \
        .union(latest.select("user_id", F.lit(favourite["category"] if favourite else None).alias("category"), none))
    seen, follows = F.coalesce("gone_on", F.lit(0)), F.coalesce("steps", F.lit(0))
    score = F.col("own") + OTHERS_WEIGHT * (follows + BACK_OFF * F.col("views") / total) / (seen + BACK_OFF)
    return candidates.join(latest, "user_id").join(gone_on, "previous", "left").join(steps, ["previous", "category"], "left") \
        .join(popular, "category").groupBy("user_id") \
        .agg(F.min(F.struct(-score, -F.col("videos"), F.col("category").alias("category"))).alias("best")) \
        .select("user_id", F.col("best.category").alias("category"))


def next_category(history: DataFrame, videos: DataFrame) -> DataFrame:
    """For every viewer: the category of the last view, its forecast, and the forecast of the view to come.

    The forecast of the last view is learned without any user's last view.  Exact
    repeats of a row are one view; views of videos outside ``videos`` don't count.
    Views are in order of log time, then video id.  Who has no earlier view gets the
    category that is most popular.
    """
    catalog = videos.where("category is not null").select(F.col("video_id").alias("wh_video_id"), "category")
    views = history.select(*HISTORY_COLUMNS).distinct().join(catalog, "wh_video_id") \
        .select(F.col("wh_user_id").alias("user_id"), "category", "logged_at", "wh_video_id")
    in_order = Window.partitionBy("user_id").orderBy("logged_at", "wh_video_id")
    from_end = Window.partitionBy("user_id").orderBy(F.desc("logged_at"), F.desc("wh_video_id"))
    views = materialize(views.select("user_id", "category", F.lag("category").over(in_order).alias("previous"),
                                     F.row_number().over(from_end).alias("back")), "views")
    categories = materialize(catalog.groupBy("category").agg(F.count("*").alias("videos")), "categories")
    last = views.where("back = 1").select("user_id", "category", "previous")
    predicted = _forecast(views.where("back > 1"), last.select("user_id", "previous"), categories)
    coming = _forecast(views, last.select("user_id", F.col("category").alias("previous")), categories)
    return last.select("user_id", F.col("category").alias("actual_category")) \
        .join(predicted.withColumnRenamed("category", "predicted_category"), "user_id") \
        .join(coming.withColumnRenamed("category", "next_category"), "user_id")
