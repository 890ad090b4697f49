"""Viewers grouped by what they watch."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewloom.session import materialize

# Groupings tried from different starts; the closest one is taken.
STARTS = 4
# Rounds after the last change of means that are allowed to settle them.
MOST_ROUNDS = 50


def category_shares(history: DataFrame, videos: DataFrame, categories: list[str]) -> DataFrame:
    """(user_id, shares): the part of each user's views that every category has, in the order of ``categories``."""
    catalog = videos.select(F.col("video_id").alias("wh_video_id"), "category")
    counts = F.array(*[F.count_if(F.col("category") == c) for c in categories])
    return history.join(catalog, "wh_video_id").groupBy(F.col("wh_user_id").alias("user_id")) \
        .agg(counts.alias("counts"), F.count("*").alias("views")) \
        .select("user_id", F.transform("counts", lambda n: n / F.col("views")).alias("shares"))


def _distance(shares: Column, mean: Column) -> Column:
    squares = F.zip_with(shares, mean, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _profile(mean) -> Column:
    return F.array(*[F.lit(float(x)) for x in mean])


def _nearest(points: DataFrame, means: list) -> DataFrame:
    """Adds the segment (from 1) whose mean is nearest, the first of equals, and the distance to it."""
    each = [F.struct(_distance(F.col("shares"), _profile(m)).alias("distance"), F.lit(i).alias("segment"))
            for i, m in enumerate(means, start=1)]
    return points.withColumn("near", F.array_min(F.array(*each))).select("user_id", "shares", "near.*")


def _settled(points: DataFrame, means: list, segments: int) -> tuple[list, list, list]:
    """(means to go by, means of those who do, their numbers), once both are the same.

    While segments are missing, the user farthest from all means starts one.
    """
    for _ in range(MOST_ROUNDS):
        size = len(means[0])
        rows = _nearest(points, means).groupBy("segment").agg(
            F.count("*").alias("users"), F.array(*[F.avg(F.get("shares", F.lit(i))) for i in range(size)]).alias("mean"),
            F.max(F.struct("distance", "shares")).alias("farthest")).orderBy("segment").collect()
        now, farthest = [r["mean"] for r in rows], max(r["farthest"] for r in rows)
        if len(now) < segments and farthest["distance"] > 1e-9:
            means = [*now, farthest["shares"]]
        elif len(now) == len(means) and all(math.dist(a, b) < 1e-9 for a, b in zip(now, means)):
            break
        else:
            means = now
    return means, now, [r["users"] for r in rows]


def audience_segments(history: DataFrame, videos: DataFrame, segments: int = 8, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Group viewers into ``segments`` by the shares of their views that each category has.

    Returns the viewers (user_id, segment, distance to the segment's mean shares) and the
    segments (segment, users, category, mean_share).  Views of videos outside ``videos`` don't
    count.  There are fewer segments only if there are fewer different profiles.

    The driver holds the means only: one number for each segment and category.
    """
    categories = sorted(r[0] for r in videos.where("category is not null").select("category").distinct().collect())
    # Sorted rows make the random starts repeatable.
    points = materialize(category_shares(history, videos, categories).sortWithinPartitions("user_id"), "shares")
    described = "segment int, users bigint, category string, mean_share double"
    if not points.limit(1).count():
        return points.selectExpr("user_id", "0 as segment", "0D as distance"), points.sparkSession.createDataFrame([], described)
    vectors = points.select(array_to_vector("shares").alias("features"))
    models = [KMeans(k=segments, seed=seed + i, maxIter=100, tol=1e-6).fit(vectors) for i in range(STARTS)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    means, own, users = _settled(points, [c.tolist() for c in best.clusterCenters()], segments)
    own_mean = F.get(F.array(*[_profile(m) for m in own]), F.col("segment") - 1)
    viewers = _nearest(points, means).select("user_id", "segment", _distance(F.col("shares"), own_mean).alias("distance"))
    rows = [(i, n, c, float(x)) for i, (n, mean) in enumerate(zip(users, own), start=1) for c, x in zip(categories, mean)]
    return viewers, points.sparkSession.createDataFrame(rows, described)
