"""Joining the watch history to its user, video and category descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


USER_DESCRIPTION = ("join_date", "first", "last", "age", "gender", "occupation", "location",
                    "user_lat", "user_long", "location_bias", "toleration_level",
                    "resolution_preference", "interest", "user_url")
VIDEO_DESCRIPTION = ("title", "country", "video_lat", "video_long", "duration_bucket", "duration",
                     "category", "max_available_resolution", "posted_on", "video_url")


def user_dimension(users: DataFrame) -> DataFrame:
    """Clean users keyed by ``wh_user_id`` with location columns prefixed."""
    return (users.drop("index")
            .withColumnsRenamed({"user_id": "wh_user_id", "lat": "user_lat",
                                 "long": "user_long", "url": "user_url"}))


def video_dimension(videos: DataFrame) -> DataFrame:
    """Clean videos keyed by ``wh_video_id`` with location columns prefixed."""
    return videos.withColumnsRenamed({"video_id": "wh_video_id", "lat": "video_lat",
                                      "long": "video_long", "url": "video_url"})


def enrich_history(history: DataFrame, users: DataFrame, videos: DataFrame,
                   profiles: DataFrame) -> DataFrame:
    """Every history row with its user, video and category description; unknown ids give nulls.

    The history is the streamed side of every join.  Skewed keys (a viral
    video, heavy accounts) are split by adaptive skew-join handling.
    """
    cats = profiles.select("category", "target_age", "sd")
    return (history
            .join(user_dimension(users), "wh_user_id", "left")
            .join(video_dimension(videos), "wh_video_id", "left")
            .join(cats, "category", "left")
            .select("wh_user_id", "wh_video_id", "view_date", "view_duration", "logged_at",
                    *USER_DESCRIPTION, *VIDEO_DESCRIPTION, "target_age", "sd"))


def orphan_views(history: DataFrame, users: DataFrame, videos: DataFrame) -> DataFrame:
    """History ids with no clean record, with the number of history rows naming each.

    Rows are counted per id first (map-side combined), so the anti joins see
    one row per id rather than one per view.
    """
    per_user = history.groupBy(F.col("wh_user_id").alias("id")).agg(F.count("*").alias("views"))
    per_video = history.groupBy(F.col("wh_video_id").alias("id")).agg(F.count("*").alias("views"))
    lost_users = per_user.join(users.select(F.col("user_id").alias("id")), "id", "left_anti")
    lost_videos = per_video.join(videos.select(F.col("video_id").alias("id")), "id", "left_anti")
    return (lost_users.select(F.lit("user").alias("kind"), "id", "views")
            .unionByName(lost_videos.select(F.lit("video").alias("kind"), "id", "views")))


def _with_clean_dimensions(body: str) -> str:
    from viewloom.operators.cleaning import CLEAN_USERS_SQL, CLEAN_VIDEOS_SQL
    return f"WITH clean_users AS ({CLEAN_USERS_SQL}), clean_videos AS ({CLEAN_VIDEOS_SQL}) {body}"


# DuckDB statements stating what enrichment and the orphan listing return.
ENRICH_HISTORY_SQL = _with_clean_dimensions("""
SELECT h.wh_user_id, h.wh_video_id, h.view_date, h.view_duration, h.logged_at,
  u.join_date, u.first, u.last, u.age, u.gender, u.occupation, u.location,
  u.lat AS user_lat, u.long AS user_long, u.location_bias, u.toleration_level,
  u.resolution_preference, u.interest, u.url AS user_url,
  v.title, v.country, v.lat AS video_lat, v.long AS video_long, v.duration_bucket, v.duration,
  v.category, v.max_available_resolution, v.posted_on, v.url AS video_url, c.target_age, c.sd
FROM watch_events h
LEFT JOIN clean_users u ON h.wh_user_id = u.user_id
LEFT JOIN clean_videos v ON h.wh_video_id = v.video_id
LEFT JOIN category_profiles c ON v.category = c.category
""")

ORPHAN_VIEWS_SQL = _with_clean_dimensions("""
SELECT 'user' AS kind, wh_user_id AS id, count(*) AS views FROM watch_events
WHERE wh_user_id NOT IN (SELECT user_id FROM clean_users WHERE user_id IS NOT NULL)
GROUP BY wh_user_id
UNION ALL
SELECT 'video', wh_video_id, count(*) FROM watch_events
WHERE wh_video_id NOT IN (SELECT video_id FROM clean_videos)
GROUP BY wh_video_id
""")
