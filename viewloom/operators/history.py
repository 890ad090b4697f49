"""Operators over the logged watch history itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("wh_user_id", "wh_video_id", "view_date", "view_duration", "logged_at")

# A task that gathers views by user or video gets about as many.
VIEWS_PER_TASK = 1 << 20
# Shorter histories don't occupy all cores.
VIEWS_WORTH_A_TASK = 1 << 13
# Up to so many videos, a few numbers for each go to every task, so that the history need not move to them.
VIDEOS_PER_TASK = 1 << 22


def history_tasks(history: DataFrame) -> int:
    """How many tasks to deal the history to, so that what one of them holds does not grow with the history."""
    views, cores = history.count(), history.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, -(-views // VIEWS_WORTH_A_TASK)), -(-views // VIEWS_PER_TASK))


def broadcast_catalog(of_videos: DataFrame, videos: DataFrame) -> DataFrame:
    """``of_videos``, a narrow table with a row per video, to be broadcast unless the catalog ``videos`` is very large."""
    return F.broadcast(of_videos) if videos.count() <= VIDEOS_PER_TASK else of_videos


def history_dedupe(history: DataFrame) -> DataFrame:
    """One row per distinct history row (nulls equal), with the number of copies.

    Replayed log lines are exact repeats of all five columns; genuine repeat
    views differ at least in ``logged_at`` and stay separate.  The grouping key
    includes the log time, so a viral video does not concentrate on one task.
    """
    return history.groupBy(*HISTORY_COLUMNS).agg(F.count("*").alias("copies"))


def view_month(col: str = "view_date"):
    """The 'yyyy-MM' month of a view date (null for a null date)."""
    return F.date_format(F.col(col), "yyyy-MM")


# DuckDB statements stating what the history operators return.
HISTORY_DEDUPE_SQL = """
SELECT wh_user_id, wh_video_id, view_date, view_duration, logged_at, count(*) AS copies
FROM watch_events GROUP BY ALL
"""
HISTORY_MONTH_PARTITIONS_SQL = """
SELECT strftime(view_date, '%Y-%m') AS view_month, count(*) AS row_count
FROM watch_events GROUP BY 1
"""
STREAM_HISTORY_DEDUPE_SQL = "SELECT DISTINCT * FROM watch_events"
