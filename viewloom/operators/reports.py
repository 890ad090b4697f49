"""The viewing reports: counts of views by user, video, category, location and month.

Every report counts *view rows* (repeat views and replayed rows included).
Reports are computed on pre-aggregated counts: views are first counted per
user or per video (combined map-side, so hot keys never travel as raw rows),
then joined to the dimension that holds the grouping attribute.  The same
functions also run directly on an enriched history carrying ``views = 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewloom.operators.enrich import user_dimension, video_dimension
from viewloom.operators.history import history_tasks


def views_per_user(history: DataFrame) -> DataFrame:
    return history.groupBy("wh_user_id").agg(F.count("*").alias("views"))


def views_per_video(history: DataFrame) -> DataFrame:
    return history.groupBy("wh_video_id").agg(F.count("*").alias("views"))


def with_user_attributes(user_views: DataFrame, users: DataFrame) -> DataFrame:
    """Per-user view counts with the user's description (null for unknown users)."""
    return user_views.join(user_dimension(users), "wh_user_id", "left")


def with_video_attributes(video_views: DataFrame, videos: DataFrame) -> DataFrame:
    """Per-video view counts with the video's description (null for unknown videos)."""
    return video_views.join(video_dimension(videos), "wh_video_id", "left")


def grouped_views(frame: DataFrame, key: str, out_key: str, out_count: str,
                  k: int | None = None, ascending: bool = False) -> DataFrame:
    """Sum of ``views`` per ``key`` (null is a group), ordered by count, ties by key with nulls last."""
    counts = frame.groupBy(F.col(key).alias(out_key)).agg(
        F.sum("views").cast("bigint").alias(out_count))
    order = F.asc(out_count) if ascending else F.desc(out_count)
    ordered = counts.orderBy(order, F.asc_nulls_last(out_key))
    return ordered.limit(k) if k is not None else ordered


def top_ids(views: DataFrame, id_col: str, out_id: str, out_count: str, k: int) -> DataFrame:
    """The ``k`` ids with most views, ties by id ascending."""
    return (views.select(F.col(id_col).alias(out_id), F.col("views").cast("bigint").alias(out_count))
            .orderBy(F.desc(out_count), F.asc(out_id)).limit(k))


def report_top_users(history: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most views, with name and location; unknown users still qualify."""
    top = top_ids(views_per_user(history), "wh_user_id", "user_id", "number_of_videos_watched", k)
    names = users.select("user_id", "first", "last", "location")
    return (top.join(names, "user_id", "left")
            .select("user_id", "first", "last", "location", "number_of_videos_watched")
            .orderBy(F.desc("number_of_videos_watched"), F.asc("user_id")))


def report_by_location(history: DataFrame, users: DataFrame) -> DataFrame:
    """Views per viewer location, largest first (the count column keeps its historic name)."""
    frame = with_user_attributes(views_per_user(history), users)
    return grouped_views(frame, "location", "location", "number_of_users")


def report_by_occupation(history: DataFrame, users: DataFrame) -> DataFrame:
    """Views per viewer occupation, largest first."""
    frame = with_user_attributes(views_per_user(history), users)
    return grouped_views(frame, "occupation", "occupation", "view_count")


def report_top_resolutions(history: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` viewer resolution preferences with most views."""
    frame = with_user_attributes(views_per_user(history), users)
    return grouped_views(frame, "resolution_preference", "resolution_preference", "user_count", k)


def report_by_category(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Views per video category, largest first (the count column keeps its historic name)."""
    frame = with_video_attributes(views_per_video(history), videos)
    return grouped_views(frame, "category", "category", "number_of_users")


def report_top_durations(history: DataFrame, videos: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` duration buckets with most views."""
    frame = with_video_attributes(views_per_video(history), videos)
    return grouped_views(frame, "duration_bucket", "video_duration", "user_count", k)


def report_top_videos(history: DataFrame, videos: DataFrame, since: str = "2021-01-01",
                      k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos from ``since`` on, with titles; unknown videos still qualify."""
    recent = history.where(F.col("view_date") >= F.lit(dt.date.fromisoformat(since)))
    top = top_ids(views_per_video(recent), "wh_video_id", "video_id", "view_count", k)
    titles = videos.select("video_id", "title")
    return (top.join(titles, "video_id", "left")
            .select("video_id", "title", "view_count")
            .orderBy(F.desc("view_count"), F.asc("video_id")))


def category_views_for_viewers(history: DataFrame, users: DataFrame, videos: DataFrame,
                               viewer_filter) -> DataFrame:
    """Per-video view counts restricted to viewers passing ``viewer_filter``, with video attributes.

    The viewer restriction is a semi join on user id, so each history row is
    shuffled once, and the per-video counts are combined before the video join.
    """
    viewers = users.where(viewer_filter).select(F.col("user_id").alias("wh_user_id"))
    kept = history.join(viewers, "wh_user_id", "left_semi")
    return with_video_attributes(views_per_video(kept), videos)


def report_top_categories_us(history: DataFrame, users: DataFrame, videos: DataFrame,
                             location: str = "US", k: int = 5) -> DataFrame:
    """The ``k`` categories viewed most by viewers located in ``location``."""
    frame = category_views_for_viewers(history, users, videos, F.col("location") == F.lit(location))
    return grouped_views(frame, "category", "category", "view_count", k)


def female_filter(normalize: bool = False):
    """Viewers recorded as 'F', or with ``normalize`` any case of 'F' or 'FEMALE'."""
    if normalize:
        return F.upper(F.col("gender")).isin("F", "FEMALE")
    return F.col("gender") == F.lit("F")


def report_bottom_categories_female(history: DataFrame, users: DataFrame, videos: DataFrame,
                                    normalize: bool = False, k: int = 5) -> DataFrame:
    """The ``k`` least viewed categories among female viewers (categories with no views absent)."""
    frame = category_views_for_viewers(history, users, videos, female_filter(normalize))
    return grouped_views(frame, "category", "category", "view_count", k, ascending=True)


def report_by_month(history: DataFrame, year: int = 2021) -> DataFrame:
    """Views per calendar month of ``year``: full English month name, largest first."""
    in_year = history.where(F.col("view_date").between(F.lit(dt.date(year, 1, 1)),
                                                       F.lit(dt.date(year, 12, 31))))
    counts = (in_year.groupBy(F.month("view_date").alias("m"))
              .agg(F.count("*").alias("view_count"),
                   F.date_format(F.min("view_date"), "MMMM").alias("month")))
    return counts.orderBy(F.desc("view_count"), F.asc("m")).select("month", "view_count")


def report_distinct_viewers(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Distinct viewers per video category, largest first.

    Pairs are made distinct per (video, user) before the video join, so the
    viral video contributes one row per viewer, not per view.  Both times viewers
    are told apart in as many tasks as the history needs.
    """
    tasks = history_tasks(history)
    pairs = history.select("wh_video_id", "wh_user_id").repartition(tasks, "wh_user_id").distinct()
    frame = pairs.join(video_dimension(videos).select("wh_video_id", "category"),
                       "wh_video_id", "left").repartition(tasks, "wh_user_id")
    counts = frame.groupBy("category").agg(F.count_distinct("wh_user_id").alias("distinct_users"))
    return counts.orderBy(F.desc("distinct_users"), F.asc_nulls_last("category"))


def approx_distinct_viewers(history: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Distinct viewers per video from one HyperLogLog sketch each, merged map-side.

    The sketches keep small audiences as lists, so these are exact but for rare
    hash collisions; 2**14 registers give large ones a standard error of 0.8%.
    """
    viewers = F.hll_sketch_estimate(F.hll_sketch_agg("wh_user_id", F.lit(log2_registers)))
    return (history.groupBy(F.col("wh_video_id").alias("video_id"))
            .agg(F.coalesce(viewers, F.lit(0)).cast("double").alias("approx_viewers")))


# Report names of the viewing-report job, in output order.
REPORT_NAMES = tuple(f"query_{i}" for i in range(1, 11))


def report_order(df: DataFrame, ascending: bool = False) -> list:
    """Order of a report: count (descending unless ``ascending``), then key with nulls last."""
    key, count = df.columns[0], df.columns[-1]
    return [F.asc(count) if ascending else F.desc(count), F.asc_nulls_last(key)]


# Grouping sets of the viewing-report job: name -> grouping columns.
REPORT_GROUPS = {
    "user": ("wh_user_id",),
    "location": ("location",),
    "category": ("category",),
    "duration": ("duration_bucket",),
    "video": ("wh_video_id",),
    "resolution": ("resolution_preference",),
    "month": ("month_no",),
    "occupation": ("occupation",),
}


def report_counts(enriched: DataFrame, year: int = 2021,
                  since: str = "2021-01-01") -> DataFrame:
    """Every count the ten reports need, from one pass over the enriched history.

    One aggregation over grouping sets (one scan, one shuffle, combined
    map-side) yields per group: all views, views by US viewers, by viewers
    recorded as 'F', from ``since`` on, and within ``year``.  ``grp`` names the
    grouping set of each row.
    """
    cols = [c for g in REPORT_GROUPS.values() for c in g]
    keys = list(dict.fromkeys(cols))
    frame = enriched.withColumn("month_no", F.month("view_date"))
    gid = {}
    for name, group in REPORT_GROUPS.items():
        gid[name] = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in group)
    grp = None
    for name, g in gid.items():
        grp = (F.when(F.col("gid") == g, F.lit(name)) if grp is None
               else grp.when(F.col("gid") == g, F.lit(name)))
    start = F.lit(dt.date.fromisoformat(since))
    in_year = F.col("view_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    agg = frame.groupingSets([list(g) for g in REPORT_GROUPS.values()], *keys).agg(
        F.count("*").alias("views"),
        F.count_if(F.col("location") == F.lit("US")).alias("us_views"),
        F.count_if(female_filter(False)).alias("female_views"),
        F.count_if(F.col("view_date") >= start).alias("recent_views"),
        F.count_if(in_year).alias("year_views"),
        F.grouping_id().alias("gid"))
    return agg.withColumn("grp", grp).drop("gid")


def describe(report: DataFrame, dimension: DataFrame) -> DataFrame:
    """A report by id (first column) with the columns of ``dimension`` between id and count."""
    key, count = report.columns
    return report.join(dimension, key, "left").select(*dimension.columns, count)


def viewing_reports_from_counts(counts: DataFrame, year: int = 2021) -> dict[str, tuple[DataFrame, list]]:
    """The ten reports from ``report_counts``; returns name -> (report, order columns).

    Users and videos stand by their ids; ``describe`` adds names and titles to the few kept.
    """
    def part(name: str) -> DataFrame:
        return counts.where(F.col("grp") == F.lit(name))

    def top(df: DataFrame, k: int | None, ascending: bool = False):
        order = report_order(df, ascending)
        ordered = df.orderBy(*order)
        return (ordered.limit(k) if k else ordered), order

    top_users = part("user").select(F.col("wh_user_id").alias("user_id"),
                                    F.col("views").alias("number_of_videos_watched"))
    top_videos = part("video").where(F.col("recent_views") > 0).select(
        F.col("wh_video_id").alias("video_id"), F.col("recent_views").alias("view_count"))
    months = part("month").where(F.col("year_views") > 0).select(
        F.date_format(F.make_date(F.lit(year), F.col("month_no"), F.lit(1)), "MMMM").alias("month"),
        F.col("year_views").alias("view_count"), "month_no")
    month_order = [F.desc("view_count"), F.asc("month_no")]
    cats = part("category")
    return {
        "query_1": top(top_users, 10),
        "query_2": top(part("location").select("location", F.col("views").alias("number_of_users")),
                       None),
        "query_3": top(cats.where(F.col("us_views") > 0).select(
            "category", F.col("us_views").alias("view_count")), 5),
        "query_4": top(part("duration").select(F.col("duration_bucket").alias("video_duration"),
                                               F.col("views").alias("user_count")), 4),
        "query_5": top(top_videos, 10),
        "query_6": top(part("resolution").select("resolution_preference",
                                                 F.col("views").alias("user_count")), 3),
        "query_7": top(cats.where(F.col("female_views") > 0).select(
            "category", F.col("female_views").alias("view_count")), 5, ascending=True),
        "query_8": (months.orderBy(*month_order).select("month", "view_count", "month_no"),
                    month_order),
        "query_9": top(cats.select("category", F.col("views").alias("number_of_users")), None),
        "query_10": top(part("occupation").select("occupation", F.col("views").alias("view_count")),
                        None),
    }


def stack_reports(reports: dict[str, tuple[DataFrame, list]]) -> DataFrame:
    """One long table of report rows: report name, 1-based position, first column as text, count.

    Each report is bounded (a top-k list or one row per group of a small
    domain), so numbering it in one window is cheap.
    """
    from pyspark.sql.window import Window
    parts = []
    for name, (df, order) in reports.items():
        key = df.columns[0]
        count = "view_count" if "month_no" in df.columns else df.columns[-1]
        parts.append(df.select(F.lit(name).alias("report"),
                               F.row_number().over(Window.orderBy(*order)).cast("int")
                               .alias("position"),
                               F.col(key).cast("string").alias("group_value"),
                               F.col(count).cast("bigint").alias("count")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


def _enriched(body: str) -> str:
    from viewloom.operators.enrich import ENRICH_HISTORY_SQL
    return f"WITH enriched AS ({ENRICH_HISTORY_SQL}) {body}"


# DuckDB statements stating what each report returns, over the enriched history.
REPORT_TOP_USERS_SQL = _enriched("""
SELECT wh_user_id AS user_id, any_value(first) AS first, any_value(last) AS last,
  any_value(location) AS location, count(*) AS number_of_videos_watched
FROM enriched GROUP BY wh_user_id ORDER BY number_of_videos_watched DESC, user_id LIMIT 10
""")
REPORT_BY_LOCATION_SQL = _enriched("""
SELECT location, count(*) AS number_of_users FROM enriched GROUP BY location
ORDER BY number_of_users DESC, location NULLS LAST
""")
REPORT_TOP_CATEGORIES_US_SQL = _enriched("""
SELECT category, count(*) AS view_count FROM enriched WHERE location = 'US' GROUP BY category
ORDER BY view_count DESC, category NULLS LAST LIMIT 5
""")
REPORT_TOP_DURATIONS_SQL = _enriched("""
SELECT duration_bucket AS video_duration, count(*) AS user_count FROM enriched
GROUP BY duration_bucket ORDER BY user_count DESC, video_duration NULLS LAST LIMIT 4
""")
REPORT_TOP_VIDEOS_SQL = _enriched("""
SELECT wh_video_id AS video_id, any_value(title) AS title, count(*) AS view_count FROM enriched
WHERE view_date >= DATE '2021-01-01' GROUP BY wh_video_id
ORDER BY view_count DESC, video_id LIMIT 10
""")
REPORT_TOP_RESOLUTIONS_SQL = _enriched("""
SELECT resolution_preference, count(*) AS user_count FROM enriched GROUP BY resolution_preference
ORDER BY user_count DESC, resolution_preference NULLS LAST LIMIT 3
""")
REPORT_BOTTOM_CATEGORIES_FEMALE_SQL = _enriched("""
SELECT category, count(*) AS view_count FROM enriched WHERE gender = 'F' GROUP BY category
ORDER BY view_count, category NULLS LAST LIMIT 5
""")
REPORT_BOTTOM_CATEGORIES_FEMALE_NORMALIZED_SQL = _enriched("""
SELECT category, count(*) AS view_count FROM enriched WHERE upper(gender) IN ('F', 'FEMALE')
GROUP BY category ORDER BY view_count, category NULLS LAST LIMIT 5
""")
REPORT_BY_MONTH_SQL = """
SELECT monthname(view_date) AS month, count(*) AS view_count FROM watch_events
WHERE view_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
GROUP BY monthname(view_date), month(view_date) ORDER BY view_count DESC, month(view_date)
"""
REPORT_BY_CATEGORY_SQL = _enriched("""
SELECT category, count(*) AS number_of_users FROM enriched GROUP BY category
ORDER BY number_of_users DESC, category NULLS LAST
""")
REPORT_BY_OCCUPATION_SQL = _enriched("""
SELECT occupation, count(*) AS view_count FROM enriched GROUP BY occupation
ORDER BY view_count DESC, occupation NULLS LAST
""")
REPORT_DISTINCT_VIEWERS_SQL = _enriched("""
SELECT category, count(DISTINCT wh_user_id) AS distinct_users FROM enriched GROUP BY category
ORDER BY distinct_users DESC, category NULLS LAST
""")
VIEWING_REPORTS_SQL = f"""
WITH r1 AS ({REPORT_TOP_USERS_SQL}), r2 AS ({REPORT_BY_LOCATION_SQL}),
r3 AS ({REPORT_TOP_CATEGORIES_US_SQL}), r4 AS ({REPORT_TOP_DURATIONS_SQL}),
r5 AS ({REPORT_TOP_VIDEOS_SQL}), r6 AS ({REPORT_TOP_RESOLUTIONS_SQL}),
r7 AS ({REPORT_BOTTOM_CATEGORIES_FEMALE_SQL}), r8 AS ({REPORT_BY_MONTH_SQL}),
r9 AS ({REPORT_BY_CATEGORY_SQL}), r10 AS ({REPORT_BY_OCCUPATION_SQL})
SELECT 'query_1' AS report, CAST(row_number() OVER (ORDER BY number_of_videos_watched DESC, user_id) AS INTEGER) AS position, CAST(user_id AS VARCHAR) AS group_value, number_of_videos_watched AS count FROM r1
UNION ALL SELECT 'query_2', row_number() OVER (ORDER BY number_of_users DESC, location NULLS LAST), location, number_of_users FROM r2
UNION ALL SELECT 'query_3', row_number() OVER (ORDER BY view_count DESC, category NULLS LAST), category, view_count FROM r3
UNION ALL SELECT 'query_4', row_number() OVER (ORDER BY user_count DESC, video_duration NULLS LAST), video_duration, user_count FROM r4
UNION ALL SELECT 'query_5', row_number() OVER (ORDER BY view_count DESC, video_id), CAST(video_id AS VARCHAR), view_count FROM r5
UNION ALL SELECT 'query_6', row_number() OVER (ORDER BY user_count DESC, resolution_preference NULLS LAST), resolution_preference, user_count FROM r6
UNION ALL SELECT 'query_7', row_number() OVER (ORDER BY view_count, category NULLS LAST), category, view_count FROM r7
UNION ALL SELECT 'query_8', row_number() OVER (ORDER BY view_count DESC, strptime('2021 ' || month, '%Y %B')), month, view_count FROM r8
UNION ALL SELECT 'query_9', row_number() OVER (ORDER BY number_of_users DESC, category NULLS LAST), category, number_of_users FROM r9
UNION ALL SELECT 'query_10', row_number() OVER (ORDER BY view_count DESC, occupation NULLS LAST), occupation, view_count FROM r10
"""
STREAM_VIEWS_BY_CATEGORY_SQL = _enriched(
    "SELECT category, count(*) AS views FROM enriched GROUP BY category")
