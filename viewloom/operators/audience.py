"""Who watches what: monthly trends, the real audience of each category, and every viewer's pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewloom.operators.history import history_tasks
from viewloom.session import materialize


def trending_by_month(history: DataFrame, videos: DataFrame, top: int = 100) -> DataFrame:
    """Each month's ``top`` videos by different viewers (ties included), with last month's rank.

    Ranks follow from how many videos have each number of viewers, so a month
    is never sorted as a whole.  Views without a date are left out.  A video's views
    of a month meet once, in as many tasks as the history needs, and only the numbers
    of viewers are stored and read again.
    """
    month = F.trunc("view_date", "month")
    viewers = materialize(history.where(F.col("view_date").isNotNull())
                          .select(month.alias("month"), F.col("wh_video_id").alias("video_id"), "wh_user_id")
                          .repartition(history_tasks(history), "month", "video_id").distinct()
                          .groupBy("month", "video_id").agg(F.count("wh_user_id").alias("viewers")), "viewers")
    more = Window.partitionBy("month").orderBy(F.desc("viewers")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (viewers.groupBy("month", "viewers").agg(F.count("*").alias("videos"))
             .select("month", "viewers", (F.coalesce(F.sum("videos").over(more), F.lit(0)) + 1).cast("int")
                     .alias("rank")))
    ranked = viewers.join(ranks, ["month", "viewers"])
    before = ranked.select(F.add_months("month", 1).alias("month"), "video_id", F.col("rank").alias("previous_rank"))
    return (ranked.where(F.col("rank") <= top).join(before, ["month", "video_id"], "left")
            .join(videos.select("video_id", "title"), "video_id", "left")
            .select(F.date_format("month", "yyyy-MM").alias("month"), "video_id", "title", "viewers", "rank",
                    "previous_rank"))


def trending_now(daily: DataFrame, videos: DataFrame, half_life_days: float = 7.0, top: int = 100) -> DataFrame:
    """The ``top`` videos by viewers, ties included, where a viewer's weight halves every ``half_life_days``.

    ``daily`` has video_id, view_date and viewers; ages count from its latest day.
    Only the videos that reach the list are ranked among each other.
    """
    latest = daily.agg(F.max("view_date")).first()[0]
    age = F.datediff(F.lit(latest).cast("date"), F.col("view_date"))
    scores = daily.groupBy("video_id").agg(
        F.round(F.sum(F.col("viewers") * F.pow(F.lit(0.5), age / half_life_days)), 6).alias("score"))
    least = scores.orderBy(F.desc("score")).limit(top).agg(F.min("score")).first()[0]
    listed = scores.where(F.col("score") >= F.lit(least).cast("double"))
    return listed.withColumn("rank", F.rank().over(Window.orderBy(F.desc("score")))).where(F.col("rank") <= top) \
        .join(videos.select("video_id", "title"), "video_id", "left").select("video_id", "title", "score", "rank")


def category_audience(history: DataFrame, users: DataFrame, videos: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ages of each category's real viewers, every viewer once, beside its assumed age profile."""
    pairs = history.select(F.col("wh_user_id").alias("user_id"), F.col("wh_video_id").alias("video_id")).distinct()
    viewers = (pairs.join(videos.select("video_id", "category"), "video_id").select("category", "user_id").distinct()
               .join(users.select("user_id", "age"), "user_id"))
    categories = profiles.select("category").union(videos.select("category")).distinct()
    known = categories.join(profiles.select("category", "target_age", "sd"), "category", "left")
    inside = (F.col("age") > F.col("target_age") - F.col("sd")) & (F.col("age") < F.col("target_age") + F.col("sd"))
    return (known.join(viewers, "category", "left").groupBy("category", "target_age", "sd")
            .agg(F.count("user_id").alias("viewers"), F.avg("age").alias("mean_age"),
                 F.stddev_pop("age").alias("sd_age"), F.avg(inside.cast("int")).alias("in_band_share"))
            .select("category", "viewers", "mean_age", "sd_age", "target_age", "sd", "in_band_share"))


def viewer_profiles(history: DataFrame, users: DataFrame, videos: DataFrame) -> DataFrame:
    """Every clean user's viewing pattern: how much, when and what they watch.

    ``interest_share`` and ``home_share`` are the shares of views of known videos
    that fit the user's interest and country.  Each view counts, repeats included;
    missing and negative minutes add nothing.  Users without views have zeros and
    nulls.  Views are summed per user and video before they meet the catalog, so a
    viral video or a heavy account travels as few rows.
    """
    minutes = F.greatest(F.coalesce("view_duration", F.lit(0.0)), F.lit(0.0))
    per_video = history.groupBy(F.col("wh_user_id").alias("user_id"), F.col("wh_video_id").alias("video_id")).agg(
        F.count("*").alias("views"), F.sum(minutes).alias("minutes"),
        F.min("view_date").alias("first_view"), F.max("view_date").alias("last_view"))
    per_class = per_video.join(videos.select("video_id", "category", "country"), "video_id", "left") \
        .groupBy("user_id", "category", "country").agg(
            F.count("video_id").alias("videos"), F.sum("views").alias("views"), F.sum("minutes").alias("minutes"),
            F.min("first_view").alias("first_view"), F.max("last_view").alias("last_view"))
    days = history.where(F.col("view_date").isNotNull()) \
        .select(F.col("wh_user_id").alias("user_id"), "view_date").distinct() \
        .groupBy("user_id").agg(F.count("*").alias("active_days"))
    at_home = F.when(F.col("country") == F.col("location"), F.col("views"))
    per_category = (users.select("user_id", "interest", "location").join(per_class, "user_id", "left")
                    .groupBy("user_id", "interest", "category").agg(
                        F.sum("videos").alias("videos"), F.sum("views").alias("views"), F.sum(at_home).alias("home"),
                        F.sum("minutes").alias("minutes"), F.min("first_view").alias("first_view"),
                        F.max("last_view").alias("last_view")))
    known = F.col("category").isNotNull()
    known_views = F.sum(F.when(known, F.col("views")))
    of_interest = F.sum(F.when(F.col("category") == F.col("interest"), F.col("views")))
    favourite = F.min(F.when(known, F.struct(-F.col("views"), F.col("category").alias("category"))))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    def share(part: Column) -> Column:
        return F.when(known_views > 0, F.coalesce(part, F.lit(0)) / known_views)
    return (per_category.groupBy("user_id").agg(
        total("views").alias("views"), total("videos").alias("videos"),
        total("minutes").cast("double").alias("minutes_watched"), F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"), favourite.getField("category").alias("top_category"),
        share(of_interest).alias("interest_share"), share(F.sum("home")).alias("home_share"))
        .join(days, "user_id", "left")
        .select("user_id", "views", "videos", "minutes_watched",
                F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"), "first_view", "last_view",
                "top_category", "interest_share", "home_share"))


def retention_by_join_month(history: DataFrame, users: DataFrame) -> DataFrame:
    """Of the users who joined in each month, how many watched in each later month and came back from the last.

    ``users`` has user_id and mod_join_date; those without a join time are a group of
    their own.  Views without a date or of unknown users are left out.  Months in which
    nobody of a group watched have no row.
    """
    joined = users.select("user_id", F.date_format("mod_join_date", "yyyy-MM").alias("join_month"))
    active = history.where("view_date is not null") \
        .select(F.col("wh_user_id").alias("user_id"), F.trunc("view_date", "month").alias("month")).distinct()
    by_month = Window.partitionBy("user_id").orderBy("month")
    returned = F.lag("month").over(by_month) == F.add_months("month", -1)
    counts = active.withColumn("returned", returned).join(joined, "user_id").groupBy("join_month", "month").agg(
        F.count("*").alias("active_users"), F.count_if(F.coalesce("returned", F.lit(False))).alias("returning_users"))
    sizes = joined.groupBy(F.col("join_month").alias("group")).agg(F.count("*").alias("users"))
    return counts.join(sizes, F.col("join_month").eqNullSafe(F.col("group"))).select(
        "join_month", F.date_format("month", "yyyy-MM").alias("view_month"), "users", "active_users", "returning_users",
        (F.col("active_users") / F.col("users")).alias("active_share"))


# DuckDB statements of the same results over clean users and videos.
def _sql(body: str) -> str:
    from viewloom.operators.cleaning import CLEAN_USERS_SQL, CLEAN_VIDEOS_SQL
    return f"WITH people AS ({CLEAN_USERS_SQL}), vids AS ({CLEAN_VIDEOS_SQL}), {body}"


TRENDING_BY_MONTH_SQL = _sql("""
n AS (SELECT date_trunc('month', view_date)::DATE AS m, wh_video_id AS v, count(DISTINCT wh_user_id) AS viewers
      FROM watch_events WHERE view_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY m ORDER BY viewers DESC) AS place FROM n)
SELECT strftime(r.m, '%Y-%m') AS month, r.v AS video_id, vids.title, r.viewers, r.place::INTEGER AS rank,
  p.place::INTEGER AS previous_rank
FROM r LEFT JOIN r p ON p.v = r.v AND p.m + INTERVAL 1 MONTH = r.m LEFT JOIN vids ON vids.video_id = r.v
WHERE r.place <= 100""")

CATEGORY_AUDIENCE_SQL = _sql("""
a AS (SELECT DISTINCT vids.category, people.user_id, people.age FROM watch_events
      JOIN vids ON wh_video_id = vids.video_id JOIN people ON wh_user_id = people.user_id),
c AS (SELECT category FROM category_profiles UNION SELECT category FROM vids)
SELECT c.category, count(a.user_id) AS viewers, avg(a.age) AS mean_age, stddev_pop(a.age) AS sd_age,
  p.target_age, p.sd, avg((a.age > p.target_age - p.sd AND a.age < p.target_age + p.sd)::INTEGER) AS in_band_share
FROM c LEFT JOIN category_profiles p USING (category) LEFT JOIN a ON a.category = c.category
GROUP BY c.category, p.target_age, p.sd""")


VIEWER_PROFILES_SQL = _sql("""
seen AS (SELECT p.user_id, p.interest, p.location, h.*, v.video_id AS known, v.category, v.country FROM people p
         LEFT JOIN watch_events h ON h.wh_user_id = p.user_id LEFT JOIN vids v ON v.video_id = h.wh_video_id),
top AS (SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) AS place
        FROM seen WHERE known IS NOT NULL GROUP BY user_id, category)
SELECT seen.user_id, count(wh_video_id) AS views, count(DISTINCT wh_video_id) AS videos,
  coalesce(sum(view_duration) FILTER (WHERE view_duration > 0), 0) AS minutes_watched,
  count(DISTINCT view_date) AS active_days, min(view_date) AS first_view, max(view_date) AS last_view,
  any_value(top.category) AS top_category,
  avg((seen.category = interest)::INTEGER) FILTER (WHERE known IS NOT NULL) AS interest_share,
  avg((country = location)::INTEGER) FILTER (WHERE known IS NOT NULL) AS home_share
FROM seen LEFT JOIN top ON top.user_id = seen.user_id AND place = 1 GROUP BY seen.user_id""")

RETENTION_BY_JOIN_MONTH_SQL = _sql("""
j AS (SELECT user_id, strftime(coalesce(try_strptime(join_date, '%Y-%m-%d %H:%M:%S'),
                                        try_strptime(join_date, '%Y-%m-%dT%H:%M:%S')), '%Y-%m') AS join_month FROM people),
a AS (SELECT DISTINCT j.*, date_trunc('month', view_date)::DATE AS m FROM j JOIN watch_events ON wh_user_id = user_id
      WHERE view_date IS NOT NULL),
n AS (SELECT join_month, count(*) AS users FROM j GROUP BY 1)
SELECT a.join_month, strftime(a.m, '%Y-%m') AS view_month, any_value(n.users) AS users, count(*) AS active_users,
  count(b.user_id) AS returning_users, count(*) / any_value(n.users) AS active_share
FROM a JOIN n ON n.join_month IS NOT DISTINCT FROM a.join_month
LEFT JOIN a b ON b.user_id = a.user_id AND b.m + INTERVAL 1 MONTH = a.m GROUP BY a.join_month, a.m""")

TRENDING_NOW_SQL = _sql("""
d AS (SELECT DISTINCT wh_user_id, wh_video_id AS v, view_date FROM watch_events WHERE view_date IS NOT NULL),
s AS (SELECT v, round(sum(0.5 ** (date_diff('day', view_date, (SELECT max(view_date) FROM d)) / 7.0)), 6) AS score
      FROM d GROUP BY v)
SELECT v AS video_id, title, score, (rank() OVER (ORDER BY score DESC))::INT AS rank
FROM s LEFT JOIN vids ON video_id = v QUALIFY rank <= 100""")
