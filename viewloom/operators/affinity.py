"""Affinity of users for videos, and the quota pick that turns it into a watch history.

A video influences a user's affinity only through its *class*: its category
(with that category's audience age profile) and its country.  A user
influences it only through the *signature* (interest, location, age).  Both
sets are bounded by the domain (categories x countries, interests x locations
x ages), not by the number of users or videos, so affinity tiers are decided
per (signature, class) and never per (user, video).  Three equi-joins build
that table: the class whose category is the user's interest (always high),
classes in the user's country, and classes foreign to the user's location.

Quota picks take, per user and tier, the first videos by id.  The ranked list
only depends on the signature and tier, so it is built once per signature
(bounded by the largest quota) and joined to users on their signature.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewloom.functions.parsing import parse_utc_timestamp
from viewloom.functions.random import normal
from viewloom.session import materialize
from viewloom.schemas import USER_LOCATIONS

TIERS = ("low", "mid", "high")
SIGNATURE = ("interest", "location", "age")
VIDEO_CLASS = ("category", "country")
JOIN_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def augment_users(users: DataFrame, quotas: DataFrame) -> DataFrame:
    """Clean users with their view quotas (null without a quota row) and parsed join time."""
    q = quotas.select("user_id", "views_req_for_user", "views_from_low", "views_from_mid",
                      "views_from_high")
    return (users.join(q, "user_id", "left")
            .select("user_id", "age", "interest", "location", "toleration_level",
                    "views_req_for_user", "views_from_low", "views_from_mid", "views_from_high",
                    parse_utc_timestamp("join_date", JOIN_DATE_FORMATS).alias("mod_join_date")))


def augment_videos(videos: DataFrame, profiles: DataFrame) -> DataFrame:
    """Clean videos with their category's audience age profile (null when absent)."""
    prof = profiles.select("category", "target_age", "sd")
    return (videos.select("video_id", "category", "country", "duration", "duration_bucket")
            .join(prof, "category", "left")
            .select("video_id", "category", "country", "duration", "duration_bucket",
                    "target_age", "sd"))


def weight_tenths() -> Column:
    """Affinity in tenths: 5 for interest = category, 4 for location = country, 1 for the age band.

    A comparison with a null adds nothing.
    """
    def part(cond: Column, tenths: int) -> Column:
        return F.when(cond, F.lit(tenths)).otherwise(F.lit(0))
    in_band = ((F.col("target_age") - F.col("sd") < F.col("age"))
               & (F.col("age") < F.col("target_age") + F.col("sd")))
    return (part(F.col("interest") == F.col("category"), 5)
            + part(F.col("location") == F.col("country"), 4) + part(in_band, 1))


def tier_of(tenths: Column) -> Column:
    """Low below 0.2, mid below 0.5, high from 0.5."""
    return (F.when(tenths < 2, F.lit("low")).when(tenths < 5, F.lit("mid"))
            .otherwise(F.lit("high")))


def video_classes(aug_videos: DataFrame) -> DataFrame:
    """One row per video class with its profile and size."""
    return aug_videos.groupBy(*VIDEO_CLASS, "target_age", "sd").agg(F.count("*").alias("videos"))


def signatures(aug_users: DataFrame) -> DataFrame:
    return aug_users.select(*SIGNATURE).distinct()


def signature_class_tiers(sigs: DataFrame, classes: DataFrame,
                          locations=USER_LOCATIONS) -> DataFrame:
    """Tier of every video class for every signature, from three equi-joins.

    Signature locations are valid user locations (cleaning guarantees it), so
    'country differs from location' is an equi-join on the exploded list of
    locations each class is foreign to.
    """
    classes = cls = materialize(classes)
    same_interest = sigs.join(cls, sigs["interest"] == cls["category"])
    same_country = sigs.join(cls, (sigs["location"] == cls["country"])
                             & (sigs["interest"] != cls["category"]))
    foreign = classes.withColumn(
        "foreign_location",
        F.explode(F.filter(F.array(*[F.lit(x) for x in locations]),
                           lambda x: x != F.col("country"))))
    other = sigs.join(foreign, (sigs["location"] == foreign["foreign_location"])
                      & (sigs["interest"] != foreign["category"])).drop("foreign_location")
    cols = [*SIGNATURE, *VIDEO_CLASS, "target_age", "sd", "videos"]
    allc = (same_interest.select(*cols).unionByName(same_country.select(*cols))
            .unionByName(other.select(*cols)))
    tenths = weight_tenths()
    return allc.withColumn("tenths", tenths).withColumn("weight_bucket", tier_of(F.col("tenths")))


def affinity_tier_counts(aug_users: DataFrame, aug_videos: DataFrame) -> DataFrame:
    """Per user and tier holding videos, the number of clean videos in that tier."""
    sct = signature_class_tiers(signatures(aug_users), video_classes(aug_videos))
    per_sig = sct.groupBy(*SIGNATURE, "weight_bucket").agg(F.sum("videos").alias("videos"))
    return (aug_users.select("user_id", *SIGNATURE)
            .join(materialize(per_sig), list(SIGNATURE))
            .select("user_id", "weight_bucket", F.col("videos").cast("bigint").alias("videos")))


def affinity_class_scores(aug_users: DataFrame, aug_videos: DataFrame) -> DataFrame:
    """Per user signature and video class: the affinity weight, its tier, and how many users and videos share it.

    This is the per-pair affinity in compact form: users of one interest, location
    and age weigh every video of a class alike.
    """
    sigs = materialize(aug_users.groupBy(*SIGNATURE).agg(F.count("*").alias("users")))
    tiers = signature_class_tiers(sigs.select(*SIGNATURE), video_classes(aug_videos))
    return (tiers.join(sigs, list(SIGNATURE))
            .select(*SIGNATURE, *VIDEO_CLASS, (F.col("tenths") / 10.0).alias("weight"), "weight_bucket", "users",
                    F.col("videos").cast("bigint").alias("videos")))


def _user_tier_quotas(aug_users: DataFrame) -> DataFrame:
    quota = F.explode(F.array(*[
        F.struct(F.lit(t).alias("weight_bucket"), F.col(f"views_from_{t}").alias("quota"))
        for t in TIERS]))
    return aug_users.select("user_id", *SIGNATURE, "toleration_level", quota.alias("q")) \
        .select("user_id", *SIGNATURE, "toleration_level", "q.weight_bucket", "q.quota")


def signature_quotas(aug_users: DataFrame) -> DataFrame:
    """Per signature, the largest quota of each tier among its own users (0 without quotas)."""
    return aug_users.groupBy(*SIGNATURE).agg(*[
        F.greatest(F.coalesce(F.max(f"views_from_{t}"), F.lit(0)), F.lit(0)).alias(f"most_{t}") for t in TIERS])


def _ranked(df: DataFrame, keys: list[str], bound: int, own: Column) -> DataFrame:
    """Number rows by video id within ``keys`` and keep the first ``own``, at most ``bound`` (a literal)."""
    w = Window.partitionBy(*keys).orderBy("video_id")
    # The literal lets Spark drop rows before the shuffle.
    return df.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= F.lit(bound)).where(F.col("pos") <= own)


def signature_pick_lists(sigs: DataFrame, aug_videos: DataFrame) -> DataFrame:
    """Per signature and tier, the first videos by id, as many as its largest quota, numbered from 1.

    ``sigs`` are ``signature_quotas``.  Every list, and every candidate of it, is
    bounded by the quotas of its own signature's users, so one huge quota lengthens
    no other lists.  Within a class only its first K videos can be among a tier's
    first K, so everything starts from per-class top lists.  Tiers by construction:

    - low: country differs from the location and category from the interest;
      independent of age, so ranked once per (interest, location);
    - mid: the location's country, category not the interest and not in the
      age band; the first 2K of the (location, age) list suffice, because the
      interest's class can remove at most K of them;
    - high: the interest's category anywhere, or the location's country with
      the category in the age band; the first K of each part suffice.
    """
    most = sigs.agg(*[F.max(f"most_{t}").alias(t) for t in TIERS]).first()
    k_low, k_mid, k_high = (int(most[t] or 0) for t in TIERS)
    video_cols = ["class_pos", "video_id", "duration", "duration_bucket"]
    by_class = Window.partitionBy(*VIDEO_CLASS).orderBy("video_id")
    class_top = materialize(
        aug_videos.withColumn("class_pos", F.row_number().over(by_class))
        .where(F.col("class_pos") <= F.lit(max(k_low, k_mid, k_high)))
        .select(*VIDEO_CLASS, "target_age", "sd", *video_cols))
    in_band = ((F.col("target_age") - F.col("sd") < F.col("age"))
               & (F.col("age") < F.col("target_age") + F.col("sd")))
    in_band = F.coalesce(in_band, F.lit(False))

    def needs(*keys: str) -> DataFrame:
        """The largest quotas of all signatures that share a ranked list."""
        return sigs.groupBy(*keys).agg(*[F.max(f"most_{t}").alias(f"need_{t}") for t in TIERS])

    def lists_of(ranked: DataFrame, keys: list[str], tier: str, place: str = "pos") -> DataFrame:
        """Each signature's part of the lists it shares with others."""
        shared = ranked.drop(*[f"need_{t}" for t in TIERS])
        return sigs.join(shared, keys).where(F.col(place) <= F.col(f"most_{tier}"))

    pairs = needs("interest", "location")
    foreign = class_top.withColumn(
        "foreign_location",
        F.explode(F.filter(F.array(*[F.lit(x) for x in USER_LOCATIONS]),
                           lambda x: x != F.col("country"))))
    low = lists_of(_ranked(pairs.join(foreign, (pairs["location"] == foreign["foreign_location"])
                                      & (pairs["interest"] != foreign["category"])
                                      & (F.col("class_pos") <= F.col("need_low"))),
                           ["interest", "location"], k_low, F.col("need_low")), ["interest", "location"], "low")

    places = needs("location", "age")
    at_home = places.join(class_top, places["location"] == class_top["country"])
    mid = lists_of(_ranked(at_home.where(~in_band & (F.col("class_pos") <= F.col("need_mid"))),
                           ["location", "age"], 2 * k_mid, 2 * F.col("need_mid")), ["location", "age"], "mid", "class_pos") \
        .where(F.col("interest") != F.col("category"))
    near = lists_of(_ranked(at_home.where(in_band & (F.col("class_pos") <= F.col("need_high"))),
                            ["location", "age"], k_high, F.col("need_high")), ["location", "age"], "high")
    interests = needs("interest")
    loved = lists_of(_ranked(interests.join(class_top, (interests["interest"] == class_top["category"])
                                            & (F.col("class_pos") <= F.col("need_high"))),
                             ["interest"], k_high, F.col("need_high")), ["interest"], "high")

    cols = [*SIGNATURE, *VIDEO_CLASS, "target_age", "sd", *video_cols]
    tiers = {"low": low.select(*cols, "most_low"), "mid": mid.select(*cols, "most_mid"),
             "high": near.select(*cols, "most_high").unionByName(loved.select(*cols, "most_high")).distinct()}
    cand = reduce(DataFrame.unionByName, [df.withColumnRenamed(f"most_{t}", "most").withColumn("weight_bucket", F.lit(t))
                                          for t, df in tiers.items()])
    return _ranked(cand, [*SIGNATURE, "weight_bucket"], max(k_low, k_mid, k_high), F.col("most")) \
        .withColumn("tenths", weight_tenths()) \
        .select(*SIGNATURE, "weight_bucket", "pos", "video_id", "tenths", "duration", "duration_bucket")


def quota_pick(aug_users: DataFrame, aug_videos: DataFrame, inclusive: bool = False) -> DataFrame:
    """Per user and tier, the first videos by id: ``quota - 1`` of them, or ``quota`` if inclusive.

    Returns user_id, video_id, weight_bucket and the video's duration,
    duration_bucket and the user's toleration_level for the view synthesis.
    """
    aug_users = materialize(aug_users.select("user_id", *SIGNATURE, "toleration_level", *[f"views_from_{t}" for t in TIERS]),
                            "users")
    lists = signature_pick_lists(materialize(signature_quotas(aug_users), "signatures"), aug_videos)
    keep = (F.col("pos") <= F.col("quota")) if inclusive else (F.col("pos") < F.col("quota"))
    joined = _user_tier_quotas(aug_users).join(materialize(lists), [*SIGNATURE, "weight_bucket"]).where(keep)
    return joined.select("user_id", "video_id", "weight_bucket", (F.col("tenths") / 10.0)
                         .alias("weight"), "duration", "duration_bucket", "toleration_level")


# Base day and offset distribution of synthetic view dates.
VIEW_DATE_BASE = dt.date(2021, 1, 20)
VIEW_DATE_MEAN_DAYS = 100.0
VIEW_DATE_SD_DAYS = 10.0
# Buckets in which tolerant users watch only a share of a video, as spelled in the raw catalog.
LONG_BUCKETS_AS_WRITTEN = ("Tiring", "Lengthy")
# The same buckets as stored after cleaning lower-cases them.
LONG_BUCKETS_CLEAN = ("tiring", "lengthy")


def view_date(seed: int = 60, base: dt.date = VIEW_DATE_BASE, mean: float = VIEW_DATE_MEAN_DAYS,
              sd: float = VIEW_DATE_SD_DAYS) -> Column:
    """``base`` plus floor(mean + sd z) days, z a standard normal fixed by seed and the pair."""
    z = normal(seed, "view_date", F.col("user_id"), F.col("video_id"))
    return F.date_add(F.lit(base), F.floor(F.lit(mean) + F.lit(sd) * z).cast("int"))


def view_duration(long_buckets=LONG_BUCKETS_AS_WRITTEN, share: float = 0.8) -> Column:
    """Minutes watched: toleration x duration for long buckets, else ``share`` x duration."""
    return (F.when(F.col("duration_bucket").isin(*long_buckets),
                   F.col("toleration_level") * F.col("duration"))
            .otherwise(F.lit(share) * F.col("duration")))


def augmented_sql(body: str) -> str:
    from viewloom.operators.cleaning import CLEAN_USERS_SQL, CLEAN_VIDEOS_SQL
    return f"""
WITH clean_users AS ({CLEAN_USERS_SQL}), clean_videos AS ({CLEAN_VIDEOS_SQL}),
augmented_users AS (
  SELECT u.user_id, u.age, u.interest, u.location, u.toleration_level, q.views_req_for_user,
    q.views_from_low, q.views_from_mid, q.views_from_high,
    coalesce(try_strptime(u.join_date, '%Y-%m-%d %H:%M:%S'),
             try_strptime(u.join_date, '%Y-%m-%dT%H:%M:%S')) AS mod_join_date
  FROM clean_users u LEFT JOIN (SELECT DISTINCT * FROM view_quotas) q ON u.user_id = q.user_id),
augmented_videos AS (
  SELECT v.video_id, v.category, v.country, v.duration, v.duration_bucket, p.target_age, p.sd
  FROM clean_videos v LEFT JOIN category_profiles p ON v.category = p.category),
scored AS (
  SELECT u.user_id, u.interest, u.location, u.age, v.video_id, u.toleration_level, v.duration, v.duration_bucket, v.category,
    v.country,
    (CASE WHEN u.interest = v.category THEN 5 ELSE 0 END
     + CASE WHEN u.location = v.country THEN 4 ELSE 0 END
     + CASE WHEN v.target_age - v.sd < u.age AND u.age < v.target_age + v.sd THEN 1 ELSE 0 END)
      AS tenths,
    u.views_from_low, u.views_from_mid, u.views_from_high
  FROM augmented_users u CROSS JOIN augmented_videos v),
tiered AS (
  SELECT *, CASE WHEN tenths < 2 THEN 'low' WHEN tenths < 5 THEN 'mid' ELSE 'high' END
      AS weight_bucket,
    CASE WHEN tenths < 2 THEN views_from_low WHEN tenths < 5 THEN views_from_mid
         ELSE views_from_high END AS views_from_bucket
  FROM scored),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, weight_bucket ORDER BY video_id) AS pos
  FROM tiered)
{body}"""


# DuckDB statements stating what the affinity and quota-pick queries return.  They
# score the full user x video product on purpose, as an independent statement of
# the class-level computation above.
AUGMENT_USERS_SQL = augmented_sql("SELECT * FROM augmented_users")
AUGMENT_VIDEOS_SQL = augmented_sql("SELECT * FROM augmented_videos")
AFFINITY_CLASS_SCORES_SQL = augmented_sql("""
SELECT interest, location, age, category, country, tenths / 10.0 AS weight, weight_bucket,
  count(DISTINCT user_id) AS users, count(DISTINCT video_id) AS videos
FROM tiered GROUP BY ALL""")
AFFINITY_TIER_COUNTS_SQL = augmented_sql(
    "SELECT user_id, weight_bucket, count(*) AS videos FROM tiered GROUP BY ALL")
QUOTA_PICK_SQL = augmented_sql(
    "SELECT user_id, video_id, weight_bucket FROM numbered WHERE pos < views_from_bucket")
QUOTA_PICK_INCLUSIVE_SQL = augmented_sql(
    "SELECT user_id, video_id, weight_bucket FROM numbered WHERE pos <= views_from_bucket")
HISTORY_VIEW_DURATION_SQL = augmented_sql("""
SELECT user_id, video_id,
  CASE WHEN duration_bucket IN ('Tiring', 'Lengthy') THEN toleration_level * duration
       ELSE 0.8 * duration END AS view_duration
FROM numbered WHERE pos < views_from_bucket""")
HISTORY_VIEW_DURATION_LONG_BUCKETS_SQL = augmented_sql("""
SELECT user_id, video_id,
  CASE WHEN duration_bucket IN ('tiring', 'lengthy') THEN toleration_level * duration
       ELSE 0.8 * duration END AS view_duration
FROM numbered WHERE pos < views_from_bucket""")
HISTORY_GENERATE_SQL = augmented_sql("""
SELECT user_id AS wh_user_id, video_id AS wh_video_id,
  CASE WHEN duration_bucket IN ('Tiring', 'Lengthy') THEN toleration_level * duration
       ELSE 0.8 * duration END AS view_duration
FROM numbered WHERE pos < views_from_bucket""")
