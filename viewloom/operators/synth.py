"""Synthesis of the seed tables: users, videos, categories, view quotas, interests and noise.

All draws come from ``viewloom.functions.random``: they are fixed by a seed and
the row's key, so outputs do not depend on partitioning and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from viewloom.functions.random import beta_half_integers, normal, uniform
from viewloom.session import materialize
from viewloom.schemas import USER_FIELDS, USER_URL_NEEDLE, VIDEO_COLUMNS, VIDEO_URL_NEEDLE
from viewloom.sources.category_feed import scan_category_feed

# Feed title left out of the category dimension (a format, not a topic).
EXCLUDED_TITLE = "Shorts"
# Audience age profile of a category: target_age = int(18 + 62 x), x ~ Beta(1.5, 4.5);
# sd ~ Normal(10, 10) clipped to [5, 30].
AGE_BASE, AGE_SPAN, AGE_BETA = 18, 62, (1.5, 4.5)
SD_MEAN, SD_SD, SD_MIN, SD_MAX = 10.0, 10.0, 5.0, 30.0


class CategoryCodeCollision(ValueError):
    """Two category titles share a four-letter code."""


def category_titles(feed: DataFrame, excluded: str = EXCLUDED_TITLE) -> DataFrame:
    """Distinct non-null feed titles (exact text) without the excluded title."""
    items = scan_category_feed(feed)
    return (items.where(F.col("title").isNotNull() & (F.col("title") != F.lit(excluded)))
            .select(F.col("title").alias("category")).distinct())


def category_dimension(feed: DataFrame, seed: int = 0) -> DataFrame:
    """Categories with code (first four letters, upper-cased) and a drawn age profile.

    Raises ``CategoryCodeCollision`` when two titles share a code; the check
    is one aggregate over the (small) title list.
    """
    cats = category_titles(feed).withColumn("cat_code", F.upper(F.substring("category", 1, 4)))
    check = cats.agg(F.count("*").alias("n"), F.count_distinct("cat_code").alias("codes")).first()
    if check["n"] != check["codes"]:
        raise CategoryCodeCollision(
            f"{check['n']} categories share {check['codes']} codes")
    x = beta_half_integers(seed, "target_age", AGE_BETA[0], AGE_BETA[1], F.col("category"))
    sd = F.lit(SD_MEAN) + F.lit(SD_SD) * normal(seed, "sd", F.col("category"))
    return cats.select(
        "category", "cat_code",
        F.floor(F.lit(AGE_BASE) + F.lit(AGE_SPAN) * x).cast("int").alias("target_age"),
        F.least(F.greatest(sd, F.lit(SD_MIN)), F.lit(SD_MAX)).alias("sd"))


def quota_split(users: DataFrame, mean: float = 100.0, seed: int = 0) -> DataFrame:
    """Per user: total = int(|N(mean, 0.05 mean)|), split into low, mid and high tiers.

    low = floor(U(0, 0.1) total), mid = floor(U(0.3, 0.4) total), high = the rest.
    """
    key = F.col("user_id")
    total = F.abs(F.lit(mean) + F.lit(0.05 * mean) * normal(seed, "quota_total", key)) \
        .cast("int")
    low_share = F.lit(0.1) * uniform(seed, "quota_low", key)
    mid_share = F.lit(0.3) + F.lit(0.1) * uniform(seed, "quota_mid", key)
    return (users.select("user_id").distinct()
            .withColumn("views_req_for_user", total)
            .withColumn("views_from_low", F.floor(low_share * F.col("views_req_for_user"))
                        .cast("int"))
            .withColumn("views_from_mid", F.floor(mid_share * F.col("views_req_for_user"))
                        .cast("int"))
            .withColumn("views_from_high", F.col("views_req_for_user") - F.col("views_from_low")
                        - F.col("views_from_mid")))


def assign_interest(users: DataFrame, profiles: DataFrame, seed: int = 0,
                    spread: float = 2.0) -> DataFrame:
    """Per user, a category whose band target_age +- spread x sd strictly contains the age.

    Drawn uniformly among fitting categories, or among all profiled categories
    when none fits.  See ``with_interest``.
    """
    return with_interest(users.select("user_id", "age"), profiles, seed, spread) \
        .select("user_id", "interest")


def with_interest(users: DataFrame, profiles: DataFrame, seed: int = 0,
                  spread: float = 2.0) -> DataFrame:
    """``users`` (with user_id and age) plus a drawn ``interest`` column.

    Bands are expanded to the whole ages they contain, so the range condition
    becomes an equi-join on age with a table of at most (categories x ages)
    rows, which is broadcast; the users are not shuffled.
    """
    lo = F.floor(F.col("target_age") - F.lit(spread) * F.col("sd")).cast("int") + 1
    hi = F.ceil(F.col("target_age") + F.lit(spread) * F.col("sd")).cast("int") - 1
    valid = profiles.where(F.col("target_age").isNotNull() & F.col("sd").isNotNull())
    by_age = (valid.select("category", F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("age"),
                           lo.alias("lo"), hi.alias("hi"))
              .where(F.col("age") <= F.col("hi"))
              .groupBy(F.col("age").alias("_fit_age"))
              .agg(F.sort_array(F.collect_set("category")).alias("_fit")))
    u = uniform(seed, "interest", F.col("user_id"))
    table = by_age
    with_fit = users.join(table, users["age"] == table["_fit_age"], "left")
    # The profile table is a fixed, small list of categories.
    all_cats = [r["category"] for r in profiles.select("category").distinct().collect()]
    all_arr = F.array(*[F.lit(c) for c in sorted(all_cats)]) if all_cats else F.array()
    pool = F.coalesce(F.col("_fit"), all_arr)
    pick = F.element_at(pool, (F.floor(u * F.size(pool)) + 1).cast("int"))
    return with_fit.select(*[users[c] for c in users.columns], pick.alias("interest"))


def _noisy(col: Column, dtype, name: str, rate: float, seed: int, key: Column) -> Column:
    hit = uniform(seed, f"noise:{name}", key) < F.lit(rate)
    kind = uniform(seed, f"noise-kind:{name}", key)
    if isinstance(dtype, NumericType):
        factor = F.floor(F.lit(1.0) + F.lit(1999.0) * uniform(seed, f"noise-mul:{name}", key))
        bad = F.when(kind < 0.5, F.lit(None)).otherwise(-factor * col).cast(dtype)
    elif isinstance(dtype, TimestampType):
        bad = F.when(kind < 0.5, F.lit(None)).otherwise(F.date_trunc("day", col))
    elif isinstance(dtype, StringType):
        if name in ("url", "user_url", "video_url"):
            bad = _elsewhere(col)
        elif name in ("posted_on", "join_date"):
            bad = F.substring(col, 1, 10)
        else:
            junk = F.substring(F.upper(F.sha2(F.concat_ws(":", F.lit(seed), key), 256)), 1, 6)
            bad = F.when(kind < 0.5, F.lit(None)).otherwise(junk)
    else:
        bad = F.lit(None).cast(dtype)
    return F.when(hit, bad).otherwise(col)


def inject_noise(df: DataFrame, key: str, rate: float = 0.007, seed: int = 0,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Corrupt each cell with probability ``rate`` by a rule for its type, key columns kept.

    Numbers become null or a large negative multiple, timestamps null or
    date-only, URLs move to another host with https, date-like text loses its
    time, other text becomes null or junk.
    """
    keep = set(keep) | {key}
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in keep:
            cols.append(c)
        else:
            cols.append(_noisy(c, field.dataType, field.name, rate, seed,
                               F.col(key).cast("string")).alias(field.name))
    return df.select(*cols)


def _hit(seed: int, name: str, key: str, rate: float) -> Column:
    return uniform(seed, f"spoil:{name}", F.col(key)) < F.lit(rate)


def _elsewhere(url: Column) -> Column:
    return F.regexp_replace(url, r"^http://[^/]+/", "https://elsewhere.example/")


def spoil_users(users: DataFrame, rate: float = 0.007, gender_rate: float = 0.01, seed: int = 0) -> DataFrame:
    """Users with flaws that user cleaning rejects, each field's drawn on its own.

    A share ``rate`` of users each lose their name, occupation or the time of their
    join date, or get an unknown place, a foreign URL or a negative level; one
    random age is negative for all who have it.
    """
    bad_age = F.floor(F.lit(18) + F.lit(43) * uniform(seed, "spoil:one_age", F.lit(0)))
    flaws = {c: F.lit(None).cast("string") for c in ("first", "last", "occupation")}
    flaws |= {c: -1 - F.col(c) for c in ("location_bias", "toleration_level")}
    flaws |= {"join_date": F.substring("join_date", 1, 10), "location": F.lit("Nowhere"), "url": _elsewhere(F.col("url"))}
    changed = {c: F.when(_hit(seed, c, "user_id", rate), bad).otherwise(F.col(c)) for c, bad in flaws.items()}
    changed["gender"] = F.when(_hit(seed, "gender", "user_id", gender_rate), F.lit("?")).otherwise(F.col("gender"))
    changed["age"] = F.when(F.col("age") == bad_age, -F.col("age")).otherwise(F.col("age"))
    return users.withColumns(changed)


def spoil_videos(videos: DataFrame, rate: float = 0.007, seed: int = 0) -> DataFrame:
    """Videos with flaws that video cleaning drops: each field but the id is null, or the URL foreign, at ``rate``."""
    abroad = F.when(_hit(seed, "abroad", "video_id", rate), _elsewhere(F.col("url"))).otherwise(F.col("url"))
    videos = videos.withColumn("url", abroad)
    return videos.select("video_id", *[F.when(~_hit(seed, c, "video_id", rate), F.col(c)).alias(c)
                                       for c in videos.columns if c != "video_id"])


# Values the table generators draw, with their probabilities.
COUNTRY_WEIGHTS = (("Canada", 0.3), ("US", 0.5), ("UK", 0.2))
GENDER_WEIGHTS = (("M", 0.49), ("F", 0.49), ("O", 0.02))
RESOLUTION_PREFERENCE_WEIGHTS = (("HD", 0.10), ("ED", 0.70), ("SD", 0.20))
# Duration buckets of generated videos: (bucket, probability, shortest, longest minutes).
DURATION_BUCKETS = (("Supershort", 0.18, 1, 5), ("Short", 0.20, 6, 10), ("Medium", 0.15, 11, 15),
                    ("Lengthy", 0.15, 16, 30), ("Tiring", 0.10, 31, 50),
                    ("supershort", 0.02, 1, 5), ("short", 0.05, 6, 10), ("medium", 0.05, 11, 15),
                    ("lengthy", 0.05, 16, 30), ("tiring", 0.05, 31, 50))
# Video resolutions, drawn uniformly.
VIDEO_RESOLUTIONS = ("144p", "240p", "360p", "480p", "720p", "1080p")
# Time ranges (inclusive start, exclusive end) of join dates and posting times.
JOIN_RANGE = ("2004-01-01", "2019-12-31")
POSTED_RANGE = ("2018-01-01", "2020-12-31")
# Age ~ Gamma(shape 15, scale 2); location bias ~ |Normal(0.3, 0.1)|; tolerance ~ Power(5).
AGE_SHAPE, AGE_SCALE = 15.0, 2.0
BIAS_MEAN, BIAS_SD = 0.3, 0.1
TOLERANCE_POWER = 5.0
# Parts that a vocabulary is numbered in.
NAME_PARTS = 1024
# Most generated rows per task, so output files stay moderate on small clusters.
ROWS_PER_SPLIT = 5_000_000


def _ids(spark, start: int, size: int, name: str) -> DataFrame:
    splits = max(spark.sparkContext.defaultParallelism, -(-size // ROWS_PER_SPLIT))
    return spark.range(start, start + size, numPartitions=splits).select(F.col("id").alias(name))


def _weighted(weights, u: Column) -> Column:
    """The value whose cumulative-probability interval contains the uniform ``u``."""
    expr, acc = None, 0.0
    for value, w in weights[:-1]:
        acc += w
        expr = F.when(u < F.lit(acc), F.lit(value)) if expr is None else \
            expr.when(u < F.lit(acc), F.lit(value))
    return expr.otherwise(F.lit(weights[-1][0]))


def _uniform_pick(values, u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.floor(u * F.lit(len(values))) + 1).cast("int"))


def _seconds_between(seed: int, name: str, key: Column, bounds) -> Column:
    lo, hi = (F.unix_seconds(F.to_timestamp(F.lit(b))) for b in bounds)
    return F.timestamp_seconds(lo + F.floor(uniform(seed, name, key) * (hi - lo)).cast("long"))


def _gamma(seed: int, name: str, shape: float, scale: float, key: Column) -> Column:
    """Gamma draw by the Wilson-Hilferty cube of a normal (close for shape >= 5)."""
    c = 1.0 / (9.0 * shape)
    z = normal(seed, name, key)
    return F.lit(shape * scale) * F.pow(F.lit(1.0 - c) + z * F.lit(c ** 0.5), F.lit(3.0))


def _name_table(names: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct non-null names numbered 0..n-1.

    Each part of the vocabulary is numbered on its own, after as many numbers as
    the parts before it hold, so no task sees the whole of it.
    """
    vocab = names.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct() \
        .withColumn("part", F.pmod(F.xxhash64("name"), F.lit(NAME_PARTS)))
    vocab = materialize(vocab)
    sizes = vocab.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("part").orderBy("name")) - 1
    return vocab.withColumn("own", own).join(starts, "part") \
        .select("name", (F.col("start") + F.col("own")).alias("i")), vocab.count()


def _draw_name(df: DataFrame, numbered: DataFrame, size: int, u: Column, out: str) -> DataFrame:
    if size == 0:
        return df.withColumn(out, F.lit(None).cast("string"))
    idx = F.least(F.floor(u * F.lit(size)).cast("long"), F.lit(size - 1))
    table = numbered.select(F.col("i").alias(f"_{out}_i"), F.col("name").alias(out))
    return df.withColumn(f"_{out}_i", idx).join(table, f"_{out}_i", "left").drop(f"_{out}_i")


def _coordinates(people: DataFrame, place: str) -> DataFrame:
    """One (lat, long) per place: that of its lowest-keyed row (one point per country)."""
    return (people.where(F.col(place).isNotNull())
            .groupBy(F.col(place).alias("place"))
            .agg(F.min_by(F.struct("lat", "long"), F.col("user_id")).alias("xy"))
            .select("place", F.col("xy.lat").alias("lat"), F.col("xy.long").alias("long")))


def synth_users(spark, size: int, names: DataFrame, profiles: DataFrame, seed: int = 0,
                start_id: int = 300000) -> DataFrame:
    """A clean-shaped user table of ``size`` rows with ids from ``start_id``.

    ``names`` (columns first, last, occupation, location, lat, long, user_id)
    supplies the names and occupations and each location's coordinates;
    ``profiles`` are the category age profiles that interests are drawn from.
    Every column is a keyed draw on the user id, so the table is generated in
    parallel over ``spark.range`` partitions at any size.  Corrupt rows are
    added separately with ``inject_noise``.
    """
    key = F.col("user_id")
    base = _ids(spark, start_id, size, "user_id")
    age = F.abs(_gamma(seed, "age", AGE_SHAPE, AGE_SCALE, key)).cast("int")
    users = base.select(
        "user_id",
        F.date_format(_seconds_between(seed, "join_date", key, JOIN_RANGE),
                      "yyyy-MM-dd HH:mm:ss").alias("join_date"),
        age.alias("age"),
        _weighted(GENDER_WEIGHTS, uniform(seed, "gender", key)).alias("gender"),
        _weighted(COUNTRY_WEIGHTS, uniform(seed, "location", key)).alias("location"),
        F.abs(F.lit(BIAS_MEAN) + F.lit(BIAS_SD) * normal(seed, "location_bias", key))
        .alias("location_bias"),
        F.pow(uniform(seed, "toleration", key), F.lit(1.0 / TOLERANCE_POWER))
        .alias("toleration_level"),
        _weighted(RESOLUTION_PREFERENCE_WEIGHTS, uniform(seed, "resolution", key))
        .alias("resolution_preference"),
        F.concat(F.lit(USER_URL_NEEDLE), key.cast("string")).alias("url"))
    for col in ("first", "last", "occupation"):
        table, n = _name_table(names, col)
        users = _draw_name(users, table, n, uniform(seed, f"name_{col}", key), col)
    coords = _coordinates(names, "location")
    users = users.join(coords, users["location"] == coords["place"], "left").drop("place")
    users = with_interest(users, profiles, seed)
    index = (F.col("user_id") - F.lit(start_id)).alias("index")
    return users.select(index, *[c for c in USER_FIELDS if c != "index"])


def as_export_lines(users: DataFrame, source_file: str = "generated-users.csv") -> DataFrame:
    """User rows as raw export lines (unquoted, comma-separated, a null as an empty field)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in USER_FIELDS]
    return users.select(F.concat_ws(",", *fields).alias("line"),
                        (F.col("index") + 2).alias("line_no"),
                        F.lit(source_file).alias("source_file"))


def synth_videos(spark, size: int, places: DataFrame, titles: DataFrame, categories: DataFrame, seed: int = 0,
                 start_id: int = 1) -> DataFrame:
    """A clean-shaped video catalog of ``size`` rows with ids from ``start_id``.

    Titles are drawn from those in ``titles`` (column title), countries carry the
    coordinates of the same location in ``places``, the
    duration is drawn within its bucket's band and the category uniformly from
    ``categories`` (column category, a small dimension).
    """
    key = F.col("video_id")
    base = _ids(spark, start_id, size, "video_id")
    bucket_weights = [(b, w) for b, w, _, _ in DURATION_BUCKETS]
    bucket = _weighted(bucket_weights, uniform(seed, "bucket", key))
    lo = _weighted([(lo_, w) for _, w, lo_, _ in DURATION_BUCKETS], uniform(seed, "bucket", key))
    hi = _weighted([(hi_, w) for _, w, _, hi_ in DURATION_BUCKETS], uniform(seed, "bucket", key))
    cats = sorted(r["category"] for r in categories.select("category").where(
        F.col("category").isNotNull()).distinct().collect())
    videos = base.select(
        "video_id",
        _weighted(COUNTRY_WEIGHTS, uniform(seed, "country", key)).alias("country"),
        bucket.alias("duration_bucket"),
        (lo.cast("int") + F.floor(uniform(seed, "duration", key) * (hi.cast("int") - lo.cast("int")
                                                                     + 1)).cast("int"))
        .alias("duration"),
        (_uniform_pick(cats, uniform(seed, "category", key)) if cats
         else F.lit(None).cast("string")).alias("category"),
        _uniform_pick(VIDEO_RESOLUTIONS, uniform(seed, "resolution", key))
        .alias("max_available_resolution"),
        _seconds_between(seed, "posted_on", key, POSTED_RANGE).alias("posted_on"),
        F.concat(F.lit(VIDEO_URL_NEEDLE + "="), key.cast("string")).alias("url"))
    table, n = _name_table(titles, "title")
    videos = _draw_name(videos, table, n, uniform(seed, "title_name", key), "title")
    coords = _coordinates(places, "location")
    videos = videos.join(coords, videos["country"] == coords["place"], "left")
    return videos.select(*VIDEO_COLUMNS)
