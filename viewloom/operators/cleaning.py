"""Validation and cleaning of the raw user export and video catalog.

User lines are checked by an ordered list of rules.  The same rule list drives
the clean table, the quarantine of rejected lines (with the first broken rule)
and the per-rule data-quality counts, so the three can never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewloom.functions.parsing import parse_utc_timestamp, whole_number_int
from viewloom.schemas import (MAX_AGE, MAX_JOIN_YEAR, MIN_AGE, USER_FIELD_TYPES, USER_FIELDS,
                              USER_GENDERS, USER_HEADER_TOKEN, USER_LOCATIONS, USER_URL_NEEDLE,
                              VIDEO_COLUMNS, VIDEO_URL_NEEDLE)
from viewloom.sources.user_lines import field_columns, split_fields
from viewloom.sources.video_catalog import scan_videos_typed

N_USER_FIELDS = len(USER_FIELDS)


def _broken(cond: Column) -> Column:
    """A rule is broken when its condition is false or cannot be evaluated."""
    return F.coalesce(~cond, F.lit(True))


def _join_date_ok(c: Column, max_year: int) -> Column:
    parts = F.split(c, "-", -1)
    year = F.get(parts, 0).try_cast("int")
    month = F.get(parts, 1).try_cast("int")
    third = F.get(parts, 2)
    return ((F.size(parts) >= 3) & (year < max_year) & month.between(1, 12)
            & third.contains(":"))


def _unit_interval(c: Column) -> Column:
    """Whether a text is a plain decimal number in [0, 1]; type suffixes like 0.5d are no numbers."""
    plain = c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return plain & c.try_cast("double").between(0, 1)


def user_rules(max_year: int = MAX_JOIN_YEAR, locations=USER_LOCATIONS, genders=USER_GENDERS,
               url_needle: str = USER_URL_NEEDLE, min_age: int = MIN_AGE,
               max_age: int = MAX_AGE) -> list[tuple[str, Column]]:
    """Ordered (name, broken) rules over split fields; header and field count come first."""
    f = {name: F.col(name) for name in USER_FIELDS}
    non_empty = F.lit(True)
    for name in USER_FIELDS[1:]:
        non_empty = non_empty & (f[name] != F.lit(""))
    unit = _unit_interval(f["location_bias"]) & _unit_interval(f["toleration_level"])
    return [
        ("header", F.col("is_header")),
        ("field_count", F.col("n_fields") != F.lit(N_USER_FIELDS)),
        ("empty_field", _broken(non_empty)),
        ("url", _broken(f["url"].contains(url_needle))),
        ("unit_interval", _broken(unit)),
        ("location", _broken(f["location"].isin(*locations))),
        ("age", _broken(f["age"].try_cast("int").between(min_age, max_age))),
        ("join_date", _broken(_join_date_ok(f["join_date"], max_year))),
        ("gender", _broken(f["gender"].isin(*genders))),
    ]


# Names of the user rules, in the order they are checked.
USER_RULE_NAMES = ("header", "field_count", "empty_field", "url", "unit_interval", "location",
                   "age", "join_date", "gender")


def _checked_lines(lines: DataFrame, header_token: str, **rule_args) -> DataFrame:
    """Raw lines with their fields and a ``reason`` column (null for a valid line)."""
    rules = user_rules(**rule_args)
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return (split_fields(lines, header_token)
            .select("source_file", "line_no", "line", "is_header", "n_fields", *field_columns())
            .withColumn("reason", reason))


def _typed_user_columns() -> list[Column]:
    return [F.col(name).try_cast(USER_FIELD_TYPES[name]).alias(name)
            if name in USER_FIELD_TYPES else F.col(name) for name in USER_FIELDS]


def clean_users(lines: DataFrame, header_token: str = USER_HEADER_TOKEN, **rule_args) -> DataFrame:
    """Typed users from the lines that break no rule; text values are kept unchanged."""
    checked = _checked_lines(lines, header_token, **rule_args)
    return checked.where(F.col("reason").isNull()).select(*_typed_user_columns())


def user_quarantine(lines: DataFrame, header_token: str = USER_HEADER_TOKEN,
                    **rule_args) -> DataFrame:
    """Every rejected line with the first rule it breaks."""
    checked = _checked_lines(lines, header_token, **rule_args)
    return (checked.where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", "line"))


def user_rule_failures(lines: DataFrame, header_token: str = USER_HEADER_TOKEN,
                       **rule_args) -> DataFrame:
    """One row per user rule with the number of lines breaking it, each rule tested alone.

    Header lines count only as headers; rules after the field count are tested
    only on lines with exactly sixteen fields.
    """
    rules = user_rules(**rule_args)
    checked = _checked_lines(lines, header_token, **rule_args)
    not_header = ~F.col("is_header")
    full = not_header & (F.col("n_fields") == F.lit(N_USER_FIELDS))
    aggs = []
    for name, broken in rules:
        scope = {"header": F.lit(True), "field_count": not_header}.get(name, full)
        aggs.append(F.count_if(scope & broken).alias(name))
    return _unpivot_counts(checked.agg(*aggs), "users", [n for n, _ in rules])


def _unpivot_counts(one_row: DataFrame, table: str, names: list[str]) -> DataFrame:
    return (one_row.unpivot([], names, "rule", "rows_failing")
            .select(F.lit(table).alias("table_name"), "rule",
                    F.col("rows_failing").cast("bigint").alias("rows_failing")))


def clean_videos(catalog: DataFrame, url_needle: str = VIDEO_URL_NEEDLE) -> DataFrame:
    """Complete catalog rows on the site, with lower-case buckets and parsed posting times.

    A posting time that does not parse becomes null and the row stays.
    """
    complete = catalog.drop("_c0").dropna(how="any", subset=list(VIDEO_COLUMNS))
    typed = scan_videos_typed(complete)
    return (typed
            .withColumn("duration_bucket", F.lower("duration_bucket"))
            .where(F.col("url").contains(url_needle)))


def video_quarantine(catalog: DataFrame, url_needle: str = VIDEO_URL_NEEDLE) -> DataFrame:
    """Catalog rows that cleaning drops, and kept rows whose posting time did not parse."""
    any_null = F.lit(False)
    for c in VIDEO_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    posted = parse_utc_timestamp(F.col("posted_on").cast("string"))
    reason = (F.when(any_null, F.lit("null_field"))
              .when(~F.col("url").contains(url_needle), F.lit("url"))
              .when(posted.isNull(), F.lit("bad_posted_on")))
    return (catalog.select("video_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def video_rule_failures(catalog: DataFrame, url_needle: str = VIDEO_URL_NEEDLE) -> DataFrame:
    """One row per video rule with the number of catalog rows breaking it, each rule alone."""
    posted = parse_utc_timestamp(F.col("posted_on").cast("string"))
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in VIDEO_COLUMNS]
    aggs.append(F.count_if(F.col("url").isNotNull() & ~F.col("url").contains(url_needle))
                .alias("url"))
    aggs.append(F.count_if(F.col("posted_on").isNotNull() & posted.isNull()).alias("bad_posted_on"))
    names = [f"null_{c}" for c in VIDEO_COLUMNS] + ["url", "bad_posted_on"]
    return _unpivot_counts(catalog.agg(*aggs), "videos", names)


def cleaning_rule_counts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Data-quality summary over both raw tables, including rules no row breaks."""
    return user_rule_failures(lines).unionByName(video_rule_failures(catalog))


# DuckDB statements stating what the cleaning queries return, over the raw
# tables registered as views under their own names.  Tests compare the Spark
# operators above against them.

USER_LINE_REASONS_SQL = r"""
SELECT source_file, line_no, line, is_header, n, f,
  CASE
    WHEN is_header THEN 'header'
    WHEN n <> 16 THEN 'field_count'
    WHEN list_contains(f[2:16], '') THEN 'empty_field'
    WHEN NOT contains(f[16], 'http://tubeland.example/user=') THEN 'url'
    WHEN NOT coalesce(try_cast(f[12] AS DOUBLE) BETWEEN 0 AND 1
                      AND try_cast(f[13] AS DOUBLE) BETWEEN 0 AND 1, false) THEN 'unit_interval'
    WHEN f[8] NOT IN ('Canada', 'US', 'UK') THEN 'location'
    WHEN NOT coalesce(regexp_full_match(f[5], '\s*[+-]?[0-9]+\s*')
                      AND try_cast(f[5] AS INTEGER) BETWEEN 5 AND 80, false) THEN 'age'
    WHEN NOT coalesce(len(jd) >= 3
                      AND regexp_full_match(jd[1], '\s*[+-]?[0-9]+\s*')
                      AND regexp_full_match(jd[2], '\s*[+-]?[0-9]+\s*')
                      AND try_cast(jd[1] AS INTEGER) < 2020
                      AND try_cast(jd[2] AS INTEGER) BETWEEN 1 AND 12
                      AND contains(jd[3], ':'), false) THEN 'join_date'
    WHEN f[6] NOT IN ('M', 'F', 'O', 'MALE', 'Female', 'f', 'FEMALE') THEN 'gender'
  END AS reason
FROM (
  SELECT *, string_split(f[2], '-') AS jd FROM (
    SELECT source_file, line_no, line, contains(line, 'toleration_level') AS is_header,
           string_split(line, ',') AS f, len(string_split(line, ',')) AS n
    FROM (SELECT DISTINCT * FROM user_lines)))
"""

SCAN_USER_LINES_SQL = r"""
SELECT source_file, line_no, f[1] AS "index", f[2] AS join_date, f[3] AS first, f[4] AS last,
  f[5] AS age, f[6] AS gender, f[7] AS occupation, f[8] AS location, f[9] AS lat, f[10] AS long,
  f[11] AS user_id, f[12] AS location_bias, f[13] AS toleration_level,
  f[14] AS resolution_preference, f[15] AS interest, f[16] AS url
FROM (SELECT source_file, line_no, string_split(line, ',') AS f
      FROM (SELECT DISTINCT * FROM user_lines) WHERE NOT contains(line, 'toleration_level'))
"""

CLEAN_USERS_SQL = f"""
WITH checked AS ({USER_LINE_REASONS_SQL})
SELECT try_cast(f[1] AS BIGINT) AS "index", f[2] AS join_date, f[3] AS first, f[4] AS last,
  try_cast(f[5] AS INTEGER) AS age, f[6] AS gender, f[7] AS occupation, f[8] AS location,
  try_cast(f[9] AS DOUBLE) AS lat, try_cast(f[10] AS DOUBLE) AS long,
  try_cast(f[11] AS BIGINT) AS user_id, try_cast(f[12] AS DOUBLE) AS location_bias,
  try_cast(f[13] AS DOUBLE) AS toleration_level, f[14] AS resolution_preference,
  f[15] AS interest, f[16] AS url
FROM checked WHERE reason IS NULL
"""

USER_QUARANTINE_SQL = f"""
WITH checked AS ({USER_LINE_REASONS_SQL})
SELECT source_file, line_no, reason, line FROM checked WHERE reason IS NOT NULL
"""

POSTED_ON_SQL = r"""date_trunc('second', coalesce(
  try_strptime(posted_on, '%Y-%m-%d %H:%M:%S'),
  try_strptime(posted_on, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ',
                           '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S.%fZ']),
  try_strptime(posted_on, '%Y-%m-%d')))"""

SCAN_VIDEOS_TYPED_SQL = f"""
SELECT video_id, title, country, lat, long, duration_bucket,
  CASE WHEN duration = floor(duration) THEN CAST(duration AS INTEGER) END AS duration,
  category, max_available_resolution, {POSTED_ON_SQL} AS posted_on, url
FROM (SELECT DISTINCT * FROM video_catalog)
"""

CLEAN_VIDEOS_SQL = f"""
SELECT video_id, title, country, lat, long, lower(duration_bucket) AS duration_bucket,
  CASE WHEN duration = floor(duration) THEN CAST(duration AS INTEGER) END AS duration,
  category, max_available_resolution, {POSTED_ON_SQL} AS posted_on, url
FROM (SELECT DISTINCT * FROM video_catalog)
WHERE video_id IS NOT NULL AND title IS NOT NULL AND country IS NOT NULL AND lat IS NOT NULL
  AND long IS NOT NULL AND duration_bucket IS NOT NULL AND duration IS NOT NULL
  AND category IS NOT NULL AND max_available_resolution IS NOT NULL AND posted_on IS NOT NULL
  AND url IS NOT NULL AND contains(url, 'http://tubeland.example/videoId')
"""

VIDEO_QUARANTINE_SQL = f"""
SELECT video_id, reason FROM (
  SELECT video_id,
    CASE WHEN video_id IS NULL OR title IS NULL OR country IS NULL OR lat IS NULL OR long IS NULL
              OR duration_bucket IS NULL OR duration IS NULL OR category IS NULL
              OR max_available_resolution IS NULL OR posted_on IS NULL OR url IS NULL
           THEN 'null_field'
         WHEN NOT contains(url, 'http://tubeland.example/videoId') THEN 'url'
         WHEN {POSTED_ON_SQL} IS NULL THEN 'bad_posted_on' END AS reason
  FROM (SELECT DISTINCT * FROM video_catalog))
WHERE reason IS NOT NULL
"""

CLEANING_RULE_COUNTS_SQL = f"""
WITH checked AS ({USER_LINE_REASONS_SQL}),
user_counts AS (
  SELECT
    count(*) FILTER (WHERE is_header) AS header,
    count(*) FILTER (WHERE NOT is_header AND n <> 16) AS field_count,
    count(*) FILTER (WHERE NOT is_header AND n = 16 AND list_contains(f[2:16], '')) AS empty_field,
    count(*) FILTER (WHERE NOT is_header AND n = 16
                     AND NOT contains(f[16], 'http://tubeland.example/user=')) AS url,
    count(*) FILTER (WHERE NOT is_header AND n = 16
                     AND NOT coalesce(try_cast(f[12] AS DOUBLE) BETWEEN 0 AND 1
                                      AND try_cast(f[13] AS DOUBLE) BETWEEN 0 AND 1, false))
      AS unit_interval,
    count(*) FILTER (WHERE NOT is_header AND n = 16 AND f[8] NOT IN ('Canada', 'US', 'UK'))
      AS location,
    count(*) FILTER (WHERE NOT is_header AND n = 16
                     AND NOT coalesce(regexp_full_match(f[5], '\\s*[+-]?[0-9]+\\s*')
                                      AND try_cast(f[5] AS INTEGER) BETWEEN 5 AND 80, false)) AS age,
    count(*) FILTER (WHERE NOT is_header AND n = 16 AND NOT coalesce(
        len(string_split(f[2], '-')) >= 3
        AND try_cast(string_split(f[2], '-')[1] AS INTEGER) < 2020
        AND try_cast(string_split(f[2], '-')[2] AS INTEGER) BETWEEN 1 AND 12
        AND contains(string_split(f[2], '-')[3], ':'), false)) AS join_date,
    count(*) FILTER (WHERE NOT is_header AND n = 16
                     AND f[6] NOT IN ('M', 'F', 'O', 'MALE', 'Female', 'f', 'FEMALE')) AS gender
  FROM checked),
v AS (SELECT DISTINCT * FROM video_catalog),
video_counts AS (
  SELECT count(*) FILTER (WHERE video_id IS NULL) AS null_video_id,
    count(*) FILTER (WHERE title IS NULL) AS null_title,
    count(*) FILTER (WHERE country IS NULL) AS null_country,
    count(*) FILTER (WHERE lat IS NULL) AS null_lat,
    count(*) FILTER (WHERE long IS NULL) AS null_long,
    count(*) FILTER (WHERE duration_bucket IS NULL) AS null_duration_bucket,
    count(*) FILTER (WHERE duration IS NULL) AS null_duration,
    count(*) FILTER (WHERE category IS NULL) AS null_category,
    count(*) FILTER (WHERE max_available_resolution IS NULL) AS null_max_available_resolution,
    count(*) FILTER (WHERE posted_on IS NULL) AS null_posted_on,
    count(*) FILTER (WHERE url IS NULL) AS null_url,
    count(*) FILTER (WHERE url IS NOT NULL AND NOT contains(url, 'http://tubeland.example/videoId'))
      AS url,
    count(*) FILTER (WHERE posted_on IS NOT NULL AND {POSTED_ON_SQL} IS NULL) AS bad_posted_on
  FROM v)
SELECT 'users' AS table_name, rule, CAST(rows_failing AS BIGINT) AS rows_failing
FROM (UNPIVOT user_counts ON COLUMNS(*) INTO NAME rule VALUE rows_failing)
UNION ALL
SELECT 'videos', rule, CAST(rows_failing AS BIGINT)
FROM (UNPIVOT video_counts ON COLUMNS(*) INTO NAME rule VALUE rows_failing)
"""
