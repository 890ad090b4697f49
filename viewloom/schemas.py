"""Declared schemas and fixed vocabularies of the data model."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# Field names of a raw user export line, in file order.
USER_FIELDS = (
    "index", "join_date", "first", "last", "age", "gender", "occupation", "location",
    "lat", "long", "user_id", "location_bias", "toleration_level",
    "resolution_preference", "interest", "url",
)

# Types of the clean user table, by field name (text fields stay strings).
USER_FIELD_TYPES = {
    "index": "bigint", "age": "int", "lat": "double", "long": "double",
    "user_id": "bigint", "location_bias": "double", "toleration_level": "double",
}

CLEAN_USER_SCHEMA = StructType([
    StructField(name, {"bigint": LongType(), "int": IntegerType(), "double": DoubleType()}
                .get(USER_FIELD_TYPES.get(name, ""), StringType()))
    for name in USER_FIELDS
])

CLEAN_VIDEO_SCHEMA = StructType([
    StructField("video_id", LongType()),
    StructField("title", StringType()),
    StructField("country", StringType()),
    StructField("lat", DoubleType()),
    StructField("long", DoubleType()),
    StructField("duration_bucket", StringType()),
    StructField("duration", IntegerType()),
    StructField("category", StringType()),
    StructField("max_available_resolution", StringType()),
    StructField("posted_on", TimestampType()),
    StructField("url", StringType()),
])

VIDEO_COLUMNS = tuple(f.name for f in CLEAN_VIDEO_SCHEMA.fields)

# The raw catalog: as the clean one, but with a row number and with posting times and durations as delivered.
CATALOG_SCHEMA = StructType([StructField("_c0", LongType())] + [
    StructField(f.name, {"posted_on": StringType(), "duration": DoubleType()}.get(f.name, f.dataType))
    for f in CLEAN_VIDEO_SCHEMA.fields])

QUOTA_SCHEMA = StructType([StructField("_c0", LongType()), StructField("user_id", LongType())] + [
    StructField(f"views_{part}", IntegerType()) for part in ("req_for_user", "from_low", "from_mid", "from_high")])

# A document of the category feed.
FEED_SCHEMA = ("kind string, etag string, items array<struct<kind string, etag string, id string, "
               "snippet struct<channelId string, title string, assignable boolean>>>")

HISTORY_SCHEMA = StructType([
    StructField("wh_user_id", LongType()),
    StructField("wh_video_id", LongType()),
    StructField("view_date", DateType()),
    StructField("view_duration", DoubleType()),
    StructField("logged_at", TimestampType()),
])

CATEGORY_ITEM_SCHEMA = StructType([
    StructField("doc_etag", StringType()),
    StructField("item_position", IntegerType()),
    StructField("item_id", StringType()),
    StructField("title", StringType()),
    StructField("assignable", BooleanType()),
])

# Marker that only the header line of a user export contains.
USER_HEADER_TOKEN = "toleration_level"
# Site URL prefixes that valid users and videos carry.
USER_URL_NEEDLE = "http://tubeland.example/user="
VIDEO_URL_NEEDLE = "http://tubeland.example/videoId"
# Valid user locations, case-sensitive.
USER_LOCATIONS = ("Canada", "US", "UK")
# Gender spellings accepted by user cleaning, unchanged.
USER_GENDERS = ("M", "F", "O", "MALE", "Female", "f", "FEMALE")
# Age limits of a valid user, inclusive.
MIN_AGE, MAX_AGE = 5, 80
# A valid join date lies before this year.
MAX_JOIN_YEAR = 2020
# Video features of the watch model.
MODEL_FEATURES = ("country", "duration_bucket", "category", "max_available_resolution")
# Videos posted at or before this epoch second train the model; later ones test it.
TRAIN_CUTOFF_EPOCH = 1600000000
