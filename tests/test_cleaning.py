"""Cleaning rules on hand-built boundary rows, and the cleaning queries against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same_rows
from viewloom import queries as Q
from viewloom.operators import cleaning

# A valid user export line, made up for the test; each case below changes one field.
VALID = ("7,2005-09-07 12:34:41,Brisa,Thoru,36,M,Upholsterer,UK,53.08,-1.93,300007,"
         "0.44,0.88,ED,Travel Vlogs,http://tubeland.example/user=300007")
FIELDS = VALID.split(",")


def with_field(i: int, value: str) -> str:
    f = list(FIELDS)
    f[i] = value
    return ",".join(f)


KEPT = {
    "valid": VALID,
    "empty index": with_field(0, ""),
    "bias 0": with_field(11, "0"),
    "tolerance 1": with_field(12, "1"),
    "age 5": with_field(4, "5"),
    "age 80": with_field(4, "80"),
    "last second of 2019": with_field(1, "2019-12-31 23:59:59"),
    "day unchecked": with_field(1, "2019-02-31 00:00:00"),
    "T separator": with_field(1, "2011-08-28T10:18:48"),
    "gender f": with_field(5, "f"),
    "gender FEMALE": with_field(5, "FEMALE"),
    "url after prefix": with_field(15, "x http://tubeland.example/user=300007"),
}
REJECTED = {
    "header": ",join_date,first,last,age,gender,occupation,location,lat,long,user_id,"
              "location_bias,toleration_level,resolution_preference,interest,url",
    "empty first": with_field(2, ""),
    "empty url": with_field(15, ""),
    "15 fields": ",".join(FIELDS[:15]),
    "17 fields (quoted comma)": with_field(3, '"Thoru, Jr"'),
    "empty line": "",
    "https": with_field(15, "https://tubeland.example/user=300007"),
    "other host": with_field(15, "http://elsewhere.example/user=300007"),
    "bias negative": with_field(11, "-0.01"),
    "tolerance above 1": with_field(12, "1.01"),
    "bias text": with_field(11, "abc"),
    "location lower": with_field(7, "us"),
    "location junk": with_field(7, "X9Q"),
    "location padded": with_field(7, " US"),
    "age 4": with_field(4, "4"),
    "age 81": with_field(4, "81"),
    "age negative": with_field(4, "-30"),
    "age decimal": with_field(4, "30.5"),
    "year 2020": with_field(1, "2020-01-01 00:00:00"),
    "date only": with_field(1, "2019-05-05"),
    "month 13": with_field(1, "2019-13-01 00:00:00"),
    "gender Male": with_field(5, "Male"),
    "gender m": with_field(5, "m"),
    "gender misspelt": with_field(5, "Fimale"),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("part-0.csv", i + 1, line) for i, line in enumerate([*KEPT.values(),
                                                                  *REJECTED.values()])]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_boundary_rows(lines):
    kept = {r["line_no"] for r in cleaning.user_quarantine(lines).collect()}
    n_kept = len(KEPT)
    assert kept == set(range(n_kept + 1, n_kept + len(REJECTED) + 1))
    assert cleaning.clean_users(lines).count() == n_kept


def test_first_broken_rule(lines):
    reasons = {r["line_no"]: r["reason"] for r in cleaning.user_quarantine(lines).collect()}
    by_name = dict(zip(REJECTED, range(len(KEPT) + 1, len(KEPT) + len(REJECTED) + 1)))
    assert reasons[by_name["header"]] == "header"
    assert reasons[by_name["17 fields (quoted comma)"]] == "field_count"
    assert reasons[by_name["empty line"]] == "field_count"
    assert reasons[by_name["empty first"]] == "empty_field"
    assert reasons[by_name["https"]] == "url"
    assert reasons[by_name["bias text"]] == "unit_interval"
    assert reasons[by_name["location padded"]] == "location"
    assert reasons[by_name["age decimal"]] == "age"
    assert reasons[by_name["date only"]] == "join_date"
    assert reasons[by_name["gender m"]] == "gender"


def test_values_unchanged_and_typed(lines):
    row = cleaning.clean_users(lines).where("join_date = '2005-09-07 12:34:41' AND "
                                            "`index` = 7 AND age = 36").first()
    assert row["first"] == "Brisa" and row["url"].endswith("user=300007")
    assert row["user_id"] == 300007 and row["toleration_level"] == 0.88


def test_cleaning_is_idempotent(spark, lines):
    once = cleaning.clean_users(lines)
    as_text = once.selectExpr("'again.csv' AS source_file", "CAST(`index` AS bigint) AS line_no",
                              "concat_ws(',', coalesce(CAST(`index` AS string), ''), join_date, first,"
                              " last, CAST(age AS string), gender, occupation, location,"
                              " CAST(lat AS string), CAST(long AS string), CAST(user_id AS string),"
                              " CAST(location_bias AS string), CAST(toleration_level AS string),"
                              " resolution_preference, interest, url) AS line")
    assert cleaning.clean_users(as_text).count() == once.count()


def test_rule_counts_cover_every_rule(lines):
    counts = {(r["table_name"], r["rule"]): r["rows_failing"]
              for r in cleaning.user_rule_failures(lines).collect()}
    assert set(r for _, r in counts) == set(cleaning.USER_RULE_NAMES)
    assert counts[("users", "header")] == 1
    assert counts[("users", "field_count")] == 3


def test_video_rules(spark):
    # Catalog rows made up for the test.
    base = dict(_c0=0, video_id=1, title='Tasquon "Brita", Studios', country="US", lat=1.0,
                long=2.0, duration_bucket="Tiring", duration=32.0, category="Hiking",
                max_available_resolution="720p", posted_on="2019-03-16 05:41:56",
                url="http://tubeland.example/videoId=1")
    rows = [dict(base),
            dict(base, video_id=2, posted_on="2019-03-16"),
            dict(base, video_id=3, posted_on="unknown"),
            dict(base, video_id=4, posted_on="2020-10-02T18:30:00.000Z"),
            dict(base, video_id=5, title=None),
            dict(base, video_id=6, url="http://elsewhere.example/videoId=6"),
            dict(base, video_id=7, posted_on="0000-00-00 00:00:00"),
            dict(base, video_id=8, duration=12.5)]
    schema = ("_c0 bigint, video_id bigint, title string, country string, lat double, "
              "long double, duration_bucket string, duration double, category string, "
              "max_available_resolution string, posted_on string, url string")
    cat = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    clean = {r["video_id"]: r for r in cleaning.clean_videos(cat).collect()}
    assert set(clean) == {1, 2, 3, 4, 7, 8}
    assert clean[1]["duration_bucket"] == "tiring" and clean[1]["duration"] == 32
    assert clean[1]["title"] == 'Tasquon "Brita", Studios'
    assert clean[2]["posted_on"] == dt.datetime(2019, 3, 16)
    assert clean[3]["posted_on"] is None and clean[7]["posted_on"] is None
    assert clean[4]["posted_on"] == dt.datetime(2020, 10, 2, 18, 30)
    assert clean[8]["duration"] is None
    reasons = {r["video_id"]: r["reason"] for r in cleaning.video_quarantine(cat).collect()}
    assert reasons == {3: "bad_posted_on", 5: "null_field", 6: "url", 7: "bad_posted_on"}


@pytest.mark.parametrize("name, sql", [
    ("cleaning_rule_counts", cleaning.CLEANING_RULE_COUNTS_SQL),
    ("scan_user_lines", cleaning.SCAN_USER_LINES_SQL),
    ("scan_videos_typed", cleaning.SCAN_VIDEOS_TYPED_SQL),
])
def test_against_sql(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(Q, f"q_{name}")(spark, sf001), duck_sf001, sql)


def test_quarantine_and_clean_partition_the_lines(spark, sf001):
    from viewloom.plans.inputs import Inputs
    raw = Inputs(spark, sf001).raw("user_lines")
    assert (cleaning.clean_users(raw).count() + cleaning.user_quarantine(raw).count()
            == raw.count())


def test_numbers_with_type_suffixes_are_rejected(spark):
    from viewloom.operators.cleaning import _unit_interval
    texts = spark.createDataFrame([("0.5",), ("1",), ("5e-1",), ("0.5d",), ("0.5f",), ("1.1",), ("",)], "t string")
    assert [r[0] for r in texts.select(_unit_interval(texts["t"])).collect()] == [True] * 3 + [False] * 4
