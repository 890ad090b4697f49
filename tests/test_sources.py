"""Scans and sinks: raw-line splitting, the category feed, CSV round trips, snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

import datetime as dt

from tests.helpers import assert_same_rows, norm_rows
from viewloom import queries as Q
from viewloom.plans.storage import csv_round_trip
from viewloom.session import run_folder
from viewloom.sources.category_feed import SCAN_CATEGORY_FEED_SQL, scan_category_feed
from viewloom.sources.files import snapshot
from viewloom.sources.user_lines import scan_user_lines
from viewloom.schemas import CLEAN_VIDEO_SCHEMA


def test_scan_user_lines_odd_lines(spark):
    # Raw lines made up for the test.
    lines = spark.createDataFrame(
        [("f.csv", 1, ",join_date,first,toleration_level"), ("f.csv", 2, ""),
         ("f.csv", 3, "1,2,3"), ("f.csv", 4, ",".join(str(i) for i in range(20)))],
        "source_file string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in scan_user_lines(lines).collect()}
    assert set(rows) == {2, 3, 4}
    assert rows[2]["index"] == "" and rows[2]["join_date"] is None
    assert rows[3]["last"] is None and rows[3]["first"] == "3"
    assert rows[4]["url"] == "15"


def test_category_feed(spark, sf001, duck_sf001):
    assert_same_rows(Q.q_scan_category_feed(spark, sf001), duck_sf001, SCAN_CATEGORY_FEED_SQL)
    feed = spark.read.parquet(f"{sf001}/category_feed.parquet")
    items = scan_category_feed(feed)
    assert items.where("item_position < 1").count() == 0


def test_csv_round_trip_of_awkward_text(spark):
    # Video rows made up for the test: commas, quotes, newline, accents, long text, nulls.
    rows = [(1, 'A, "quoted" title', "US", 1.0, 2.0, "short", 7, "Café Culture", "720p",
             dt.datetime(2019, 1, 2, 3, 4, 5), "http://tubeland.example/videoId=1"),
            (2, "line\nbreak é ü " + "x" * 5000, "UK", -1.5, 0.0, "tiring", 40, "Hiking",
             "144p", None, "http://tubeland.example/videoId=2"),
            (3, "", "Canada", 0.0, 0.0, "medium", 12, "Yoga", "1080p",
             dt.datetime(2020, 9, 13, 12, 26, 40), "http://tubeland.example/videoId=3")]
    videos = spark.createDataFrame(rows, CLEAN_VIDEO_SCHEMA)
    back = csv_round_trip(spark, videos, run_folder(spark, "test_csv"))
    assert norm_rows(back.collect()) == norm_rows(videos.collect())


def test_sink_csv_roundtrip_query(spark, sf001):
    from viewloom.plans.inputs import Inputs
    want = norm_rows(Inputs(spark, sf001).videos.collect())
    assert norm_rows(Q.q_sink_csv_roundtrip(spark, sf001).collect()) == want


def test_snapshot_reads_back_same_rows(spark):
    df = spark.range(0, 1000).selectExpr("id AS user_id")
    path = run_folder(spark, "test_snapshot")
    stored = snapshot(spark, df, path)
    assert sorted(r[0] for r in stored.collect()) == list(range(1000))
    assert spark.read.parquet(path).count() == 1000


def test_read_text_export_numbers_lines_across_blocks(spark, tmp_path):
    from viewloom.sources.user_lines import read_text_export
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        # Export lines made up for the test, long enough to span several read blocks.
        for name, n in (("a.csv", 900), ("b.csv", 7)):
            (tmp_path / name).write_text("".join(f"{i},{'x' * 30}\n" for i in range(1, n + 1)))
        rows = read_text_export(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 907
    assert all(int(r["line"].split(",")[0]) == r["line_no"] for r in rows)


def test_read_catalog_csv(spark, tmp_path):
    from viewloom.sources.video_catalog import read_catalog_csv, scan_videos_typed
    # A catalog export made up for the test, with a quoted comma and an unparsable time.
    (tmp_path / "v.csv").write_text(
        ",video_id,title,country,lat,long,duration_bucket,duration,category,"
        "max_available_resolution,posted_on,url\n"
        '0,1,"Quillby Marvels, Inc",US,38.44,-97.12,Short,7.0,Magic Tricks,1080p,'
        "2020-10-02 18:30:00,http://tubeland.example/videoId=1\n"
        "1,2,Plain,UK,1,2,tiring,,Hiking,240p,unknown,http://tubeland.example/videoId=2\n")
    rows = {r["video_id"]: r for r in scan_videos_typed(read_catalog_csv(spark, str(tmp_path)))
            .collect()}
    assert rows[1]["title"] == "Quillby Marvels, Inc" and rows[1]["duration"] == 7
    assert rows[2]["duration"] is None and rows[2]["posted_on"] is None


def test_csv_keeps_blanks_around_text(spark, tmp_path):
    from viewloom.sources.files import read_csv, write_csv
    df = spark.createDataFrame([(1, "  two spaces "), (2, "\ttab"), (3, ""), (4, None),
                                (5, "\\N"), (6, "\\\\N")], "id int, title string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())


def test_posting_times_are_utc_in_any_session(spark):
    from viewloom.functions.parsing import parse_utc_timestamp
    texts = spark.createDataFrame([("2020-09-13 12:26:40",), ("2020-09-13T12:26:40.000Z",), ("2020-09-13",),
                                   ("unknown",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in texts.select(F.unix_seconds(parse_utc_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1600000000, 1600000000, 1599955200, None]


def test_one_large_csv_file_is_read_by_several_tasks(spark, sf001, tmp_path):
    from viewloom.schemas import CATALOG_SCHEMA
    from viewloom.sources.files import read_csv, write_csv
    from viewloom.sources.video_catalog import read_catalog_csv
    catalog = spark.read.parquet(f"{sf001}/video_catalog.parquet").select(*CATALOG_SCHEMA.names)
    path = str(tmp_path / "catalog")
    write_csv(catalog.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = read_csv(spark, path, CATALOG_SCHEMA, line_breaks=False)
        assert got.rdd.getNumPartitions() > 2 and read_catalog_csv(spark, path).rdd.getNumPartitions() > 2
        assert sorted(got.collect(), key=str) == sorted(catalog.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
