"""Typed reading of the raw video catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewloom.functions.parsing import parse_utc_timestamp, whole_number_int
from viewloom.schemas import CATALOG_SCHEMA, CLEAN_VIDEO_SCHEMA


def scan_videos_typed(catalog: DataFrame) -> DataFrame:
    """Every catalog row under the declared video schema; values that do not convert become null.

    ``_c0`` (a file row number) is dropped; the bucket keeps its spelling.
    """
    casts = {
        "duration": whole_number_int(F.col("duration").cast("double")),
        "posted_on": parse_utc_timestamp(F.col("posted_on").cast("string")),
    }
    cols = []
    for field in CLEAN_VIDEO_SCHEMA.fields:
        expr = casts.get(field.name, F.col(field.name).cast(field.dataType))
        cols.append(expr.alias(field.name))
    return catalog.select(*cols)


def read_catalog_csv(spark, path: str, line_breaks: bool = False) -> DataFrame:
    """Read catalog CSV files of other programs, where an empty field is a null.

    The first, unnamed column is the export's row number (``_c0``).  Values that
    do not fit the declared type become null.  Each row is one line, so large files are
    read by several tasks; ``line_breaks`` allows breaks in quoted text, at one task a file.
    """
    return (spark.read.schema(CATALOG_SCHEMA)
            .options(header="true", quote='"', escape='"', multiLine=str(line_breaks).lower(), mode="PERMISSIVE")
            .csv(path))
