"""Writers and readers for the files exchanged between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    # Nulls are written as \N and empty text as "", so both survive a round trip.
    "nullValue": "\\N",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _replace_in_text(df: DataFrame, pattern: str, by: str) -> DataFrame:
    """``pattern`` starts with a backslash, as hardly any text does, so the others are not searched."""
    def replaced(name: str) -> Column:
        text = F.col(name)
        return F.when(text.startswith("\\"), F.regexp_replace(text, pattern, by)).otherwise(text).alias(name)
    return df.select(*[replaced(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, header: bool = True, compression: str = "none") -> None:
    """Write CSV parts with a header, replacing earlier output.

    A text that looks like the null mark gets one more backslash in front, which
    ``read_csv`` takes off again.
    """
    opts = dict(CSV_OPTIONS, header=str(header).lower(), compression=compression)
    _replace_in_text(df, r"^(\\+N)\z", r"\\$1").write.mode("overwrite").options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True,
             line_breaks: bool = True) -> DataFrame:
    """Read CSV parts written by ``write_csv`` under a declared schema.

    Quoted text may hold line breaks, so each file is read by one task.  Files that
    have none (``line_breaks=False``) are split over tasks, however large they are.
    """
    opts = dict(CSV_OPTIONS, header=str(header).lower(), mode="PERMISSIVE", multiLine=str(line_breaks).lower())
    opts.pop("emptyValue")
    return _replace_in_text(spark.read.schema(schema).options(**opts).csv(path), r"^\\(\\+N)\z", "$1")


def write_single_csv(df: DataFrame, path: str, order_cols) -> None:
    """Write a small ordered report as one CSV file with a header.

    Reports are bounded (top-k lists or one row per group of a small domain),
    so a single output task is appropriate.
    """
    (df.coalesce(1).sortWithinPartitions(*order_cols)
       .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cutting its lineage.

    Later steps then see exactly the stored rows, even if upstream input or
    randomness would evaluate differently on a retry.
    """
    write_parquet(df, path)
    return spark.read.parquet(path)
