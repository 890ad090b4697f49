"""Lenient parsing of the text columns of the raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a time: plain, ISO with 'T' (optional fraction and a
# trailing 'Z'), and date only (midnight).  Anything else parses to null.
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]['Z']",
    "yyyy-MM-dd",
)


def parse_utc_timestamp(col: Column | str, formats=TIMESTAMP_FORMATS) -> Column:
    """Parse text as a UTC timestamp, truncated to the second; null when no format fits."""
    c = F.col(col) if isinstance(col, str) else col
    # The zero offset makes the result independent of the session's time zone.
    tries = [F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(f"{fmt} XXX")) for fmt in formats]
    return F.timestamp_seconds(F.unix_seconds(F.coalesce(*tries)))


def whole_number_int(col: Column | str) -> Column:
    """A double column as an int when it holds a whole number, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (c == F.floor(c)), c.try_cast("int"))
