"""Row normalization for comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm_rows(rows):
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(df, con, sql):
    got = norm_rows(df.collect())
    want = norm_rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def local_path(path: str) -> str:
    """A ``file:`` path as Python opens it."""
    return path.removeprefix("file:")
