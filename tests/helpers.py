"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from carepulse.sources.raw import TABLE_NAMES


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        # Unrounded sums of doubles differ in their last digits with the order of the rows.
        return round(value, 9 if abs(value) < 1000 else 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*TABLE_NAMES, "provider_schedules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(df.collect())


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected; "
            f"missing {missing}; unexpected {extra}")
