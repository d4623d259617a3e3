"""Range scopes and ordered listings over the stored tables.

A missing, empty or zero bound means "no bound", both bounds are inclusive
and compared as instants, and predicates are ANDed. When a table carries the
``event_date`` partition column (a UTC date), the range is also stated on it so that
Parquet partition pruning skips whole days before any file is opened.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Instant = Union[None, str, int, datetime, date]

DEFAULT_LIST_LIMIT = 10000
DEFAULT_ANOMALY_LIMIT = 50


def _absent(value: object) -> bool:
    return value is None or value == "" or value == 0


def instant(value: Instant) -> datetime | None:
    """A bound as an instant in UTC, or None when it means no bound.

    Strings are ISO-8601 instants. An offset is honoured; without one, strings, dates
    and ``datetime`` values mean UTC, whatever the session's time zone.
    """
    if _absent(value):
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    elif not isinstance(value, datetime):
        raise TypeError(f"unsupported time bound {value!r}")
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)


def _literal(moment: datetime) -> Column:
    return F.timestamp_micros(F.lit((moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))


def check_limit(limit: int | None) -> int | None:
    if limit is not None and limit < 0:
        raise ValueError("limit must be zero or positive, or None for no limit")
    return limit


def time_range(df: DataFrame, start: Instant = None, end: Instant = None, column: str = "timestamp") -> DataFrame:
    """Rows whose ``column`` lies in the inclusive range; unordered, unlimited."""
    lo, hi = instant(start), instant(end)
    dated = column == "timestamp" and "event_date" in df.columns
    if lo is not None:
        df = df.filter(F.col(column) >= _literal(lo))
        df = df.filter(F.col("event_date") >= F.lit(lo.date())) if dated else df
    if hi is not None:
        df = df.filter(F.col(column) <= _literal(hi))
        df = df.filter(F.col("event_date") <= F.lit(hi.date())) if dated else df
    return df


def _ordered(df: DataFrame, limit: int | None) -> DataFrame:
    ordered = df.orderBy(F.col("timestamp").asc(), F.col("id").asc())
    limit = check_limit(limit)
    return ordered if limit is None else ordered.limit(limit)


def access_entries(
    access: DataFrame,
    start: Instant = None,
    end: Instant = None,
    status: int | None = None,
    limit: int | None = DEFAULT_LIST_LIMIT,
) -> DataFrame:
    """Access rows in range with an optional exact status, oldest first, up to ``limit``.

    With a limit this is a top-k (each task keeps its best ``limit`` rows), so
    no full sort of the table happens.
    """
    df = time_range(access, start, end)
    if not _absent(status):
        df = df.filter(F.col("status") == int(status))
    return _ordered(df, limit)


def system_entries(
    system: DataFrame,
    start: Instant = None,
    end: Instant = None,
    level: str | None = None,
    source: str | None = None,
    limit: int | None = DEFAULT_LIST_LIMIT,
) -> DataFrame:
    """System rows in range with optional exact level and source, oldest first, up to ``limit``."""
    df = time_range(system, start, end)
    if level:
        df = df.filter(F.col("level") == level)
    if source:
        df = df.filter(F.col("source") == source)
    return _ordered(df, limit)


def recent_anomalies(anomalies: DataFrame, limit: int | None = DEFAULT_ANOMALY_LIMIT) -> DataFrame:
    """The latest stored findings, newest first, ties by larger id first."""
    ordered = anomalies.orderBy(F.col("detected_at").desc(), F.col("id").desc())
    limit = check_limit(limit)
    return ordered if limit is None else ordered.limit(limit)
