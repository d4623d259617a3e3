"""Result comparison for tests: rows as multisets, instants in UTC, floats to 9 digits."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return norm(value.item())
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_rows(tables_dir: str, sql: str, tables=("access_logs", "system_logs", "anomalies", "log_lines")) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(actual: Counter, expected: Counter, limit: int = 5) -> None:
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    raise AssertionError(
        f"rows differ: {sum(actual.values())} actual vs {sum(expected.values())} expected\n"
        f"missing: {missing}\nextra: {extra}"
    )
