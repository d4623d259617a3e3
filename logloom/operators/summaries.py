"""Whole-table summaries, rankings and distributions.

Every grouped count here is a hash aggregate with a map-side partial step, so
a client or file that holds a third of all rows still costs one row per task
before the shuffle. Distinct counts are computed by grouping on the key first
and counting groups, which keeps the shuffle to one row per distinct key and
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .filters import Instant, check_limit, time_range

DEFAULT_TOP = 10

# Relative standard deviation asked of the HyperLogLog++ sketches; a 5%
# relative error is then five standard deviations away.
APPROX_RSD = 0.01


def access_summary(access: DataFrame) -> DataFrame:
    """One row: ``total, unique_ips, first_entry, last_entry, total_bytes``.

    An empty table gives 0, 0 and NULL for the rest.
    """
    per_ip = access.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
        F.sum("size").alias("bytes"),
    )
    return per_ip.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("unique_ips"),
        F.min("lo").alias("first_entry"),
        F.max("hi").alias("last_entry"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
    )


def system_summary(system: DataFrame) -> DataFrame:
    """One row: ``total, unique_sources, unique_hosts, first_entry, last_entry``.

    NULL hosts are not counted. The rows are first reduced to distinct
    ``(source, hostname)`` pairs, so the two distinct counts run over that
    small set instead of expanding the whole table.
    """
    pairs = system.groupBy("source", "hostname").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
    )
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.count_distinct("source").alias("unique_sources"),
        F.count_distinct("hostname").alias("unique_hosts"),
        F.min("lo").alias("first_entry"),
        F.max("hi").alias("last_entry"),
    )


def approx_access_summary(access: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """:func:`access_summary` with a sketch for the distinct client count.

    One pass, no shuffle of keys: each task folds its rows into a fixed-size
    HyperLogLog++ buffer.
    """
    return access.agg(
        F.count(F.lit(1)).alias("total"),
        F.approx_count_distinct("ip", rsd).alias("unique_ips"),
        F.min("timestamp").alias("first_entry"),
        F.max("timestamp").alias("last_entry"),
        F.sum("size").cast("bigint").alias("total_bytes"),
    )


def approx_system_summary(system: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """:func:`system_summary` with sketches for the distinct source and host counts."""
    return system.agg(
        F.count(F.lit(1)).alias("total"),
        F.approx_count_distinct("source", rsd).alias("unique_sources"),
        F.approx_count_distinct("hostname", rsd).alias("unique_hosts"),
        F.min("timestamp").alias("first_entry"),
        F.max("timestamp").alias("last_entry"),
    )


def entry_counts(access: DataFrame, system: DataFrame) -> DataFrame:
    """One row: ``access_entries, system_entries``, the row counts of both tables."""
    a = access.agg(F.count(F.lit(1)).alias("access_entries"))
    s = system.agg(F.count(F.lit(1)).alias("system_entries"))
    # Both sides are single-row aggregates, so the product is one row.
    return a.crossJoin(s)


def counts_by(df: DataFrame, key: str) -> DataFrame:
    """``(key, count)`` for every distinct value of ``key``, repeats included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def top_by(
    df: DataFrame, key: str, limit: int | None = DEFAULT_TOP, start: Instant = None, end: Instant = None
) -> DataFrame:
    """The ``limit`` most frequent values of ``key``, busiest first.

    Ties are broken by the key in code-point order, so the cut is exact. With
    a limit the plan is a top-k over the grouped counts, not a full sort.
    """
    limit = check_limit(limit)
    ranked = counts_by(time_range(df, start, end), key).orderBy(F.col("count").desc(), F.col(key).asc())
    return ranked if limit is None else ranked.limit(limit)


def top_ips(access: DataFrame, limit: int | None = DEFAULT_TOP, start: Instant = None, end: Instant = None) -> DataFrame:
    return top_by(access, "ip", limit, start, end)


def top_paths(access: DataFrame, limit: int | None = DEFAULT_TOP, start: Instant = None, end: Instant = None) -> DataFrame:
    return top_by(access, "path", limit, start, end)


def top_sources(system: DataFrame, limit: int | None = DEFAULT_TOP, start: Instant = None, end: Instant = None) -> DataFrame:
    return top_by(system, "source", limit, start, end)


def status_distribution(access: DataFrame, start: Instant = None, end: Instant = None) -> DataFrame:
    """``(status, count)`` by ascending status."""
    return counts_by(time_range(access, start, end), "status").orderBy("status")


def level_distribution(system: DataFrame, start: Instant = None, end: Instant = None) -> DataFrame:
    """``(level, count)``, busiest first, ties by level; levels are not folded."""
    return counts_by(time_range(system, start, end), "level").orderBy(F.col("count").desc(), F.col("level").asc())


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding towards negative infinity."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def hour_of_day(seconds: Column) -> Column:
    """Hour 0-23 of an epoch-seconds value."""
    return (F.pmod(seconds, F.lit(86400)) / F.lit(3600)).cast("int")


def epoch_seconds(ts: Column) -> Column:
    return floor_div(F.unix_micros(ts), 1_000_000)


def access_hourly_pattern(access: DataFrame, start: Instant = None, end: Instant = None) -> DataFrame:
    """``(hour, count)`` by hour of day in each request's own local time.

    Local time is the instant plus the line's ``utc_offset_sec``. Hours with
    no rows are absent.
    """
    scoped = time_range(access, start, end)
    hour = hour_of_day(epoch_seconds(F.col("timestamp")) + F.col("utc_offset_sec"))
    return scoped.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("count")).orderBy("hour")


def system_hourly_pattern(system: DataFrame, start: Instant = None, end: Instant = None) -> DataFrame:
    """``(hour, count)`` by UTC hour of day; absent hours are not filled."""
    scoped = time_range(system, start, end)
    hour = hour_of_day(epoch_seconds(F.col("timestamp")))
    return scoped.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("count")).orderBy("hour")
