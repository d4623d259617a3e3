"""Tumbling-bucket series with every bucket between the first and last filled.

Supported intervals: ``N s``, ``N min``, ``N h`` and ``N D`` (fixed widths,
aligned to 00:00 UTC of the earliest row's day), ``W`` (Monday-Sunday weeks
labelled by the Sunday), ``MS`` (months labelled by their first day) and
``ME`` (months labelled by their last day).

Plan, in two aggregation levels:

1. Rows are counted into *grains* that every bucket is a whole number of:
   ``gcd(width, 1 day)`` seconds for fixed widths, one day for calendar
   buckets. Grains are aligned to the epoch, so this needs no statistics
   about the data and runs as one partial-plus-final hash aggregate; a hot
   hour costs one row per task before the shuffle.
2. Grains are rolled up into buckets. When the width divides a day, a
   grain *is* a bucket. Otherwise the origin (midnight of the earliest day)
   is taken from the grain table, a single-row aggregate joined by
   broadcast.

The grid is generated from the bucket range in coarse chunks that are
exploded after a repartition, so no single task builds a long array, then
unioned with the bucket measures as zero rows and summed: one more small
aggregate, no join.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .filters import Instant, time_range

DAY = 86400
MICROS = 1_000_000
GRID_CHUNK = 4096  # buckets generated per grid row before the second explode

_FIXED = re.compile(r"^([1-9][0-9]*)(s|min|h|D)$")
_UNIT_SECONDS = {"s": 1, "min": 60, "h": 3600, "D": DAY}
CALENDAR = ("W", "MS", "ME")


@dataclass(frozen=True)
class Interval:
    """A bucket width: ``seconds`` for fixed widths, or a calendar ``kind``."""

    kind: str  # "fixed", "W", "MS" or "ME"
    seconds: int = 0

    @property
    def grain(self) -> int:
        """Seconds per grain: the largest epoch-aligned unit every bucket is made of."""
        return math.gcd(self.seconds, DAY) if self.kind == "fixed" else DAY


def parse_interval(interval: str) -> Interval:
    """``"1h"``, ``"15min"``, ``"30s"``, ``"2D"``, ``"W"``, ``"MS"`` or ``"ME"``."""
    if interval in CALENDAR:
        return Interval(interval)
    m = _FIXED.match(interval or "")
    if not m:
        raise ValueError(
            f"unsupported interval {interval!r}: use N s, N min, N h, N D, W, MS or ME"
        )
    return Interval("fixed", int(m.group(1)) * _UNIT_SECONDS[m.group(2)])


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def _grain_start(ts: Column, grain: int) -> Column:
    """Epoch seconds of the grain holding ``ts``."""
    return _floor_div(F.unix_micros(ts), grain * MICROS) * F.lit(grain)


def _to_ts(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def grain_column(spec: Interval, time_col: str = "timestamp") -> Column:
    """Epoch seconds of each row's grain for ``spec`` (see the module docstring)."""
    return _grain_start(F.col(time_col), spec.grain)


def bucketize(
    df: DataFrame,
    measures: dict[str, Column],
    interval: str = "1h",
    time_col: str = "timestamp",
) -> DataFrame:
    """``(timestamp, *measures)`` per bucket, gap-filled with zeros.

    ``measures`` must be additive (counts and sums): they are summed from
    grains to buckets and empty buckets get 0. Empty input gives no rows.
    """
    spec = parse_interval(interval)
    grains = df.groupBy(grain_column(spec, time_col).alias("g")).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return from_grains(grains, list(measures), spec)


def from_grains(grains: DataFrame, names: list[str], spec: Interval) -> DataFrame:
    """Roll ``(g, *names)`` grain rows up into buckets and fill the grid."""
    if spec.kind == "fixed" and spec.seconds == spec.grain:
        buckets = grains.withColumnRenamed("g", "b")
        step = F.lit(spec.seconds).cast("bigint")
    elif spec.kind == "fixed":
        origin = grains.agg(
            _floor_div(F.min("g"), DAY).alias("day"), *[F.max(n).alias(f"_{n}") for n in names]
        ).select((F.col("day") * F.lit(DAY)).alias("origin"))
        # One row, so broadcasting it is bounded whatever the data size.
        keyed = grains.crossJoin(F.broadcast(origin)).select(
            (F.col("origin") + _floor_div(F.col("g") - F.col("origin"), spec.seconds) * F.lit(spec.seconds)).alias("b"),
            *names,
        )
        buckets = keyed.groupBy("b").agg(*[F.sum(n).alias(n) for n in names])
        step = F.lit(spec.seconds).cast("bigint")
    else:
        buckets = _calendar_buckets(grains, spec.kind, names)
        step = None
    return _fill(buckets, names, spec, step)


def _utc_date(seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds value, whatever the session zone."""
    return F.date_from_unix_date(_floor_div(seconds, DAY).cast("int"))


def _date_seconds(d: Column) -> Column:
    """Epoch seconds of 00:00 UTC on date ``d``."""
    return F.unix_date(d).cast("bigint") * F.lit(DAY)


def _calendar_label(day: Column, kind: str) -> Column:
    if kind == "W":
        return F.date_add(F.trunc(day, "week"), 6)
    if kind == "MS":
        return F.trunc(day, "month")
    return F.last_day(day)


def _calendar_buckets(grains: DataFrame, kind: str, names: list[str]) -> DataFrame:
    label = _calendar_label(_utc_date(F.col("g")), kind)
    return grains.groupBy(label.alias("label")).agg(*[F.sum(n).alias(n) for n in names]).select(
        _date_seconds(F.col("label")).alias("b"), *names
    )


def _fill(buckets: DataFrame, names: list[str], spec: Interval, step: Column | None) -> DataFrame:
    # The grid's zero rows are computed as 0 * max(measure), which keeps every
    # measure column in use on both sides of the union: both then read the
    # same ``buckets`` plan and Spark computes it once, reusing its exchange,
    # instead of pruning it into two different aggregates that each scan.
    bounds = buckets.agg(
        F.min("b").alias("lo"), F.max("b").alias("hi"), *[F.max(n).alias(f"_{n}") for n in names]
    )
    if step is not None:
        keep = [f"_{n}" for n in names]
        span = bounds.select(
            "lo", step.alias("step"), ((F.col("hi") - F.col("lo")) / step).cast("bigint").alias("last"), *keep
        )
        chunks = span.select(
            "lo", "step", "last", *keep,
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("last") / GRID_CHUNK).cast("bigint"))).alias("chunk"),
        ).repartition("chunk")
        offsets = chunks.select(
            "lo",
            "step",
            *keep,
            F.explode(
                F.sequence(
                    F.col("chunk") * GRID_CHUNK,
                    F.least(F.col("chunk") * GRID_CHUNK + (GRID_CHUNK - 1), F.col("last")),
                )
            ).alias("i"),
        )
        grid = offsets.select((F.col("lo") + F.col("i") * F.col("step")).alias("b"), *keep)
    else:
        # Calendar grids hold one row per week or month, a few thousand at most.
        keep = [f"_{n}" for n in names]
        lo, hi = _utc_date(F.col("lo")), _utc_date(F.col("hi"))
        if spec.kind == "W":
            dates = bounds.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("d"), *keep)
        else:
            months = F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))
            dates = bounds.select(F.explode(months).alias("d"), *keep)
            if spec.kind == "ME":
                dates = dates.select(F.last_day("d").alias("d"), *keep)
        grid = dates.select(_date_seconds(F.col("d")).alias("b"), *keep)
    zeros = grid.select("b", *[(F.lit(0) * F.col(f"_{n}")).cast("bigint").alias(n) for n in names])
    filled = buckets.select("b", *[F.col(n).cast("bigint").alias(n) for n in names]).unionByName(zeros)
    return filled.groupBy("b").agg(*[F.sum(n).alias(n) for n in names]).select(
        _to_ts(F.col("b")).alias("timestamp"), *names
    )


def traffic_over_time(access: DataFrame, interval: str = "1h", start: Instant = None, end: Instant = None) -> DataFrame:
    """``(timestamp, count)`` of requests per bucket."""
    series = bucketize(time_range(access, start, end), {"count": F.count(F.lit(1))}, interval)
    return series.orderBy("timestamp")


def error_rate_over_time(access: DataFrame, interval: str = "1h", start: Instant = None, end: Instant = None) -> DataFrame:
    """``(timestamp, error_rate)``: share of requests with status 400 or above; 0 for empty buckets."""
    series = bucketize(
        time_range(access, start, end),
        {"n": F.count(F.lit(1)), "errors": F.count_if(is_error_status(F.col("status")))},
        interval,
    )
    rate = F.when(F.col("n") > 0, F.col("errors") / F.col("n")).otherwise(F.lit(0.0))
    return series.select("timestamp", rate.cast("double").alias("error_rate")).orderBy("timestamp")


def bandwidth_over_time(access: DataFrame, interval: str = "1h", start: Instant = None, end: Instant = None) -> DataFrame:
    """``(timestamp, bytes)``: response bytes per bucket."""
    series = bucketize(time_range(access, start, end), {"bytes": F.sum("size")}, interval)
    return series.orderBy("timestamp")


def events_over_time(system: DataFrame, interval: str = "1h", start: Instant = None, end: Instant = None) -> DataFrame:
    """``(timestamp, count)`` of system events per bucket."""
    series = bucketize(time_range(system, start, end), {"count": F.count(F.lit(1))}, interval)
    return series.orderBy("timestamp")


def errors_over_time(system: DataFrame, interval: str = "1h", start: Instant = None, end: Instant = None) -> DataFrame:
    """``(timestamp, count)`` of events of level exactly ``error``; the grid spans the errors only."""
    errors = time_range(system, start, end).filter(F.col("level") == "error")
    return bucketize(errors, {"count": F.count(F.lit(1))}, interval).orderBy("timestamp")


def weekly_traffic(access: DataFrame) -> DataFrame:
    """Requests per Monday-Sunday week, labelled by the Sunday at 00:00 UTC."""
    return traffic_over_time(access, "W")


def is_error_status(status: Column) -> Column:
    """An HTTP error is any status of 400 or above, so 4xx counts."""
    return status >= 400
