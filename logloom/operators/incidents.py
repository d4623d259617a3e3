"""Periods of trouble: which ones coincide, which hours stand out from those before, and which hosts went silent."""

from __future__ import annotations

import string
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .timeseries import is_error_status

QUARTER = 900  # seconds
LEARNING_HOURS = 24


def related_incidents(access: DataFrame, system: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Incidents of web errors and those of system sources that share a quarter-hour.

    A quarter-hour is bad when its errors exceed the series' mean by more than
    ``threshold`` standard deviations, empty quarter-hours included; an incident is an
    unbroken run of bad ones. The web errors are one series and each source another.
    Only counts per quarter-hour are compared, and incidents meet by the quarter-hours
    they share, never all with all.
    """
    quarter = F.floor(F.unix_seconds("timestamp") / QUARTER).alias("quarter")
    span = access.select(quarter).union(system.select(quarter)).agg((F.max("quarter") - F.min("quarter") + 1).alias("quarters"))
    web = access.where(is_error_status(F.col("status"))).groupBy(F.lit("").alias("source"), quarter).agg(F.count("*").alias("errors"))
    broken = system.where("level = 'error'").groupBy("source", quarter).agg(F.count("*").alias("errors"))
    ours, theirs = (_incidents(counts, span, threshold) for counts in (web, broken))
    ours = ours.select("quarter", *(F.col(c).alias(f"web_{c}") for c in ("started", "ended", "errors")))
    theirs = theirs.select("quarter", "source", *(F.col(c).alias(f"source_{c}") for c in ("started", "ended", "errors")))
    pairs = ours.join(theirs, "quarter").groupBy(*ours.columns[1:], *theirs.columns[1:])
    return pairs.agg((F.count("*") * (QUARTER // 60)).alias("shared_minutes"))


def _incidents(counts: DataFrame, span: DataFrame, threshold: float) -> DataFrame:
    """Every bad quarter-hour of every source, with the incident that it belongs to."""
    total = counts.groupBy("source").agg(F.sum("errors").alias("total"), F.sum(F.col("errors") ** 2).alias("squares"))
    quarters, usual = F.col("quarters"), F.col("total") / F.col("quarters")
    spread = F.sqrt(F.greatest((F.col("squares") - F.col("total") * usual) / (quarters - 1), F.lit(0.0)))
    limits = total.crossJoin(F.broadcast(span)).where("quarters > 1").select("source", (usual + threshold * spread).alias("limit"))  # one row
    bad = counts.join(limits, "source").where("errors > limit")
    in_order = Window.partitionBy("source").orderBy("quarter")
    bad = bad.withColumn("run", F.col("quarter") - F.row_number().over(in_order))
    run = Window.partitionBy("source", "run")
    moment = lambda number: F.timestamp_seconds(number * QUARTER)
    return bad.select(
        "source", "quarter", moment(F.min("quarter").over(run)).alias("started"),
        moment(F.max("quarter").over(run) + 1).alias("ended"), F.sum("errors").over(run).alias("errors"),
    )


def hourly_errors(requests: DataFrame) -> DataFrame:
    """``timestamp`` and ``errors`` of every UTC hour with requests; works on streams too."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return requests.groupBy(hour.alias("timestamp")).agg(F.count_if(is_error_status(F.col("status"))).alias("errors"))


def error_alarms(hours: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Hours whose errors exceed what was usual in all hours before them.

    ``hours`` comes from :func:`hourly_errors`; hours without requests count as zero
    errors. ``usual`` is the mean of the earlier hours and ``z_score`` the distance from it
    in their standard deviations. The first 24 hours raise no alarm.
    """
    before = Window.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)  # a row for each hour
    passed = (F.unix_seconds("timestamp") - F.unix_seconds(F.first("timestamp").over(before))) / 3600
    total, squares = (F.sum(c.cast("decimal(18,0)")).over(before) for c in (F.col("errors"), F.col("errors") * F.col("errors")))
    known = hours.select("timestamp", "errors", passed.cast("long").alias("n"), total.alias("total"), squares.alias("squares"))
    usual, n = F.col("total").cast("double") / F.col("n"), F.col("n")
    # Whole numbers up to here, so that a constant series has a spread of exactly zero.
    spread = F.sqrt(_exact(n, "squares", "total").cast("double") / (n * (n - 1)))
    known = known.where(n >= LEARNING_HOURS).withColumn("usual", usual).withColumn("spread", spread)
    z = F.when(F.col("spread") > 0, (F.col("errors") - F.col("usual")) / F.col("spread")).otherwise(0.0)
    return known.withColumn("z", z).where(F.col("z") > threshold).select("timestamp", "errors", "usual", F.round("z", 2).alias("z_score"))


def _exact(n: Column, squares: str, total: str) -> Column:
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    return n.cast("decimal(18,0)") * whole(squares) - whole(total) * whole(total)


def silent_hosts(system: DataFrame, silence: timedelta = timedelta(hours=24)) -> DataFrame:
    """``host``, ``last_seen``, ``back`` and ``seconds`` of every stretch longer than ``silence`` without an event.

    Hosts that never came back have no ``back``; their silence lasts up to the latest row
    of the table, whichever host it is from. Host names differ by more than the case of
    A-Z; rows without one belong to no host. No silence fits between two events of the same
    period of that length, so only each period's first and last event are compared, and a
    host with very many events costs no more than others.
    """
    longest = silence // timedelta(microseconds=1)
    time = F.unix_micros("timestamp")
    host = F.translate("hostname", string.ascii_uppercase, string.ascii_lowercase).alias("host")
    periods = system.where("hostname IS NOT NULL AND timestamp IS NOT NULL").groupBy(host, F.floor(time / longest).alias("period"))
    seen = periods.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last_seen"))
    back = F.lead("first").over(Window.partitionBy("host").orderBy("period")).alias("back")
    latest = system.agg(F.max("timestamp").alias("latest"))
    stretches = seen.select("host", "last_seen", back).crossJoin(F.broadcast(latest))  # a single row
    lasted = F.unix_micros(F.coalesce("back", "latest")) - F.unix_micros("last_seen")
    return stretches.where(lasted > longest).select("host", "last_seen", "back", F.floor(lasted / 1_000_000).alias("seconds"))
