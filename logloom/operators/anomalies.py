"""Z-score anomaly detectors over request and event series.

A z-score compares each value of a series with the mean and the sample
standard deviation (divisor n-1) of the whole series, zero-filled buckets
included. A zero deviation gives z = 0 for every value; a single value gives
an undefined z (NULL) that never flags. The statistics are one single-row
aggregate joined back by broadcast, so the scoring never gathers the series
in one task however many buckets or clients it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .summaries import counts_by
from .timeseries import bucketize, is_error_status

DEFAULT_THRESHOLD = 2.0
DEFAULT_MIN_REQUESTS = 100
DEFAULT_INTERVAL = "1h"

# Finding types and their description templates; %d is the value, %.2f the
# rounded z, and for clients %s is the address.
TRAFFIC_SPIKE = "traffic_spike"
ERROR_SPIKE = "error_spike"
SUSPICIOUS_IP = "suspicious_ip"
SYSLOG_ERROR_SPIKE = "syslog_error_spike"
DESCRIPTIONS = {
    TRAFFIC_SPIKE: "Traffic spike: %d requests (z=%.2f)",
    ERROR_SPIKE: "Error spike: %d errors (z=%.2f)",
    SUSPICIOUS_IP: "Suspicious IP %s: %d requests (z=%.2f)",
    SYSLOG_ERROR_SPIKE: "System error spike: %d errors (z=%.2f)",
}


def z_scores(series: DataFrame, value: str, out: str = "z_score") -> DataFrame:
    """``series`` with ``out``, the z of ``value`` against all its rows."""
    stats = series.agg(
        F.avg(value).alias("_mean"),
        F.stddev_samp(value).alias("_std"),
        F.count(F.lit(1)).alias("_n"),
    )
    z = (
        F.when(F.col("_n") < 2, F.lit(None).cast("double"))
        .when(F.col("_std") == 0, F.lit(0.0))
        .otherwise((F.col(value) - F.col("_mean")) / F.col("_std"))
    )
    # The statistics are a single row: broadcasting it is bounded.
    return series.crossJoin(F.broadcast(stats)).select(*series.columns, z.alias(out))


def _findings(scored: DataFrame, kind: str, flag: Column, ts: Column, ip: Column) -> DataFrame:
    rounded = F.round(F.col("z_score"), 2)
    if kind == SUSPICIOUS_IP:
        text = F.format_string(DESCRIPTIONS[kind], F.col("ip"), F.col("value"), rounded)
    else:
        text = F.format_string(DESCRIPTIONS[kind], F.col("value"), rounded)
    return scored.filter(flag).select(
        F.lit(kind).alias("type"),
        ts.cast("timestamp").alias("timestamp"),
        ip.cast("string").alias("ip"),
        F.col("value").cast("bigint").alias("value"),
        rounded.alias("z_score"),
        text.alias("description"),
    )


def access_bucket_series(access: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Per bucket: request count and error count, gap-filled over all requests."""
    return bucketize(
        access,
        {"requests": F.count(F.lit(1)), "errors": F.count_if(is_error_status(F.col("status")))},
        interval,
    )


def _two_sided(series: DataFrame, measure: str, kind: str, threshold: float) -> DataFrame:
    scored = z_scores(series.select("timestamp", F.col(measure).alias("value")), "value")
    flag = F.abs(F.col("z_score")) > F.lit(float(threshold))
    return _findings(scored, kind, flag, F.col("timestamp"), F.lit(None))


def traffic_spikes(
    access: DataFrame, interval: str = DEFAULT_INTERVAL, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Buckets whose request count has ``|z| > threshold``; dips flag too."""
    series = bucketize(access, {"requests": F.count(F.lit(1))}, interval)
    return _two_sided(series, "requests", TRAFFIC_SPIKE, threshold)


def error_spikes(
    access: DataFrame, interval: str = DEFAULT_INTERVAL, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Buckets whose error-response count has ``|z| > threshold``; the grid spans all requests."""
    series = access_bucket_series(access, interval)
    return _two_sided(series, "errors", ERROR_SPIKE, threshold)


def syslog_error_spikes(
    system: DataFrame, interval: str = DEFAULT_INTERVAL, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Buckets whose count of level-``error`` events has ``|z| > threshold``.

    The grid spans the first to the last error only.
    """
    errors = system.filter(F.col("level") == "error")
    series = bucketize(errors, {"errors": F.count(F.lit(1))}, interval)
    return _two_sided(series, "errors", SYSLOG_ERROR_SPIKE, threshold)


def ip_request_counts(access: DataFrame) -> DataFrame:
    """``(ip, count)`` per distinct address text."""
    return counts_by(access, "ip")


def ip_request_z_scores(access: DataFrame) -> DataFrame:
    """Every client address with its request count and unrounded z."""
    return z_scores(ip_request_counts(access), "count")


def traffic_z_scores(access: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Every bucket of the request series, empty ones included, with its unrounded z."""
    series = bucketize(access, {"count": F.count(F.lit(1))}, interval)
    return z_scores(series, "count")


def suspicious_ips(
    access: DataFrame, min_requests: int = DEFAULT_MIN_REQUESTS, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Clients with ``z > threshold`` (one-sided) and at least ``min_requests`` requests.

    The statistics cover every client, including those below the minimum.
    """
    scored = z_scores(ip_request_counts(access).select("ip", F.col("count").alias("value")), "value")
    flag = (F.col("z_score") > F.lit(float(threshold))) & (F.col("value") >= F.lit(int(min_requests)))
    return _findings(scored, SUSPICIOUS_IP, flag, F.lit(None), F.col("ip"))


def access_bucket_spikes(
    access: DataFrame, interval: str = DEFAULT_INTERVAL, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Traffic and error spikes together, from one scored series.

    Both z-scores come from one statistics row, and each bucket is turned
    into its candidate findings by one generator, so the request series is
    built and scanned once for both detectors.
    """
    series = access_bucket_series(access, interval)
    stats = series.agg(
        F.avg("requests").alias("_m1"), F.stddev_samp("requests").alias("_s1"),
        F.avg("errors").alias("_m2"), F.stddev_samp("errors").alias("_s2"),
        F.count(F.lit(1)).alias("_n"),
    )

    def z(value: str, mean: str, std: str) -> Column:
        return (
            F.when(F.col("_n") < 2, F.lit(None).cast("double"))
            .when(F.col(std) == 0, F.lit(0.0))
            .otherwise((F.col(value) - F.col(mean)) / F.col(std))
        )

    # The statistics are a single row: broadcasting it is bounded.
    scored = series.crossJoin(F.broadcast(stats)).select(
        "timestamp", "requests", "errors",
        z("requests", "_m1", "_s1").alias("z1"), z("errors", "_m2", "_s2").alias("z2"),
    )
    candidates = scored.select(
        "timestamp",
        F.inline(
            F.array(
                F.struct(F.lit(TRAFFIC_SPIKE).alias("type"), F.col("requests").alias("value"), F.col("z1").alias("z_score")),
                F.struct(F.lit(ERROR_SPIKE).alias("type"), F.col("errors").alias("value"), F.col("z2").alias("z_score")),
            )
        ),
    )
    flagged = candidates.filter(F.abs(F.col("z_score")) > F.lit(float(threshold)))
    rounded = F.round(F.col("z_score"), 2)
    text = (
        F.when(F.col("type") == TRAFFIC_SPIKE, F.format_string(DESCRIPTIONS[TRAFFIC_SPIKE], F.col("value"), rounded))
        .otherwise(F.format_string(DESCRIPTIONS[ERROR_SPIKE], F.col("value"), rounded))
    )
    return flagged.select(
        "type",
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.lit(None).cast("string").alias("ip"),
        F.col("value").cast("bigint").alias("value"),
        rounded.alias("z_score"),
        text.alias("description"),
    )


def detect_all(
    access: DataFrame,
    system: DataFrame,
    interval: str = DEFAULT_INTERVAL,
    threshold: float = DEFAULT_THRESHOLD,
    min_requests: int = DEFAULT_MIN_REQUESTS,
) -> DataFrame:
    """All four detectors, their findings concatenated with duplicates kept.

    Pure: nothing is stored (see :func:`logloom.sinks.tables.write_anomalies`).
    The access table is read twice (request series, per-client counts) and
    the system table once.
    """
    parts = [
        access_bucket_spikes(access, interval, threshold),
        suspicious_ips(access, min_requests, threshold),
        syslog_error_spikes(system, interval, threshold),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*schemas.FINDING_COLUMNS)
