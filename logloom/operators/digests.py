"""Digests of web traffic: small rows of fixed size that can be merged for any period.

Counts of distinct clients, busiest clients and quantiles can't be added up from daily
results. Sketches of them can: a day is read once, and weeks or months are merged from a
few hundred kilobytes for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .timeseries import is_error_status

#: Distinct clients are off by about 0.8 percent.
CLIENT_BITS = 14
#: A client's requests are off by less than a four-thousandth of all requests of the period.
CLIENTS_TRACKED = 10_000
PERIODS = ("day", "week", "month")


def digest_columns() -> list[Column]:
    """The figures and sketches of a group of requests; they work on streams too."""
    return [
        F.count("*").alias("requests"),
        F.count_if(is_error_status(F.col("status"))).alias("errors"),
        F.sum("size").alias("bytes"),
        F.hll_sketch_agg("ip", CLIENT_BITS).alias("clients"),
        F.expr(f"approx_top_k_accumulate(ip, {CLIENTS_TRACKED})").alias("busiest"),
        F.kll_sketch_agg_bigint("size").alias("sizes"),
    ]


def daily_digests(requests: DataFrame, *keys: str) -> DataFrame:
    """One row of :func:`digest_columns` per UTC ``day`` (and ``keys``); rows without a time have no day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day")
    return requests.where("timestamp IS NOT NULL").groupBy(*keys, day).agg(*digest_columns())


def merge_digests(digests: DataFrame, periods: tuple[str, ...] = PERIODS, top: int = 10) -> DataFrame:
    """What the digests say about every day, week (from Monday) and month.

    ``clients`` estimates the distinct clients, ``median_size`` and ``p95_size`` the size of
    responses; ``busiest`` lists up to ``top`` clients with their estimated requests, most first.
    """
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start") if p != "day" else F.col("day").alias("start")) for p in periods))
    each = digests.withColumn("of", F.explode(starts)).groupBy("of.period", "of.start")
    merged = each.agg(
        *(F.sum(c).alias(c) for c in ("requests", "errors", "bytes")),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients"),
        F.kll_merge_agg_bigint("sizes").alias("sizes"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(busiest, {CLIENTS_TRACKED}), {top})").alias("busiest"),
    )
    quantile = lambda share: F.when(F.kll_sketch_get_n_bigint("sizes") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(share)))
    known = F.filter("busiest", lambda c: c["item"].isNotNull())
    ranked = F.array_sort(F.transform(known, lambda c: F.struct((-c["count"]).alias("order"), c["item"].alias("ip"))))
    busiest = F.transform(ranked, lambda c: F.struct(c["ip"].alias("ip"), (-c["order"]).alias("requests")))
    return merged.select(
        "period", "start", "requests", "errors", "bytes", "clients",
        quantile(0.5).alias("median_size"), quantile(0.95).alias("p95_size"), busiest.alias("busiest"),
    )
