"""Series, detectors and summaries: pandas brute force, planted anomalies, empty input."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import anomalies, filters, incidents, summaries, timeseries
from logloom.sources import tables

from .helpers import assert_same, norm, rows_of

INTERVALS = ["1h", "15min", "7h", "2D", "90s", "W", "MS", "ME"]


def _pandas_series(pdf: pd.DataFrame, interval: str, measure: str) -> list[tuple]:
    s = pdf.set_index("timestamp").sort_index()
    if measure == "count":
        out = s.resample(interval).size()
    elif measure == "bytes":
        out = s.resample(interval)["size"].sum()
    else:
        g = s.assign(e=s["status"] >= 400).resample(interval)
        out = (g["e"].sum() / g.size()).fillna(0.0)
    return [(norm(ts.to_pydatetime()), norm(float(v)) if measure == "rate" else int(v)) for ts, v in out.items()]


@pytest.fixture(scope="module")
def access_pdf(spark, sf001):
    pdf = tables.access_logs(spark, sf001).select("timestamp", "size", "status").toPandas()
    pdf["timestamp"] = pd.to_datetime(pdf["timestamp"])
    return pdf


@pytest.mark.parametrize("interval", INTERVALS)
def test_traffic_series_match_pandas_resample(spark, sf001, access_pdf, interval):
    access = tables.access_logs(spark, sf001)
    got = [tuple(norm(v) for v in r) for r in timeseries.traffic_over_time(access, interval).collect()]
    assert got == _pandas_series(access_pdf, interval, "count")


@pytest.mark.parametrize("interval", ["1h", "7h", "W"])
def test_bandwidth_and_error_rate_match_pandas(spark, sf001, access_pdf, interval):
    access = tables.access_logs(spark, sf001)
    got = [tuple(norm(v) for v in r) for r in timeseries.bandwidth_over_time(access, interval).collect()]
    assert got == _pandas_series(access_pdf, interval, "bytes")
    got = [tuple(norm(v) for v in r) for r in timeseries.error_rate_over_time(access, interval).collect()]
    assert got == _pandas_series(access_pdf, interval, "rate")


def test_errors_grid_spans_errors_only(spark, odd):
    system = tables.system_logs(spark, odd)
    pdf = system.filter("level = 'error'").select("timestamp").toPandas()
    want = [(norm(ts.to_pydatetime()), int(v)) for ts, v in pdf.set_index("timestamp").resample("15min").size().items()]
    got = [tuple(norm(v) for v in r) for r in timeseries.errors_over_time(system, "15min").collect()]
    assert got == want


def test_time_range_bounds_are_inclusive(spark, sf001):
    access = tables.access_logs(spark, sf001)
    start, end = "2026-03-05 00:00:00", "2026-03-06 12:30:00+01:00"
    got = filters.time_range(access, start, end).count()
    pdf = access.select("timestamp").toPandas()
    lo, hi = pd.Timestamp("2026-03-05 00:00:00"), pd.Timestamp("2026-03-06 11:30:00")
    assert got == int(((pdf["timestamp"] >= lo) & (pdf["timestamp"] <= hi)).sum())
    assert filters.time_range(access, None, "").count() == access.count()


def test_unsupported_interval_raises():
    for bad in ["1M", "h", "0h", "1 h", "Y"]:
        with pytest.raises(ValueError):
            timeseries.parse_interval(bad)


def _access_rows(spark, specs):
    """Made-up requests: specs are (hour, count, status, ip) on 2024-01-15 UTC, 10 seconds apart."""
    rows, i = [], 0
    base = dt.datetime(2024, 1, 15)
    for hour, count, status, ip in specs:
        for k in range(count):
            i += 1
            ts = base + dt.timedelta(hours=hour, seconds=10 * k)
            rows.append((i, ip, ts, 0, "GET", "/", status, 100, "-", "a"))
    return spark.createDataFrame(rows, schemas.ACCESS_LOGS)


# One outlier among n otherwise equal values has z = (n - 1) / sqrt(n), whatever its size.


def test_planted_traffic_spike(spark):
    access = _access_rows(spark, [(h, 4, 200, "7.7.7.7") for h in range(15)] + [(15, 64, 200, "7.7.7.7")])
    found = anomalies.traffic_spikes(access).collect()
    assert [(f["timestamp"], f["value"], f["z_score"]) for f in found] == [(dt.datetime(2024, 1, 15, 15), 64, 3.75)]
    assert found[0]["description"] == "Traffic spike: 64 requests (z=3.75)"
    assert timeseries.traffic_over_time(access).count() == 16


def test_planted_error_spike(spark):
    access = _access_rows(spark, [(h, 5, 204, "7.7.7.7") for h in range(8)] + [(8, 30, 503, "7.7.7.7")])
    found = anomalies.error_spikes(access).collect()
    assert [(f["timestamp"], f["value"], f["z_score"]) for f in found] == [(dt.datetime(2024, 1, 15, 8), 30, 2.67)]


def test_planted_suspicious_ip(spark):
    specs = [(k % 3, 3, 200, f"198.18.0.{k}") for k in range(15)] + [(2, 90, 200, "2001:db8::99")]
    found = anomalies.suspicious_ips(_access_rows(spark, specs), min_requests=50).collect()
    assert [(f["ip"], f["value"], f["z_score"], f["timestamp"]) for f in found] == [("2001:db8::99", 90, 3.75, None)]
    assert found[0]["description"] == "Suspicious IP 2001:db8::99: 90 requests (z=3.75)"


def test_constant_single_and_empty_series_find_nothing(spark):
    constant = _access_rows(spark, [(h, 10, 500, "1.1.1.1") for h in range(8)])
    single = _access_rows(spark, [(3, 10, 500, "1.1.1.1")])
    empty_access = spark.createDataFrame([], schemas.ACCESS_LOGS)
    empty_system = spark.createDataFrame([], schemas.SYSTEM_LOGS)
    for access in (constant, single, empty_access):
        assert anomalies.detect_all(access, empty_system).count() == 0
    z = anomalies.traffic_z_scores(single).collect()
    assert len(z) == 1 and z[0]["z_score"] is None
    assert all(r["z_score"] == 0.0 for r in anomalies.traffic_z_scores(constant).collect())


def test_empty_tables_summaries(spark):
    empty_access = spark.createDataFrame([], schemas.ACCESS_LOGS)
    empty_system = spark.createDataFrame([], schemas.SYSTEM_LOGS)
    assert tuple(summaries.access_summary(empty_access).collect()[0]) == (0, 0, None, None, None)
    assert tuple(summaries.system_summary(empty_system).collect()[0]) == (0, 0, 0, None, None)
    assert tuple(summaries.approx_access_summary(empty_access).collect()[0])[:2] == (0, 0)
    assert tuple(summaries.entry_counts(empty_access, empty_system).collect()[0]) == (0, 0)
    for df in (summaries.top_ips(empty_access), summaries.status_distribution(empty_access),
               timeseries.traffic_over_time(empty_access), timeseries.weekly_traffic(empty_access)):
        assert df.count() == 0


def test_approx_counts_within_five_percent(spark, tables_dir):
    access, system = tables.access_logs(spark, tables_dir), tables.system_logs(spark, tables_dir)
    exact_a = summaries.access_summary(access).collect()[0]
    approx_a = summaries.approx_access_summary(access).collect()[0]
    assert abs(approx_a["unique_ips"] - exact_a["unique_ips"]) <= 0.05 * exact_a["unique_ips"]
    assert approx_a["total"] == exact_a["total"] and approx_a["total_bytes"] == exact_a["total_bytes"]
    exact_s = summaries.system_summary(system).collect()[0]
    approx_s = summaries.approx_system_summary(system).collect()[0]
    for k in ("unique_sources", "unique_hosts"):
        assert abs(approx_s[k] - exact_s[k]) <= 0.05 * exact_s[k]


def test_limits(spark, sf001):
    access = tables.access_logs(spark, sf001)
    assert summaries.top_ips(access, None).count() == access.select("ip").distinct().count()
    assert filters.access_entries(access, limit=None).count() == access.count()
    with pytest.raises(ValueError):
        summaries.top_ips(access, -1)
    first = filters.access_entries(access, status=404, limit=3).collect()
    assert len(first) == 3 and all(r["status"] == 404 for r in first)


def test_dashboard_panels_agree_with_single_queries(spark, tables_dir):
    from logloom.operators import dashboards

    access = tables.access_logs(spark, tables_dir)
    panels = dashboards.access_panels(access)
    traffic = panels.filter("panel = 'traffic'").select("timestamp", "value")
    want = rows_of(timeseries.traffic_over_time(access).selectExpr("timestamp", "CAST(count AS DOUBLE)"))
    assert_same(rows_of(traffic), want)
    top = panels.filter("panel = 'top_ips'").select("key", "value")
    assert_same(rows_of(top), rows_of(summaries.top_ips(access).selectExpr("ip", "CAST(count AS DOUBLE)")))
    system = tables.system_logs(spark, tables_dir)
    sp = dashboards.system_panels(system)
    errors = sp.filter("panel = 'errors'").select("timestamp", "value")
    want = rows_of(timeseries.errors_over_time(system).selectExpr("timestamp", "CAST(count AS DOUBLE)"))
    assert_same(rows_of(errors), want)
    hosts = sp.filter("panel = 'summary' AND key = 'unique_hosts'").collect()[0]["value"]
    assert hosts == summaries.system_summary(system).collect()[0]["unique_hosts"]


@settings(max_examples=6, deadline=None)
@given(n=st.integers(min_value=1, max_value=90), unit=st.sampled_from(["s", "min", "h", "D"]))
def test_random_fixed_widths_match_pandas(spark, sf001, access_pdf, n, unit):
    if unit == "s":
        n *= 97  # second widths from 97 s: most do not divide a day
    interval = f"{n}{unit}"
    access = tables.access_logs(spark, sf001)
    got = [tuple(norm(v) for v in r) for r in timeseries.traffic_over_time(access, interval).collect()]
    assert got == _pandas_series(access_pdf, interval, "count")


def _requests(spark, counts, start=dt.datetime(2026, 3, 2, 5)):
    """Access rows with the given number of requests in each hour."""
    hours = spark.createDataFrame(list(enumerate(counts)), "hour int, n int").select("hour", F.explode(F.expr("array_repeat(0, n)")))
    return hours.select((F.lit(start) + F.make_dt_interval(hours="hour")).alias("timestamp"))


def test_silence_must_last_longer_than_its_limit(spark):
    day, first = dt.timedelta(days=1), dt.datetime(2026, 3, 2, 7)
    times = {"a": [0 * day, 1 * day], "B": [0 * day, 1.00001 * day], "b": [3.5 * day], None: [5 * day]}
    rows = [(1, first + t, "info", "app", "", host, None) for host, seen in times.items() for t in seen]
    found = incidents.silent_hosts(spark.createDataFrame(rows, schemas.SYSTEM_LOGS)).collect()
    assert sorted((r.host, (r.last_seen - first) / day, r.back is None, r.seconds) for r in found) == [
        ("a", 1, True, 4 * 86400), ("b", 0, False, 86400), ("b", pytest.approx(1.00001), False, 215999), ("b", 3.5, True, 129600),
    ]
