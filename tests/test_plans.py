"""Physical plans: JVM-only expressions, pushed filters, pruned columns, narrow parsing."""

from __future__ import annotations

import inspect

import pytest

from logloom.functions.patterns import JAVA_PATTERNS
from logloom.operators import anomalies, filters, parsing, summaries
from logloom.plans import queries
from logloom.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


READ_QUERIES = [
    name for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_") and name != "parse_format"
]


@pytest.mark.parametrize("name", READ_QUERIES)
def test_no_python_in_plans(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_time_range_pushes_filters_and_prunes(spark, sf001):
    access = tables.access_logs(spark, sf001)
    scoped = filters.time_range(access, "2026-03-05", "2026-03-06").select("ip")
    plan = _plan(scoped)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "ReadSchema: struct<ip:string,timestamp:timestamp>" in plan


def test_summary_reads_only_needed_columns(spark, sf001):
    plan = _plan(summaries.access_summary(tables.access_logs(spark, sf001)))
    assert "ReadSchema: struct<ip:string,timestamp:timestamp,size:bigint>" in plan


def test_parse_is_narrow_and_runs_each_pattern_once(spark, sf001):
    raw = tables.read_table(spark, sf001, "log_lines")
    parsed = parsing.parse_logs(raw, 2026)
    assert "Exchange" not in _plan(parsed)
    optimized = _optimized(parsed)
    for fmt, pattern in JAVA_PATTERNS.items():
        assert optimized.count(pattern + "(?s:.*)") == 1, fmt


def test_filter_on_parsed_kind_is_not_copied_into_classifier(spark, sf001):
    raw = tables.read_table(spark, sf001, "log_lines")
    optimized = _optimized(parsing.parsed_system_rows(raw, 2026))
    for pattern in JAVA_PATTERNS.values():
        assert optimized.count(pattern + "(?s:.*)") <= 1


def test_z_scores_broadcast_one_row_no_global_window(spark, sf001):
    plan = _plan(anomalies.ip_request_z_scores(tables.access_logs(spark, sf001)))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan
    assert "Window" not in plan


def test_topk_is_take_ordered(spark, sf001):
    plan = _plan(summaries.top_ips(tables.access_logs(spark, sf001)))
    assert "TakeOrderedAndProject" in plan


def test_dashboard_panels_read_the_checkpointed_aggregate(spark, sf001):
    from logloom.operators import dashboards

    panels = dashboards.access_panels(tables.access_logs(spark, sf001))
    # Only the clients, who may be many, are counted from the table itself.
    scans = [line for line in _plan(panels).splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<ip:string>" in scan for scan in scans)
