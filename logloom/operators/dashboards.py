"""All panels of a dashboard or report from few aggregation passes per table.

The groupings whose keys are few (status, level, hour, time grain, nothing) come
from one ``GROUPING SETS`` aggregate with a map-side partial step. It is
checkpointed to the shared checkpoint folder, and the panels read it there instead
of scanning the table again; calling a panel function runs that one job. Clients,
paths, sources and hosts may be as many as the rows: they are counted when the
result is read, and only the ranked ones and their number leave the aggregation.

Dashboards come out in a long layout, ``(panel, key, timestamp, value)``;
the summary report as text, ``(section, item, value)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .summaries import epoch_seconds, hour_of_day
from .timeseries import from_grains, grain_column, is_error_status, parse_interval

DASHBOARD_TOP = 10
REPORT_TOP = 5

PANEL_COLUMNS = ["panel", "key", "timestamp", "value"]
REPORT_COLUMNS = ["section", "item", "value"]


def _grouping_ids(columns: list[str], sets: list[list[str]]) -> list[int]:
    """``grouping_id()`` of each set: bit set for every column not grouped, first column highest."""
    n = len(columns)
    return [sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in s) for s in sets]


def _panel(df: DataFrame, panel: str, key: Column | None, ts: Column | None, value: Column) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        (key if key is not None else F.lit(None)).cast("string").alias("key"),
        (ts if ts is not None else F.lit(None)).cast("timestamp").alias("timestamp"),
        value.cast("double").alias("value"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _counted(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def _ranked(df: DataFrame, key: str, top: int | None) -> DataFrame:
    ranked = df.orderBy(F.col("n").desc(), F.col(key).asc())
    return ranked if top is None else ranked.limit(top)


def _local_hour(access: DataFrame) -> Column:
    return hour_of_day(epoch_seconds(F.col("timestamp")) + F.col("utc_offset_sec"))


def access_panels(access: DataFrame, interval: str = "1h", top: int = DASHBOARD_TOP) -> DataFrame:
    """Summary, top clients, status counts, local-hour pattern and the traffic,
    error-rate and bandwidth series of the access table."""
    spec = parse_interval(interval)
    cols = ["status", "hour", "g"]
    sets = [["status"], ["hour"], ["g"], []]
    by_status, by_hour, by_grain, overall = _grouping_ids(cols, sets)
    base = access.select(
        "status", "size", "timestamp",
        _local_hour(access).alias("hour"),
        grain_column(spec).alias("g"),
    )
    agg = base.groupingSets(sets, *cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("size").alias("bytes"),
        F.count_if(is_error_status(F.col("status"))).alias("errors"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
        F.grouping_id().alias("gid"),
    ).checkpoint(eager=True)
    total = agg.filter(F.col("gid") == overall).filter(F.col("n") > 0)
    ips = _counted(access, "ip")
    series = from_grains(
        agg.filter(F.col("gid") == by_grain).select("g", F.col("n").alias("requests"), "errors", "bytes"),
        ["requests", "errors", "bytes"],
        spec,
    )
    rate = F.when(F.col("requests") > 0, F.col("errors") / F.col("requests")).otherwise(F.lit(0.0))
    return _union(
        [
            _panel(total, "summary", F.lit("total"), None, F.col("n")),
            _panel(ips.agg(F.count(F.lit(1)).alias("u")).filter(F.col("u") > 0), "summary", F.lit("unique_ips"), None, F.col("u")),
            _panel(total, "summary", F.lit("first_entry"), F.col("lo"), F.lit(None)),
            _panel(total, "summary", F.lit("last_entry"), F.col("hi"), F.lit(None)),
            _panel(total, "summary", F.lit("total_bytes"), None, F.col("bytes")),
            _panel(_ranked(ips, "ip", top), "top_ips", F.col("ip"), None, F.col("n")),
            _panel(agg.filter(F.col("gid") == by_status), "status", F.col("status"), None, F.col("n")),
            _panel(agg.filter(F.col("gid") == by_hour), "hourly_pattern", F.col("hour"), None, F.col("n")),
            _panel(series, "traffic", None, F.col("timestamp"), F.col("requests")),
            _panel(series, "error_rate", None, F.col("timestamp"), rate),
            _panel(series, "bandwidth", None, F.col("timestamp"), F.col("bytes")),
        ]
    )


def system_panels(system: DataFrame, interval: str = "1h", top: int = DASHBOARD_TOP) -> DataFrame:
    """Summary, top sources, level counts, hourly pattern and the event and
    error series of the system table."""
    spec = parse_interval(interval)
    cols = ["level", "hour", "g"]
    sets = [["level"], ["hour"], ["g"], []]
    by_level, by_hour, by_grain, overall = _grouping_ids(cols, sets)
    base = system.select(
        "level", "timestamp",
        hour_of_day(epoch_seconds(F.col("timestamp"))).alias("hour"),
        grain_column(spec).alias("g"),
    )
    agg = base.groupingSets(sets, *cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("level") == "error").alias("errors"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
        F.grouping_id().alias("gid"),
    ).checkpoint(eager=True)
    total = agg.filter(F.col("gid") == overall).filter(F.col("n") > 0)
    sources = _counted(system, "source")
    hosts = _counted(system.filter(F.col("hostname").isNotNull()), "hostname")
    grains = agg.filter(F.col("gid") == by_grain)
    events = from_grains(grains.select("g", "n"), ["n"], spec)
    # The error series spans the first to the last error only.
    errors = from_grains(grains.filter(F.col("errors") > 0).select("g", "errors"), ["errors"], spec)
    return _union(
        [
            _panel(total, "summary", F.lit("total"), None, F.col("n")),
            _panel(sources.agg(F.count(F.lit(1)).alias("u")).crossJoin(total.select()), "summary",
                   F.lit("unique_sources"), None, F.col("u")),
            _panel(hosts.agg(F.count(F.lit(1)).alias("u")).crossJoin(total.select()), "summary",
                   F.lit("unique_hosts"), None, F.col("u")),
            _panel(total, "summary", F.lit("first_entry"), F.col("lo"), F.lit(None)),
            _panel(total, "summary", F.lit("last_entry"), F.col("hi"), F.lit(None)),
            _panel(_ranked(sources, "source", top), "top_sources", F.col("source"), None, F.col("n")),
            _panel(agg.filter(F.col("gid") == by_level), "levels", F.col("level"), None, F.col("n")),
            _panel(agg.filter(F.col("gid") == by_hour), "hourly_pattern", F.col("hour"), None, F.col("n")),
            _panel(events, "events", None, F.col("timestamp"), F.col("n")),
            _panel(errors, "errors", None, F.col("timestamp"), F.col("errors")),
        ]
    )


def _text(value: Column) -> Column:
    return value.cast("string")


def _time_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def _rows(df: DataFrame, section: str, item: Column, value: Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), value.alias("value"))


def summary_report(access: DataFrame, system: DataFrame, top: int = REPORT_TOP) -> DataFrame:
    """Totals, top clients, paths and sources, status and level counts and hourly patterns, as text.

    Sections of a table appear only when it has rows.
    """
    a_cols = ["status", "hour"]
    a_sets = [["status"], ["hour"], []]
    a_status, a_hour, a_all = _grouping_ids(a_cols, a_sets)
    a = access.select("status", "size", "timestamp", _local_hour(access).alias("hour"))
    a_agg = a.groupingSets(a_sets, *a_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"),
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"), F.grouping_id().alias("gid"),
    ).checkpoint(eager=True)
    a_total = a_agg.filter((F.col("gid") == a_all) & (F.col("n") > 0))
    a_ips = _counted(access, "ip")
    a_unique = a_ips.agg(F.count(F.lit(1)).alias("u")).crossJoin(a_total.select())

    s_cols = ["level", "hour"]
    s_sets = [["level"], ["hour"], []]
    s_level, s_hour, s_all = _grouping_ids(s_cols, s_sets)
    s = system.select("level", "timestamp",
                      hour_of_day(epoch_seconds(F.col("timestamp"))).alias("hour"))
    s_agg = s.groupingSets(s_sets, *s_cols).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
        F.grouping_id().alias("gid"),
    ).checkpoint(eager=True)
    s_total = s_agg.filter((F.col("gid") == s_all) & (F.col("n") > 0))
    s_sources = _counted(system, "source")
    s_hosts = _counted(system.filter(F.col("hostname").isNotNull()), "hostname")
    s_unique_sources = s_sources.agg(F.count(F.lit(1)).alias("u")).crossJoin(s_total.select())
    s_unique_hosts = s_hosts.agg(F.count(F.lit(1)).alias("u")).crossJoin(s_total.select())

    return _union(
        [
            _rows(a_total, "access", F.lit("total"), _text(F.col("n"))),
            _rows(a_unique, "access", F.lit("unique_ips"), _text(F.col("u"))),
            _rows(a_total, "access", F.lit("first_entry"), _time_text(F.col("lo"))),
            _rows(a_total, "access", F.lit("last_entry"), _time_text(F.col("hi"))),
            _rows(a_total, "access", F.lit("total_bytes"), _text(F.col("bytes"))),
            _rows(_ranked(a_ips, "ip", top), "top_ips", F.col("ip"), _text(F.col("n"))),
            _rows(_ranked(_counted(access, "path"), "path", top), "top_paths", F.col("path"), _text(F.col("n"))),
            _rows(a_agg.filter(F.col("gid") == a_status), "status", F.col("status"), _text(F.col("n"))),
            _rows(a_agg.filter(F.col("gid") == a_hour), "access_hours", F.col("hour"), _text(F.col("n"))),
            _rows(s_total, "system", F.lit("total"), _text(F.col("n"))),
            _rows(s_unique_sources, "system", F.lit("unique_sources"), _text(F.col("u"))),
            _rows(s_unique_hosts, "system", F.lit("unique_hosts"), _text(F.col("u"))),
            _rows(s_total, "system", F.lit("first_entry"), _time_text(F.col("lo"))),
            _rows(s_total, "system", F.lit("last_entry"), _time_text(F.col("hi"))),
            _rows(s_agg.filter(F.col("gid") == s_level), "levels", F.col("level"), _text(F.col("n"))),
            _rows(_ranked(s_sources, "source", top), "top_sources", F.col("source"), _text(F.col("n"))),
            _rows(s_agg.filter(F.col("gid") == s_hour), "system_hours", F.col("hour"), _text(F.col("n"))),
        ]
    )
