"""Read-only jobs over a table folder: one function per query, ``(spark, tables_dir)``.

Each job reads the tables it needs from ``tables_dir`` (``<table>.parquet``
datasets), applies the library operators and returns a DataFrame; nothing is
collected to the driver. Most jobs are lazy; the dashboards and the summary
report run their one aggregation when called and return panels that read its
checkpoint. Optional parameters default to the documented values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import anomalies as det, audience, incidents
from ..operators import dashboards, filters, parsing, summaries, timeseries, traces
from ..session import configure
from ..sources import lines as line_sources
from ..sources import tables

# Syslog lines carry no year. The delivered fleet logs were written in 2026.
FLEET_SYSLOG_YEAR = 2026


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_logs(configure(spark), tables_dir)


def _system(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.system_logs(configure(spark), tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.log_lines(configure(spark), tables_dir)


# --- anomaly scores and detectors -------------------------------------------------

def ip_request_z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.ip_request_z_scores(_access(spark, tables_dir))


def traffic_z_scores(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    return det.traffic_z_scores(_access(spark, tables_dir), interval)


def traffic_spikes(spark: SparkSession, tables_dir: str, interval: str = "1h", threshold: float = 2.0) -> DataFrame:
    return det.traffic_spikes(_access(spark, tables_dir), interval, threshold)


def error_spikes(spark: SparkSession, tables_dir: str, interval: str = "1h", threshold: float = 2.0) -> DataFrame:
    return det.error_spikes(_access(spark, tables_dir), interval, threshold)


def suspicious_ips(
    spark: SparkSession, tables_dir: str, min_requests: int = 100, threshold: float = 2.0
) -> DataFrame:
    return det.suspicious_ips(_access(spark, tables_dir), min_requests, threshold)


def syslog_error_spikes(
    spark: SparkSession, tables_dir: str, interval: str = "1h", threshold: float = 2.0
) -> DataFrame:
    return det.syslog_error_spikes(_system(spark, tables_dir), interval, threshold)


def detect_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.detect_all(_access(spark, tables_dir), _system(spark, tables_dir))


# --- listings and range scopes -----------------------------------------------------

def access_entries(
    spark: SparkSession, tables_dir: str, start=None, end=None, status=None, limit=filters.DEFAULT_LIST_LIMIT
) -> DataFrame:
    return filters.access_entries(_access(spark, tables_dir), start, end, status, limit)


def system_entries(
    spark: SparkSession, tables_dir: str, start=None, end=None, level=None, source=None,
    limit=filters.DEFAULT_LIST_LIMIT,
) -> DataFrame:
    return filters.system_entries(_system(spark, tables_dir), start, end, level, source, limit)


def recent_anomalies(spark: SparkSession, tables_dir: str, limit=filters.DEFAULT_ANOMALY_LIMIT) -> DataFrame:
    return filters.recent_anomalies(tables.anomalies(configure(spark), tables_dir), limit)


def access_time_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return filters.time_range(_access(spark, tables_dir), start, end)


def system_time_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return filters.time_range(_system(spark, tables_dir), start, end)


# --- summaries, rankings, distributions -------------------------------------------

def access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.access_summary(_access(spark, tables_dir))


def system_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.system_summary(_system(spark, tables_dir))


def approx_access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_access_summary(_access(spark, tables_dir))


def approx_system_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_system_summary(_system(spark, tables_dir))


def entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.entry_counts(_access(spark, tables_dir), _system(spark, tables_dir))


def top_ips(spark: SparkSession, tables_dir: str, limit=summaries.DEFAULT_TOP, start=None, end=None) -> DataFrame:
    return summaries.top_ips(_access(spark, tables_dir), limit, start, end)


def top_paths(spark: SparkSession, tables_dir: str, limit=summaries.DEFAULT_TOP, start=None, end=None) -> DataFrame:
    return summaries.top_paths(_access(spark, tables_dir), limit, start, end)


def top_sources(spark: SparkSession, tables_dir: str, limit=summaries.DEFAULT_TOP, start=None, end=None) -> DataFrame:
    return summaries.top_sources(_system(spark, tables_dir), limit, start, end)


def status_distribution(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return summaries.status_distribution(_access(spark, tables_dir), start, end)


def level_distribution(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return summaries.level_distribution(_system(spark, tables_dir), start, end)


def access_hourly_pattern(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return summaries.access_hourly_pattern(_access(spark, tables_dir), start, end)


def system_hourly_pattern(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return summaries.system_hourly_pattern(_system(spark, tables_dir), start, end)


# --- time series -------------------------------------------------------------------

def traffic_over_time(spark: SparkSession, tables_dir: str, interval: str = "1h", start=None, end=None) -> DataFrame:
    return timeseries.traffic_over_time(_access(spark, tables_dir), interval, start, end)


def error_rate_over_time(spark: SparkSession, tables_dir: str, interval: str = "1h", start=None, end=None) -> DataFrame:
    return timeseries.error_rate_over_time(_access(spark, tables_dir), interval, start, end)


def bandwidth_over_time(spark: SparkSession, tables_dir: str, interval: str = "1h", start=None, end=None) -> DataFrame:
    return timeseries.bandwidth_over_time(_access(spark, tables_dir), interval, start, end)


def events_over_time(spark: SparkSession, tables_dir: str, interval: str = "1h", start=None, end=None) -> DataFrame:
    return timeseries.events_over_time(_system(spark, tables_dir), interval, start, end)


def errors_over_time(spark: SparkSession, tables_dir: str, interval: str = "1h", start=None, end=None) -> DataFrame:
    return timeseries.errors_over_time(_system(spark, tables_dir), interval, start, end)


def weekly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.weekly_traffic(_access(spark, tables_dir))


# --- raw lines ---------------------------------------------------------------------

def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_sources.read_log_lines(_lines(spark, tables_dir))


def parse_logs(spark: SparkSession, tables_dir: str, syslog_year: int = FLEET_SYSLOG_YEAR) -> DataFrame:
    return parsing.parse_logs(_lines(spark, tables_dir), syslog_year)


def parse_format(spark: SparkSession, tables_dir: str, fmt: str, syslog_year: int = FLEET_SYSLOG_YEAR) -> DataFrame:
    return parsing.parse_format(_lines(spark, tables_dir), fmt, syslog_year)


def parse_nginx_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "nginx_combined")


def parse_apache_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "apache_common")


def parse_apache_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "apache_error")


def parse_syslog(spark: SparkSession, tables_dir: str, syslog_year: int = FLEET_SYSLOG_YEAR) -> DataFrame:
    return parse_format(spark, tables_dir, "syslog", syslog_year)


def parse_zookeeper(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "zookeeper")


def parse_hadoop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "hadoop")


def parse_openstack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "openstack")


def parse_spark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "spark")


def parse_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "windows")


def parse_hdfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_format(spark, tables_dir, "hdfs")


def parsed_access_rows(spark: SparkSession, tables_dir: str, syslog_year: int = FLEET_SYSLOG_YEAR) -> DataFrame:
    return parsing.parsed_access_rows(_lines(spark, tables_dir), syslog_year)


def parsed_system_rows(spark: SparkSession, tables_dir: str, syslog_year: int = FLEET_SYSLOG_YEAR) -> DataFrame:
    return parsing.parsed_system_rows(_lines(spark, tables_dir), syslog_year)


def detect_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.detect_format(_lines(spark, tables_dir))


def parse_stats(spark: SparkSession, tables_dir: str, syslog_year: int = FLEET_SYSLOG_YEAR) -> DataFrame:
    return parsing.parse_stats(_lines(spark, tables_dir), syslog_year)


def rejected_lines(spark: SparkSession, tables_dir: str, syslog_year: int = FLEET_SYSLOG_YEAR) -> DataFrame:
    return parsing.rejected_lines(_lines(spark, tables_dir), syslog_year)


def traffic_from_raw_lines(
    spark: SparkSession, tables_dir: str, interval: str = "1h", syslog_year: int = FLEET_SYSLOG_YEAR
) -> DataFrame:
    """Requests per bucket straight from raw text: parse, keep access rows, bucketize."""
    access = parsing.parsed_access_rows(_lines(spark, tables_dir), syslog_year)
    return timeseries.traffic_over_time(access, interval)



# --- dashboards and report -----------------------------------------------------

def access_dashboard(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    return dashboards.access_panels(_access(spark, tables_dir), interval)


def system_dashboard(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    return dashboards.system_panels(_system(spark, tables_dir), interval)


def log_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.summary_report(_access(spark, tables_dir), _system(spark, tables_dir))


# --- investigation -----------------------------------------------------------------


def related_incidents(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    return incidents.related_incidents(_access(spark, tables_dir), _system(spark, tables_dir), threshold)


def silent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.silent_hosts(_system(spark, tables_dir))


def collect_stack_traces(spark: SparkSession, tables_dir: str, syslog_year: int = FLEET_SYSLOG_YEAR) -> DataFrame:
    return traces.collect_stack_traces(_lines(spark, tables_dir), syslog_year)


# --- audience ----------------------------------------------------------------------

def active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.active_clients(_access(spark, tables_dir))


def request_funnel(spark: SparkSession, tables_dir: str, pages: tuple[str, ...] = audience.SHOP_PAGES) -> DataFrame:
    return audience.request_funnel(_access(spark, tables_dir), pages)
