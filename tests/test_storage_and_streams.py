"""Stored tables and streams: appends, ids, reset, loads, restart and replay."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import anomalies as detectors
from logloom.operators import parsing
from logloom.operators.filters import time_range
from logloom.plans import loads
from logloom.sinks import tables as sinks
from logloom.sinks.ids import reserve_ids
from logloom.sources import tables
from logloom.streaming import jobs as streams

from .helpers import assert_same, rows_of

YEAR = 2026


def test_append_twice_keeps_every_row_twice(spark, odd, scratch):
    access = tables.access_logs(spark, odd)
    loc = f"{scratch}/access"
    sinks.write_access(access, loc)
    sinks.write_access(access, loc)
    back = tables.read_stored(spark, loc, "access_logs").select(*schemas.ACCESS_COLUMNS)
    want = Counter({k: 2 * v for k, v in rows_of(access).items()})
    assert_same(rows_of(back), want)


def test_new_ids_are_dense_and_continue(spark, sf0001, scratch):
    system = tables.system_logs(spark, sf0001).repartition(5)
    loc = f"{scratch}/system"
    sinks.append_with_new_ids(spark, system, loc, "system_logs")
    sinks.append_with_new_ids(spark, system, loc, "system_logs")
    ids = [r["id"] for r in tables.read_stored(spark, loc, "system_logs").select("id").collect()]
    n = system.count()
    assert sorted(ids) == list(range(1, 2 * n + 1))


def test_appends_keep_rows_that_shuffles_deal_differently(spark, scratch):
    """Adaptive execution may merge partitions in another way each time a plan runs."""
    rows = spark.range(10_000).select(
        F.lit("10.0.0.1").alias("ip"), F.timestamp_seconds(F.col("id") * 60).alias("timestamp"), F.lit(0).alias("utc_offset_sec"),
        F.lit("GET").alias("method"), F.concat(F.lit("/"), F.col("id")).alias("path"), F.lit(200).alias("status"),
        F.lit(1).alias("size"), F.lit("-").alias("referer"), F.lit("-").alias("user_agent"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "2k")
        for _ in range(2):
            sinks.append_with_new_ids(spark, rows.distinct(), f"{scratch}/a", "access_logs")
    finally:
        spark.conf.set(size, before)
    stored = tables.read_stored(spark, f"{scratch}/a", "access_logs")
    assert stored.groupBy("path").count().where("count = 2").count() == 10_000
    assert stored.select("id").distinct().count() == 20_000


def test_loads_at_the_same_time_share_no_ids(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        firsts = list(pool.map(lambda _: reserve_ids(spark, f"{scratch}/t", 10), range(24)))
    assert all(b - a >= 10 for a, b in zip(sorted(firsts), sorted(firsts)[1:]))


def test_ids_go_on_after_given_ones(spark, sf0001, scratch):
    access = tables.access_logs(spark, sf0001)
    sinks.write_access(access, f"{scratch}/a")
    load = sinks.append_with_new_ids(spark, access.limit(5), f"{scratch}/a", "access_logs")
    stored = tables.read_stored(spark, f"{scratch}/a", "access_logs")
    last = access.agg(F.max("id")).first()[0]
    assert sorted(r.id for r in stored.where(F.col("load_id") == load).collect()) == [last + k for k in range(1, 6)]


def test_files_are_few_and_sorted_by_time(spark, sf001, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    access = tables.access_logs(spark, sf001)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        sinks.write_access(access.repartition(20), f"{scratch}/a")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    stored = tables.read_stored(spark, f"{scratch}/a", "access_logs")
    assert stored.where(F.col("event_date") != F.to_date("timestamp")).count() == 0
    files = defaultdict(list)
    for folder, _, names in os.walk(f"{scratch}/a/"):
        for name in names:
            if name.endswith(".parquet") and "event_date=" in folder:
                files[folder].append(pq.ParquetFile(f"{folder}/{name}").read(["timestamp"]).column(0).to_pylist())
    days = access.select(F.to_date("timestamp")).distinct().count()
    assert len(files) == days and sum(map(len, files.values())) <= days + 20
    assert all(times == sorted(times) for day in files.values() for times in day)


def _staging_folders(spark):
    from logloom.session import checkpoint_root

    root = checkpoint_root(spark).replace("file:", "")
    return {n for n in os.listdir(root) if "staged-lines" in n} if os.path.isdir(root) else set()


def test_ingest_stores_parsed_rows_and_reports_stats(spark, sf0001, scratch):
    lines = tables.log_lines(spark, sf0001)
    a_loc, s_loc = f"{scratch}/a", f"{scratch}/s"
    before = _staging_folders(spark)
    stats = loads.ingest_logs(spark, lines, a_loc, s_loc, YEAR)
    assert _staging_folders(spark) == before
    assert_same(rows_of(stats), rows_of(parsing.parse_stats(lines, YEAR)))
    loads.ingest_logs(spark, lines, a_loc, s_loc, YEAR)
    stored_a = tables.read_stored(spark, a_loc, "access_logs")
    stored_s = tables.read_stored(spark, s_loc, "system_logs")
    parsed_a = parsing.parsed_access_rows(lines, YEAR)
    cols = ["ip", "timestamp", "utc_offset_sec", "method", "path", "status", "size", "referer", "user_agent"]
    assert_same(rows_of(stored_a.select(*cols)), Counter({k: 2 * v for k, v in rows_of(parsed_a.select(*cols)).items()}))
    assert stored_s.count() == 2 * parsing.parsed_system_rows(lines, YEAR).count()
    for stored in (stored_a, stored_s):
        assert stored.select("id").distinct().count() == stored.count()


def test_upload_one_file_and_reject_empty(spark, sf0001, scratch):
    lines = tables.log_lines(spark, sf0001)
    file = "edge-01/access.log"
    out = loads.upload_log_file(spark, lines, file, f"{scratch}/a", f"{scratch}/s", YEAR).collect()[0]
    parsed = parsing.parse_logs(lines.filter(F.col("file") == file), YEAR)
    assert out["loaded"] == parsed.count() == out["access_rows"] + out["system_rows"]
    # Made-up junk file for the test: nothing in it parses.
    junk = spark.createDataFrame([("junk.log", 1, "not a log line", dt.datetime(2026, 3, 2))], schemas.LOG_LINES)
    with pytest.raises(ValueError, match="No valid entries found"):
        loads.upload_log_file(spark, junk, "junk.log", f"{scratch}/a2", f"{scratch}/s2", YEAR)
    assert not os.path.exists(f"{scratch}/a2/load_id=")


def test_reset_tables_empties_and_creates(spark, sf0001, scratch):
    locs = {t: f"{scratch}/{t}" for t in sinks.TABLES}
    sinks.write_access(tables.access_logs(spark, sf0001), locs["access_logs"])
    for _ in range(2):
        out = {r["table"]: r["rows"] for r in sinks.reset_tables(spark, locs).collect()}
        assert out == {"access_logs": 0, "system_logs": 0, "anomalies": 0}
    assert tables.read_stored(spark, locs["system_logs"], "system_logs").schema == tables.STORED_SCHEMAS["system_logs"]


def test_reset_tables_keep_their_columns(spark, sf0001, scratch):
    locs = {t: f"{scratch}/{t}" for t in sinks.TABLES}
    sinks.write_system(tables.system_logs(spark, sf0001), locs["system_logs"])
    sinks.reset_tables(spark, locs)
    for table, location in locs.items():
        back = spark.read.parquet(location)
        assert back.count() == 0
        assert back.columns[: len(schemas.TABLE_SCHEMAS[table])] == schemas.TABLE_SCHEMAS[table].names
    sinks.write_system(tables.system_logs(spark, sf0001), locs["system_logs"])
    assert spark.read.parquet(locs["system_logs"]).count() == tables.system_logs(spark, sf0001).count()


def test_detected_anomalies_are_added_to_the_history(spark, sf001, scratch):
    access, system = tables.access_logs(spark, sf001), tables.system_logs(spark, sf001)
    findings = detectors.detect_all(access, system)
    columns = ["type", "timestamp", "ip", "description", "value", "z_score"]
    sinks.write_anomalies(spark, findings, f"{scratch}/anomalies")
    history = rows_of(tables.read_stored(spark, f"{scratch}/anomalies", "anomalies"))
    load = sinks.write_anomalies(spark, findings, f"{scratch}/anomalies")
    stored = tables.read_stored(spark, f"{scratch}/anomalies", "anomalies")
    assert_same(rows_of(stored.where(F.col("load_id") == load).select(columns)), rows_of(findings.select(columns)))
    assert_same(rows_of(stored.where(F.col("load_id") != load)), history)


def test_write_anomalies_stamps_and_numbers(spark, sf0001, scratch):
    loc = f"{scratch}/anomalies"
    history = tables.anomalies(spark, sf0001)
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    sinks.write_anomalies(spark, history, loc)
    sinks.write_anomalies(spark, history, loc)
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    back = tables.read_stored(spark, loc, "anomalies").collect()
    assert len(back) == 2 * history.count()
    assert len({r["id"] for r in back}) == len(back)
    assert all(before - dt.timedelta(seconds=1) <= r["detected_at"] <= after for r in back)


def _split_lines(spark, tables_dir, folder, parts=3):
    """Write log_lines as ``parts`` files; returns their paths in arrival order."""
    lines = tables.log_lines(spark, tables_dir).withColumn("_p", F.abs(F.hash("file", "line_no")) % parts)
    paths = []
    for p in range(parts):
        path = f"{folder}/part-{p}"
        lines.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(path, source):
    # Make one prepared file visible to the stream source.
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))


def test_stream_logs_equals_batch_across_restarts(spark, sf0001, scratch):
    parts = _split_lines(spark, sf0001, f"{scratch}/prepared")
    source = f"{scratch}/incoming"
    os.makedirs(source)
    for i, part in enumerate(parts):
        _arrive(part, source)
        q = streams.start_stream_logs(spark, source, f"{scratch}/sink", f"{scratch}/ck", syslog_year=YEAR)
        q.awaitTermination()
    got = streams.read_stream_sink(spark, f"{scratch}/sink")
    want = parsing.parse_logs(tables.log_lines(spark, sf0001), YEAR)
    assert_same(rows_of(got), rows_of(want))


def test_stream_logs_since_skips_old_lines(spark, sf0001, scratch):
    lines = tables.log_lines(spark, sf0001)
    received = sorted(r["received_at"] for r in lines.select("received_at").collect())
    cut = received[len(received) // 2]
    source = f"{scratch}/incoming"
    lines.coalesce(1).write.parquet(source)
    q = streams.start_stream_logs(spark, source, f"{scratch}/sink", f"{scratch}/ck", since=cut, syslog_year=YEAR)
    q.awaitTermination()
    want = parsing.parse_logs(lines.filter(F.col("received_at") > F.lit(cut)), YEAR)
    assert_same(rows_of(streams.read_stream_sink(spark, f"{scratch}/sink")), rows_of(want))


def test_stream_ingest_restart_and_replay_add_no_duplicates(spark, sf0001, scratch):
    parts = _split_lines(spark, sf0001, f"{scratch}/prepared", parts=2)
    source, ck = f"{scratch}/incoming", f"{scratch}/ck"
    os.makedirs(source)
    a_loc, s_loc = f"{scratch}/a", f"{scratch}/s"
    for part in parts:
        _arrive(part, source)
        streams.start_stream_ingest(spark, source, a_loc, s_loc, ck, syslog_year=YEAR).awaitTermination()
    _forget_last_commit(ck)
    streams.start_stream_ingest(spark, source, a_loc, s_loc, ck, syslog_year=YEAR).awaitTermination()
    lines = tables.log_lines(spark, sf0001)
    stored_a = tables.read_stored(spark, a_loc, "access_logs")
    stored_s = tables.read_stored(spark, s_loc, "system_logs")
    assert stored_a.count() == parsing.parsed_access_rows(lines, YEAR).count()
    assert stored_s.count() == parsing.parsed_system_rows(lines, YEAR).count()
    assert stored_a.select("id").distinct().count() == stored_a.count()


def _forget_last_commit(checkpoint):
    """Make the restarted stream repeat its last batch."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_stream_completes_a_batch_that_was_partly_stored(spark, sf0001, scratch):
    source, ck, a_loc = f"{scratch}/incoming", f"{scratch}/ck", f"{scratch}/a"
    tables.log_lines(spark, sf0001).coalesce(1).write.parquet(source)
    run = lambda: streams.start_stream_ingest(spark, source, a_loc, f"{scratch}/s", ck, syslog_year=YEAR).awaitTermination()
    run()
    cols = [c for c in schemas.ACCESS_COLUMNS if c != "id"]
    whole = rows_of(tables.read_stored(spark, a_loc, "access_logs").select(cols))
    load = next(n for n in os.listdir(a_loc) if n.startswith("load_id="))
    day = sorted(n for n in os.listdir(f"{a_loc}/{load}") if n.startswith("event_date="))[0]
    os.rename(f"{a_loc}/{load}/{day}", f"{scratch}/lost-day")
    _forget_last_commit(ck)
    run()
    assert_same(rows_of(tables.read_stored(spark, a_loc, "access_logs").select(cols)), whole)


def test_two_streams_into_the_same_tables(spark, sf0001, scratch):
    source = f"{scratch}/incoming"
    lines = tables.log_lines(spark, sf0001)
    lines.coalesce(1).write.parquet(source)
    for name in ("one", "two"):
        streams.start_stream_ingest(spark, source, f"{scratch}/a", f"{scratch}/s", f"{scratch}/{name}", syslog_year=YEAR).awaitTermination()
    stored = tables.read_stored(spark, f"{scratch}/a", "access_logs")
    assert stored.count() == 2 * parsing.parsed_access_rows(lines, YEAR).count() == stored.select("id").distinct().count()


def test_stopped_stream_goes_on_with_text_files(spark, sf0001, scratch):
    """Plain text files in two deliveries, the stream running, then stopped and restarted."""
    lines = tables.log_lines(spark, sf0001).withColumn("value", F.regexp_replace("value", "^\ufeff", ""))
    parts = [lines.where(F.abs(F.hash("file", "line_no")) % 2 == k) for k in range(2)]
    source, sink = f"{scratch}/incoming", f"{scratch}/sink"
    for part in parts:
        part.select("value").write.mode("append").text(source)
        query = streams.start_stream_logs(
            spark, source, sink, f"{scratch}/ck", syslog_year=YEAR, available_now=False, processing_time="1 second", text=True
        )
        query.processAllAvailable()
        query.stop()
    columns = [c for c in schemas.PARSED_COLUMNS if c not in ("file", "line_no")]
    want = parsing.parse_logs(lines, YEAR).select(columns)
    assert_same(rows_of(streams.read_stream_sink(spark, sink).select(columns)), rows_of(want))


def test_stream_traffic_counts_late_lines(spark, sf0001, scratch):
    parts = _split_lines(spark, sf0001, f"{scratch}/prepared", parts=3)
    source, ck, sink = f"{scratch}/incoming", f"{scratch}/ck", f"{scratch}/traffic"
    os.makedirs(source)
    for part in parts:
        _arrive(part, source)
        streams.start_stream_traffic(spark, source, sink, ck, syslog_year=YEAR).awaitTermination()
    got = streams.read_traffic_sink(spark, sink)
    access = parsing.parsed_access_rows(tables.log_lines(spark, sf0001), YEAR)
    want = access.groupBy(F.date_trunc("hour", "timestamp").alias("timestamp")).count()
    assert_same(rows_of(got), rows_of(want))


def test_stream_traffic_replay_does_not_double_count(spark, sf0001, scratch):
    parts = _split_lines(spark, sf0001, f"{scratch}/prepared", parts=2)
    source, ck, sink = f"{scratch}/incoming", f"{scratch}/ck", f"{scratch}/traffic"
    os.makedirs(source)
    for part in parts:
        _arrive(part, source)
        streams.start_stream_traffic(spark, source, sink, ck, syslog_year=YEAR).awaitTermination()
    _forget_last_commit(ck)
    streams.start_stream_traffic(spark, source, sink, ck, syslog_year=YEAR).awaitTermination()
    access = parsing.parsed_access_rows(tables.log_lines(spark, sf0001), YEAR)
    want = access.groupBy(F.date_trunc("hour", "timestamp").alias("timestamp")).count()
    assert_same(rows_of(streams.read_traffic_sink(spark, sink)), rows_of(want))


def test_repeated_load_replaces_all_its_days(spark, sf0001, scratch):
    access = tables.access_logs(spark, sf0001)
    some = access.where("timestamp < '2026-03-10'")
    sinks.write_access(access, f"{scratch}/a", "other")
    sinks.write_access(access, f"{scratch}/a", "nightly")
    sinks.write_access(some, f"{scratch}/a", "nightly")
    stored = tables.read_stored(spark, f"{scratch}/a", "access_logs")
    assert_same(rows_of(stored.where("load_id = 'nightly'").select(access.columns)), rows_of(some))
    assert stored.where("load_id = 'other'").count() == access.count()
    with pytest.raises(ValueError, match="load id"):
        sinks.write_access(some, f"{scratch}/a", "../elsewhere")


def test_one_process_leaves_one_id_claim(spark, scratch):
    for k in range(5):
        assert reserve_ids(spark, f"{scratch}/t", 10) == 1 + 10 * k
    assert len([n for n in os.listdir(f"{scratch}/t/_ids") if not n.startswith(".")]) == 1


def test_range_reads_find_all_rows_in_any_time_zone(spark, sf0001, scratch):
    access = tables.access_logs(spark, sf0001)
    sinks.write_access(access, f"{scratch}/a")
    start, end = "2026-03-05T22:00:00", dt.datetime(2026, 3, 9, 3)
    expected = access.where("timestamp BETWEEN '2026-03-05 22:00:00' AND '2026-03-09 03:00:00'").count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            stored = tables.read_stored(spark, f"{scratch}/a", "access_logs")
            assert time_range(stored, start, end).count() == expected > 0
            assert time_range(stored, "2026-03-05T17:00:00-05:00", "2026-03-09T03:00:00Z").count() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_source_lines_are_stored_once(spark, tables_dir, scratch):
    lines = tables.log_lines(spark, tables_dir)
    locations = f"{scratch}/a", f"{scratch}/s"
    first = loads.load_lines_once(spark, lines.where("line_no % 3 > 0"), *locations, YEAR).collect()
    second = {r.file: r for r in loads.load_lines_once(spark, lines, *locations, YEAR).collect()}
    parsed = parsing.parse_logs(lines.select("file", "line_no", "value").distinct(), YEAR)
    stored = {kind: tables.read_stored(spark, loc, f"{kind}_lines") for kind, loc in zip(("access", "system"), locations)}
    for kind, columns in (("access", schemas.ACCESS_COLUMNS), ("system", schemas.SYSTEM_COLUMNS)):
        columns = ["file", "line_no", *(c for c in columns if c != "id")]
        assert_same(rows_of(stored[kind].select(columns)), rows_of(parsed.where(F.col("kind") == kind).select(columns)))
        assert stored[kind].select("id").distinct().count() == stored[kind].count()
    assert sum(r.access_lines + r.system_lines for r in [*first, *second.values()]) == parsed.count()
    stats = {r.file: r for r in parsing.parse_stats(lines, YEAR).collect()}
    assert stats.keys() == second.keys()
    for file, r in second.items():
        assert r.access_lines + r.system_lines + r.repeated_lines == stats[file].access_lines + stats[file].system_lines
        assert r.failed_lines == stats[file].failed_lines
    again = loads.load_lines_once(spark, lines, *locations, YEAR).collect()
    assert sum(r.access_lines + r.system_lines for r in again) == 0


def test_error_alarms_follow_the_stream(spark, sf001, scratch):
    """Lines arrive out of order in two deliveries, with a stop between them."""
    lines = tables.log_lines(spark, sf001)
    hours = {}
    for r in parsing.parsed_access_rows(lines, YEAR).select("timestamp", "status").collect():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        hours[hour] = hours.get(hour, 0) + (r.status >= 400)
    expected, before, hour = [], [], min(hours)
    while hour <= max(hours):
        errors = hours.get(hour, 0)
        if len(before) >= 24 and (spread := statistics.stdev(before)) and (errors - statistics.mean(before)) / spread > 2:
            expected.append((hour, errors))
        before.append(errors)
        hour += dt.timedelta(hours=1)
    for k in range(2):
        lines.where(F.abs(F.hash("file", "line_no")) % 2 == k).write.mode("append").parquet(f"{scratch}/incoming")
        streams.start_stream_error_alarms(spark, f"{scratch}/incoming", f"{scratch}/alarms", f"{scratch}/ck", syslog_year=YEAR).awaitTermination()
    found = streams.read_error_alarms(spark, f"{scratch}/alarms").collect()
    assert sorted((r.timestamp, r.errors) for r in found) == expected != []
    assert all(r.z_score >= 2 and r.usual < r.errors for r in found)
