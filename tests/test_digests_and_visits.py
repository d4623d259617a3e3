"""Digests against exact figures, and visits of a stream against those of the whole table."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from logloom.operators import parsing
from logloom.operators.digests import daily_digests, merge_digests
from logloom.plans import digests
from logloom.sinks import tables as sinks
from logloom.sources import tables
from logloom.streaming import clients as streams

from .helpers import assert_same, rows_of


def check_report(report, requests):
    """Every period's figures against all its requests, within what the sketches promise."""
    wanted = defaultdict(list)
    for r in requests.where("timestamp IS NOT NULL").select("timestamp", "ip", "size", "status").collect():
        day = r.timestamp.date()
        for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            wanted[key].append(r)
    found = {(r.period, r.start): r for r in report.collect()}
    assert found.keys() == wanted.keys()
    for key, rows in wanted.items():
        r, sizes, counts = found[key], sorted(x["size"] for x in rows if x["size"] is not None), defaultdict(int)
        for x in rows:
            counts[x.ip] += 1
        counts.pop(None, None)
        assert r.requests == len(rows) and r.errors == sum((x.status or 0) >= 400 for x in rows)
        assert r.bytes == (sum(sizes) if sizes else None)
        assert abs(r.clients - len(counts)) <= max(1, 0.04 * len(counts))
        for value, share in ((r.median_size, 0.5), (r.p95_size, 0.95)):
            below, upto = sum(s < value for s in sizes), sum(s <= value for s in sizes)
            assert below - 0.04 * len(sizes) - 1 <= share * len(sizes) <= upto + 0.04 * len(sizes) + 1
        # Few enough clients that all are tracked, so the counts are exact.
        assert [c.requests for c in r.busiest] == sorted(counts.values(), reverse=True)[:10]
        assert all(counts[c.ip] == c.requests for c in r.busiest)


def test_merged_digests_equal_the_requests(spark, tables_dir):
    access = tables.access_logs(spark, tables_dir)
    check_report(merge_digests(daily_digests(access)), access)


def test_digests_without_requests_clients_or_sizes(spark):
    schema = "timestamp timestamp, ip string, status int, size bigint"
    empty = merge_digests(daily_digests(spark.createDataFrame([], schema)))
    assert empty.count() == 0
    rows = [(dt.datetime(2026, 3, 2, 5), None, None, None), (None, "10.0.0.1", 200, 5)]
    day = merge_digests(daily_digests(spark.createDataFrame(rows, schema)), ("day",)).first()
    assert day.asDict() == {
        "period": "day", "start": dt.date(2026, 3, 2), "requests": 1, "errors": 0, "bytes": None, "clients": 0,
        "median_size": None, "p95_size": None, "busiest": [],
    }


def test_only_new_and_changed_loads_are_digested(spark, sf0001, scratch):
    access = tables.access_logs(spark, sf0001)
    locations = f"{scratch}/access", f"{scratch}/digests"
    report = lambda: merge_digests(digests.read_digests(spark, *locations))
    sinks.write_access(access.where("id % 3 = 0"), locations[0], "one")
    sinks.write_access(access.where("id % 3 = 1"), locations[0], "two")
    assert digests.update_digests(spark, *locations) == 2
    assert digests.update_digests(spark, *locations) == 0
    check_report(report(), access.where("id % 3 < 2"))
    sinks.write_access(access.where("id % 3 = 2"), locations[0], "two")  # replaces the load
    assert digests.update_digests(spark, *locations) == 1
    check_report(report(), access.where("id % 3 != 1"))
    # As if two updates had run at once.
    spark.read.parquet(locations[1]).write.parquet(f"{scratch}/copy")
    spark.read.parquet(f"{scratch}/copy").write.mode("append").parquet(locations[1])
    check_report(report(), access.where("id % 3 != 1"))


def test_digests_follow_the_stream(spark, sf0001, scratch):
    lines = tables.log_lines(spark, sf0001)
    for k in range(2):
        lines.where(F.abs(F.hash("file", "line_no")) % 2 == k).write.mode("append").parquet(f"{scratch}/incoming")
        streams.start_stream_digests(spark, f"{scratch}/incoming", f"{scratch}/days", f"{scratch}/ck").awaitTermination()
    check_report(merge_digests(streams.read_stream_digests(spark, f"{scratch}/days")), parsing.parsed_access_rows(lines, 2026))


def test_visits_are_given_out_once_they_are_finished(spark, sf0001, scratch):
    """Lines arrive day by day, each up to an hour late, with a stop after every delivery."""
    lines = tables.log_lines(spark, sf0001).distinct()
    requests = parsing.parsed_access_rows(lines, 2026).where("timestamp >= '2026-03-02' AND timestamp < '2026-03-08'").cache()
    days = [dt.datetime(2026, 3, 2, 1) + dt.timedelta(days=k) for k in range(7)]
    chosen = lines.join(requests.select("file", "line_no", "timestamp").distinct(), ["file", "line_no"])
    for day in days:
        arrived = chosen.where((F.col("timestamp") >= day - dt.timedelta(days=1)) & (F.col("timestamp") < day))
        arrived.select(lines.columns).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        streams.start_stream_visits(
            spark, f"{scratch}/incoming", f"{scratch}/visits", f"{scratch}/ck", lateness="1 day"
        ).awaitTermination()
    found = streams.read_visits(spark, f"{scratch}/visits")
    sent = parsing.parsed_access_rows(spark.read.parquet(f"{scratch}/incoming"), 2026).collect()
    by_client, visits = defaultdict(list), []
    for r in sorted(sent, key=lambda r: (r.timestamp, r.file, r.line_no)):
        own = by_client[r.ip]
        if not own or r.timestamp - own[-1][-1].timestamp > dt.timedelta(minutes=30):
            own.append([])
        own[-1].append(r)
    finished = max(r.timestamp for r in sent) - dt.timedelta(days=1, minutes=30)
    for ip, own in by_client.items():
        for v in own:
            if v[-1].timestamp < finished:
                visits.append((ip, v[0].timestamp, v[-1].timestamp, len(v), sum(r.status >= 400 for r in v), sum(r["size"] for r in v), v[0].path, v[-1].path))
    assert visits
    assert_same(rows_of(found), rows_of(spark.createDataFrame(visits, streams.VISIT)))
