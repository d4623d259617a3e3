"""Parsing jobs: lines written from known fields must give those fields back."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import parsing, traces
from logloom.sources import lines as line_sources
from logloom.sources import tables

from .helpers import assert_same, norm, rows_of

YEAR = 2026
FORMATS = parsing.ACCESS_FORMATS + parsing.SYSTEM_PARSE_ORDER

# All fields below are made up for the tests.
MESSAGES = [  # a message, and the level that syslog lines get from it
    ("queue drained after 31 ms", "info"),
    ("request FAILED twice", "error"),
    ("low on memory, Warning raised", "warning"),
    ("warned about an invalid key", "error"),
    ("caf\u00e9 \u540d\u524d [x] a: b, \"quoted\" - end", "info"),
    ("no errors so far", "error"),
]
PATHS = ["/", "/shop?item=4&q=a%20b", "/\u00fcber/uns", "/a//b/../c", "*"]
AGENTS = ["-", "", "check/2.1 (probe; x64)", "caf\u00e9 [1] \\ 'q'"]
ADDRESSES = ["7.7.7.7", "2001:DB8::a1", "edge-proxy.example"]
OFFSETS = [("+0000", 0), ("-0930", -34200), ("+05:45", 20700), ("Z", 0)]


def _lines(spark, values, file="f.log"):
    rows = [(file, i + 1, v, dt.datetime(2026, 3, 2)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def made_up_line(fmt: str, rng: random.Random) -> tuple[str, dict]:
    """A line of one format, and the fields it was written from."""
    when = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(364 * 86400))
    message, inferred = rng.choice(MESSAGES)
    pid, cls, upper = rng.randrange(1, 99999), rng.choice(["Mover", "Relay$Pump", "k8s"]), rng.choice(["INFO", "WARN", "FATAL"])
    if fmt in parsing.ACCESS_FORMATS:
        zone, offset = rng.choice(OFFSETS)
        fields = {
            "ip": rng.choice(ADDRESSES), "method": rng.choice(["GET", "put", "PURGE"]), "path": rng.choice(PATHS),
            "status": rng.choice([200, 304, 418, 503]), "size": rng.choice([0, 17, 2**33]), "utc_offset_sec": offset,
        }
        line = f"{fields['ip']} - ann [{when:%d/%b/%Y:%H:%M:%S} {zone}] \"{fields['method']} {fields['path']} HTTP/2\" {fields['status']} {fields['size']}"
        if fmt == "nginx_combined":
            fields |= {"referer": rng.choice(AGENTS), "user_agent": rng.choice(AGENTS)}
            line += f" \"{fields['referer']}\" \"{fields['user_agent']}\""
        return line, fields | {"timestamp": when - dt.timedelta(seconds=offset)}
    own = {"timestamp": when, "message": message, "level": upper.lower()}
    if fmt == "apache_error":
        return f"[{when:%a %b %d %H:%M:%S %Y}] [{upper}] {message}", own | {"level": upper, "source": "apache"}
    if fmt == "syslog":
        day = f"{when:%b} {when.day:2d} {when:%H:%M:%S}"
        if rng.random() < 0.5:
            return f"{day} rack-9 crond: {message}", own | {"level": inferred, "source": "crond", "hostname": "rack-9"}
        return f"{day} rack-9 vpn[{pid}]: {message}", own | {"level": inferred, "source": "vpn", "hostname": "rack-9", "pid": pid}
    if fmt == "zookeeper":
        return f"{when},042 - {upper}  [{cls}:Leader@12] - {message}", own | {"source": cls}
    if fmt == "hadoop":
        return f"{when},042 {upper} [pool 3] io.acme.{cls}: {message}", own | {"source": cls}
    if fmt == "openstack":
        return f"cell-2.log {when}.731 {pid} {upper} acme.volume.{cls} [req-5 u1] {message}", own | {"source": cls, "pid": pid}
    if fmt == "spark":
        return f"{when:%y/%m/%d %H:%M:%S} {upper} acme.{cls}: {message}", own | {"source": cls}
    if fmt == "windows":
        return f"{when}, {upper}      CSI    {message}", own | {"source": "CSI"}
    assert fmt == "hdfs"
    return f"{when:%y%m%d %H%M%S} {pid} {upper} acme.{cls}: {message}", own | {"source": cls, "pid": pid}


def test_fields_come_back_in_every_format(spark):
    rng = random.Random(77)
    made = [(fmt, *made_up_line(fmt, rng)) for fmt in FORMATS for _ in range(150)]
    rng.shuffle(made)
    around = ["", " ", "\t", "\u3000"]
    values = [rng.choice(around) + line + rng.choice(around) for _, line, _ in made]
    want = Counter()
    for k, (fmt, _, fields) in enumerate(made):
        kind = "access" if fmt in parsing.ACCESS_FORMATS else "system"
        row = {"file": "f.log", "line_no": k + 1, "format": fmt, "kind": kind} | fields
        want[tuple(norm(row.get(c)) for c in schemas.PARSED_COLUMNS)] += 1
    assert_same(rows_of(parsing.parse_logs(_lines(spark, values), YEAR)), want)


def test_stats_rejects_and_detection(spark):
    rng = random.Random(5)
    junk = ["at acme.Mover.run(Mover.java:4)", "{\"k\": 1}", "== banner =="]
    frame, stats, rejected, names = None, Counter(), Counter(), Counter()
    for fmt in FORMATS:
        values = [junk[0], "", *(made_up_line(fmt, rng)[0] for _ in range(5)), " \t", *junk[1:]]
        lines = _lines(spark, values, file=fmt)
        frame = lines if frame is None else frame.unionByName(lines)
        access = fmt in parsing.ACCESS_FORMATS
        stats[(fmt, 5 * access, 5 * (not access), 3)] += 1
        names[(fmt, fmt)] += 1
        rejected.update({(fmt, 1, junk[0]): 1, (fmt, 9, junk[1]): 1, (fmt, 10, junk[2]): 1})
    frame = frame.unionByName(_lines(spark, ["", junk[1]], file="junk"))
    stats[("junk", 0, 0, 1)] += 1
    names[("junk", None)] += 1
    rejected[("junk", 2, junk[1])] += 1
    assert_same(rows_of(parsing.parse_stats(frame, YEAR)), stats)
    assert_same(rows_of(parsing.rejected_lines(frame, YEAR)), rejected)
    assert_same(rows_of(parsing.detect_format(frame)), names)


def test_blank_and_invalid_lines_give_no_rows(spark):
    lines = _lines(spark, ["no format has this", "", "    ", "\t \u3000"])
    assert parsing.parse_logs(lines, YEAR).count() == 0
    stats = parsing.parse_stats(lines, YEAR).collect()[0]
    assert (stats["access_lines"], stats["system_lines"], stats["failed_lines"]) == (0, 0, 1)


def test_edge_cases(spark):
    # Deliberately broken lines, made up for the test.
    values = [
        # size '-' and 31 February are rejected
        '7.7.7.7 - - [09/Jun/2024:21:05:09 +0000] "GET / HTTP/1.1" 200 -',
        '7.7.7.7 - - [31/Feb/2024:21:05:09 +0000] "GET / HTTP/1.1" 200 5 "-" "x"',
        # unclosed agent quote falls back to the common format
        '7.7.7.7 - - [09/Jun/2024:21:05:09 +0530] "GET / HTTP/1.1" 200 5 "-" "Mozilla',
        # space-padded syslog day, no pid, both warn and fail
        "Mar  4 21:52:05 node-008 CRON: warn and fail here",
        # Apache level keeps its case
        "[Thu Mar 05 01:02:41 2026] [ERROR] boom",
        # two-digit years 68 and 69
        "68/01/02 03:04:05 INFO a.B: x",
        "69/01/02 03:04:05 INFO a.B: x",
        # 29 February in a non-leap year, and an access line with a +hh:mm offset
        "Feb 29 10:00:00 host svc[1]: hello",
        '7.7.7.7 - - [09/Jun/2024:21:05:09 +05:30] "GET / HTTP/1.1" 200 5 "-" "x" trailing',
        # an offset of 24 hours or more, one with seconds, and a status in non-ASCII digits
        '7.7.7.7 - - [09/Jun/2024:21:05:09 +2400] "GET / HTTP/1.1" 200 5',
        '7.7.7.7 - - [09/Jun/2024:21:05:09 +0000] "GET / HTTP/1.1" \u0662\u0660\u0664 5',
        '7.7.7.7 - - [09/Jun/2024:21:05:09 +01:00:30] "GET / HTTP/1.1" 200 5',
    ]
    parsed = {r["line_no"]: r for r in parsing.parse_logs(_lines(spark, values), YEAR).collect()}
    assert 1 not in parsed and 2 not in parsed and 8 not in parsed
    assert parsed[3]["format"] == "apache_common" and parsed[3]["referer"] is None
    assert parsed[3]["utc_offset_sec"] == 19800 and parsed[3]["timestamp"] == dt.datetime(2024, 6, 9, 15, 35, 9)
    assert (parsed[4]["pid"], parsed[4]["level"], parsed[4]["source"]) == (None, "error", "CRON")
    assert parsed[5]["level"] == "ERROR"
    assert parsed[6]["timestamp"].year == 2068 and parsed[7]["timestamp"].year == 1969
    assert parsed[9]["format"] == "nginx_combined" and parsed[9]["utc_offset_sec"] == 19800
    assert 10 not in parsed and 12 not in parsed and parsed[11]["status"] == 204
    leap = parsing.parse_logs(_lines(spark, values[7:8]), 2024).collect()
    assert leap and leap[0]["timestamp"] == dt.datetime(2024, 2, 29, 10, 0)


def test_jobs_over_a_table_agree(spark, tables_dir):
    """Every line is accepted, rejected or blank, and each job shows its own share."""
    lines = tables.log_lines(spark, tables_dir)
    parsed = parsing.parse_logs(lines, YEAR).cache()
    stats = parsing.parse_stats(lines, YEAR).groupBy().sum().first()
    kinds = {r["kind"]: r["count"] for r in parsed.groupBy("kind").count().collect()}
    assert (kinds["access"], kinds["system"]) == stats[:2]
    assert parsing.rejected_lines(lines, YEAR).count() == stats[2]
    assert sum(stats) == line_sources.read_log_lines(lines).count()
    for job, kind in ((parsing.parsed_access_rows, "access"), (parsing.parsed_system_rows, "system")):
        rows = job(lines, YEAR)
        assert_same(rows_of(rows), rows_of(parsed.where(F.col("kind") == kind).select(rows.columns)))
    parsed.unpersist()


@pytest.mark.parametrize("fmt", FORMATS)
def test_one_format_of_a_table(spark, sf0001, fmt):
    lines = tables.log_lines(spark, sf0001)
    rows = parsing.parse_format(lines, fmt, YEAR)
    assert_same(rows_of(rows), rows_of(parsing.parse_logs(lines, YEAR).where(F.col("format") == fmt).select(rows.columns)))


def test_read_log_lines_strips_all_white_space(spark, tables_dir):
    rows = tables.log_lines(spark, tables_dir).collect()
    want = Counter((r["file"], r["line_no"], r["value"].strip()) for r in rows if r["value"].strip())
    assert_same(rows_of(line_sources.read_log_lines(tables.log_lines(spark, tables_dir))), want)


def test_text_file_source_numbers_lines(spark, scratch):
    path = f"{scratch}/host/a.log"
    os.makedirs(os.path.dirname(path))
    with open(path, "wb") as fh:
        # Made-up file with mixed line endings and bytes that are not UTF-8.
        fh.write(b"first\nsecond\r\nthird\rfourth\xff\xfe bad bytes\n\nlast\n")
    got = sorted((r["line_no"], r["value"]) for r in line_sources.read_text_logs(spark, path).collect())
    assert got == [(1, "first"), (2, "second"), (3, "third"), (4, "fourth bad bytes"), (5, ""), (6, "last")]


def _traces_by_hand(spark, lines):
    first = {}
    for r in sorted(lines.collect(), key=lambda r: r.received_at):
        first.setdefault((r.file, r.line_no), r.value)
    rows = spark.createDataFrame([(*k, v) for k, v in first.items()], "file string, line_no long, value string")
    parsed = {(r.file, r.line_no): r for r in parsing.parse_logs(rows, YEAR).collect()}
    found, above = {}, {}
    for (file, line_no), value in sorted(first.items()):
        if not value.strip():
            continue
        if (file, line_no) not in parsed and (value[0].isspace() or value.startswith("Caused by:")):
            if above.get(file) and above[file].kind == "system":
                found.setdefault((file, above[file].line_no), []).append(value)
        else:
            above[file] = parsed.get((file, line_no))
    return Counter(
        (file, line_no, *(norm(parsed[file, line_no][c]) for c in ("timestamp", "level", "source", "message")), len(trace), "\n".join(trace))
        for (file, line_no), trace in found.items()
    )


@pytest.mark.parametrize("block_lines", [7, 100_000])
def test_stack_traces_match_a_plain_scan(spark, tables_dir, block_lines):
    lines = tables.log_lines(spark, tables_dir)
    expected = _traces_by_hand(spark, lines)
    assert_same(rows_of(traces.collect_stack_traces(lines, YEAR, block_lines)), expected)
    assert expected


@pytest.mark.parametrize("block_lines", [1, 2, 5, 100])
def test_traces_cross_blocks_and_skip_later_deliveries(spark, block_lines):
    # Made-up lines: a trace after an event, one after a request, and one after a line of no format.
    event = "2026-03-04 10:11:12,345 - ERROR [main:Store@7] - flush failed"
    request = '10.0.0.1 - - [04/Mar/2026:10:11:12 +0000] "GET / HTTP/1.1" 200 5'
    values = ["\tat nowhere", event, "\tat a.B.c", "", "  ", "Caused by: d", "\u3000... 3 more", request, "\tat e", "no format", " at f", event, event, " g"]
    at = dt.datetime(2026, 3, 4)
    rows = [("x", 3 * k, v, at) for k, v in enumerate(values)] + [("x", 6, "no format", at + dt.timedelta(1)), ("y", 4, " at h", at)]
    found = traces.collect_stack_traces(spark.createDataFrame(rows, schemas.LOG_LINES), YEAR, block_lines).collect()
    assert sorted((r.file, r.line_no, r.trace_lines, r.trace) for r in found) == [
        ("x", 3, 3, "\tat a.B.c\nCaused by: d\n\u3000... 3 more"), ("x", 36, 1, " g"),
    ]
