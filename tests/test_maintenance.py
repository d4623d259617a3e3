"""Maintenance jobs on stored tables: what they keep, and what a run that breaks off leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logloom import schemas
from logloom.plans import maintenance
from logloom.sinks import tables as sinks
from logloom.sources import tables
from logloom.storage import Folder

from .helpers import assert_same, rows_of


@pytest.fixture()
def stored(spark, tables_dir, scratch):
    """Both tables, the access rows after March 20 a second time under other ids."""
    access, system = tables.access_logs(spark, tables_dir), tables.system_logs(spark, tables_dir)
    sinks.write_access(access, f"{scratch}/a", "first")
    sinks.write_access(access.where("timestamp >= '2026-03-20'").withColumn("id", F.col("id") + 1_000_000_000), f"{scratch}/a", "again")
    sinks.write_system(system, f"{scratch}/s", "first")
    return f"{scratch}/a", f"{scratch}/s"


def _read(spark, location, table):
    columns = schemas.ACCESS_COLUMNS if table == "access_logs" else schemas.SYSTEM_COLUMNS
    return tables.read_stored(spark, location, table).select(columns)


def _unique(rows):
    return rows.groupBy([c for c in rows.columns if c != "id"]).agg(F.min("id").alias("id")).select(rows.columns)


class BreaksOff(Exception):
    pass


def _break_after(monkeypatch, moves):
    """Let the given number of moves succeed, then fail as a lost driver would."""
    move, done = Folder.move, []

    def limited(self, *args):
        if len(done) == moves:
            raise BreaksOff
        done.append(args)
        move(self, *args)

    monkeypatch.setattr(Folder, "move", limited)


def test_repeated_rows_go_once(spark, stored):
    before = [rows_of(_unique(_read(spark, loc, t))) for loc, t in zip(stored, ("access_logs", "system_logs"))]
    totals = sum(_read(spark, loc, t).count() for loc, t in zip(stored, ("access_logs", "system_logs")))
    report = maintenance.remove_repeated_rows(spark, *stored).collect()
    for location, table, expected in zip(stored, ("access_logs", "system_logs"), before):
        assert_same(rows_of(_read(spark, location, table)), expected)
    assert sum(r.kept + r.removed for r in report) == totals
    assert sum(r.kept for r in report) == sum(sum(rows.values()) for rows in before)
    again = maintenance.remove_repeated_rows(spark, *stored).collect()
    assert {(r.log, r.day, r.kept, 0) for r in report} == {tuple(r) for r in again}


@pytest.mark.parametrize("moves", [0, 1, 2, 5])
def test_removal_that_breaks_off_loses_nothing(spark, stored, monkeypatch, moves):
    expected = rows_of(_unique(_read(spark, stored[0], "access_logs")))
    with monkeypatch.context() as patch:
        _break_after(patch, moves)
        with pytest.raises(BreaksOff):
            maintenance.remove_repeated_rows(spark, *stored)
    assert not expected - rows_of(_read(spark, stored[0], "access_logs"))
    maintenance.remove_repeated_rows(spark, *stored)
    assert_same(rows_of(_read(spark, stored[0], "access_logs")), expected)


def _hourly(access, system, before):
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    web = access.where(F.col("timestamp") < before).groupBy(F.lit("access"), hour, F.col("status").cast("string")).agg(F.count("*"), F.sum("size"))
    other = system.where(F.col("timestamp") < before).groupBy(F.lit("system"), hour, "level").agg(F.count("*"), F.lit(None).cast("long"))
    return rows_of(web.union(other))


@pytest.mark.parametrize("moves", [None, 0, 3])
def test_old_days_become_hourly_totals(spark, stored, scratch, monkeypatch, moves):
    access, system = (_read(spark, loc, t) for loc, t in zip(stored, ("access_logs", "system_logs")))
    expected, recent = _hourly(access, system, "2026-03-16"), rows_of(access.where("timestamp >= '2026-03-16'"))
    late = access.where("timestamp < '2026-03-05'").withColumn("id", F.col("id") + 2_000_000_000)
    late_rows = spark.createDataFrame(late.collect(), schemas.ACCESS_LOGS)
    if moves is not None:
        with monkeypatch.context() as patch:
            _break_after(patch, moves)
            with pytest.raises(BreaksOff):
                maintenance.archive_old_days(spark, *stored, f"{scratch}/archive")
    for _ in range(2):
        assert_same(rows_of(maintenance.archive_old_days(spark, *stored, f"{scratch}/archive")), expected)
        assert_same(rows_of(_read(spark, stored[0], "access_logs")), recent)
    sinks.write_access(late_rows, stored[0], "late")
    archive = maintenance.archive_old_days(spark, *stored, f"{scratch}/archive")
    count = lambda rows: sum(r[3] * n for r, n in rows.items())
    assert count(rows_of(archive)) == count(expected) + late_rows.count()
    assert_same(rows_of(_read(spark, stored[0], "access_logs")), recent)


def test_empty_tables_stay_empty(spark, scratch):
    locations = f"{scratch}/a", f"{scratch}/s"
    sinks.create_if_missing(spark, locations[0], "access_logs")
    assert maintenance.remove_repeated_rows(spark, *locations).count() == 0
    assert maintenance.archive_old_days(spark, *locations, f"{scratch}/archive").count() == 0
    with pytest.raises(ValueError):
        maintenance.archive_old_days(spark, *locations, f"{scratch}/archive", keep_days=0)
