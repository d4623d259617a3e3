"""Maintenance of the stored log tables: repeated rows and old days.

Both jobs work on whole partitions, a day of a load, and delete nothing. What they
replace is moved to a folder of the table that readers skip, ``_replaced`` or
``_archived``, where it can be checked and dropped later. Each move is a single rename,
so a run that breaks off loses no row, and running the job again completes it. The
storage must rename in one step, as HDFS and local disks do. Loads may go on meanwhile,
but the same load must not be repeated while a job runs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure
from ..sinks.tables import BASE_COLUMNS
from ..sources.tables import read_stored
from ..storage import Folder

LOGS = {"access": "access_logs", "system": "system_logs"}
ARCHIVE = "timestamp timestamp, item string, count long, bytes long, log string, load_id string, event_date date"


def remove_repeated_rows(spark: SparkSession, access_location: str, system_location: str) -> DataFrame:
    """Keep one of the rows that differ in nothing but ``id``: the one with the lowest.

    Returns ``log``, ``day``, ``kept`` and ``removed`` for every UTC day that had rows.
    Days without repeated rows are not written again. A row stays in the load that stored
    it, so loads can still be repeated.
    """
    configure(spark)
    reports = [
        _remove_repeats(spark, location, table).select(F.lit(log).alias("log"), "day", "kept", "removed")
        for (log, table), location in zip(LOGS.items(), (access_location, system_location))
    ]
    return reports[0].union(reports[1])


def _remove_repeats(spark: SparkSession, location: str, table: str) -> DataFrame:
    stored = read_stored(spark, location, table).where("event_date IS NOT NULL")
    same = [c for c in BASE_COLUMNS[table] if c != "id"]
    unique = lambda rows: rows.groupBy("event_date", *same).agg(F.min(F.struct("id", "load_id")).alias("first"), F.count("*").alias("copies"))
    days = unique(stored).groupBy(F.col("event_date").alias("day")).agg(
        F.count("*").alias("kept"), (F.sum("copies") - F.count("*")).alias("removed")
    ).checkpoint()
    repeated = [r.day for r in days.where("removed > 0").select("day").collect()]  # calendar days
    if repeated:
        affected = stored.where(F.col("event_date").isin(repeated))
        partitions = _partitions(affected)
        run = uuid.uuid4().hex
        rows = unique(affected).select("first.*", *same, "event_date")
        rows = rows.repartitionByRange("load_id", "event_date", "timestamp", "id").sortWithinPartitions("load_id", "event_date", "timestamp", "id")
        rows.write.partitionBy("load_id", "event_date").parquet(f"{location}/_unique/{run}")
        for partition in partitions:
            current, new = Folder(spark, f"{location}/{partition}"), Folder(spark, f"{location}/_unique/{run}/{partition}")
            old = current.names()
            for name in new.names():  # first in, then out: rows may be there twice for a moment, but never missing
                new.move(name, current)
            for name in old:
                current.move(name, Folder(spark, f"{location}/_replaced/{run}/{partition}"))
    return days


def archive_old_days(
    spark: SparkSession, access_location: str, system_location: str, archive_location: str, keep_days: int = 14
) -> DataFrame:
    """Replace rows older than the last ``keep_days`` UTC days by totals per hour; returns the archive.

    The last day is that of the latest row in either table. See :func:`read_archive` for
    the columns. Totals are stored for each day of each load and replaced as a whole, so
    a repeated run counts nothing twice. Rows that later loads bring for archived days
    are added by the next run; a load that is repeated replaces its own totals.
    """
    if keep_days < 1:
        raise ValueError(f"at least one day must stay: {keep_days}")
    configure(spark)
    locations = dict(zip(LOGS, (access_location, system_location)))
    stored = {log: read_stored(spark, locations[log], table) for log, table in LOGS.items()}
    latest = [rows.agg(F.max("event_date")).first()[0] for rows in stored.values()]
    if any(latest):
        first_kept = max(filter(None, latest)) - dt.timedelta(days=keep_days - 1)
        items = {"access": (F.col("status").cast("string"), F.col("size")), "system": (F.col("level"), F.lit(None).cast("long"))}
        for log, rows in stored.items():
            old = rows.where(F.col("event_date") < F.lit(first_kept))
            if partitions := _partitions(old):
                _store_totals(old, log, *items[log], archive_location)
                for partition in partitions:
                    load, day = partition.split("/")
                    aside = Folder(spark, f"{locations[log]}/_archived/{load}")
                    Folder(spark, f"{locations[log]}/{load}").move(day, aside, f"{day}-{uuid.uuid4().hex}")
    return read_archive(spark, archive_location)


def _store_totals(old: DataFrame, log: str, item: Column, size: Column, location: str) -> None:
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("timestamp")
    partition = [F.lit(log).alias("log"), "load_id", "event_date"]
    totals = old.groupBy(*partition, hour, item.alias("item")).agg(F.count("*").alias("count"), F.sum(size).alias("bytes"))
    writer = totals.repartition("load_id", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("log", "load_id", "event_date").parquet(location)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """``log``, ``timestamp`` (the hour), ``item`` (status or level), ``count`` and ``bytes`` of archived rows."""
    if not Folder(spark, location).exists():
        parts = spark.createDataFrame([], ARCHIVE)
    else:
        parts = spark.read.schema(ARCHIVE).parquet(location)
    return parts.groupBy("log", "timestamp", "item").agg(F.sum("count").alias("count"), F.sum("bytes").alias("bytes"))


def _partitions(rows: DataFrame) -> list[str]:
    """The folders that hold ``rows``: one for each day of each load."""
    found = rows.select("load_id", F.col("event_date").cast("string")).distinct().collect()
    return [f"load_id={load}/event_date={day}" for load, day in found]
