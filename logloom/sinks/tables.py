"""Writing the stored access, system and anomaly tables.

Stored tables are Parquet datasets partitioned by ``load_id`` (one value per
load or stream batch) and ``event_date`` (UTC date of the row's time; the
anomaly history has none). Appends never deduplicate. Rows are dealt to files by
time and sorted within them, so a day has few files and Parquet min/max
statistics let time-range reads skip row groups. A load replaces all that its own
``load_id`` has stored before, so repeating a load that broke off completes it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import new_work_dir
from ..sources.tables import SOURCE_LINE, STORED_SCHEMAS, read_stored
from ..storage import Folder
from .ids import reserve_ids, with_new_ids, with_staged_row

TABLES = ("access_logs", "system_logs", "anomalies")

BASE_COLUMNS = {
    "access_logs": schemas.ACCESS_COLUMNS,
    "system_logs": schemas.SYSTEM_COLUMNS,
    "anomalies": [f.name for f in schemas.ANOMALY_HISTORY.fields],
    "access_lines": [*schemas.ACCESS_COLUMNS, *SOURCE_LINE],
    "system_lines": [*schemas.SYSTEM_COLUMNS, *SOURCE_LINE],
}
_PLAIN_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def new_load_id() -> str:
    return uuid.uuid4().hex


def _event_date() -> Column:
    """The UTC date of a row's time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))


def _typed(df: DataFrame, table: str) -> DataFrame:
    schema = STORED_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def create_if_missing(spark: SparkSession, location: str, table: str) -> None:
    """Create an empty stored table at ``location`` unless one is there."""
    if not Folder(spark, location).exists():
        _write_empty(spark, location, table)


def _write_empty(spark: SparkSession, location: str, table: str) -> None:
    """Replace ``location`` by one file without rows, which carries the table's columns."""
    columns = [f for f in STORED_SCHEMAS[table].fields if f.name in BASE_COLUMNS[table]]
    empty = spark.createDataFrame([], T.StructType(columns)).coalesce(1)
    empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(location)


def _store(df: DataFrame, location: str, table: str, load_id: str) -> None:
    """Write one load to its own folder, replacing what the folder held."""
    if not _PLAIN_NAME.fullmatch(load_id):
        raise ValueError(f"a load id may hold letters, digits, '_', '.' and '-': {load_id!r}")
    dates, order = ([], "detected_at") if table == "anomalies" else (["event_date"], "timestamp")
    rows = df.withColumn("load_id", F.lit(load_id)).withColumn("event_date", _event_date())
    rows = _typed(rows, table).drop("load_id").repartitionByRange(*dates, order, "id").sortWithinPartitions(*dates, order)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*dates).parquet(f"{location}/load_id={load_id}")


def append_rows(df: DataFrame, location: str, table: str, load_id: str) -> None:
    """Append rows carrying all of the table's columns (ids as given) as one load."""
    spark = df.sparkSession
    create_if_missing(spark, location, table)
    _store(df, location, table, load_id)
    own = read_stored(spark, location, table).where(F.col("load_id") == load_id)
    last = own.agg(F.max("id")).first()[0]
    if last is not None:  # later loads number their rows from here
        reserve_ids(spark, location, 0, at_least=last + 1)


def write_access(df: DataFrame, location: str, load_id: str | None = None) -> str:
    """Append access rows (ids as given) to the stored access table; returns the load id."""
    load_id = load_id or new_load_id()
    append_rows(df.select(*schemas.ACCESS_COLUMNS), location, "access_logs", load_id)
    return load_id


def write_system(df: DataFrame, location: str, load_id: str | None = None) -> str:
    """Append system rows (ids as given) to the stored system table; returns the load id."""
    load_id = load_id or new_load_id()
    append_rows(df.select(*schemas.SYSTEM_COLUMNS), location, "system_logs", load_id)
    return load_id


def append_staged(spark: SparkSession, staged: DataFrame, location: str, table: str, load_id: str) -> None:
    """Append stored rows that carry a staged row number, giving them new ids."""
    create_if_missing(spark, location, table)
    _store(with_new_ids(spark, staged, location), location, table, load_id)


def append_with_new_ids(
    spark: SparkSession, df: DataFrame, location: str, table: str, load_id: str | None = None
) -> str:
    """Append rows to a stored table, giving them ids that continue the table's.

    The rows are written to a staging folder first: they are computed once, and
    every one of them is stored. The table is created when missing.
    """
    load_id = load_id or new_load_id()
    folder = new_work_dir(spark, "staged-rows")
    with_staged_row(df.select(*[c for c in BASE_COLUMNS[table] if c != "id"])).write.parquet(folder)
    try:
        append_staged(spark, spark.read.parquet(folder), location, table, load_id)
    finally:
        Folder(spark, folder).delete()
    return load_id


def write_anomalies(
    spark: SparkSession, findings: DataFrame, location: str, load_id: str | None = None
) -> str:
    """Append findings to the anomaly history, stamped with the detection time.

    ``findings`` needs ``type, description, value, z_score``; ``timestamp``
    and ``ip`` are kept when present. Every row gets a new id unique in the
    table and ``detected_at`` from ``current_timestamp()``, fixed once per
    write.
    """
    cols = set(findings.columns)
    rows = findings.select(
        F.col("type").cast("string").alias("type"),
        F.col("description").cast("string").alias("description"),
        F.col("value").cast("double").alias("value"),
        F.col("z_score").cast("double").alias("z_score"),
        F.current_timestamp().alias("detected_at"),
        (F.col("timestamp") if "timestamp" in cols else F.lit(None)).cast("timestamp").alias("timestamp"),
        (F.col("ip") if "ip" in cols else F.lit(None)).cast("string").alias("ip"),
    )
    return append_with_new_ids(spark, rows, location, "anomalies", load_id)


def reset_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Leave each stored table present and empty, creating missing ones.

    ``locations`` maps ``access_logs``, ``system_logs`` and ``anomalies`` to
    table locations. This is the explicit "start over" operation: the rows at
    those locations are replaced by an empty table of the fixed schema.
    Returns ``(table, rows)`` read back, always 0.
    """
    counts = []
    for table in TABLES:
        if table not in locations:
            continue
        location = locations[table]
        _write_empty(spark, location, table)
        counts.append((table, read_stored(spark, location, table).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")
