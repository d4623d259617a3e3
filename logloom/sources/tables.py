"""Reading the raw and typed tables, always with an explicit schema.

Two layouts are read:

* a *table folder* holding one Parquet dataset per table, named
  ``<table>.parquet`` (how exported tables are delivered);
* a *stored table* written by :mod:`logloom.sinks.tables`: Parquet files
  partitioned by ``load_id`` and ``event_date``. Reading it exposes both
  partition columns, so range filters prune whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from .. import schemas

PARTITION_FIELDS = {
    "access_logs": [T.StructField("event_date", T.DateType()), T.StructField("load_id", T.StringType())],
    "system_logs": [T.StructField("event_date", T.DateType()), T.StructField("load_id", T.StringType())],
    "anomalies": [T.StructField("load_id", T.StringType())],
}

# Where a row stood in the raw logs; tables that keep each source line once carry it.
SOURCE_LINE_FIELDS = [
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("line_hash", T.LongType())
]
SOURCE_LINE = [f.name for f in SOURCE_LINE_FIELDS]

STORED_SCHEMAS = {
    "access_logs": T.StructType(schemas.ACCESS_LOGS.fields + PARTITION_FIELDS["access_logs"]),
    "system_logs": T.StructType(schemas.SYSTEM_LOGS.fields + PARTITION_FIELDS["system_logs"]),
    "anomalies": T.StructType(schemas.ANOMALY_HISTORY.fields + PARTITION_FIELDS["anomalies"]),
    "access_lines": T.StructType(schemas.ACCESS_LOGS.fields + SOURCE_LINE_FIELDS + PARTITION_FIELDS["access_logs"]),
    "system_lines": T.StructType(schemas.SYSTEM_LOGS.fields + SOURCE_LINE_FIELDS + PARTITION_FIELDS["system_logs"]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a table folder, with its fixed schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_logs")


def system_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "system_logs")


def anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "anomalies")


def read_stored(spark: SparkSession, location: str, table: str) -> DataFrame:
    """A stored table with its partition columns; an empty table if none was written yet."""
    schema = STORED_SCHEMAS[table]
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
