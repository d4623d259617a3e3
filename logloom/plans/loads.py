"""Load jobs: raw log lines into the stored access and system tables.

The lines are parsed once into a staging Parquet table below the shared
checkpoint folder: one row per input line, typed fields for accepted lines
and an ``outcome`` (``access``, ``system``, ``failed`` or ``blank``). Both
appends and the per-file counts read that table, so the parse never runs
twice, nothing large is cached in executor memory, and a lost executor only
costs re-reading its staged files. The staging folder is removed at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import parsing
from ..session import configure, new_work_dir
from ..sinks.ids import STAGED_ROW, with_staged_row
from ..sinks.tables import append_staged, create_if_missing, new_load_id
from ..sources.tables import SOURCE_LINE, read_stored
from ..storage import Folder

STAGED = T.StructType(
    schemas.PARSED.fields
    + [T.StructField("outcome", T.StringType()), T.StructField("line_hash", T.LongType()), T.StructField(STAGED_ROW, T.LongType())]
)


def stage_lines(spark: SparkSession, lines: DataFrame, syslog_year: int | None = None) -> tuple[str, DataFrame]:
    """Parse ``lines`` once into a new staging folder; returns the folder and the staged table."""
    folder = new_work_dir(spark, "staged-lines")
    classified = parsing.classify_lines(lines, syslog_year)
    outcome = (
        F.when(F.col("kind").isNotNull(), F.col("kind"))
        .when(F.col("blank"), F.lit("blank"))
        .otherwise(F.lit("failed"))
        .alias("outcome")
    )
    line_hash = F.xxhash64("value").alias("line_hash")
    with_staged_row(parsing.extract_fields(classified, all_rows=True, extra=[outcome, line_hash])).write.parquet(folder)
    return folder, spark.read.schema(STAGED).parquet(folder)


def remove_staging(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder made by :func:`stage_lines` in this run."""
    Folder(spark, folder).delete()


def per_file_counts(staged: DataFrame) -> DataFrame:
    """``file, access_lines, system_lines, failed_lines``; blank lines count nowhere."""
    return staged.groupBy("file").agg(
        F.count_if(F.col("outcome") == "access").alias("access_lines"),
        F.count_if(F.col("outcome") == "system").alias("system_lines"),
        F.count_if(F.col("outcome") == "failed").alias("failed_lines"),
    )


NO_ENTRIES = "No valid entries found"


def _store(
    spark: SparkSession, staged: DataFrame, access_location: str, system_location: str, load_id: str
) -> None:
    for kind, columns, location, table in (
        (parsing.ACCESS, schemas.ACCESS_COLUMNS, access_location, "access_logs"),
        (parsing.SYSTEM, schemas.SYSTEM_COLUMNS, system_location, "system_logs"),
    ):
        rows = staged.filter(F.col("outcome") == kind).select(*[c for c in columns if c != "id"], STAGED_ROW)
        append_staged(spark, rows, location, table, load_id)


def store_lines(
    spark: SparkSession,
    lines: DataFrame,
    access_location: str,
    system_location: str,
    syslog_year: int | None,
    load_id: str,
) -> None:
    """Parse lines once and append both kinds; repeating the same ``load_id`` replaces its rows."""
    folder, staged = stage_lines(spark, lines, syslog_year)
    try:
        _store(spark, staged, access_location, system_location, load_id)
    finally:
        remove_staging(spark, folder)


def ingest_logs(
    spark: SparkSession,
    lines: DataFrame,
    access_location: str,
    system_location: str,
    syslog_year: int | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Parse raw lines of all formats, append both kinds, report per-file counts.

    ``lines`` has ``file, line_no, value``. Missing tables are created empty
    first; stored rows stay untouched and nothing is deduplicated. Returns
    ``file, access_lines, system_lines, failed_lines``, materialized in the
    shared checkpoint folder so it no longer depends on the source.
    """
    configure(spark)
    load_id = load_id or new_load_id()
    folder, staged = stage_lines(spark, lines, syslog_year)
    try:
        _store(spark, staged, access_location, system_location, load_id)
        return per_file_counts(staged).checkpoint(eager=True)
    finally:
        remove_staging(spark, folder)


def upload_log_file(
    spark: SparkSession,
    lines: DataFrame,
    file: str,
    access_location: str,
    system_location: str,
    syslog_year: int | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the lines of one file; one row ``access_rows, system_rows, loaded``.

    The file filter reaches the Parquet scan. When no line parses, nothing is
    stored and ``ValueError("No valid entries found")`` is raised.
    """
    configure(spark)
    load_id = load_id or new_load_id()
    folder, staged = stage_lines(spark, lines.filter(F.col("file") == file), syslog_year)
    try:
        counts = staged.agg(
            F.count_if(F.col("outcome") == "access").alias("access_rows"),
            F.count_if(F.col("outcome") == "system").alias("system_rows"),
        ).first()
        access_rows, system_rows = int(counts["access_rows"]), int(counts["system_rows"])
        if access_rows + system_rows == 0:
            raise ValueError(NO_ENTRIES)
        _store(spark, staged, access_location, system_location, load_id)
    finally:
        remove_staging(spark, folder)
    return spark.createDataFrame(
        [(access_rows, system_rows, access_rows + system_rows)],
        "access_rows bigint, system_rows bigint, loaded bigint",
    )


def load_lines_once(
    spark: SparkSession,
    lines: DataFrame,
    access_location: str,
    system_location: str,
    syslog_year: int | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Store every accepted source line once, however often it was delivered or the job ran.

    Rows with equal ``file``, ``line_no`` and ``value`` are deliveries of one source
    line. The tables at the two locations keep where each row came from (``file``,
    ``line_no`` and a hash of the text), which is how later loads know it. A line that
    was stored before has the same day as its new delivery, so only the days that occur
    in ``lines`` are looked up, and a load's cost doesn't grow with the tables' history.
    That needs the same ``syslog_year`` each time. Loads into the same tables must follow
    each other; one that broke off is completed by running it again.

    Returns ``file, access_lines, system_lines, failed_lines, repeated_lines``: rows
    stored, rows that no format accepts, and accepted rows not stored because their
    source line already is.
    """
    configure(spark)
    load_id = load_id or new_load_id()
    folder, staged = stage_lines(spark, lines, syslog_year)
    fresh_folder = new_work_dir(spark, "new-lines")
    try:
        for kind, table, location in ((parsing.ACCESS, "access_lines", access_location), (parsing.SYSTEM, "system_lines", system_location)):
            create_if_missing(spark, location, table)
            delivered = staged.filter(F.col("outcome") == kind)
            fresh = delivered.dropDuplicates(SOURCE_LINE).join(_stored_before(spark, delivered, location, table, load_id), SOURCE_LINE, "left_anti")
            with_staged_row(fresh.drop(STAGED_ROW)).write.parquet(f"{fresh_folder}/{kind}")
            append_staged(spark, spark.read.schema(STAGED).parquet(f"{fresh_folder}/{kind}"), location, table, load_id)
        counted = per_file_counts(staged).withColumn("repeated_lines", F.col("access_lines") + F.col("system_lines"))
        stored = per_file_counts(spark.read.schema(STAGED).parquet(*(f"{fresh_folder}/{kind}" for kind in (parsing.ACCESS, parsing.SYSTEM))))
        stored = stored.select("file", *(F.col(f"{kind}_lines").alias(f"new_{kind}") for kind in (parsing.ACCESS, parsing.SYSTEM)))
        new = lambda kind: F.coalesce(f"new_{kind}", F.lit(0))
        return counted.join(stored, "file", "left").select(
            "file", new(parsing.ACCESS).alias("access_lines"), new(parsing.SYSTEM).alias("system_lines"), "failed_lines",
            (F.col("repeated_lines") - new(parsing.ACCESS) - new(parsing.SYSTEM)).alias("repeated_lines"),
        ).checkpoint(eager=True)
    finally:
        remove_staging(spark, folder)
        remove_staging(spark, fresh_folder)


def _stored_before(spark: SparkSession, delivered: DataFrame, location: str, table: str, load_id: str) -> DataFrame:
    """The source lines that other loads stored on the days of the delivered ones."""
    day = F.floor(F.unix_seconds("timestamp") / 86400).cast("int")
    days = [r.day for r in delivered.select(F.date_from_unix_date(day).alias("day")).distinct().collect()]  # calendar days
    stored = read_stored(spark, location, table).where(F.col("load_id") != load_id)
    return stored.where(F.col("event_date").isin(days)).select(*SOURCE_LINE)
