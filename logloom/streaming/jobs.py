"""Structured Streaming jobs over arriving log lines.

The source is a folder (or glob) of Parquet files in the ``log_lines`` layout, or
of plain text files; Spark's file source picks up each new file once and records
its progress in the checkpoint, so a stopped query resumes where it left off.
Every job here keeps its state and offsets in a checkpoint location that the
caller names and that must sit on storage every executor can reach.

* :func:`start_stream_logs` parses lines as they arrive into a Parquet sink,
  whose commit log makes each batch appear exactly once.
* :func:`start_stream_ingest` appends each batch to the access and system
  tables under a ``load_id`` made of the checkpoint's own identity and the
  batch number. A batch replayed after a failure replaces whatever part of it
  was stored, and streams with other checkpoints never share a ``load_id``.
* :func:`start_stream_traffic` keeps hourly request counts in the state
  store with no watermark, so a line is counted however late it arrives.
  Each batch appends the hours it changed, tagged with the batch id; the
  reader takes each hour's count from its latest batch, so a replayed batch
  changes nothing.
* :func:`start_stream_error_alarms` compares each hour's web errors with all hours
  before it and keeps the list of alarms current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import parsing
from ..operators.incidents import error_alarms, hourly_errors
from ..plans.loads import store_lines
from ..session import configure
from ..sources.lines import read_text_stream
from ..storage import Folder

FILES_PER_BATCH = 1000


def read_line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH, text: bool = False
) -> DataFrame:
    """Arriving files as a streaming DataFrame in the ``log_lines`` layout, some files at a time."""
    if text:
        return read_text_stream(spark, source, max_files_per_trigger)
    reader = spark.readStream.schema(schemas.LOG_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def parse_stream(
    lines: DataFrame, since=None, syslog_year: int | None = None, system_formats=parsing.SYSTEM_PARSE_ORDER
) -> DataFrame:
    """Parsed rows of a line stream; with ``since``, lines received at or before it are skipped."""
    if since is not None:
        lines = lines.filter(F.col("received_at") > F.lit(since).cast("timestamp"))
    return parsing.parse_logs(lines, syslog_year, system_formats=system_formats)


def start_writer(writer, available_now: bool, processing_time: str | None, sink: str | None = None) -> StreamingQuery:
    """Start a stream that stops once all is read, that runs at intervals, or that never waits."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink)


def start_stream_logs(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    since=None,
    syslog_year: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    text: bool = False,
) -> StreamingQuery:
    """Parse arriving lines into a Parquet folder; rejected and blank lines give nothing.

    With ``text``, the source holds plain text files, and ``since`` skips files last
    modified at or before it.
    """
    configure(spark)
    parsed = parse_stream(read_line_stream(spark, source, max_files_per_trigger, text), since, syslog_year)
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return start_writer(writer, available_now, processing_time, sink)


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query when it made the checkpoint, kept across restarts."""
    return spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]


def start_stream_ingest(
    spark: SparkSession,
    source: str,
    access_location: str,
    system_location: str,
    checkpoint: str,
    since=None,
    syslog_year: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    text: bool = False,
) -> StreamingQuery:
    """Append every batch of arriving lines to the access and system tables until stopped.

    Each batch is one load: parsed once into a staging folder, then appended to both
    tables. Its ``load_id`` is the same whenever the batch is repeated.
    """
    configure(spark)
    lines = read_line_stream(spark, source, max_files_per_trigger, text)
    if since is not None:
        lines = lines.filter(F.col("received_at") > F.lit(since).cast("timestamp"))

    def store(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{stream_identity(spark, checkpoint)}-{batch_id:012d}"
        store_lines(spark, batch, access_location, system_location, syslog_year, load_id)

    writer = lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return start_writer(writer, available_now, processing_time)


def hourly_access_counts(parsed: DataFrame) -> DataFrame:
    """Stateful count of access rows per UTC hour; no watermark, so late rows still count."""
    hour = F.timestamp_seconds(
        (F.unix_seconds(F.col("timestamp")) - F.pmod(F.unix_seconds(F.col("timestamp")), F.lit(3600)))
    )
    return (
        parsed.filter(F.col("kind") == parsing.ACCESS)
        .groupBy(hour.alias("timestamp"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def start_stream_traffic(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    syslog_year: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep ``(timestamp, count)`` per UTC hour of access lines up to date in ``sink``.

    The counts live in the state store of ``checkpoint``; read the current
    result with :func:`read_traffic_sink`.
    """
    configure(spark)
    lines = read_line_stream(spark, source, max_files_per_trigger)
    # Access lines never depend on the system patterns, so none are tried.
    parsed = parse_stream(lines, None, syslog_year, system_formats=[])
    counts = hourly_access_counts(parsed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start_writer(writer, available_now, processing_time)


def start_stream_error_alarms(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    threshold: float = 2.0,
    syslog_year: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep the hours with unusually many web errors up to date in ``sink``.

    The errors of every hour live in the state store of ``checkpoint``. Each batch writes
    the alarms that hold after it, so late lines can add or withdraw some, and a batch that
    is repeated after a stop replaces what it wrote. Read them with :func:`read_error_alarms`.
    """
    configure(spark)
    parsed = parse_stream(read_line_stream(spark, source, max_files_per_trigger), None, syslog_year, system_formats=[])

    def publish(hours: DataFrame, batch_id: int) -> None:
        error_alarms(hours, threshold).coalesce(1).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    counts = hourly_errors(parsed.filter(F.col("kind") == parsing.ACCESS))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start_writer(writer, available_now, processing_time)


def read_error_alarms(spark: SparkSession, sink: str) -> DataFrame:
    """The alarms that hold after the latest batch; none before the first one."""
    batches = [int(name.split("=")[1]) for name in Folder(spark, sink).names() if name.startswith("batch=")]
    schema = "timestamp timestamp, errors bigint, usual double, z_score double"
    for batch in sorted(batches, reverse=True):
        if Folder(spark, f"{sink}/batch={batch}/_SUCCESS").exists():  # one being written isn't complete
            return spark.read.schema(schema).parquet(f"{sink}/batch={batch}")
    return spark.createDataFrame([], schema)


def read_stream_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The parsed rows a :func:`start_stream_logs` query has committed so far."""
    return spark.read.schema(schemas.PARSED).parquet(sink)


def read_traffic_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly counts: each hour's value from the latest batch that updated it."""
    rows = spark.read.schema("timestamp timestamp, count bigint, batch bigint").parquet(sink)
    return rows.groupBy("timestamp").agg(F.max_by("count", "batch").alias("count"))


__all__ = [
    "read_line_stream",
    "parse_stream",
    "start_writer",
    "start_stream_logs",
    "start_stream_ingest",
    "hourly_access_counts",
    "start_stream_traffic",
    "start_stream_error_alarms",
    "read_error_alarms",
    "read_stream_sink",
    "read_traffic_sink",
]
