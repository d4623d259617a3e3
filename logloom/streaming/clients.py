"""Streams that follow clients: finished visits, and daily digests with the busiest clients.

Both read arriving log lines as the jobs in :mod:`logloom.streaming.jobs` do, keep their
state in a checkpoint and go on from there after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import parsing
from ..operators.digests import daily_digests
from ..operators.timeseries import is_error_status
from ..session import configure
from .jobs import FILES_PER_BATCH, parse_stream, read_line_stream, start_writer

VISIT = "ip string, started timestamp, ended timestamp, requests bigint, errors bigint, bytes bigint, entry_path string, exit_path string"
# Requests of one instant are ordered by where their lines stood.
MOMENT = "struct(timestamp, file, line_no)"


def _requests(spark: SparkSession, source: str, syslog_year: int | None, max_files_per_trigger: int, text: bool) -> DataFrame:
    lines = read_line_stream(spark, source, max_files_per_trigger, text)
    return parse_stream(lines, None, syslog_year, system_formats=[]).where(F.col("kind") == parsing.ACCESS)


def finished_visits(requests: DataFrame, gap: str = "30 minutes", lateness: str = "3 days") -> DataFrame:
    """Visits of a stream of requests, each given out once it can't grow any more.

    A visit is a client's requests with pauses of at most ``gap``. It is finished when
    requests have arrived that are more than ``lateness`` newer than its end. Requests that
    come later than that are left out, so choose it by how late lines are delivered; each
    open visit costs one row of state, however many requests it has.
    """
    # A session window ends before its gap is over; requests exactly that far apart belong together.
    session = F.session_window("timestamp", f"{gap} 1 microsecond")
    moment = F.expr(MOMENT)
    return requests.withWatermark("timestamp", lateness).groupBy("ip", session).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("requests"),
        F.count_if(is_error_status(F.col("status"))).alias("errors"), F.sum("size").alias("bytes"),
        F.min_by("path", moment).alias("entry_path"), F.max_by("path", moment).alias("exit_path"),
    ).drop("session_window")


def start_stream_visits(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    gap: str = "30 minutes",
    lateness: str = "3 days",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    text: bool = False,
) -> StreamingQuery:
    """Append every finished visit to ``sink`` exactly once; see :func:`finished_visits`."""
    configure(spark)
    # Requests of a client in one task become one row before they are shuffled.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    visits = finished_visits(_requests(spark, source, None, max_files_per_trigger, text), gap, lateness)
    writer = visits.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return start_writer(writer, available_now, processing_time, sink)


def read_visits(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(VISIT).parquet(sink)


def start_stream_digests(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    text: bool = False,
) -> StreamingQuery:
    """Keep a digest of each day's requests up to date, however late its lines arrive.

    The state is one row of sketches for each day, however many clients there are. Each batch
    appends the days that it changed; read them with :func:`read_stream_digests`.
    """
    configure(spark)

    def publish(days: DataFrame, batch_id: int) -> None:
        days.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    digests = daily_digests(_requests(spark, source, None, max_files_per_trigger, text))
    writer = digests.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start_writer(writer, available_now, processing_time)


def read_stream_digests(spark: SparkSession, sink: str) -> DataFrame:
    """Each day's digest after the latest batch that changed it."""
    rows = spark.read.parquet(sink)
    figures = [c for c in rows.columns if c not in ("day", "batch")]
    latest = rows.groupBy("day").agg(F.max_by(F.struct(*figures), "batch").alias("latest"))
    return latest.select("day", "latest.*")
