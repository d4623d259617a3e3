"""Raw log line sources: the delivered ``log_lines`` table and plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, repair_utf8, strip_line

def read_log_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with surrounding Unicode white space stripped.

    Repeated rows stay repeated. Output: ``file, line_no, value``.
    """
    stripped = lines.select("file", "line_no", strip_line(F.col("value")).alias("value"))
    return stripped.filter(~is_blank(F.col("value")))


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int) -> DataFrame:
    """Text files arriving in a folder as a stream of ``file, line_no, value, received_at``.

    Lines are read as by :func:`read_text_logs`, but not numbered: ``line_no`` is null.
    """
    arriving = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder)
    return arriving.select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        repair_utf8(F.col("value")).alias("value"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def read_text_logs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain text log files as ``file, line_no, value, received_at``.

    Lines end at LF, CR or CRLF; bytes that are not UTF-8 are dropped, and so
    is a UTF-8 byte-order mark at the very start of a file (Spark's line
    reader skips it; the ``log_lines`` table keeps such marks as delivered).
    ``received_at`` is the file's modification time. ``line_no`` is the exact
    1-based line position: each scan split counts its lines (one row per
    split), a running sum per file in split order gives each split's first
    line number, and a row adds its position within the split. Files are
    split across tasks as usual; no file is read by a single task.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        repair_utf8(F.col("value")).alias("value"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = raw.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first_mid")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file", "block", "_first_mid",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + F.lit(1)).alias("_first_line"),
    )
    numbered = raw.join(starts, ["file", "block"]).select(
        "file",
        (F.col("_first_line") + F.col("_mid") - F.col("_first_mid")).cast("bigint").alias("line_no"),
        "value",
        "received_at",
    )
    return numbered
