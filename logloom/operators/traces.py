"""Stack traces: lines that no log format accepts, but that continue the event above them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import parsing

#: Line numbers of a file that one task puts in order.
BLOCK_LINES = 100_000
EVENT = ["timestamp", "level", "source", "message"]


def collect_stack_traces(lines: DataFrame, syslog_year: int | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """System events with the trace that follows them: ``file``, ``line_no``, the event's fields, ``trace_lines``, ``trace``.

    A rejected line that is indented or starts with ``Caused by:`` continues the nearest
    line above it that is neither blank nor such a line itself. Where that is no system
    event, the continuation is left out. Of a line delivered several times, the delivery
    received first counts.

    Files are put in order in blocks of line numbers, so a huge file is shared by many
    tasks. Of each block only continuations, the lines they follow and the block's last
    line go on; from these, traces that cross into the next blocks find their event.
    """
    blank = F.coalesce("blank", F.lit(True))
    indented = F.substring("value", 1, 1) != F.substring("stripped", 1, 1)
    continues = F.col("format").isNull() & (indented | F.col("value").startswith("Caused by:"))
    role = F.when(blank, "blank").when(continues, "more").when(F.col("kind") == parsing.SYSTEM, "event").otherwise("other")
    text = F.when(continues, F.col("value")).alias("text")
    classified = parsing.classify_lines(lines.select("file", "line_no", "value", "received_at"), syslog_year)
    parsed = parsing.extract_fields(classified, ["received_at"], all_rows=True, extra=[role.alias("role"), text])
    parsed = parsed.select("file", "line_no", "received_at", "role", "text", *EVENT, F.floor(F.col("line_no") / block_lines).alias("block"))

    in_order = Window.partitionBy("file", "block").orderBy("line_no", "received_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    delivered = parsed.withColumn("before", F.lag("line_no").over(in_order)).where("before IS NULL OR before < line_no")
    start = F.last(F.when(F.col("role") != "more", F.col("line_no")), ignorenulls=True).over(so_far)
    placed = delivered.where("role != 'blank'").withColumn("start", start).withColumn("next", F.lead("role").over(in_order))
    # Two steps read these few lines; the checkpoint keeps the parse from running twice.
    kept = placed.where("role = 'more' OR next = 'more' OR next IS NULL").drop("received_at", "before", "next").checkpoint()

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each block
    blocks = kept.groupBy("file", "block").agg(F.max("start").alias("last_start"))
    blocks = blocks.select("file", "block", F.last("last_start", ignorenulls=True).over(earlier).alias("carried"))
    owned = kept.join(blocks, ["file", "block"]).withColumn("start", F.coalesce("start", "carried"))
    traces = owned.groupBy("file", F.col("start").alias("event_line")).agg(
        F.max(F.when(F.col("role") == "event", F.struct(*EVENT))).alias("event"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "more", F.struct("line_no", "text")))).alias("more"),
    )
    return traces.where("event IS NOT NULL AND size(more) > 0").select(
        "file", F.col("event_line").alias("line_no"), "event.*",
        F.size("more").cast("long").alias("trace_lines"), F.array_join("more.text", "\n").alias("trace"),
    )
