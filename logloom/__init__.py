"""Server-log analytics on Apache Spark.

Parse web-access and system logs in ten formats into typed tables, in batch or
with Structured Streaming, and compute summaries, rankings, distributions,
gap-filled time series and z-score anomaly findings over them. See
``logloom.plans.queries`` for one function per query and ``logloom.operators``
for the DataFrame operators they are built from.
"""

__version__ = "0.1.0"
