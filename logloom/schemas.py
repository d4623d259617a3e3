"""Fixed schemas of the raw and typed log tables.

Every table is read with an explicit schema, never inferred, so an empty or
freshly created location still yields correctly typed columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ACCESS_LOGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("utc_offset_sec", T.IntegerType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

SYSTEM_LOGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("pid", T.LongType()),
    ]
)

ANOMALIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("detected_at", T.TimestampType()),
    ]
)

# Stored anomaly history keeps the finding's bucket and client as well.
ANOMALY_HISTORY = T.StructType(
    ANOMALIES.fields
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ip", T.StringType()),
    ]
)

FINDINGS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)

# One wide row per accepted line: the access and system columns side by side.
PARSED = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("format", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("utc_offset_sec", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("pid", T.LongType()),
    ]
)

ACCESS_COLUMNS = [f.name for f in ACCESS_LOGS.fields]
SYSTEM_COLUMNS = [f.name for f in SYSTEM_LOGS.fields]
ANOMALY_COLUMNS = [f.name for f in ANOMALIES.fields]
FINDING_COLUMNS = [f.name for f in FINDINGS.fields]
PARSED_COLUMNS = [f.name for f in PARSED.fields]

TABLE_SCHEMAS = {
    "log_lines": LOG_LINES,
    "access_logs": ACCESS_LOGS,
    "system_logs": SYSTEM_LOGS,
    "anomalies": ANOMALIES,
}
