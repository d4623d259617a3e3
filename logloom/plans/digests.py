"""Keep digests of the stored access table, so that reports don't read its rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.digests import daily_digests
from ..session import new_work_dir
from ..sources.tables import read_stored
from ..storage import Folder


def update_digests(spark: SparkSession, access_location: str, digests_location: str) -> int:
    """Digest all loads that are new or whose files have changed; returns how many those are.

    Digests of earlier states of a load stay where they are, and :func:`read_digests` passes
    them over. An update that broke off can be repeated, and updates may run at the same time.
    """
    loads = _stored_loads(spark, access_location)
    if Folder(spark, digests_location).exists():
        loads = loads.join(spark.read.parquet(digests_location).select("load_id", "files"), ["load_id", "files"], "left_anti")
    path = new_work_dir(spark, "new-loads")
    loads.write.parquet(path)
    # Comparing with a constant makes the scan skip the folders of all other loads.
    loads = spark.read.parquet(path).where("load_id > ''")
    new = loads.count()
    if new or not Folder(spark, digests_location).exists():
        rows = read_stored(spark, access_location, "access_logs").join(loads, "load_id")
        daily_digests(rows, "load_id", "files").write.mode("append").parquet(digests_location)
    Folder(spark, path).delete()
    return new


def read_digests(spark: SparkSession, access_location: str, digests_location: str) -> DataFrame:
    """The digests of what the table holds now, one row for each load and day, as of the last update."""
    digests = spark.read.parquet(digests_location)
    return digests.join(_stored_loads(spark, access_location), ["load_id", "files"], "left_semi").dropDuplicates(["load_id", "day"])


def _stored_loads(spark: SparkSession, location: str) -> DataFrame:
    """``load_id`` and ``files``, a fingerprint of the load's files. Only folders are listed, no file is opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(location)
    load_id = F.regexp_extract("path", "/load_id=([^/]+)/", 1).alias("load_id")
    name = F.substring_index("path", "/load_id=", -1)
    return listed.groupBy(load_id).agg(F.bit_xor(F.xxhash64(name, "length")).alias("files")).where("load_id != ''")
