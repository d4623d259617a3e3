"""Unique row ids without a global sort, and without reading the table.

Rows get ids once they are stored in a staging table, so that the positions they
are derived from cannot change between two evaluations of a plan. A load then
reserves as many ids as it needs with an empty file, named after the range, in the
table's ``_ids`` folder. Of loads that reserve at the same time, each one that sees
an overlapping range gives its own up and tries again. A process deletes the files
that it made itself once it has reserved a later range, so a stream leaves one file
behind, however many batches it stores.
"""

from __future__ import annotations

import random
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import Folder

STAGED_ROW = "staged_row"
_own_claims: dict[str, set[str]] = {}
_POSITION_BITS = 33  # of monotonically_increasing_id; the partition stands above them


def with_staged_row(df: DataFrame) -> DataFrame:
    """``df`` with the column that ids are derived from; write it before giving ids."""
    return df.withColumn(STAGED_ROW, F.monotonically_increasing_id())


def with_new_ids(spark: SparkSession, staged: DataFrame, location: str) -> DataFrame:
    """Stored rows with ``id``: unique in the table at ``location``, ascending with the staged row."""
    part = F.shiftright(STAGED_ROW, _POSITION_BITS)
    position = F.col(STAGED_ROW).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = staged.groupBy(part.alias("part")).agg((F.max(position) + 1).alias("size"))
    up_to_here = Window.orderBy("part")
    starts = sizes.select("part", (F.sum("size").over(up_to_here) - F.col("size")).alias("start"))
    needed = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    first = reserve_ids(spark, location, int(needed))
    # Two numbers for each task that staged rows.
    placed = staged.withColumn("part", part).join(F.broadcast(starts), "part")
    return placed.withColumn("id", F.lit(first).cast("bigint") + F.col("start") + position).drop("part", "start", STAGED_ROW)


def reserve_ids(spark: SparkSession, location: str, count: int, at_least: int = 1) -> int:
    """Reserve ``count`` ids that no other load of the table has; returns the first."""
    claims, made_here = Folder(spark, f"{location}/_ids"), _own_claims.setdefault(location, set())
    ranges = lambda: {name: tuple(map(int, name.split("-")[:2])) for name in claims.names() if "-" in name}
    while True:
        first = max([at_least, *(end for _, end in ranges().values())])
        own = f"{first}-{first + count}-{uuid.uuid4().hex}"
        claims.create_empty_file(own)
        made_here.add(own)
        others = [r for name, r in ranges().items() if name != own]
        if not any(start < first + count and first < end for start, end in others):
            for name in [n for n in list(made_here) if n != own and int(n.split("-")[1]) <= first]:
                claims.delete_file(name)
                made_here.discard(name)
            return first
        time.sleep(random.uniform(0, 0.5))
