"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for linked nodes.

    ``links`` has ``a`` and ``b``. Two steps alternate: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows, until each
    component is a star. That takes few rounds even for long chains. Every round is
    written to the shared folder, so no lineage builds up.
    """
    edges, state = _stored(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    while state[0]:
        edges, now = _stored(_to_smallest(_to_smallest(edges, larger=True), larger=False))
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = edges.unionByName(turned) if larger else edges
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = sides.join(least, "a")
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a table of their own, and a fingerprint of it."""
    spark = edges.sparkSession
    path = new_work_dir(spark, "components")
    edges.write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
