"""Who comes back, and how far visits get."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .investigation import visit_parts

PERIODS = {"clients": 1, "clients_7d": 7, "clients_28d": 28}
SHOP_PAGES = ("/catalog", "/cart", "/checkout", "/checkout/confirm")


def active_clients(access: DataFrame) -> DataFrame:
    """Distinct clients of each UTC day, of the 7 and 28 days up to it, and how many were new.

    Every day from the first to the last request has a row. A client that was active on a
    day counts from then on until the period is over or the client returns, which is the
    next such stretch. So each active day of a client adds one and takes one away again,
    and no client is repeated for every day that it counts.
    """
    day = F.floor(F.unix_seconds("timestamp") / 86400).cast("int")
    seen = access.select("ip", day.alias("day")).distinct()
    in_order = Window.partitionBy("ip").orderBy("day")
    seen = seen.withColumn("next", F.lead("day").over(in_order)).withColumn("new", F.lag("day").over(in_order).isNull())
    changes = [F.struct("day", *(F.lit(1).alias(c) for c in PERIODS), F.col("new").cast("int").alias("new_clients"))]
    for name, length in PERIODS.items():
        until = F.least(F.col("day") + length, "next").alias("day")  # least skips a missing next day
        changes.append(F.struct(until, *(F.lit(-int(c == name)).alias(c) for c in PERIODS), F.lit(0).alias("new_clients")))
    figures = [*PERIODS, "new_clients"]
    changed = seen.select(F.inline(F.array(*changes))).groupBy("day").agg(*(F.sum(c).alias(c) for c in figures))
    days = seen.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL")
    days = days.select(F.explode(F.sequence("low", "high")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day
    filled = days.join(changed, "day", "left").fillna(0, figures)
    running = [F.sum(c).over(so_far).alias(c) for c in PERIODS]
    return filled.select(F.date_from_unix_date("day").alias("day"), *running, "new_clients")


def request_funnel(access: DataFrame, pages: tuple[str, ...] = SHOP_PAGES, gap: str = "30 minutes") -> DataFrame:
    """``step``, ``page``, and the visits and distinct clients that got that far, in order.

    A visit reaches a step when it has requests for all pages up to it, each later than
    the one before. Query strings don't count; other requests may lie between. Each hour
    of a visit is reduced to where it leads from every step, so long visits of busy
    clients are worked on in parts and only these few numbers are joined.
    """
    steps = F.array(*map(F.lit, pages))
    page = F.substring_index("path", "?", 1)
    hit = F.when(page.isin(*pages), F.struct("timestamp", "id", page.alias("page")))
    parts = visit_parts(access, gap, F.array_sort(F.collect_list(hit)).alias("hits"))
    moved = F.aggregate(
        "hits", F.sequence(F.lit(0), F.lit(len(pages))),
        lambda reached, h: F.transform(reached, lambda step: F.when(F.get(steps, step) == h["page"], step + 1).otherwise(step)),
    )
    part = F.when(F.size("hits") > 0, F.struct("first", moved.alias("leads_to")))
    visits = parts.groupBy("ip", "visit").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    reached = F.aggregate("parts", F.lit(0), lambda step, p: F.get(p["leads_to"], step)).alias("reached")
    numbers = range(1, len(pages) + 1)
    clients = visits.select("ip", reached).groupBy("ip").agg(
        F.max("reached").alias("furthest"), *(F.count_if(F.col("reached") >= k).alias(f"visits_{k}") for k in numbers)
    )
    totals = clients.agg(
        *(F.coalesce(F.sum(f"visits_{k}"), F.lit(0)).alias(f"visits_{k}") for k in numbers),
        *(F.count_if(F.col("furthest") >= k).alias(f"clients_{k}") for k in numbers),
    )
    rows = [
        F.struct(F.lit(k).alias("step"), F.lit(pages[k - 1]).alias("page"), F.col(f"visits_{k}").alias("visits"), F.col(f"clients_{k}").alias("clients"))
        for k in numbers
    ]
    return totals.select(F.inline(F.array(*rows)))
