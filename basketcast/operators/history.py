"""Item use over time: popularity just before an event, rising items, and subtotals from sketches.

All functions take flat events with ``aid``, ``ts`` and ``type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import EVENT_TYPES, is_event_type, utc_day

DAY = 86_400
SKETCH_BITS = 14  # registers of a sketch as a power of two: a standard error below 1%


def popularity_before(events: DataFrame) -> DataFrame:
    """``events`` with ``n``, ``n_clicks``, ``n_carts`` and ``n_orders``: earlier events of the same item.

    An as-of join without a range join: events are counted per item and second, and running sums turn the
    counts into totals. They run within a day and over whole days apart, so that not even a very popular
    item fills a task. Events of the same second don't count for each other; those without ``aid`` or
    ``ts`` are left out.
    """
    names = ["n", *(f"n_{t}" for t in EVENT_TYPES)]
    known = events.where("aid is not null and ts is not null").withColumn("day", F.floor(F.col("ts") / DAY))
    of_type = [F.count_if(F.coalesce(F.col("type") == t, F.lit(False))).alias(f"n_{t}") for t in EVENT_TYPES]
    seconds = known.groupBy("aid", "day", "ts").agg(F.count(F.lit(1)).alias("n"), *of_type)
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("aid", "day").agg(*(F.sum(name).alias(name) for name in names))
    days = days.select("aid", "day", *(F.sum(name).over(before(["aid"], "day")).alias(f"day_{name}") for name in names))
    within = seconds.select("aid", "day", "ts", *(F.sum(name).over(before(["aid", "day"], "ts")).alias(name) for name in names))
    total = [(F.coalesce(name, F.lit(0)) + F.coalesce(f"day_{name}", F.lit(0))).alias(name) for name in names]
    totals = within.join(days, ["aid", "day"]).select("aid", "ts", *total)
    return known.drop("day").join(totals, ["aid", "ts"])


def rising_items(events: DataFrame, best: int = 20) -> DataFrame:
    """``(day, rank, aid, recent, earlier, rise)``: per UTC day the items whose use in the last seven days
    rose most against the seven days before.

    Every daily count is added to the fourteen days that it matters for, so days without events need no
    rows of their own. Equal rises share a rank. Days start once two whole weeks have passed.
    """
    days = events.where("aid is not null and ts is not null").groupBy(utc_day("ts").alias("used"), "aid")
    days = days.agg(F.count(F.lit(1)).alias("n"))
    ahead = days.select("used", "aid", "n", F.explode(F.sequence(F.lit(0), F.lit(13))).alias("ahead"))
    sums = ahead.groupBy(F.date_add("used", F.col("ahead")).alias("day"), "aid").agg(
        F.sum(F.when(F.col("ahead") < 7, F.col("n")).otherwise(0)).alias("recent"),
        F.sum(F.when(F.col("ahead") >= 7, F.col("n")).otherwise(0)).alias("earlier"),
    )
    span = days.agg(F.date_add(F.min("used"), 13).alias("first_day"), F.max("used").alias("last_day"))
    rise = sums.withColumn("rise", F.col("recent") - F.col("earlier")).where("rise > 0")
    rise = rise.join(F.broadcast(span), F.col("day").between(F.col("first_day"), F.col("last_day")))
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.desc("rise")))
    return rise.withColumn("rank", rank).where(F.col("rank") <= best).select("day", "rank", "aid", "recent", "earlier", "rise")


def summarise(events: DataFrame) -> DataFrame:
    """``(split, day, type, events, sessions, items)`` with mergeable sketches of the distinct ids.

    ``events`` also holds ``split`` and ``session``. Only events with a ``ts`` and an exact type count. The
    summaries of a new day's events are simply added to the rows there are.
    """
    known = events.where(F.col("ts").isNotNull() & is_event_type("type"))
    return known.groupBy("split", utc_day("ts").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("session", SKETCH_BITS).alias("sessions"),
        F.hll_sketch_agg("aid", SKETCH_BITS).alias("items"),
    )


def cube(summaries: DataFrame) -> DataFrame:
    """All subtotals of :func:`summarise` rows over split, day and type; null stands for all values."""
    return summaries.cube("split", "day", "type").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items"),
    )
