"""Item popularity: event counts per item, overall or per type, and the global top list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import is_event_type


def _event_items(sessions: DataFrame) -> DataFrame:
    return sessions.select(F.explode("events").alias("e")).select(
        F.col("e.aid").alias("aid"), F.col("e.type").alias("type")
    )


def item_popularity(sessions: DataFrame) -> DataFrame:
    """``(aid, n)``: events naming each item, of any type value; map-side partial counts."""
    return (
        _event_items(sessions)
        .where(F.col("aid").isNotNull())
        .groupBy("aid")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def item_popularity_by_type(sessions: DataFrame) -> DataFrame:
    """``(type, aid, n)`` over events whose type is exactly clicks, carts or orders."""
    return (
        _event_items(sessions)
        .where(is_event_type("type") & F.col("aid").isNotNull())
        .groupBy("type", "aid")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ranked(popularity: DataFrame, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Top ``k`` rows by ``n`` desc, ties by ascending ``aid``, with 1-based ``rank``."""
    order = [F.col("n").desc(), F.col("aid").asc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    if not by:
        # Global top-k: a bounded TakeOrderedAndProject instead of a single-partition window.
        top = popularity.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(w).cast("int"))
    return popularity.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_popular(popularity: DataFrame, k: int = 50) -> DataFrame:
    """``(rank, aid, n)`` for the ``k`` most frequent items."""
    return ranked(popularity, k).select("rank", "aid", "n")


def popular_array(popularity: DataFrame, k: int) -> Column:
    """The top ``k`` item ids, best first, as one array-valued scalar column.

    The list is bounded by ``k``; Spark evaluates the scalar subquery once and ships the array
    with the plan, so attaching it to every session needs neither a join nor a shuffle.
    """
    top = ranked(popularity, k)
    arr = top.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "aid"))), lambda x: x["aid"]
        ).alias("items")
    )
    return arr.scalar()


def literal_list(top: DataFrame) -> Column:
    """A ``(rank, aid)`` top list of bounded length as a literal array, best first; for plans
    evaluated many times, such as every micro-batch of a stream."""
    rows = sorted(top.select("rank", "aid").collect(), key=lambda r: r["rank"])
    return F.array(*[F.lit(r["aid"]).cast("bigint") for r in rows]).cast("array<bigint>")
