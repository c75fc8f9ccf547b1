"""Bounded-memory summaries: frequent items (heavy hitters) and distinct counts.

Heavy hitters come from Spark's ``approx_top_k``, whose summaries are built per partition and merged,
so a task holds a fixed number of counters whatever its input. Distinct counts use Spark's HLL
sketches (``hll_sketch_agg``), exact in their coupon mode for small sets and within about
``1.04 / sqrt(2**lg_k)`` relative error beyond.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(rows: DataFrame, keys: list[str], support: float, floor: float, error: float) -> DataFrame:
    """``(*keys, n)``: keys (integers) with approximate counts, where ``T`` rows have no null key.

    Every key holding at least ``support`` of the ``T`` rows is listed, none holding less than
    ``floor`` is, and ``n`` is within ``error * T`` of the true count.
    """
    if not floor + error < support - error:
        raise ValueError("need floor + error < support - error")
    # A summary of m counters errs by at most 3.5 / m of the rows.
    tracked = math.ceil(4 / error)
    # The summary takes no structs, so several keys travel as one text.
    value = F.col(keys[0]).cast("bigint") if len(keys) == 1 else F.concat_ws(" ", *keys)
    summary = rows.dropna(subset=keys).select(value.alias("value")).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(value, {math.ceil(1 / floor)}, {tracked})").alias("top"),
    )
    found = summary.select("total", F.explode("top").alias("x")).select("total", "x.item", F.col("x.count").alias("n"))
    parts = [F.col("item")] if len(keys) == 1 else [F.split("item", " ")[i] for i in range(len(keys))]
    return found.where(F.col("n") >= F.col("total") * F.lit((floor + support) / 2)).select(
        *[part.cast("bigint").alias(key) for part, key in zip(parts, keys, strict=True)], "n"
    )


def approx_distinct(col: str | Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
