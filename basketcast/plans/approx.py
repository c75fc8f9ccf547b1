"""Approximate summaries of the logs and the live feed, in bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.columns import utc_day
from basketcast.operators.sequences import consecutive_pairs, indexed, of_type
from basketcast.operators.sketches import approx_distinct, heavy_hitters
from basketcast.sources.logs import flatten_events, load_log
from basketcast.streaming.feed import read_feed_table

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_items_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct items per UTC day of the live feed (HLL sketches, exact for small days)."""
    rows = read_feed_table(spark, f"{data_dir}/live_events.parquet").where(
        F.col("aid").isNotNull() & F.col("type").isin("clicks", "carts", "orders")
    )
    return rows.groupBy(utc_day("ts").alias("day")).agg(approx_distinct("aid").alias("items"))


def approx_item_session_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per training item, from per-item HLL sketches of session ids."""
    ev = flatten_events(load_log(spark, data_dir, "train_sessions")).where(F.col("aid").isNotNull())
    return ev.groupBy("aid").agg(approx_distinct("session").alias("sessions"))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of training session length (rank error ``N / accuracy``)."""
    lengths = load_log(spark, data_dir, "train_sessions").select(
        F.coalesce(F.size("events"), F.lit(0)).cast("bigint").alias("length")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = lengths.agg(F.percentile_approx("length", qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("length"))).alias("x")).select(
        F.col("x.q").cast("double").alias("q"), F.col("x.length").cast("bigint").alias("length")
    )


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items holding at least 1% of training events, with counts within 0.1% of all events."""
    ev = flatten_events(load_log(spark, data_dir, "train_sessions"))
    return heavy_hitters(ev, ["aid"], support=0.01, floor=0.005, error=0.001)


def approx_top_click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive click pairs holding at least 0.1% of all such pairs, with counts within 0.01%."""
    sessions = load_log(spark, data_dir, "train_sessions")
    clicks = sessions.select(of_type(indexed(), "clicks").alias("c"))
    pairs = clicks.select(F.explode(consecutive_pairs(F.col("c"))).alias("p")).select(
        F.col("p.a.aid").alias("aid"), F.col("p.b.aid").alias("neighbor")
    ).where(F.col("aid") != F.col("neighbor"))
    return heavy_hitters(pairs, ["aid", "neighbor"], support=0.001, floor=0.0005, error=0.0001)
