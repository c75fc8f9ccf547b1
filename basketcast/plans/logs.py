"""Jobs over the session logs themselves: ingestion, popularity and log audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.columns import is_event_type, utc_day
from basketcast.operators import popularity as pop
from basketcast.operators.sequences import consecutive_pairs, indexed
from basketcast.sources.logs import flatten_events, load_log
from basketcast.sources.tables import Reuse, write_and_reload, write_table


def _both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions of both logs with a ``split`` column."""
    train = load_log(spark, data_dir, "train_sessions").withColumn("split", F.lit("train"))
    test = load_log(spark, data_dir, "test_sessions").withColumn("split", F.lit("test"))
    return train.unionByName(test)


def _flat_events(sessions: DataFrame) -> DataFrame:
    return sessions.select("split", "session", F.posexplode("events").alias("p", "e")).select(
        "split",
        "session",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("e.aid").alias("aid"),
        F.col("e.ts").alias("ts"),
        F.col("e.type").alias("type"),
    )


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both logs and flatten them into ``(split, session, pos, aid, ts, type)``.

    Writes the events partitioned by split, a side table of every session id with its event count
    (empty and null lists included), and a quarantine copy of events whose type is not exactly
    clicks, carts or orders. Input not matching the session schema is rejected.
    """
    parts = []
    for split in ("train", "test"):
        parts.append(load_log(spark, data_dir, f"{split}_sessions").withColumn("split", F.lit(split)))
    with Reuse() as keep:
        sessions = keep(parts[0].unionByName(parts[1]))
        write_table(
            sessions.select("split", "session", F.coalesce(F.size("events"), F.lit(0)).alias("n_events")),
            "ingest_sessions_ids",
        )
        out = write_and_reload(_flat_events(sessions), "ingest_sessions_events", ["split"])
    write_table(out.where(~is_event_type("type")), "ingest_sessions_quarantine")
    return out


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per training item, any type value."""
    return pop.item_popularity(load_log(spark, data_dir, "train_sessions"))


def item_popularity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training clicks, carts and orders per item."""
    return pop.item_popularity_by_type(load_log(spark, data_dir, "train_sessions")).select(
        "type", "aid", "n"
    )


def top_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent training items, rank 1 first."""
    return pop.top_popular(pop.item_popularity(load_log(spark, data_dir, "train_sessions")), 50)


def top_items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most clicked, carted and ordered training items."""
    counts = pop.item_popularity_by_type(load_log(spark, data_dir, "train_sessions"))
    return pop.ranked(counts, 20, by=("type",)).select("type", "rank", "aid", "n")


def event_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per stored type value and split, flagging values no job treats as a type."""
    ev = _flat_events(_both_logs(spark, data_dir))
    return ev.groupBy("split", "type").agg(F.count(F.lit(1)).alias("n")).select(
        "split", "type", "n", is_event_type("type").alias("valid")
    )


def daily_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and active sessions per split, UTC day and event type."""
    ev = _flat_events(_both_logs(spark, data_dir)).where(is_event_type("type"))
    per_session = ev.groupBy("split", utc_day("ts").alias("day"), "type", "session").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_session.groupBy("split", "day", "type").agg(
        F.sum("c").alias("events"), F.count(F.lit(1)).alias("sessions")
    )


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per split and list length (null or empty lists have length 0)."""
    s = _both_logs(spark, data_dir)
    return (
        s.select("split", F.coalesce(F.size("events"), F.lit(0)).cast("bigint").alias("length"))
        .groupBy("split", "length")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def out_of_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions where a stored event has a smaller ts than the one before it."""
    s = _both_logs(spark, data_dir).select("split", "session", "events", indexed().alias("ev"))
    inv = F.size(F.filter(consecutive_pairs(F.col("ev")), lambda p: p["b"]["ts"] < p["a"]["ts"]))
    out = s.select(
        "split",
        "session",
        F.coalesce(F.size("events"), F.lit(0)).cast("bigint").alias("n_events"),
        inv.cast("bigint").alias("n_inversions"),
    )
    return out.where(F.col("n_inversions") > 0)


def cold_start_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items never seen in training, with their test events and sessions."""
    train_items = pop.item_popularity(load_log(spark, data_dir, "train_sessions")).select("aid")
    test = flatten_events(load_log(spark, data_dir, "test_sessions")).where(F.col("aid").isNotNull())
    per_session = test.groupBy("aid", "session").agg(F.count(F.lit(1)).alias("c"))
    counts = per_session.groupBy("aid").agg(
        F.sum("c").alias("events"), F.count(F.lit(1)).alias("sessions")
    )
    return counts.join(train_items, "aid", "left_anti")
