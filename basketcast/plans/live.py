"""Live-feed jobs. The streaming ones run their query over everything the feed holds (an
``availableNow`` trigger) into a fresh table folder and return the resulting table; a
deployment starts the same queries from ``basketcast.streaming.live`` with a processing-time
trigger and a fixed folder, and a restart resumes from the checkpoint there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import parse_item_id, utc_day
from basketcast.operators import covis as cv
from basketcast.operators import popularity as pop
from basketcast.operators.features import base_features, histories_from_log
from basketcast.operators.ranking import load_rankers, predict, rank_predictions
from basketcast.plans.candidates import generate_candidates
from basketcast.plans.stored import MATRIX_CONF, stored_matrix
from basketcast.sources.logs import load_log
from basketcast.sources.stored import click_matrix
from basketcast.sources.tables import (
    committed_batches,
    latest_per_key,
    new_location,
    read_batches,
    write_and_reload,
)
from basketcast.streaming import closing, live, orders
from basketcast.streaming.feed import read_feed, read_feed_table, valid_events


def _feed_path(data_dir: str) -> str:
    return f"{data_dir}/live_events.parquet"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, _feed_path(data_dir))


def append_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as a clean flat event table partitioned by UTC day, redeliveries dropped
    and unusable rows quarantined."""
    root = new_location(spark, "live_landing")
    feed = _feed(spark, data_dir)
    live.run_to_end(lambda: [live.land_events(feed, root), live.quarantine_events(feed, root)])
    return spark.read.parquet(f"{root}/events").select(
        "session", "aid", "ts", "type", "sent_at", F.col("day").cast("date").alias("day")
    )


def live_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable feed rows with the reason: ``null_aid`` or ``bad_type``."""
    root = new_location(spark, "live_quarantine")
    live.run_to_end(lambda: live.quarantine_events(_feed(spark, data_dir), root))
    return spark.read.parquet(f"{root}/quarantine").select(
        "session", "aid", "ts", "type", "sent_at", "reason"
    )


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The session table maintained below ``root``: one row per session, its latest list."""
    return latest_per_key(read_batches(spark, f"{root}/sessions", live.SESSION_SCHEMA), ["session"])


def sessionize_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feed into session rows of the log schema, late and redelivered rows merged."""
    root = new_location(spark, "live_sessions")
    feed = _feed(spark, data_dir)
    live.run_to_end(lambda: [live.maintain_sessions(feed, root), live.quarantine_events(feed, root)])
    return current_sessions(spark, root)


def live_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live session: event counts by type, first and last ts, duration, distinct items."""
    root = new_location(spark, "live_session_stats")
    live.run_to_end(lambda: live.maintain_sessions(_feed(spark, data_dir), root, outputs=("stats",)))
    return latest_per_key(read_batches(spark, f"{root}/stats", live.STATS_SCHEMA), ["session"])


def live_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty items per live session from its latest clicks and the stored matrix, padded with
    training popularity; upserted per session as sessions change."""
    root = new_location(spark, "live_recommendations")
    # Every micro-batch scores against the same matrix and list: decode the matrix once into a
    # table, and fix the 50 popular ids as a literal rather than recounting the log per batch.
    matrix = write_and_reload(stored_matrix(spark, data_dir), "live_recommendations_matrix")
    popular = pop.literal_list(pop.top_popular(pop.item_popularity(load_log(spark, data_dir, "train_sessions")), 50))
    live.run_to_end(
        lambda: live.maintain_sessions(
            _feed(spark, data_dir), root, outputs=("recommendations",), matrix=matrix, popular=popular
        )
    )
    return latest_per_key(read_batches(spark, f"{root}/recommendations", live.RECS_SCHEMA), ["session"])


def live_session_close(spark: SparkSession, data_dir: str, gap_seconds: int = closing.DAY) -> DataFrame:
    """One row per live session for which no event arrived for a day, with its final events; rows that came
    later are in a table beside it."""
    root = new_location(spark, "live_closed_sessions")
    live.run_to_end(lambda: closing.close_sessions(_feed(spark, data_dir), root, f"{root}/_checkpoint", gap_seconds))
    return read_batches(spark, f"{root}/closed", closing.CLOSED_SCHEMA).drop("batch_id")


def live_click_to_order(spark: SparkSession, data_dir: str, span_seconds: int = orders.SPAN) -> DataFrame:
    """Each live order with the latest click on its item in the same session, at most a day before it, and
    the wait in seconds; clicks and orders that came over six hours late are in a table beside it."""
    root = new_location(spark, "live_traced_orders")
    live.run_to_end(lambda: orders.trace_orders(_feed(spark, data_dir), root, f"{root}/_checkpoint", span_seconds))
    return orders.traced_orders(spark, root)


def live_features(sessions: DataFrame, matrix: DataFrame, popular: Column) -> DataFrame:
    """Base features of the candidates that live ``sessions`` get from a three-kind ``matrix``."""
    pool = write_and_reload(generate_candidates(sessions, matrix, popular), "live_rankings_candidates")
    return base_features(pool, histories_from_log(sessions), click_matrix(matrix))


def live_ranked_recommendations(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Twenty items per live session and event type, ranked by saved models as the sessions change.

    ``model_root`` is a folder of rankers saved earlier, one subfolder per event type. Without it those in
    service are used, or trained and saved first if there are none; the stream itself only loads them.
    """
    from basketcast.plans.ranking import served_rankers

    model_root = model_root or served_rankers(spark, data_dir)
    root = new_location(spark, "live_rankings")
    matrix = write_and_reload(stored_matrix(spark, data_dir), "live_rankings_matrix")
    popular = pop.literal_list(pop.top_popular(pop.item_popularity(load_log(spark, data_dir, "train_sessions")), 50))
    models = load_rankers(model_root)

    def rank(sessions: DataFrame) -> DataFrame:
        return rank_predictions(predict(live_features(sessions, matrix, popular), models))

    live.run_to_end(lambda: live.maintain_rankings(_feed(spark, data_dir), root, rank))
    return latest_per_key(read_batches(spark, f"{root}/rankings", live.RANKINGS_SCHEMA), ["session", "type"])


def live_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click, cart and order counts per item."""
    root = new_location(spark, "live_item_counts")
    live.run_to_end(lambda: live.maintain_item_counts(_feed(spark, data_dir), root))
    return latest_per_key(read_batches(spark, f"{root}/item_counts", live.COUNTS_SCHEMA), ["aid", "type"])


def live_popular_backfill_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current top 50 live items by distinct valid rows, the live fallback list."""
    root = new_location(spark, "live_popular")
    live.run_to_end(lambda: live.maintain_popular_list(_feed(spark, data_dir), root))
    batches = committed_batches(spark, f"{root}/popular")
    if not batches:
        return spark.createDataFrame([], live.TOP_SCHEMA)
    return spark.read.schema(live.TOP_SCHEMA).parquet(batches[-1][1])


def live_hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct sessions per event-time hour and type, late rows included."""
    root = new_location(spark, "live_hourly")
    live.run_to_end(lambda: live.maintain_hourly_counts(_feed(spark, data_dir), root))
    counts = read_batches(spark, f"{root}/counts", live.HOURLY_COUNTS_SCHEMA).drop("batch_id")
    return live.hourly_totals(counts)


def live_windowed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-next-events matrices over the sessionized feed, equal to the batch build over the
    same events; written partitioned by kind."""
    root = new_location(spark, "live_matrix")
    live.run_to_end(lambda: live.maintain_sessions(_feed(spark, data_dir), root))
    matrix = cv.windowed_matrices(current_sessions(spark, root))
    return write_and_reload(matrix, "live_windowed_matrix", ["kind"])


def _valid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_feed_table(spark, _feed_path(data_dir)))


def live_daily_top_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each UTC day's 20 most active items by distinct valid rows."""
    counts = _valid_table(spark, data_dir).groupBy(utc_day("ts").alias("day"), "aid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pop.ranked(counts, k, by=("day",)).select("day", "rank", "aid", "n")


LATENESS_BUCKETS = (
    ("under_10s", None, 10),
    ("10s_10m", 10, 600),
    ("10m_6h", 600, 21600),
    ("6h_1d", 21600, 86400),
    ("over_1d", 86400, None),
)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late feed rows arrive (``sent_at`` minus ``ts``), in buckets with their share."""
    rows = read_feed_table(spark, _feed_path(data_dir)).dropDuplicates()
    lateness = (F.unix_micros("sent_at") - F.col("ts") * 1_000_000) / F.lit(1_000_000.0)
    bucket = None
    for name, lo, hi in LATENESS_BUCKETS:
        cond = lateness < hi if hi is not None else F.lit(True)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    counts = rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("bucket", "n", (F.col("n") / total).alias("share"))


def live_cold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live items the stored matrix does not know, with their rows and sessions."""
    if spark.conf.get(MATRIX_CONF, None):
        stored = stored_matrix(spark, data_dir).select("aid", "neighbor")
    else:  # an item also counts as known by an edge whose other end is no id
        stored = spark.read.parquet(f"{data_dir}/stored_covis.parquet").select(
            parse_item_id("aid").alias("aid"), parse_item_id("neighbor").alias("neighbor")
        )
    known = stored.select(F.explode(F.array("aid", "neighbor")).alias("aid")).where(
        F.col("aid").isNotNull()
    ).distinct()
    per_session = _valid_table(spark, data_dir).groupBy("aid", "session").agg(F.count(F.lit(1)).alias("c"))
    counts = per_session.groupBy("aid").agg(F.sum("c").alias("events"), F.count(F.lit(1)).alias("sessions"))
    return counts.join(known, "aid", "left_anti")
