"""Ranking-feature jobs: base (8 features) and extended (17 features) tables keyed by
``(session, candidate)``, and a profile of the test feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.operators import covis as cv
from basketcast.operators import features as ft
from basketcast.plans.candidates import generate_candidates, pool_from_log, popular_items
from basketcast.plans.stored import stored_matrix
from basketcast.sources.logs import load_log
from basketcast.sources.stored import click_matrix, conform_candidates, parse_store
from basketcast.sources.tables import Reuse, no_reuse, write_and_reload, write_table


def stored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored candidate files conformed: one row per (session, candidate), score 0 if none."""
    return conform_candidates(spark.read.parquet(f"{data_dir}/candidate_files.parquet"))


def stored_click_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click kind of the stored matrix with decoded keys."""
    return click_matrix(stored_matrix(spark, data_dir, ("clicks",)))


def train_feature_frame(spark: SparkSession, data_dir: str, keep=no_reuse, log: str = "train_sessions") -> DataFrame:
    """Base features of the candidate pool of the sessions in ``log`` against that log's click matrix.

    The distinct sessions feed the matrix, the popular list, the recent clicks and the
    histories; the matrix feeds the pool and the features; the history summaries are read three
    times. With a :class:`Reuse` as ``keep`` each of them is computed once.
    """
    train = keep(load_log(spark, data_dir, log))
    matrix = keep(cv.typed_adjacent_matrix(train))
    pool = pool_from_log(train, train, matrix)
    items = keep(ft.history_items(ft.histories_from_log(train)))
    return ft.features_from_items(pool, items, click_matrix(matrix), ft.hot_items(items), ft.BASE_FEATURES)


def candidate_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories of the test sessions that have stored candidates."""
    wanted = spark.read.parquet(f"{data_dir}/candidate_files.parquet").select("session").distinct()
    return ft.histories_from_log(load_log(spark, data_dir, "test_sessions").join(wanted, "session", "left_semi"))


def test_feature_frame(spark: SparkSession, data_dir: str, keep=no_reuse) -> DataFrame:
    """Base features of the stored test candidates against the stored click matrix."""
    items = keep(ft.history_items(candidate_histories(spark, data_dir)))
    matrix = stored_click_matrix(spark, data_dir)
    return ft.features_from_items(
        stored_candidates(spark, data_dir), items, matrix, ft.hot_items(items), ft.BASE_FEATURES
    )


def base_features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight base features for every training candidate; written as a table."""
    with Reuse() as keep:
        return write_and_reload(train_feature_frame(spark, data_dir, keep), "base_features_train")


def base_features_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight base features for the stored test candidates; written as a table."""
    with Reuse() as keep:
        return write_and_reload(test_feature_frame(spark, data_dir, keep), "base_features_test")


def store_histories(store: DataFrame) -> DataFrame:
    """``(session, hist, reason)`` per store row, keyed by its exact session text.

    ``hist`` holds the decoded ``(aid, ts)`` events for a decodable row; ``reason`` says why a row
    cannot be decoded (null when it can).
    """
    parsed = parse_store(store)
    hist = F.transform(
        F.arrays_zip("aids", "tss"), lambda e: F.struct(e["aids"].alias("aid"), e["tss"].alias("ts"))
    )
    return parsed.select(
        F.col("session").alias("key"),
        F.when(F.col("reason").isNull(), hist).alias("hist"),
        "reason",
    )


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seventeen features for the stored candidates, with histories from the legacy session store.

    A candidate whose session has no store row, or whose row cannot be decoded, is dropped; the
    dropped candidates are counted per reason in a side table.
    """
    with Reuse() as keep:
        return _extended_from_store(spark, data_dir, keep)


def _extended_from_store(spark: SparkSession, data_dir: str, keep: Reuse) -> DataFrame:
    cands = keep(stored_candidates(spark, data_dir))
    store = keep(store_histories(spark.read.parquet(f"{data_dir}/session_store.parquet")))
    keyed = cands.join(
        store, F.col("session").cast("string") == F.col("key"), "left"
    ).drop("key")
    dropped = keyed.where(F.col("hist").isNull()).groupBy(
        F.coalesce("reason", F.lit("missing")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("candidates"))
    write_table(dropped, "extended_features_dropped")
    histories = (
        store.where(F.col("hist").isNotNull())
        .select(F.col("key").try_cast("bigint").alias("session"), "hist")
        .where(F.col("session").isNotNull() & (F.col("session").cast("string") == F.col("key")))
        .join(cands.select("session").distinct(), "session", "left_semi")
    )
    items = keep(ft.history_items(histories))
    feats = ft.features_from_items(cands, items, stored_click_matrix(spark, data_dir), ft.hot_items(items))
    return write_and_reload(feats, "extended_features")


def extended_features_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seventeen features for the stored candidates, with histories from the test session log."""
    with Reuse() as keep:
        items = keep(ft.history_items(candidate_histories(spark, data_dir)))
        feats = ft.features_from_items(
            stored_candidates(spark, data_dir), items, stored_click_matrix(spark, data_dir), ft.hot_items(items)
        )
        return write_and_reload(feats, "extended_features_from_log")


def clicked_features(sessions: DataFrame, matrix: DataFrame, popular: Column, keep: Reuse, name: str) -> DataFrame:
    """Seventeen features for the candidates of those ``sessions`` that have clicks, from a three-kind
    ``matrix`` and the ``popular`` items; candidates and features are written as tables called after ``name``."""
    pool = write_and_reload(generate_candidates(sessions, matrix, popular, skip_clickless=True), f"{name}_candidates")
    items = keep(ft.history_items(ft.histories_from_log(sessions)))
    feats = ft.features_from_items(pool, items, click_matrix(matrix), ft.hot_items(items))
    return write_and_reload(feats, f"{name}_features")


def log_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seventeen features for the training sessions that have clicks, from the training log alone.

    Builds and saves the windowed matrix, loads the saved one, writes candidates from it and from
    the log's popular items, and writes their features.
    """
    with Reuse() as keep:
        train = keep(load_log(spark, data_dir, "train_sessions"))
        matrix = write_and_reload(cv.windowed_matrices(train), "log_matrix", ["kind"])
        return clicked_features(train, matrix, popular_items(train), keep, "log")


SAME_VALUE = 1e-12


def profile_features(features: DataFrame, columns: tuple[str, ...] = ft.BASE_FEATURES) -> DataFrame:
    """``(feature, rows, zeros, min_value, max_value, mean_value, distinct_values)`` per column.

    One pass: the columns are unpivoted into ``(feature, value)`` rows and aggregated per feature;
    distinct values are counted through a ``(feature, value)`` pre-aggregation so no single task
    holds a set of values. A value that exceeds the next smaller one by at most ``SAME_VALUE`` of it
    counts as the same: sums differ that much with the order of their terms.
    """
    long = features.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("f")
    ).select("f.feature", "f.value")
    per_value = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    # Values are compared within buckets of equal single-precision rounding. One near a bucket's upper
    # edge is also put into the next bucket, where it is compared with but not counted.
    reach = F.col("value") + F.abs("value") * SAME_VALUE
    buckets = F.array_distinct(F.array(F.col("value").cast("float"), reach.cast("float")))
    placed = per_value.select("feature", "value", "c", reach.alias("reach"), F.posexplode_outer(buckets).alias("copy", "bucket"))
    below = F.lag("reach").over(Window.partitionBy("feature", "bucket").orderBy("value"))
    new = F.col("value").isNotNull() & F.coalesce(F.col("value") > below, F.lit(True))
    counted = placed.withColumn("new", new).where("copy = 0")
    return counted.groupBy("feature").agg(
        F.sum("c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value") == 0, F.col("c"))), F.lit(0)).cast("bigint").alias("zeros"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean_value"),
        F.count_if("new").alias("distinct_values"),
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each base feature of the test feature table, to catch empty or constant
    features before scoring."""
    return profile_features(test_feature_frame(spark, data_dir))
