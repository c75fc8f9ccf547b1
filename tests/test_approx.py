"""Approximate summaries stay within their stated bounds, checked against exact counts."""

import numpy as np
from pyspark.sql import functions as F

from basketcast.operators.sketches import approx_distinct, heavy_hitters
from basketcast.plans import approx
from basketcast.sources.logs import flatten_events, load_log

import pandas as pd


def test_heavy_hitters_bounds_on_a_skewed_partitioned_input(spark):
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(0, 5000, 60000), np.full(20000, 1), np.full(900, 2), np.full(600, 3)])
    rng.shuffle(keys)
    df = spark.createDataFrame(pd.DataFrame({"aid": keys.astype("int64")})).repartition(6)
    got = {r["aid"]: r["n"] for r in heavy_hitters(df, ["aid"], support=0.01, floor=0.005, error=0.001).collect()}
    exact = pd.Series(keys).value_counts()
    total = len(keys)
    for key, f in exact.items():
        if f >= 0.01 * total:
            assert key in got
    for key, n in got.items():
        assert exact[key] >= 0.005 * total and abs(exact[key] - n) <= 0.001 * total


def _exact_item_counts(spark, data_dir):
    ev = flatten_events(load_log(spark, data_dir, "train_sessions")).where(F.col("aid").isNotNull())
    return ev.groupBy("aid").count().toPandas().set_index("aid")["count"]


def test_approx_top_items_against_exact(spark, data_root):
    path = f"{data_root}/sf0.01"
    exact = _exact_item_counts(spark, path)
    total = exact.sum()
    got = {r["aid"]: r["n"] for r in approx.approx_top_items(spark, path).collect()}
    assert set(exact[exact >= 0.01 * total].index) <= set(got)
    for aid, n in got.items():
        assert exact[aid] >= 0.005 * total and abs(exact[aid] - n) <= 0.001 * total


def test_approx_top_click_pairs_against_exact(spark, data_root):
    path = f"{data_root}/sf0.01"
    from basketcast.operators.sequences import consecutive_pairs, indexed, of_type

    pairs = load_log(spark, path, "train_sessions").select(
        F.explode(consecutive_pairs(of_type(indexed(), "clicks"))).alias("p")
    ).select(F.col("p.a.aid").alias("a"), F.col("p.b.aid").alias("b")).where(F.col("a") != F.col("b"))
    exact = pairs.groupBy("a", "b").count().toPandas().set_index(["a", "b"])["count"]
    total = exact.sum()
    got = {(r["aid"], r["neighbor"]): r["n"] for r in approx.approx_top_click_pairs(spark, path).collect()}
    assert set(exact[exact >= 0.001 * total].index) <= set(got)
    for key, n in got.items():
        assert exact[key] >= 0.0005 * total and abs(exact[key] - n) <= 0.0001 * total


def test_distinct_estimates(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = {r["aid"]: r["sessions"] for r in approx.approx_item_session_reach(spark, path).collect()}
    ev = flatten_events(load_log(spark, path, "train_sessions")).where(F.col("aid").isNotNull())
    exact = {r["aid"]: r["s"] for r in ev.groupBy("aid").agg(F.count_distinct("session").alias("s")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[a] - s) <= max(2, 0.05 * s) for a, s in exact.items())


def test_hll_is_exact_for_small_sets_and_close_for_large(spark):
    df = spark.range(0, 50000).select((F.col("id") % 4).alias("g"), (F.col("id") * 7919).alias("v"))
    small = spark.range(0, 99).select(F.lit(9).alias("g"), F.col("id").alias("v"))
    got = {r["g"]: r["n"] for r in df.unionByName(small).groupBy("g").agg(approx_distinct("v").alias("n")).collect()}
    assert got[9] == 99
    assert all(abs(got[g] - 12500) <= 0.05 * 12500 for g in range(4))


def test_distinct_items_per_day(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = {r["day"]: r["items"] for r in approx.approx_distinct_items_per_day(spark, path).collect()}
    live = spark.read.parquet(f"{path}/live_events.parquet").where(
        F.col("aid").isNotNull() & F.col("type").isin("clicks", "carts", "orders")
    )
    exact = {
        r["day"]: r["n"]
        for r in live.groupBy(F.to_date(F.timestamp_seconds("ts")).alias("day")).agg(F.count_distinct("aid").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_length_quantiles_have_rank_within_one_percent(spark, data_root):
    path = f"{data_root}/sf0.01"
    lengths = np.sort(
        np.array([r["n"] for r in load_log(spark, path, "train_sessions").select(
            F.coalesce(F.size("events"), F.lit(0)).alias("n")).collect()])
    )
    n = len(lengths)
    for r in approx.approx_session_length_quantiles(spark, path).collect():
        assert r["length"] in set(lengths)
        lo = np.searchsorted(lengths, r["length"], side="left")
        hi = np.searchsorted(lengths, r["length"], side="right")
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
