"""Items meet their sessions with all neighbours in one row, so shuffles grow with events, not with neighbours."""

import os
import time

import pytest
from pyspark.sql import functions as F

from basketcast.operators import features as ft
from basketcast.operators import retrieval as rt
from basketcast.operators import skew
from basketcast.sources.tables import write_table


@pytest.fixture()
def matrix(spark):
    rows = [("clicks", aid, 100 + n, n + 1) for aid in range(4) for n in range(50)]
    return spark.createDataFrame(rows, "kind string, aid long, neighbor long, weight long")


@pytest.fixture()
def sessions(spark):
    rows = [(s, [(aid, 10 * s + aid, "clicks") for aid in range(4)]) for s in range(30)]
    return spark.createDataFrame(rows, "session long, events array<struct<aid:long,ts:long,type:string>>")


def opened_after_shuffle(df) -> bool:
    """Whether the last step that makes rows from lists comes after the last shuffle by session."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return 0 < plan.find("Generate explode(") < plan.find("Exchange hashpartitioning(session")


def test_neighbours_travel_as_lists(sessions, matrix):
    scores = rt.score_blended(rt.recent_clicks(sessions, 20), matrix)
    assert opened_after_shuffle(scores) and scores.count() == 30 * 50
    candidates = scores.where("candidate < 110")
    features = ft.base_features(candidates, ft.histories_from_log(sessions), matrix)
    assert features.count() == 30 * 10
    aggregates = ft.covis_aggregates(candidates, ft.history_items(ft.histories_from_log(sessions)), matrix)
    assert opened_after_shuffle(aggregates)
    assert {(r.co_max, r.co_sum) for r in aggregates.where("candidate = 109").collect()} == {(10.0, 40.0)}


def test_only_scores_that_a_pool_needs_are_collected(sessions, matrix):
    scores = rt.score_blended(rt.recent_clicks(sessions, 20), matrix)
    popular = F.array(F.lit(100), F.lit(999)).cast("array<bigint>")
    pool = rt.candidate_pool(sessions, scores, popular, k=2)
    plan = pool._jdf.queryExecution().executedPlan().toString().splitlines()
    ranked = next(i for i, line in enumerate(plan) if "Window [row_number()" in line)
    assert "Filter" in plan[ranked - 1] and "rank" in plan[ranked - 1]
    found = {(r.candidate, r.source) for r in pool.collect()}
    assert found == {(149, "co_vis"), (148, "co_vis"), (999, "popular")} and pool.count() == 30 * 3


def test_opened_lists_get_tasks_by_their_number(sessions, matrix, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    scores = rt.score_blended(rt.recent_clicks(sessions, 20), matrix)
    assert scores.rdd.getNumPartitions() == 30 * 4 and scores.count() == 30 * 50
    aggregates = ft.covis_aggregates(scores, ft.history_items(ft.histories_from_log(sessions)), matrix)
    assert aggregates.rdd.getNumPartitions() == 30 * 4 and aggregates.count() == 30 * 50


def test_a_written_table_leaves_no_shuffle_files(spark, scratch):
    folders = [str(d) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffle_files() -> set[str]:
        return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}

    before = shuffle_files()
    numbers = spark.range(1000).repartition(3, "id")
    write_table(numbers, "numbers", path=f"{scratch}/numbers")
    deadline = time.time() + 20
    while shuffle_files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert numbers.count() == spark.read.parquet(f"{scratch}/numbers").count() == 1000
