"""Golden results on a small hand-checked log.

Train: session 1 mixes types, 2 is out of time order, 3 has one click and a zero gap, 4 has no
clicks, 5 repeats an item, 6 is empty. Test: 101 is ordinary, 102 clicks an item unknown to
training, 103 has no clicks.
"""

import pytest
from pyspark.sql import functions as F
from basketcast.operators import covis as cv
from basketcast.operators import features as ft
from basketcast.operators import popularity as pop
from basketcast.operators import retrieval as rt
from basketcast.plans.candidates import generate_candidates, popular_items
from basketcast.sources.logs import SESSION_SCHEMA
from basketcast.sources.stored import click_matrix

TRAIN = [
    (1, [(10, 1000, "clicks"), (20, 1600, "clicks"), (30, 2200, "carts"), (10, 2800, "clicks"), (40, 3400, "orders")]),
    (2, [(30, 1600, "clicks"), (10, 1000, "clicks"), (20, 2200, "clicks")]),
    (3, [(20, 1000, "clicks"), (30, 1000, "carts")]),
    (4, [(40, 1000, "carts"), (40, 1600, "orders")]),
    (5, [(10, 1000, "clicks"), (10, 1600, "clicks"), (50, 2200, "clicks")]),
    (6, []),
]
TEST = [
    (101, [(10, 5000, "clicks"), (20, 5600, "clicks")]),
    (102, [(99, 5000, "clicks")]),
    (103, [(30, 5000, "carts")]),
]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, SESSION_SCHEMA)


@pytest.fixture(scope="module")
def test_log(spark):
    return spark.createDataFrame(TEST, SESSION_SCHEMA)


def edges(df):
    return {
        (r["kind"] if "kind" in r else "clicks", r["aid"], r["neighbor"]): r["weight"] for r in df.collect()
    }


def both(kind, a, b, w):
    return {(kind, a, b): w, (kind, b, a): w}


def test_popularity(train):
    got = {r["aid"]: r["n"] for r in pop.item_popularity(train).collect()}
    assert got == {10: 5, 20: 3, 30: 3, 40: 3, 50: 1}


def test_adjacent_click_matrix(train):
    want = {**both("clicks", 10, 20, 3), **both("clicks", 10, 30, 1), **both("clicks", 10, 50, 1)}
    assert edges(cv.adjacent_click_matrix(train)) == want


def test_typed_matrix(train):
    want = {
        **both("clicks", 10, 20, 2), **both("clicks", 10, 30, 1), **both("clicks", 10, 50, 1),
        ("cart", 20, 30): 1, ("order", 10, 40): 1,
    }
    assert edges(cv.typed_adjacent_matrix(train)) == want


def test_typed_matrix_legacy(train):
    want = {
        **both("clicks", 10, 20, 2), **both("clicks", 10, 30, 1), **both("clicks", 10, 50, 1),
        ("order", 20, 30): 1,
    }
    assert edges(cv.typed_adjacent_matrix(train, legacy=True)) == want


def test_time_weighted_matrices(train):
    want = {
        **both("clicks", 10, 20, 0.833333), **both("clicks", 10, 30, 0.5), **both("clicks", 10, 50, 0.5),
        **both("clicks", 20, 30, 0.5), ("cart", 20, 30): 0.5, ("order", 10, 40): 0.5,
    }
    got = edges(cv.time_weighted_matrices(train))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-6) for k, v in want.items())


def test_windowed_matrices(train):
    want = {
        **both("clicks", 10, 20, 1.151200), **both("clicks", 10, 30, 0.548812), **both("clicks", 10, 50, 0.850006),
        **both("clicks", 20, 30, 0.548812), ("cart", 10, 30): 0.301194, ("cart", 20, 30): 1.547812,
        ("order", 10, 40): 0.548812, ("order", 20, 40): 0.165299,
    }
    got = edges(cv.windowed_matrices(train))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-6) for k, v in want.items())


def test_top_neighbors_keeps_k_with_ascending_ties(spark):
    rows = [("clicks", 1, n, 1.0) for n in range(60, 0, -1)] + [("clicks", 2, 5, 3.0)]
    df = spark.createDataFrame(rows, "kind string, aid bigint, neighbor bigint, weight double")
    kept = cv.top_neighbors(df, 50).where(F.col("aid") == 1).collect()
    assert sorted(r["neighbor"] for r in kept) == list(range(1, 51))


def scores(df):
    return {(r["session"], r["candidate"]): r["score"] for r in df.collect()}


def test_score_recent_on_adjacent_matrix(train, test_log):
    got = scores(rt.score_recent(rt.recent_clicks(test_log, 5), cv.adjacent_click_matrix(train)))
    assert got == {(101, 10): 3, (101, 20): 3, (101, 30): 1, (101, 50): 1}


def test_blended_scores_on_legacy_matrix(train, test_log):
    got = scores(rt.score_blended(rt.recent_clicks(test_log, 20), cv.typed_adjacent_matrix(train, legacy=True)))
    assert got == pytest.approx({(101, 30): 0.25, (101, 10): 0.2, (101, 20): 0.1, (101, 50): 0.05})


def test_blended_scores_on_windowed_matrix(train, test_log):
    got = scores(rt.score_blended(rt.recent_clicks(test_log, 20), cv.windowed_matrices(train)))
    want = {(101, 30): 0.337083, (101, 10): 0.115120, (101, 40): 0.087941, (101, 20): 0.057560, (101, 50): 0.042500}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-6) for k, v in want.items())


def labels_of(df):
    return {r["session_type"]: r["labels"] for r in df.collect()}


def test_candidate_pool_sources(train, test_log):
    pool = generate_candidates(test_log, cv.typed_adjacent_matrix(train, legacy=True), popular_items(train))
    rows = {(r["session"], r["candidate"]): (r["source"], r["score"]) for r in pool.collect()}
    assert {c for (s, c), (src, _) in rows.items() if s == 101 and src == "co_vis"} == {10, 20, 30, 50}
    assert rows[(101, 40)] == ("popular", 0.0)
    assert {c for (s, c) in rows if s == 102} == {10, 20, 30, 40, 50}
    assert {c for (s, c) in rows if s == 103} == {10, 20, 30, 40, 50}
    skipped = generate_candidates(
        test_log, cv.typed_adjacent_matrix(train, legacy=True), popular_items(train), skip_clickless=True
    )
    assert skipped.where(F.col("session") == 103).count() == 0


def test_scored_popular_item_below_the_cut_is_in_neither_source(train, test_log):
    pool = generate_candidates(test_log, cv.typed_adjacent_matrix(train, legacy=True), popular_items(train), k=2)
    got = {r["candidate"] for r in pool.where(F.col("session") == 101).collect()}
    assert got == {30, 10, 40}


@pytest.fixture(scope="module")
def feats(spark, train, test_log):
    cands = spark.createDataFrame(
        [(101, c, 0.0) for c in (10, 20, 30, 40, 50)] + [(102, 10, 0.5)],
        "session bigint, candidate bigint, score double",
    )
    m1 = click_matrix(cv.adjacent_click_matrix(train).withColumn("kind", F.lit("clicks")))
    m1 = m1.select("aid", "neighbor", F.col("weight").cast("double").alias("weight"))
    return {(r["session"], r["candidate"]): r for r in ft.extended_features(cands, ft.histories_from_log(test_log), m1).collect()}


def test_covis_features(feats):
    want = {
        10: (3, 1.5, 3, 1.5, 3, 1.5, 3),
        20: (3, 1.5, 3, 1.5, 1.646435, 0.823217, 1.646435),
        30: (1, 0.5, 1, 0.5, 0.548812, 0.274406, 0.548812),
        40: (0, 0, 0, 0, 0, 0, 0),
        50: (1, 0.5, 1, 0.5, 0.548812, 0.274406, 0.548812),
    }
    cols = ("co_max", "co_mean", "co_sum", "co_std", "co_max_weighted", "co_mean_weighted", "co_sum_weighted")
    for c, values in want.items():
        row = feats[(101, c)]
        assert [row[k] for k in cols] == pytest.approx(list(values), abs=1e-6), c


def test_session_and_history_features(feats):
    assert (feats[(101, 10)]["session_len"], feats[(101, 10)]["session_duration"], feats[(101, 10)]["session_avg_interval"]) == (2, 600, 600.0)
    assert (feats[(102, 10)]["session_len"], feats[(102, 10)]["session_duration"], feats[(102, 10)]["session_avg_interval"]) == (1, 0, 0.0)
    want = {
        10: (1, 5000, 600, 0, 3.0, 3.0),
        20: (1, 5600, 0, 1, 0.0, 0.0),
        30: (0, 0, -1, 0, 0.0, 0.0),
    }
    cols = ("candidate_in_session", "candidate_last_ts", "time_diff_last", "last_click_match", "co_last", "co_last_weighted")
    for c, values in want.items():
        assert tuple(feats[(101, c)][k] for k in cols) == pytest.approx(values), c
