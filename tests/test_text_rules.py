"""Stored text that is nearly, but not quite, what a job expects; all values are made up."""

import numpy as np
import pytest

from basketcast.functions.columns import parse_item_id
from basketcast.operators.graph import connected_components, weighted_pagerank
from basketcast.plans.features import profile_features
from basketcast.sources.stored import parse_store
from basketcast.sources.tables import read_submission, write_submission


def test_ids_are_stripped_of_all_white_space(spark):
    rows = [("\t12\n",), (" 7\r\n",), ("1 2",), ("12.0",), ("",), (None,)]
    ids = spark.createDataFrame(rows, "t string").select(parse_item_id("t").alias("i")).collect()
    assert [r.i for r in ids] == [12, 7, None, None, None, None]


def test_text_after_a_json_array_is_malformed(spark):
    texts = ["[1,2]", " [1, 2]\n", "[1,2] x", "[1,2]]", "[1] [2]", '["a]",2]', "[[1],2]", "[1,"]
    store = spark.createDataFrame([(f"\t{i}", t, "[5,6]") for i, t in enumerate(texts)], "session string, aids_json string, ts_json string")
    reasons = {r.sid: r.reason for r in parse_store(store).collect()}
    bad, other = "malformed_json", "non_integer"
    assert [reasons[i] for i in range(8)] == [None, None, bad, bad, bad, other, other, bad]


def test_submissions_keep_outer_spaces(spark, scratch):
    rows = [("1_clicks ", " 5  6 "), ("1_clicks", "7")]
    path = write_submission(spark.createDataFrame(rows, "session_type string, labels string"), path=f"{scratch}/out")
    assert {tuple(r) for r in read_submission(spark, path).collect()} == set(rows)


def test_one_large_component_and_unfinished_searches(spark):
    edges = spark.createDataFrame([(i, i + 1, 1.0) for i in range(1, 200)], "aid long, neighbor long, weight double")
    assert {r.component for r in connected_components(edges).collect()} == {1}
    with pytest.raises(RuntimeError):
        connected_components(edges, max_rounds=1)
    with pytest.raises(RuntimeError):
        weighted_pagerank(edges, max_rounds=5)


def test_values_that_differ_by_rounding_only_count_once(spark):
    rng = np.random.default_rng(0)
    base = np.concatenate([rng.uniform(-5, 5, 400), 2.0 ** np.arange(-20, 20), [0.0, 16777217.0]])
    values = np.concatenate([base, base * (1 + 4e-13), base[:50] * (1 + 1e-9)])
    ordered = np.unique(values)
    expected = 1 + int((ordered[1:] > ordered[:-1] + np.abs(ordered[:-1]) * 1e-12).sum())
    found = profile_features(spark.createDataFrame([(float(x),) for x in values], "x double"), ("x",)).first()
    assert found.distinct_values == expected < len(ordered) and found["rows"] == len(values)
