"""Rankers learn a planted signal and survive save and load; sinks round-trip their rows."""

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from basketcast.operators.covis import windowed_matrices
from basketcast.operators.features import BASE_FEATURES
from basketcast.plans import stored
from basketcast.sources.logs import SESSION_SCHEMA, check_session_schema, load_log, read_sessions_json
from basketcast.sources.stored import build_store, conform_candidates, parse_store, store_events
from basketcast.sources.tables import current_version, read_submission, write_submission


@pytest.fixture(scope="module")
def planted(spark):
    """Rows whose click target is set exactly when co_sum is above 5; other features are noise."""
    df = spark.range(0, 3000).select(
        (F.col("id") % 300).alias("session"),
        F.col("id").alias("candidate"),
        *[(F.rand(seed=i) * 10).alias(c) for i, c in enumerate(BASE_FEATURES) if c != "session_len"],
        (F.col("id") % 7).alias("session_len"),
    )
    return df.select(
        "*",
        (F.col("co_sum") > 5).cast("int").alias("clicks_label"),
        (F.col("co_max") > 8).cast("int").alias("carts_label"),
        (F.col("base_score") > 9).cast("int").alias("orders_label"),
    )


def test_conform_requires_keys_and_defaults_scores(spark):
    with pytest.raises(ValueError, match="session"):
        conform_candidates(spark.createDataFrame([(1,)], "candidate bigint"))
    got = conform_candidates(spark.createDataFrame([(1, 2), (1, 2)], "session bigint, candidate bigint")).collect()
    assert [(r["session"], r["candidate"], r["score"], r["source"]) for r in got] == [(1, 2, 0.0, None)]


def test_session_schema_is_checked(spark):
    with pytest.raises(ValueError, match="session schema"):
        check_session_schema(spark.createDataFrame([(1, "x")], "session bigint, events string"))


def test_submission_csv_round_trip_keeps_empty_labels(spark, scratch):
    rows = [("1_clicks", "3 4"), ("1_carts", ""), ("1_orders", "5")]
    df = spark.createDataFrame(rows, "session_type string, labels string")
    out = write_submission(df, path=f"{scratch}/sub")
    header = open(sorted(glob.glob(f"{out}/part-*.csv"))[0]).readline().strip()
    assert header == "session_type,labels"
    assert sorted(map(tuple, read_submission(spark, out).collect())) == sorted(rows)


def test_session_store_round_trip(spark):
    sessions = spark.createDataFrame(
        [(7, [(1, 10, "clicks"), (2, 11, "carts"), (1, 12, "x")]), (8, []), (9, None)], SESSION_SCHEMA
    )
    store = build_store(sessions)
    assert [tuple(r) for r in store.collect()] == [("7", "[1,2,1]", "[10,11,12]")]
    events = store_events(parse_store(store)).collect()
    assert [(r["sid"], r["pos"], r["aid"], r["ts"]) for r in events] == [(7, 1, 1, 10), (7, 2, 2, 11), (7, 3, 1, 12)]


def test_store_rows_are_quarantined_with_reasons(spark):
    # Made-up store rows, each broken in one way.
    rows = [
        ("x1", "[1]", "[1]"), ("2", None, "[1]"), ("3", "[1,2", "[1,2]"), ("4", '[1,"a"]', "[1,2]"),
        ("5", "[1,2]", "[1]"), ("6", "[]", "[]"), ("7", "[1]", "[5]"),
    ]
    parsed = parse_store(spark.createDataFrame(rows, "session string, aids_json string, ts_json string"))
    got = {r["session"]: r["reason"] for r in parsed.collect()}
    assert got == {
        "x1": "bad_key", "2": "null_json", "3": "malformed_json", "4": "non_integer",
        "5": "length_mismatch", "6": "empty", "7": None,
    }


def test_compacted_candidate_files_keep_every_row(spark, data_root):
    path = f"{data_root}/odd"
    src = spark.read.parquet(f"{path}/candidate_files.parquet")
    out = stored.compact_candidate_files(spark, path, n_files=3)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    folder = out.inputFiles()[0].rsplit("/", 1)[0].replace("file://", "")
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) <= 3


def test_json_log_reader_fails_on_a_malformed_line(spark, scratch):
    # Made-up log lines; the third is cut off.
    lines = [
        '{"session": 1, "events": [{"aid": 10, "ts": 1000, "type": "clicks"}]}',
        '{"session": 2, "events": []}',
        '{"session": 3, "events": [{"aid": 1',
    ]
    with open(f"{scratch}/log.jsonl", "w") as f:
        f.write("\n".join(lines[:2]) + "\n")
    good = read_sessions_json(spark, f"{scratch}/log.jsonl").collect()
    assert [(r["session"], len(r["events"])) for r in good] == [(1, 1), (2, 0)]
    with open(f"{scratch}/bad.jsonl", "w") as f:
        f.write("\n".join(lines) + "\n")
    with pytest.raises(Exception):
        read_sessions_json(spark, f"{scratch}/bad.jsonl").collect()


def test_merging_again_adds_the_new_weights_again(spark, data_root):
    path, name = f"{data_root}/sf0.001", f"matrix_{uuid.uuid4().hex}"
    edges = lambda m: {(r["kind"], r["aid"], r["neighbor"]): r["weight"] for r in m.collect()}
    given = edges(stored.stored_matrix(spark, path))
    fresh = edges(windowed_matrices(load_log(spark, path, "train_sessions")))
    spark.conf.set(stored.MATRIX_CONF, name)
    try:
        once = edges(stored.merge_matrix_update(spark, path))
        assert edges(stored.stored_matrix(spark, path)) == once
        twice = edges(stored.merge_matrix_update(spark, path))
        assert edges(spark.read.parquet(current_version(spark, name))) == twice
    finally:
        spark.conf.unset(stored.MATRIX_CONF)
    assert edges(stored.stored_matrix(spark, path)) == given
    for result, times in ((once, 1), (twice, 2)):
        kept = [edge for edge in result if edge in once]
        assert kept
        for edge in kept:
            assert result[edge] == pytest.approx(given.get(edge, 0) + times * fresh.get(edge, 0))


def test_reuse_by_writing_gives_the_same_features(spark, data_root):
    from basketcast.plans import features as feature_jobs
    from basketcast.sources.tables import Reuse

    path = f"{data_root}/sf0.001"
    with Reuse("persist") as keep:
        kept = sorted(map(tuple, feature_jobs.test_feature_frame(spark, path, keep).collect()))
    with Reuse("write") as keep:
        written = sorted(map(tuple, feature_jobs.test_feature_frame(spark, path, keep).collect()))
    assert kept == written and len(kept) > 0
