"""Jobs read JSON-lines logs as they read Parquet ones."""

import math

from basketcast.plans import features, logs
from basketcast.sources.logs import load_log


def test_item_popularity_from_json_lines(spark, data_root, scratch):
    path = f"{data_root}/odd"
    load_log(spark, path, "train_sessions").write.json(f"{scratch}/train_sessions.jsonl")
    rows = lambda folder: sorted(map(tuple, logs.item_popularity(spark, folder).collect()), key=str)
    assert rows(scratch) == rows(path) != []


def test_features_from_a_small_json_log(spark, scratch):
    # Made-up sessions: two clicks ten seconds apart, and one without clicks.
    with open(f"{scratch}/train_sessions.jsonl", "w") as f:
        f.write('{"session": 1, "events": [{"aid": 5, "ts": 100, "type": "clicks"}, {"aid": 6, "ts": 110, "type": "clicks"}]}\n')
        f.write('{"session": 2, "events": [{"aid": 7, "ts": 100, "type": "carts"}]}\n')
    got = {(r["session"], r["candidate"]): r for r in features.log_to_features(spark, scratch).collect()}
    assert set(got) == {(1, 5), (1, 6), (1, 7)}
    edge = math.exp(-0.001 * 10)
    row = got[1, 6]
    assert math.isclose(row["co_sum"], edge) and math.isclose(row["co_mean"], edge / 2)
    assert math.isclose(row["co_sum_weighted"], edge * edge) and math.isclose(row["co_std"], edge / 2)
    assert (row["session_len"], row["session_duration"], row["candidate_last_ts"], row["last_click_match"]) == (2, 10, 110, 1)
    assert (got[1, 7]["base_score"], got[1, 7]["co_sum"], got[1, 7]["time_diff_last"]) == (0.0, 0.0, -1)
