"""Matrix builders and scoring against plain-Python brute force on random small logs, odd rows
included (empty and null lists, unknown type values, null types, repeated items)."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketcast.operators import covis as cv
from basketcast.sources.logs import SESSION_SCHEMA

TYPES = st.sampled_from(["clicks", "clicks", "carts", "orders", "Clicks", "view", None])
EVENT = st.tuples(st.integers(1, 6), st.integers(0, 3000), TYPES)
LOG = st.lists(
    st.tuples(st.integers(1, 40), st.one_of(st.none(), st.lists(EVENT, max_size=9))), max_size=12
).map(lambda rows: list({s: (s, ev) for s, ev in rows}.values()))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def trim(weights, k):
    out = {}
    by_key = defaultdict(list)
    for (kind, a, b), w in weights.items():
        by_key[(kind, a)].append((b, w))
    for (kind, a), rows in by_key.items():
        for b, w in sorted(rows, key=lambda x: (-x[1], x[0]))[:k]:
            out[(kind, a, b)] = w
    return out


def brute_typed(log, k):
    weights = defaultdict(int)
    for _, events in log:
        events = events or []
        if sum(1 for e in events if e[2] == "clicks") < 2:
            continue
        for (a, _, ta), (b, _, tb) in zip(events, events[1:]):
            if a == b or ta != "clicks":
                continue
            kind = {"clicks": "clicks", "carts": "cart", "orders": "order"}.get(tb)
            if kind is None:
                continue
            weights[(kind, a, b)] += 1
            if kind == "clicks":
                weights[(kind, b, a)] += 1
    return trim(weights, k)


def brute_windowed(log, k, window=3, alpha=0.001):
    weights = defaultdict(float)
    for _, events in log:
        ordered = sorted(enumerate(events or []), key=lambda x: (x[1][1], x[0]))
        ev = [e for _, e in ordered]
        for i, (a, ta_ts, ta) in enumerate(ev):
            for b, tb_ts, tb in ev[i + 1:i + 1 + window]:
                if a == b or ta != "clicks":
                    continue
                kind = {"clicks": "clicks", "carts": "cart", "orders": "order"}.get(tb)
                if kind is None:
                    continue
                w = math.exp(-alpha * max(1, tb_ts - ta_ts))
                weights[(kind, a, b)] += w
                if kind == "clicks":
                    weights[(kind, b, a)] += w
    return trim(weights, k)


def as_dict(df):
    return {(r["kind"], r["aid"], r["neighbor"]): r["weight"] for r in df.collect()}


@SETTINGS
@given(log=LOG)
def test_typed_matrix_matches_brute_force(spark, log):
    df = spark.createDataFrame(log, SESSION_SCHEMA)
    assert as_dict(cv.typed_adjacent_matrix(df, k=2)) == brute_typed(log, 2)


@SETTINGS
@given(log=LOG)
def test_windowed_matrix_matches_brute_force(spark, log):
    df = spark.createDataFrame(log, SESSION_SCHEMA)
    got = as_dict(cv.windowed_matrices(df, k=3))
    want = brute_windowed(log, 3)
    assert got.keys() == want.keys() or _ties_only(got, want)
    for key in got.keys() & want.keys():
        assert math.isclose(got[key], want[key], rel_tol=1e-9, abs_tol=1e-12)


def _ties_only(got, want):
    """Float sums that tie at the cut may order differently; the kept weights must still agree."""
    def weights(d):
        by = defaultdict(list)
        for (kind, a, _), w in d.items():
            by[(kind, a)].append(round(w, 9))
        return {k: sorted(v) for k, v in by.items()}
    return weights(got) == weights(want)
