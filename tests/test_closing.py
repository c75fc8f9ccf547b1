"""Live sessions that close after a gap, and lists from saved rankers."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from basketcast.operators.features import BASE_FEATURES
from basketcast.plans import live as plans
from basketcast.sources.tables import read_batches
from basketcast.streaming import closing
from basketcast.streaming.feed import LIVE_SCHEMA, read_feed

DAY = timedelta(days=1)


def plain_close(rows):
    """Closed sessions and late rows by the rule itself."""
    held = defaultdict(set)
    for session, aid, ts, type_, sent in rows:
        if aid is not None and type_ in ("clicks", "carts", "orders"):
            held[session].add((sent, ts, aid, type_))
    newest = max(row[0] for part in held.values() for row in part)
    closed, late = {}, set()
    for session, part in held.items():
        times = sorted(row[0] for row in part)
        end = next((a for a, b in zip(times, times[1:]) if b - a > DAY), times[-1])
        if newest - end > DAY:
            kept = sorted((ts, sent, aid, type_) for sent, ts, aid, type_ in part if sent <= end)
            closed[session] = ([(aid, ts, type_) for ts, _, aid, type_ in kept], end)
            late |= {(session, aid, ts, type_, sent) for sent, ts, aid, type_ in part if sent > end}
    return closed, late


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_closed_sessions_equal_the_rule(spark, data_root, name):
    rows = [tuple(r) for r in spark.read.schema(LIVE_SCHEMA).parquet(f"{data_root}/{name}/live_events.parquet").collect()]
    got = plans.live_session_close(spark, f"{data_root}/{name}").collect()
    assert len(got) == len({r.session for r in got}) > 0
    assert {r.session: ([tuple(e) for e in r.events], r.last_sent) for r in got} == plain_close(rows)[0]


def test_closing_resumes_after_a_stop(spark, scratch):
    start = datetime(2026, 4, 6)
    at = lambda days, session, aid: (session, aid, int((start + days * DAY).timestamp()), "clicks", start + days * DAY)
    # Made-up feed: session 1 pauses too long, 2 goes on past a stop, 3 stays open, 4 has a redelivered copy.
    parts = [
        [at(0, 1, 10), at(0.5, 1, 11), at(0.6, 2, 20), at(0.7, 4, 40), at(0.2, 9, None)],
        [at(1.5, 2, 21), at(1.55, 4, 41), at(0.7, 4, 40), at(1.51, 1, 12)],
        [at(4, 1, 13), at(4, 1, 13), at(4.5, 3, 30)],
    ]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, LIVE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        closing.close_sessions(read_feed(spark, f"{scratch}/feed"), scratch, f"{scratch}/checkpoint").awaitTermination()
    expected, late = plain_close([row for part in parts for row in part])
    got = read_batches(spark, f"{scratch}/closed", closing.CLOSED_SCHEMA).collect()
    assert len(got) == len(expected) == 3
    assert {r.session: ([tuple(e) for e in r.events], r.last_sent) for r in got} == expected
    found = read_batches(spark, f"{scratch}/late", LIVE_SCHEMA).drop("batch_id").collect()
    assert sorted(map(tuple, found)) == sorted(late) and len(late) == 2


def test_closing_is_exact_and_needs_no_python_per_session(spark, scratch):
    start, tick = datetime(2026, 4, 6), timedelta(microseconds=1)
    # Made-up feed: session 1 waits a microsecond longer than the gap, session 2 exactly the gap.
    rows = [(1, 10, 1, "clicks", start), (2, 20, 1, "clicks", start + tick), (3, 30, 1, "clicks", start + DAY + tick)]
    spark.createDataFrame(rows, LIVE_SCHEMA).write.parquet(f"{scratch}/feed")
    query = closing.close_sessions(read_feed(spark, f"{scratch}/feed"), scratch, f"{scratch}/checkpoint")
    query.awaitTermination()
    assert "Pandas" not in query._jsq.explainInternal(False)
    assert [r.session for r in read_batches(spark, f"{scratch}/closed", closing.CLOSED_SCHEMA).collect()] == [1]
