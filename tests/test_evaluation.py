"""Comparison of recommenders and of retrieval settings; orders traced to clicks."""

from datetime import datetime, timezone
from basketcast.streaming import orders
from basketcast.streaming.feed import LIVE_SCHEMA, read_feed

HOUR = 3_600


def test_tracing_orders_resumes_after_a_stop(spark, scratch):
    start = int(datetime(2026, 4, 6, tzinfo=timezone.utc).timestamp())

    def row(session, aid, hour, type_, delay=0.0):
        ts = start + int(hour * HOUR)
        return session, aid, ts, type_, datetime.fromtimestamp(ts + delay * HOUR, timezone.utc)

    # Made-up feed in order of arrival. 1: a click that arrives after its order is the latest one. 2: clicks a
    # day before and just over. 3: no click. 4: late click. 5: late order. 6: redelivered order, same second.
    parts = [
        [row(1, 10, 0, "clicks"), row(2, 20, 0, "clicks"), row(6, 60, 1, "clicks"), row(6, 60, 1, "orders"), row(7, None, 1, "orders")],
        [row(1, 10, 3, "orders"), row(3, 30, 3, "orders"), row(3, 31, 2, "clicks", 1.5), row(6, 60, 1, "orders")],
        [row(1, 10, 2, "clicks", 6), row(4, 40, 1, "clicks", 7.5), row(4, 40, 8.5, "orders"), row(5, 50, 2, "orders", 7)],
        [row(2, 20, 24, "orders"), row(2, 20, 24.001, "orders"), row(2, 20, 24.002, "carts")],
        [row(1, 10, 90, "clicks"), row(1, 10, 91, "orders")],
    ]
    for part in parts:
        spark.createDataFrame(part, LIVE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        query = orders.trace_orders(read_feed(spark, f"{scratch}/feed"), scratch, f"{scratch}/checkpoint")
        query.awaitTermination()
        state = [operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]]
    got = sorted((r.session, r.aid, (r.order_ts - start) / HOUR, r.wait) for r in orders.traced_orders(spark, scratch).collect())
    assert got == [
        (1, 10, 3.0, HOUR), (1, 10, 91.0, HOUR), (2, 20, 24.0, 24 * HOUR), (2, 20, int(24.001 * HOUR) / HOUR, None),
        (3, 30, 3.0, None), (4, 40, 8.5, None), (6, 60, 1.0, 0),
    ]
    assert sorted((r.session, r.type) for r in orders.late_rows(spark, scratch).collect()) == [(4, "clicks"), (5, "orders")]
    assert state == [2], "only the last day's click and order stay in the state"
