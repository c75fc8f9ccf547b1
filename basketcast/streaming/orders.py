"""Orders of the live feed traced to the click that led to them.

Clicks and orders are two streams with watermarks, joined on session and item within a span of time. A row
arrives at most ``LATEST`` seconds after its event, or is late and takes no part, so the watermark tells when
a click or an order can meet no further partner and may leave the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketcast.sources.tables import append_batch, read_batches
from basketcast.streaming.feed import LIVE_SCHEMA, ROW_COLUMNS

LATEST = 6 * 3_600
SPAN = 86_400
KEY = ["session", "aid", "order_ts", "sent_at"]
TRACED_SCHEMA = "session bigint, aid bigint, order_ts bigint, sent_at timestamp, click_ts bigint"


def is_late() -> Column:
    return F.unix_micros("sent_at") > (F.col("ts") + LATEST) * 1_000_000


def trace_orders(
    feed: DataFrame, root: str, checkpoint: str, span_seconds: int = SPAN, trigger: dict | None = None
) -> StreamingQuery:
    """Write each order to ``<root>/orders`` as it arrives and again whenever a click is found for it that lies
    at most ``span_seconds`` before it; :func:`traced_orders` reads the outcome. Late clicks and orders go to
    ``<root>/late`` as they were received, so a redelivered row can stand there more than once.

    Rows may arrive in any order within a micro-batch; batches follow each other by ``sent_at``.
    """
    rows = feed.where(F.col("aid").isNotNull() & F.col("type").isin("clicks", "orders"))
    # Spark drops rows at the watermark itself, hence the second more.
    timed = rows.where(~is_late()).withColumn("at", F.timestamp_seconds("ts")).withWatermark("at", f"{LATEST + 1} seconds")
    orders = timed.where(F.col("type") == "orders").alias("o")
    clicks = timed.where(F.col("type") == "clicks").alias("c")
    within = F.expr(f"c.at <= o.at AND c.at >= o.at - INTERVAL '{int(span_seconds)}' SECOND")
    same = (F.col("o.session") == F.col("c.session")) & (F.col("o.aid") == F.col("c.aid"))
    pairs = orders.join(clicks, same & within).select(*[f"o.{c}" for c in ROW_COLUMNS], F.col("c.ts").alias("click_ts"))
    alone = rows.where(is_late() | (F.col("type") == "orders")).select(*ROW_COLUMNS, F.lit(None).cast("bigint").alias("click_ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(batch.where(is_late()).select(*ROW_COLUMNS), f"{root}/late", batch_id)
            traced = batch.where(~is_late()).withColumnRenamed("ts", "order_ts")
            append_batch(traced.groupBy(*KEY).agg(F.max("click_ts").alias("click_ts")), f"{root}/orders", batch_id)
        finally:
            batch.unpersist()

    writer = alone.unionByName(pairs).writeStream.outputMode("append").foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def traced_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with the ``ts`` of its latest click and the ``wait`` between them, null without one."""
    found = read_batches(spark, f"{root}/orders", TRACED_SCHEMA).groupBy(*KEY).agg(F.max("click_ts").alias("click_ts"))
    return found.withColumn("wait", F.col("order_ts") - F.col("click_ts"))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The distinct clicks and orders that came too late."""
    return read_batches(spark, f"{root}/late", LIVE_SCHEMA).select(*ROW_COLUMNS).distinct()
