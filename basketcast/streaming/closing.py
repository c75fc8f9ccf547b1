"""Sessions of the live feed that close themselves after a gap.

Each micro-batch merges its rows with those of the sessions still open, all at once: sessions whose gap has
passed are written, the others are kept for the next batch. Of a closed session only the time of its end is
read again, by which rows that come later are told to be too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketcast.sources.tables import append_batch, committed_batches, read_batches
from basketcast.streaming.feed import LIVE_SCHEMA, is_valid

DAY = 86_400
OPEN_SCHEMA = "session long, rows array<struct<sent:long,ts:long,aid:long,type:string>>"
CLOSED_SCHEMA = "session long, events array<struct<aid:long,ts:long,type:string>>, last_sent timestamp"


def fold_sessions(rows: DataFrame, ends: DataFrame, gap: int) -> DataFrame:
    """``(session, end, before, rows)``: each session's distinct ``rows``, sorted by arrival, with its ``end`` so far.

    ``ends`` holds ``(session, before)``, the ends of sessions closed earlier. Any other session ends at its
    first pause of more than ``gap``, or else with its last row.
    """
    row = F.when(F.col("sent").isNotNull(), F.struct("sent", "ts", "aid", "type"))
    together = rows.unionByName(ends, allowMissingColumns=True).repartition("session").groupBy("session")
    held = together.agg(F.array_sort(F.collect_set(row)).alias("rows"), F.max("before").alias("before")).where(F.size("rows") > 0)
    paused = F.filter("rows", lambda e, i: F.get("rows", i + 1)["sent"] - e["sent"] > gap)
    end = F.coalesce("before", F.get(paused, F.lit(0))["sent"], F.element_at("rows", -1)["sent"])
    return held.select("session", end.alias("end"), "before", "rows")


def close_sessions(
    feed: DataFrame, root: str, checkpoint: str, gap_seconds: int = DAY, trigger: dict | None = None
) -> StreamingQuery:
    """Write each session once, to ``<root>/closed``, when no valid row of it arrived for the gap, and rows
    that arrive after that to ``<root>/late``.

    A row arrives at its ``sent_at``; the feed may hold rows in any order within a micro-batch, while
    batches follow each other in time. Redelivered copies don't count. Sessions still open give no row; each
    batch writes them anew to ``<root>/open``, where only the newest batch is read.
    """
    gap = gap_seconds * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = F.col("batch_id") < batch_id
        last = [path for number, path in committed_batches(spark, f"{root}/open") if number < batch_id][-1:]
        held = spark.read.schema(OPEN_SCHEMA).parquet(*last) if last else spark.createDataFrame([], OPEN_SCHEMA)
        rows = batch.unionByName(held.select("session", F.inline("rows")))
        closed = read_batches(spark, f"{root}/closed", CLOSED_SCHEMA).where(earlier)
        late = read_batches(spark, f"{root}/late", LIVE_SCHEMA).where(earlier)
        newest = rows.select("sent").unionByName(late.select(F.unix_micros("sent_at").alias("sent"))).agg(F.max("sent")).first()[0]

        folded = fold_sessions(rows, closed.select("session", F.unix_micros("last_sent").alias("before")), gap).persist()
        try:
            over = F.lit(newest) - F.col("end") > gap
            kept = F.array_sort(
                F.transform(
                    F.filter("rows", lambda e: e["sent"] <= F.col("end")),
                    lambda e: F.struct(e["ts"].alias("ts"), e["sent"].alias("sent"), e["aid"].alias("aid"), e["type"].alias("type")),
                )
            )
            events = F.transform(kept, lambda e: F.struct(e["aid"].alias("aid"), e["ts"].alias("ts"), e["type"].alias("type")))
            ended = folded.where(over & F.col("before").isNull())
            after = folded.where(over).select("session", "end", F.inline("rows")).where(F.col("sent") > F.col("end"))
            append_batch(after.select("session", "aid", "ts", "type", F.timestamp_micros("sent").alias("sent_at")), f"{root}/late", batch_id)
            append_batch(
                ended.select("session", events.alias("events"), F.timestamp_micros("end").alias("last_sent")), f"{root}/closed", batch_id
            )
            append_batch(folded.where(~over & F.col("before").isNull()).select("session", "rows"), f"{root}/open", batch_id)
        finally:
            folded.unpersist()

    rows = feed.where(is_valid()).select("session", F.unix_micros("sent_at").alias("sent"), "ts", "aid", "type")
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
