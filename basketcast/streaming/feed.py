"""The live event feed as a Structured Streaming source.

A feed row is ``(session, aid, ts, type, sent_at)``. A row is *valid* when ``aid`` is present and
``type`` is exactly ``clicks``, ``carts`` or ``orders``. A redelivered message is an identical row;
rows that differ only in ``sent_at`` are separate events.

Redeliveries are removed with the streaming ``dropDuplicates`` over all five columns, whose state
(checkpointed, per key, spread over executors) keeps the stream exact however late a copy
arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.functions.columns import is_event_type

LIVE_SCHEMA = T.StructType(
    [
        T.StructField("session", T.LongType()),
        T.StructField("aid", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)
ROW_COLUMNS = [f.name for f in LIVE_SCHEMA.fields]


def source_path(path: str) -> str:
    """A file-stream path for ``path``: a landing folder as is, a single Parquet file or folder
    named ``*.parquet`` through a glob matching exactly that name."""
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet"):
        parent, name = stripped.rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return stripped


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path`` as a streaming DataFrame with the live schema."""
    reader = spark.readStream.schema(LIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_path(path))


def is_valid() -> Column:
    return F.col("aid").isNotNull() & is_event_type("type")


def quarantine_reason() -> Column:
    """``null_aid`` or ``bad_type`` for an unusable row, null for a valid one."""
    return F.when(F.col("aid").isNull(), F.lit("null_aid")).when(
        ~is_event_type("type"), F.lit("bad_type")
    )


def deduplicated(rows: DataFrame) -> DataFrame:
    """Rows with redelivered copies removed (streaming or batch)."""
    return rows.dropDuplicates(ROW_COLUMNS)


def valid_events(rows: DataFrame) -> DataFrame:
    """Distinct valid rows."""
    return deduplicated(rows.where(is_valid()))


def quarantined(rows: DataFrame) -> DataFrame:
    """Distinct unusable rows, five columns unchanged, with their ``reason``."""
    bad = rows.where(~is_valid())
    return deduplicated(bad).withColumn("reason", quarantine_reason())


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """The feed read as a bounded table, for batch reports over everything received."""
    return spark.read.schema(LIVE_SCHEMA).parquet(path)
