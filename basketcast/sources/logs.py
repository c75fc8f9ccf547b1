"""Session logs: one row per session holding its events in stored order.

``session bigint, events array<struct<aid bigint, ts bigint, type string>>``

Copies of a session row are identical, so de-duplicating on the session id alone is exact and
hashes one long instead of a nested array. The de-duplication is the only shuffle the per-session
operators need: everything after it runs on the ``events`` array inside each row, and the output
stays hash-partitioned by ``session`` for later per-session joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.sources.tables import path_exists

EVENT_STRUCT = T.StructType(
    [
        T.StructField("aid", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session", T.LongType(), nullable=False),
        T.StructField("events", T.ArrayType(EVENT_STRUCT)),
    ]
)


def _shape(dt: T.DataType):
    """Type without nullability, for schema comparison."""
    if isinstance(dt, T.StructType):
        return tuple((f.name, _shape(f.dataType)) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    return dt.simpleString()


def check_session_schema(df: DataFrame) -> DataFrame:
    """Raise ``ValueError`` unless ``df`` has exactly the session-log columns and types."""
    want = _shape(SESSION_SCHEMA)
    got = _shape(T.StructType([f for f in df.schema.fields]))
    if got != want:
        raise ValueError(f"input does not match the session schema: got {df.schema.simpleString()}")
    return df


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet session log and check its schema."""
    return check_session_schema(spark.read.parquet(path))


def read_sessions_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines session log; a malformed line fails the job instead of becoming nulls."""
    return spark.read.schema(SESSION_SCHEMA).option("mode", "FAILFAST").json(path)


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session id (identical repeated rows count once)."""
    return sessions.dropDuplicates(["session"])


def events_or_empty(events_col: str = "events"):
    """The events array with null replaced by an empty array."""
    return F.coalesce(F.col(events_col), F.array().cast(T.ArrayType(EVENT_STRUCT)))


def flatten_events(sessions: DataFrame, pos_base: int = 1) -> DataFrame:
    """``(session, pos, aid, ts, type)``, one row per event; ``pos`` is the list index.

    Sessions with null or empty lists give no rows; keep their ids from the session frame.
    """
    exploded = sessions.select("session", F.posexplode("events").alias("pos", "e"))
    return exploded.select(
        "session",
        (F.col("pos") + F.lit(pos_base)).cast("int").alias("pos"),
        F.col("e.aid").alias("aid"),
        F.col("e.ts").alias("ts"),
        F.col("e.type").alias("type"),
    )


def load_log(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Distinct sessions of ``<data_dir>/<table>.parquet``, or of the JSON lines in
    ``<table>.jsonl`` (a file or a folder of files) where there is no Parquet table."""
    parquet, lines = f"{data_dir}/{table}.parquet", f"{data_dir}/{table}.jsonl"
    if path_exists(spark, lines) and not path_exists(spark, parquet):
        return distinct_sessions(read_sessions_json(spark, lines))
    return distinct_sessions(read_sessions(spark, parquet))
