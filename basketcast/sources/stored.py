"""Tables left by earlier runs: a saved matrix with text keys, the legacy session store with JSON
history arrays, concatenated candidate files and partial submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.columns import KINDS, parse_item_id


def decode_matrix(stored: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """``(kind, aid, neighbor, weight)`` from a stored matrix with text keys.

    Keeps rows of the given kinds (exact text), turns trimmed digit strings into ids and drops rows
    whose keys cannot be ids or whose weight is null; several rows of one edge keep the largest
    weight. Weight 0 stays.
    """
    rows = stored.where(F.col("kind").isin(*kinds)).select(
        "kind",
        parse_item_id("aid").alias("aid"),
        parse_item_id("neighbor").alias("neighbor"),
        F.col("weight").cast("double").alias("weight"),
    )
    rows = rows.where(F.col("aid").isNotNull() & F.col("neighbor").isNotNull() & F.col("weight").isNotNull())
    return rows.groupBy("kind", "aid", "neighbor").agg(F.max("weight").alias("weight"))


def read_stored_matrix(spark: SparkSession, path: str, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    return decode_matrix(spark.read.parquet(path), kinds)


def click_matrix(covis: DataFrame) -> DataFrame:
    """The ``clicks`` kind of a three-kind matrix as ``(aid, neighbor, weight)``."""
    return covis.where(F.col("kind") == F.lit("clicks")).select("aid", "neighbor", "weight")


# Why a session-store row cannot be decoded, in the order the checks apply.
STORE_REASONS = ("bad_key", "null_json", "malformed_json", "non_integer", "length_mismatch", "empty")

# One JSON array and nothing after it, which the JSON parser would ignore; it may hold strings and
# arrays of its own.
_PART = r'[^\[\]"]++|"(?:[^"\\]|\\.)*+"'
WHOLE_ARRAY = rf"^\s*+\[(?:{_PART}|\[(?:{_PART})*+\])*+\]\s*+\z"


def parse_store(store: DataFrame) -> DataFrame:
    """Adds ``sid`` (the key as an integer), ``aids``/``tss`` (parsed arrays) and ``reason``
    (null for a decodable row) to session-store rows."""
    sid = parse_item_id("session")
    aids_l = F.from_json("aids_json", "array<bigint>")
    ts_l = F.from_json("ts_json", "array<bigint>")
    aids_s = F.from_json("aids_json", "array<string>")
    ts_s = F.from_json("ts_json", "array<string>")

    def ints_ok(arr):
        return arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())

    parsed = store.select(
        "session", "aids_json", "ts_json",
        sid.alias("sid"), aids_l.alias("aids"), ts_l.alias("tss"),
        (aids_s.isNull() | ~F.col("aids_json").rlike(WHOLE_ARRAY)).alias("_a_bad"),
        (ts_s.isNull() | ~F.col("ts_json").rlike(WHOLE_ARRAY)).alias("_t_bad"),
    )
    reason = (
        F.when(F.col("sid").isNull(), F.lit("bad_key"))
        .when(F.col("aids_json").isNull() | F.col("ts_json").isNull(), F.lit("null_json"))
        .when(F.col("_a_bad") | F.col("_t_bad"), F.lit("malformed_json"))
        .when(~(ints_ok(F.col("aids")) & ints_ok(F.col("tss"))), F.lit("non_integer"))
        .when(F.size("aids") != F.size("tss"), F.lit("length_mismatch"))
        .when(F.size("aids") == 0, F.lit("empty"))
    )
    return parsed.withColumn("reason", reason).drop("_a_bad", "_t_bad")


def store_events(parsed: DataFrame, key: str = "sid") -> DataFrame:
    """``(<key>, pos, aid, ts)`` for the decodable rows of :func:`parse_store`, ``pos`` 1-based."""
    ok = parsed.where(F.col("reason").isNull())
    z = ok.select(key, F.posexplode(F.arrays_zip("aids", "tss")).alias("p", "e"))
    return z.select(
        key,
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("e.aids").alias("aid"),
        F.col("e.tss").alias("ts"),
    )


def build_store(sessions: DataFrame) -> DataFrame:
    """``(session string, aids_json, ts_json)`` for sessions with at least one event."""
    return sessions.where(F.size("events") > 0).select(
        F.col("session").cast("string").alias("session"),
        F.to_json(F.transform("events", lambda e: e["aid"])).alias("aids_json"),
        F.to_json(F.transform("events", lambda e: e["ts"])).alias("ts_json"),
    )


def conform_candidates(df: DataFrame) -> DataFrame:
    """One row per ``(session, candidate)``: the largest non-null score (0 when none) and
    ``co_vis`` over ``popular`` as source. Fails without key columns; a missing score is 0."""
    missing = [c for c in ("session", "candidate") if c not in df.columns]
    if missing:
        raise ValueError(f"candidates lack required column(s): {', '.join(missing)}")
    score = F.col("score").cast("double") if "score" in df.columns else F.lit(None).cast("double")
    source = F.col("source") if "source" in df.columns else F.lit(None).cast("string")
    rows = df.select("session", "candidate", score.alias("score"), source.alias("source"))
    agg = rows.groupBy("session", "candidate").agg(
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
        F.max((F.col("source") == F.lit("co_vis")).cast("int")).alias("_cv"),
        F.max((F.col("source") == F.lit("popular")).cast("int")).alias("_pp"),
    )
    src = F.when(F.col("_cv") == 1, F.lit("co_vis")).when(F.col("_pp") == 1, F.lit("popular"))
    return agg.select("session", "candidate", "score", src.alias("source"))
