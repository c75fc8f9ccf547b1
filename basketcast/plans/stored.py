"""Jobs over tables saved by earlier runs: the stored matrix, the session store, candidate files
and partial submissions."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.columns import KINDS
from basketcast.operators import covis as cv
from basketcast.operators.graph import connected_components, weighted_pagerank
from basketcast.operators.submission import merge_parts, validate
from basketcast.sources.logs import load_log
from basketcast.sources.stored import (
    build_store,
    click_matrix,
    conform_candidates as conform,
    parse_store,
    read_stored_matrix,
    store_events,
)
from basketcast.sources.tables import (
    checkpoint_root,
    current_version,
    publish_version,
    write_and_reload,
    write_submission_and_reload,
    write_table,
)


MATRIX_CONF = "spark.basketcast.matrix"


def stored_matrix(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """The saved matrix that jobs work with: the current version of the workspace table that the
    setting ``spark.basketcast.matrix`` names, else ``stored_covis`` of ``data_dir``."""
    name = spark.conf.get(MATRIX_CONF, None)
    version = current_version(spark, name) if name else None
    if version:
        return spark.read.parquet(version).where(F.col("kind").isin(*kinds)).select("kind", "aid", "neighbor", "weight")
    return read_stored_matrix(spark, f"{data_dir}/stored_covis.parquet", kinds)


def decode_stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click kind of the stored matrix with text keys turned into item ids."""
    return click_matrix(stored_matrix(spark, data_dir, ("clicks",)))


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind: edges, source items, max and mean out-degree, zero weights, reciprocal share."""
    m = stored_matrix(spark, data_dir)
    rev = m.select("kind", F.col("neighbor").alias("aid"), F.col("aid").alias("neighbor"), F.lit(1).alias("rev"))
    flagged = m.join(rev, ["kind", "aid", "neighbor"], "left")
    per_src = flagged.groupBy("kind", "aid").agg(
        F.count(F.lit(1)).alias("deg"),
        F.sum((F.col("weight") == 0).cast("long")).alias("z"),
        F.sum(F.coalesce("rev", F.lit(0)).cast("long")).alias("r"),
    )
    return per_src.groupBy("kind").agg(
        F.sum("deg").alias("edges"),
        F.count(F.lit(1)).alias("sources"),
        F.max("deg").alias("max_degree"),
        (F.sum("deg") / F.count(F.lit(1))).alias("mean_degree"),
        F.sum("z").alias("zero_edges"),
        (F.sum("r") / F.sum("deg")).alias("reciprocal_share"),
    )


def item_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the stored click matrix, labelled by their smallest item."""
    return connected_components(decode_stored_matrix(spark, data_dir))


def item_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of items in the stored click matrix."""
    return weighted_pagerank(decode_stored_matrix(spark, data_dir))


def merge_matrix_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add freshly built windowed edges to the stored matrix and trim to 50 neighbours again.

    The merged matrix is published as a new version, partitioned by kind, of the table that the
    setting ``spark.basketcast.matrix`` names. With that setting it replaces the stored matrix: all
    jobs, this one included, move to the new version in one step.
    """
    old = stored_matrix(spark, data_dir).withColumnRenamed("weight", "w_old")
    new = cv.windowed_matrices(load_log(spark, data_dir, "train_sessions")).withColumnRenamed("weight", "w_new")
    merged = old.join(new, ["kind", "aid", "neighbor"], "full_outer").select(
        "kind",
        "aid",
        "neighbor",
        (F.coalesce("w_old", F.lit(0.0)) + F.coalesce("w_new", F.lit(0.0))).alias("weight"),
    )
    trimmed = cv.top_neighbors(merged, 50)
    name = spark.conf.get(MATRIX_CONF, None)
    if not name:
        warnings.warn(f"{MATRIX_CONF} is not set: other jobs will not read the merged matrix", stacklevel=2)
    path = publish_version(trimmed, name or "stored_covis", ["kind"])
    return spark.read.parquet(path).select("kind", "aid", "neighbor", "weight")


def _candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/candidate_files.parquet")


def conform_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored (session, candidate), missing scores as 0."""
    return conform(_candidate_files(spark, data_dir))


def candidate_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored candidate session: rows by source, missing scores, repeats, and whether the
    session is a known test session."""
    c = _candidate_files(spark, data_dir)
    per_pair = c.groupBy("session", "candidate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("source") == "co_vis").cast("long")).alias("cv"),
        F.sum((F.col("source") == "popular").cast("long")).alias("pp"),
        F.sum(F.col("score").isNull().cast("long")).alias("ms"),
    )
    per_session = per_pair.groupBy("session").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum("cv"), F.lit(0)).alias("co_vis"),
        F.coalesce(F.sum("pp"), F.lit(0)).alias("popular"),
        F.sum("ms").alias("missing_score"),
    )
    known = load_log(spark, data_dir, "test_sessions").select("session", F.lit(True).alias("known"))
    return per_session.join(known, "session", "left").select(
        "session",
        "co_vis",
        "popular",
        (F.col("rows") - F.col("co_vis") - F.col("popular")).alias("other"),
        "missing_score",
        (F.col("rows") - F.col("pairs")).alias("repeated"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def compact_candidate_files(spark: SparkSession, data_dir: str, n_files: int = 8) -> DataFrame:
    """Rewrite the stored candidates as at most ``n_files`` files, rows unchanged."""
    c = _candidate_files(spark, data_dir)
    out = write_table(c.repartition(n_files), "compact_candidate_files")
    return spark.read.parquet(out).select(*c.columns)


def merge_submission_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key from the earliest part; written as CSV."""
    parts = spark.read.parquet(f"{data_dir}/submission_parts.parquet")
    return write_submission_and_reload(merge_parts(parts), "merge_submission_parts")


def validate_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged or expected key with its item count and the first rule it breaks."""
    parts = spark.read.parquet(f"{data_dir}/submission_parts.parquet")
    test = load_log(spark, data_dir, "test_sessions")
    return validate(merge_parts(parts), test.select("session"))


def decode_session_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events decoded from the legacy session store; undecodable rows quarantined with a reason."""
    checkpoint_root(spark)
    parsed = parse_store(spark.read.parquet(f"{data_dir}/session_store.parquet")).checkpoint()
    write_table(
        parsed.where(F.col("reason").isNotNull()).select("session", "aids_json", "ts_json", "reason"),
        "session_store_quarantine",
    )
    return store_events(parsed).withColumnRenamed("sid", "session").select("session", "pos", "aid", "ts")


def build_session_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session store built from the test log: one text-keyed row per non-empty session."""
    store = build_store(load_log(spark, data_dir, "test_sessions"))
    return write_and_reload(store, "session_store")


def matrix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind, how a fresh windowed build over the training log differs from the stored matrix:
    edges in each, shared edges, edges the build would add or drop, and the mean absolute weight
    change over shared edges. Tells whether the stored matrix is due for a rebuild."""
    old = stored_matrix(spark, data_dir).select("kind", "aid", "neighbor", F.col("weight").alias("w_old"))
    new = cv.windowed_matrices(load_log(spark, data_dir, "train_sessions")).select(
        "kind", "aid", "neighbor", F.col("weight").alias("w_new")
    )
    both = old.join(new, ["kind", "aid", "neighbor"], "full_outer")
    shared = F.col("w_old").isNotNull() & F.col("w_new").isNotNull()
    return both.groupBy("kind").agg(
        F.count("w_old").alias("stored_edges"),
        F.count("w_new").alias("fresh_edges"),
        F.count(F.when(shared, 1)).alias("shared_edges"),
        F.count(F.when(F.col("w_old").isNull(), 1)).alias("added_edges"),
        F.count(F.when(F.col("w_new").isNull(), 1)).alias("dropped_edges"),
        F.avg(F.when(shared, F.abs(F.col("w_new") - F.col("w_old")))).alias("mean_abs_weight_change"),
    )
