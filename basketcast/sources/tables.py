"""Where jobs write their tables, and the writers.

Jobs write below a workspace folder on the cluster's shared storage: the setting
``spark.basketcast.workspace`` if present, else ``<spark.checkpoint.dir>/basketcast``. Every write
goes to a new, uniquely named folder, so a run never overwrites or deletes earlier output; a
table's readers take the folder the writer returns. Reading the written table back also cuts the
lineage, so a lost executor never recomputes the upstream stages.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORKSPACE_CONF = "spark.basketcast.workspace"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Where no checkpoint folder is set, as in
    a bare local session, one is set below ``spark.sql.warehouse.dir`` (shared table storage on a
    cluster) so that ``DataFrame.checkpoint()`` and table writes work.
    """
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_basketcast_checkpoints")
        ckpt = sc.getCheckpointDir()
    return ckpt.rstrip("/")


def workspace(spark: SparkSession) -> str:
    """Root folder for job output: ``spark.basketcast.workspace`` if set, else a ``basketcast``
    folder beside the checkpoints."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/basketcast"


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one write of table ``name``; names sort by creation time."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}"
    return f"{workspace(spark)}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
    max_records_per_file: int | None = None,
) -> str:
    """Write ``df`` as Parquet to a new folder and return its path."""
    spark = df.sparkSession
    out = path or new_location(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    with _shuffles_removed(spark):
        w.parquet(out)
    return out


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries in the ``with`` block leave no shuffle files behind: once a table is written, nothing reads them,
    and a job of many tables would fill the executors' disks."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def write_and_reload(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return the table read back, columns in the original order."""
    cols = df.columns
    out = write_table(df, name, partition_by)
    return df.sparkSession.read.parquet(out).select(*cols)


SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("session_type", T.StringType()), T.StructField("labels", T.StringType())]
)


def write_submission(df: DataFrame, name: str = "submission", path: str | None = None) -> str:
    """Write ``session_type,labels`` as CSV with a header; empty and null labels become empty fields."""
    spark = df.sparkSession
    out = path or new_location(spark, name)
    (
        df.select("session_type", "labels")
        .write.mode("errorifexists")
        .option("header", True)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    return out


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission CSV; empty fields come back as empty strings."""
    df = spark.read.schema(SUBMISSION_SCHEMA).option("header", True).csv(path)
    return df.select("session_type", F.coalesce("labels", F.lit("")).alias("labels"))


def write_submission_and_reload(df: DataFrame, name: str) -> DataFrame:
    """Write the submission CSV and return it read back."""
    return read_submission(df.sparkSession, write_submission(df, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def publish_version(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of table ``name``. A version becomes visible to :func:`current_version`
    only once its commit marker exists, so readers switch from the old to the new table at once."""
    return write_table(df, name, partition_by)


def current_version(spark: SparkSession, name: str) -> str | None:
    """Path of the newest committed version of table ``name``, or None."""
    fs, root = _fs(spark, f"{workspace(spark)}/{name}")
    if not fs.exists(root):
        return None
    versions = sorted(
        st.getPath().toString()
        for st in fs.listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith("v")
    )
    for v in reversed(versions):
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(v + "/_SUCCESS")
        if fs.exists(marker):
            return v
    return None


# Keyed tables maintained by streaming jobs: each micro-batch appends the rows it changed as one
# committed batch folder; the table's current state is, per key, the row of the latest batch.


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of the table at ``root``, exactly once.

    A batch that a previous attempt already committed is skipped, since replaying a micro-batch
    yields the same rows. An attempt that failed midway leaves an uncommitted folder, which
    readers ignore; the retry writes beside it.
    """
    spark = df.sparkSession
    fs, base = _fs(spark, root)
    prefix = f"batch={int(batch_id):012d}"
    if fs.exists(base):
        for st in fs.listStatus(base):
            name = st.getPath().getName()
            if name.split("-")[0] == prefix and fs.exists(st.getPath().suffix("/_SUCCESS")):
                return
    out = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(out)


def _committed_folders(spark: SparkSession, root: str, kind: str) -> list[tuple[int, str]]:
    """``(id, folder)`` of the committed ``<kind>=<id>-<tag>`` folders below ``root``, one per id."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    chosen: dict[int, str] = {}
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if not name.startswith(f"{kind}=") or not fs.exists(st.getPath().suffix("/_SUCCESS")):
            continue
        fid = int(name.split("-")[0][len(kind) + 1:])
        path = st.getPath().toString()
        if fid not in chosen or path < chosen[fid]:
            chosen[fid] = path
    return sorted(chosen.items())


def committed_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(batch id, folder)`` of every committed batch of the table at ``root``, one per id."""
    return _committed_folders(spark, root, "batch")


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The committed rows of the table at ``root`` with their ``batch_id``, in one scan: the newest
    snapshot written by :func:`compact_batches` (its rows carry the snapshot's batch id) and the
    batches after it."""
    snapshots = _committed_folders(spark, root, "snapshot")
    since = snapshots[-1][0] if snapshots else -1
    paths = [path for bid, path in committed_batches(spark, root) if bid > since]
    if snapshots:
        paths.insert(0, snapshots[-1][1])
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
    rows = spark.read.schema(schema).parquet(*paths)
    bid = F.regexp_extract(F.col("_metadata.file_path"), "/(?:batch|snapshot)=([0-9]+)-", 1).cast("bigint")
    return rows.withColumn("batch_id", bid)


def compact_batches(
    spark: SparkSession, root: str, schema: T.StructType, state: Callable[[DataFrame], DataFrame]
) -> str | None:
    """Write the table's current state as a snapshot, so later reads skip the batches it covers.

    ``state`` turns the committed rows (with ``batch_id``) into the current rows: the latest row
    per key for an upserted table, sums per key for an additive one. The snapshot takes the id of
    the newest batch it covers; earlier folders stay where they are and are no longer read.
    """
    batches = committed_batches(spark, root)
    if not batches:
        return None
    newest = batches[-1][0]
    current = state(read_batches(spark, root, schema).where(F.col("batch_id") <= newest))
    out = f"{root.rstrip('/')}/snapshot={int(newest):012d}-{uuid.uuid4().hex[:12]}"
    current.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(out)
    return out


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest ``batch_id``: the current state of an upserted table."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    best = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


REUSE_CONF = "spark.basketcast.reuse"


class Reuse:
    """Keeps DataFrames that several branches of one job read, for the length of a ``with`` block.

    ``keep(df)`` makes the branches share one computation of ``df`` instead of each recomputing
    it, e.g. one de-duplication of a log feeding a matrix, a popular list and the recent clicks.
    By default ``df`` is persisted (memory, spilling to local disk) and released when the block
    ends, so the job's action (a table write) must happen inside it; a lost executor's blocks are
    recomputed from the lineage. With the session setting ``spark.basketcast.reuse=write`` it is
    written as a table in the workspace and read back instead, which suits intermediates too large
    for executors' disks and cuts their lineage.
    """

    def __init__(self, mode: str | None = None) -> None:
        self._mode = mode
        self._held: list[DataFrame] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        mode = self._mode or df.sparkSession.conf.get(REUSE_CONF, "persist")
        if mode == "write":
            return write_and_reload(df, "shared")
        if mode != "persist":
            raise ValueError(f"{REUSE_CONF} must be persist or write, not {mode}")
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(kept)
        return kept

    def __enter__(self) -> "Reuse":
        return self

    def __exit__(self, *exc) -> bool:
        for df in self._held:
            df.unpersist()
        self._held.clear()
        return False


def no_reuse(df: DataFrame) -> DataFrame:
    """Stand-in for :class:`Reuse` when a caller does not run an action of its own."""
    return df
