"""Groups of near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation.

1. Documents with the same shingle set form one class; only its smallest ``doc_id`` goes on.
2. Classes that share a band of their MinHash signatures are candidates. Within a band's bucket,
   signatures are compared batch by batch, and a pair is pruned once the posterior probability that
   its similarity reaches the threshold falls below ``MISS``.
3. From each bucket, first only a spanning forest of the surviving pairs is confirmed on the full
   shingle sets: copies of one text need no more to end up in one group. Buckets that still hold
   different groups are read again, with the shingle sets, and every survivor between groups is
   confirmed on the spot, so that only links leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.memory import releasing
from basketcast.llm.runs import whole_runs
from basketcast.llm.shingles import WordHashes, shingle_set
from basketcast.operators.graph import connected_components
from basketcast.sources.tables import write_and_reload

BANDS, ROWS = 32, 6
BATCH = 32
MISS = 1e-5
BUCKET_ROWS = 4_096
CHUNK_PAIRS = 500_000


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (multipliers[:, None] * shingles[None, at : at + 512]).min(axis=1), out=least)
    return least


def least_matches(similarity: float, miss: float = MISS) -> list[int]:
    """For each batch, how many signature places must agree so far for a pair to stay.

    The prior on the similarity is uniform; places are bytes, which also agree by chance in 1 of 256.
    """
    grid = np.linspace(0, 1, 2001)[:, None]
    agree = np.clip(grid + (1 - grid) / 256, 1e-12, 1 - 1e-12)
    bounds = []
    for seen in range(BATCH, BANDS * ROWS + 1, BATCH):
        matches = np.arange(seen + 1)
        log = matches * np.log(agree) + (seen - matches) * np.log(1 - agree)
        weight = np.exp(log - log.max(axis=0))
        above = weight[grid[:, 0] >= similarity].sum(axis=0) / weight.sum(axis=0)
        bounds.append(int(np.argmax(above >= miss)))
    return bounds


def surviving(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, bounds: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that no batch prunes, with the number of places on which they agree."""
    matches = np.zeros(len(left), dtype=np.int32)
    for batch, least in enumerate(bounds):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches += (signatures[left, part] == signatures[right, part]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right, matches


def _pairs(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within each run, as index arrays of bounded length."""
    for size in np.unique(sizes[sizes > 1]).tolist():
        first = starts[sizes == size]
        for gap in range(1, size):
            at = np.arange(size - gap)
            for some in np.array_split(first, len(first) * len(at) // 200_000 + 1):
                left = (some[:, None] + at).ravel()
                yield left, left + gap


def _forest(left: np.ndarray, right: np.ndarray, matches: np.ndarray, rows: int) -> np.ndarray:
    """Which pairs make a spanning forest of the most alike."""
    parent = list(range(rows))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    order = np.lexsort((right, left, -matches))
    for at, a, b in zip(order.tolist(), left[order].tolist(), right[order].tolist(), strict=True):
        a, b = root(a), root(b)
        if a != b:
            parent[b] = a
            kept.append(at)
    return np.array(kept, dtype=np.int64)


def _shared(left: np.ndarray, right: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many shingles the sets of each pair have in common; all rows between a pair are of its run.

    ``codes`` holds the numbered shingles of all rows one after the other, ``ends`` where each row's begin.
    """
    common = np.zeros(len(left), dtype=np.int64)
    marked = np.zeros(len(codes) + 1, dtype=bool)
    order = np.argsort(left, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(left[order])) + 1):
        own = codes[ends[left[part[0]]] : ends[left[part[0]] + 1]]
        marked[own] = True
        first, last = ends[right[part].min()], ends[right[part].max() + 1]
        sums = np.concatenate([[0], np.cumsum(marked[codes[first:last]])])
        common[part] = sums[ends[right[part] + 1] - first] - sums[ends[right[part]] - first]
        marked[own] = False
    return common


def _chunks(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same pairs, gathered into chunks of about ``CHUNK_PAIRS``."""
    held, count = [], 0
    for part in found:
        if len(part[0]):
            held.append(part)
            count += len(part[0])
        if count >= CHUNK_PAIRS:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def linked_rows(
    rows: pd.DataFrame, starts: np.ndarray, bounds: list[int], similarity: float | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the surviving pairs of different groups within each run, as row numbers.

    Near copies of one text survive in nearly all their pairs, so each chunk of pairs is merged into
    the forest at once: no more than one edge a row and one chunk are held.
    """
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
    group = rows["group"].to_numpy()
    if similarity:
        sizes = rows["shingles"].map(len).to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.unique(np.concatenate(rows["shingles"].tolist()), return_inverse=True)[1]

    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for left, right in _pairs(starts, np.diff([*starts, len(rows)])):
            apart = group[left] != group[right]
            yield surviving(signatures, left[apart], right[apart], bounds)

    forest = (np.empty(0, dtype=np.int64),) * 3
    for left, right, matches in _chunks(found()):
        if similarity:
            matches = _shared(left, right, codes, ends)
            alike = matches * 100 >= (sizes[left] + sizes[right] - matches) * round(similarity * 100)
            left, right, matches = left[alike], right[alike], matches[alike]
        merged = [np.concatenate(both) for both in zip(forest, (left, right, matches), strict=True)]
        kept = _forest(*merged, len(rows))
        forest = tuple(part[kept] for part in merged)
    return forest[0], forest[1]


def _survivors(buckets: DataFrame, bounds: list[int], similarity: float | None = None) -> DataFrame:
    """Distinct pairs ``(a, b)`` of different groups that survive in some bucket, as a spanning forest.
    With ``similarity``, only pairs count whose ``shingles`` are that much alike.

    A bucket beyond ``BUCKET_ROWS`` rows is cut into blocks, and each pair of blocks is a task's part.
    """
    blocks = F.ceil(F.col("members") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = buckets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    keys = ["bucket", "low", "high"]

    @releasing
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in whole_runs(batches, keys):
            ids = rows["doc_id"].to_numpy()
            left, right = linked_rows(rows, starts, bounds, similarity)
            a, b = ids[left], ids[right]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    spread = dealt.drop("members", "own", "other").repartition(*keys)
    return spread.sortWithinPartitions(*keys, "doc_id").mapInPandas(run, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are alike enough, as edges for the component search."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    alike = F.col("common") * 100 >= union * round(similarity * 100)
    return both.where(alike).select(F.col("a").alias("aid"), F.col("b").alias("neighbor"))


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, among: DataFrame | None = None
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``similarity`` (in whole hundredths); ``component_id`` is the smallest ``doc_id`` reachable
    over links. A null or empty text has no shingles and is linked with nothing. Rows without a
    ``doc_id`` are left out; rows that repeat one count as documents of that id. With ``among``, only the
    documents whose ``doc_id`` it holds take part.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")

    @releasing
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, multipliers = WordHashes(), _multipliers()
        mix = multipliers[: ROWS] ^ np.uint64(0x5851F42D4C957F2D)
        band = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                shingles = shingle_set(table.of(text), words)
                least = min_hashes(shingles, multipliers)
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                keys = ((least.reshape(BANDS, ROWS) * mix).sum(axis=1, dtype=np.uint64) ^ band).view(np.int64)
                places = ((least >> np.uint64(24)) & np.uint64(255)).astype(np.uint8).tobytes()
                out.append((doc_id, len(shingles), digest, keys, places))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "buckets", "signature"])

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>, signature binary"
    signed = docs.mapInPandas(sign, schema)
    if among is not None:
        signed = signed.join(among.select("doc_id").distinct(), "doc_id", "left_semi")
    signed = write_and_reload(signed, "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    classes = write_and_reload(classes, "classes")
    firsts = signed.join(classes.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"])
    firsts = firsts.dropDuplicates(["digest", "doc_id"])

    placed = firsts.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = write_and_reload(placed.join(shared, "bucket"), "buckets")
    signatures = firsts.select("doc_id", "signature")

    @releasing
    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordHashes()
        for rows in batches:
            sets = [shingle_set(table.of(text), words).view(np.int64) for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "shingles": sets})

    # Both sides grow with the corpus, so they meet by a shuffle at any size.
    wanted = docs.join(shared.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    sets = write_and_reload(wanted.mapInPandas(shingle, "doc_id long, shingles array<long>"), "shingles")

    bounds = least_matches(similarity)
    alone = shared.join(signatures, "doc_id").withColumn("group", F.col("doc_id"))
    links = write_and_reload(_confirmed(_survivors(alone, bounds), sets, similarity), "links")
    groups = connected_components(links).withColumnRenamed("aid", "doc_id")

    grouped = shared.where("members > 2").join(groups, "doc_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "doc_id")).drop("component")
    open_ = grouped.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y")
    open_ = grouped.join(open_.select("bucket"), "bucket", "left_semi").join(signatures, "doc_id")
    rest = _survivors(open_.join(sets, "doc_id"), bounds, similarity)
    more = write_and_reload(rest.select(F.col("a").alias("aid"), F.col("b").alias("neighbor")), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more)).withColumnRenamed("aid", "doc_id")

    reached = classes.join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
    reached = reached.select("digest", F.coalesce("component", "first").alias("component_id"))
    joined = signed.select("doc_id", "n_shingles", "digest").join(reached, "digest", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
