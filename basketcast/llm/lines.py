"""Removing lines that other documents already hold.

A line counts by its key: ASCII white space stripped at both ends, A-Z lower-cased. Of a key found
in two documents or more, only the one with the smallest ``doc_id`` keeps its lines.

The keys' 128-bit hashes are counted once. Those of repeated lines go into a sharded index: each
shard is a minimal perfect hash over its keys and three arrays in slot order, holding a
fingerprint, the number of copies and the smallest ``doc_id``. Documents then probe the shards
with their line hashes; no line text moves. Lines common enough to crowd one shard sit in a small
index of their own that every task holds: there are at most ``MAX_COMMON`` of them, whatever the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.llm.memory import releasing
from basketcast.llm.names import free_names
from basketcast.sources.tables import write_and_reload

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 10
SHARD_PROBES = 200_000
MIN_COMMON, MAX_COMMON = 1_000, 1_000_000


class LineIndex:
    """Minimal perfect hash over 128-bit keys (two unsigned 64-bit arrays) with arrays by slot.

    Each level is a bit array twice as long as the keys left. A key that falls alone on a bit owns
    it; the others try the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.before = [0]
        left = np.arange(len(high))
        slots = np.empty(len(high), dtype=np.int64)
        while len(left):
            size = 2 * len(left) + 1
            at = self._place(high[left], low[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            rank = np.cumsum(alone, dtype=np.int32) * alone  # 1 for the first key of the level; 0: nobody's bit
            owns = alone[at]
            slots[left[owns]] = self.before[-1] + rank[at[owns]] - 1
            self.levels.append(rank)
            self.before.append(self.before[-1] + int(owns.sum()))
            left = left[~owns]
        order = np.argsort(slots)
        self.fingerprints, self.counts, self.keepers = low[order], counts[order], keepers[order]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = high + np.uint64(level + 1) * (low | np.uint64(1))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 where the fingerprint says that the index doesn't hold it."""
        slots = np.full(len(high), -1, dtype=np.int64)
        left = np.arange(len(high))
        for level, rank in enumerate(self.levels):
            hit = rank[self._place(high[left], low[left], level, len(rank))]
            slots[left[hit > 0]] = self.before[level] + hit[hit > 0] - 1
            left = left[hit == 0]
        found = slots >= 0
        found[found] = self.fingerprints[slots[found]] == low[found]
        return np.where(found, slots, -1)


def _index(rows: pd.DataFrame) -> LineIndex:
    high, low = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("high", "low"))
    return LineIndex(high, low, rows["copies"].to_numpy(), rows["keeper"].to_numpy())


def _later_copies(rows: pd.DataFrame, index: LineIndex) -> tuple[np.ndarray, np.ndarray]:
    """Which probes the index holds, and which of those come from a document that must drop the line."""
    slots = index.find(*(rows[c].to_numpy(np.int64).view(np.uint64) for c in ("high", "low")))
    known = slots >= 0
    later = known.copy()
    later[known] = index.keepers[slots[known]] < rows["doc_id"].to_numpy()[known]
    return known, later


def _keys(text: F.Column, min_chars: int) -> F.Column:
    """A hash per line of ``text``; 0 for lines too short to count."""
    line = lambda x: F.btrim(F.translate(x, UPPER, LOWER), F.lit(WHITE_SPACE))
    key = lambda x: F.when(F.length(x) >= min_chars, F.xxhash64(x)).otherwise(F.lit(0).cast("long"))
    return F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line), key)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> tuple[DataFrame, DataFrame]:
    """The line probes ``(doc_id, high, low)`` and the repeated ones with ``copies`` and ``keeper``,
    both as written tables."""
    line = F.btrim(F.translate("line", UPPER, LOWER), F.lit(WHITE_SPACE))
    probes = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", line.alias("line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"))
    )
    probes = write_and_reload(probes, "line_probes")
    repeated = (
        probes.groupBy("high", "low")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
        .where(F.col("keeper") < F.col("last"))
        .drop("last")
    )
    return probes, write_and_reload(repeated, "repeated_lines")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that a document of smaller ``doc_id`` holds too.

    ``text`` becomes the lines kept, joined by newlines; ``n_lines`` and ``n_dropped`` (replaced
    if present) count the lines before and those dropped. Every row stays: one whose lines all go
    has an empty text, and so has a null one. Keys of fewer than ``min_chars`` characters are never
    dropped. Rows without a ``doc_id`` keep all lines; rows that repeat a ``doc_id`` are one
    document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    probes, repeated = repeated_lines(docs, min_chars)
    total = probes.count()
    shards = max(1, -(-total // SHARD_PROBES))
    common_from = max(MIN_COMMON, total // MAX_COMMON)
    common = _index(repeated.where(F.col("copies") >= common_from).toPandas())

    @releasing
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            known, later = _later_copies(rows, common)
            # Answered here: on to any shard, spread by document. The others go to their line's shard.
            to = np.where(known, rows["doc_id"].to_numpy(), rows["high"].to_numpy()) % shards
            yield rows.assign(shard=to, answered=known, later=later)[later | ~known]

    def probe(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        asked = rows[~rows["answered"].to_numpy(bool)]
        _, later = _later_copies(asked, _index(held))
        return pd.concat([rows[rows["later"].to_numpy(bool)], asked[later]])[["doc_id", "high"]]

    routed = probes.mapInPandas(route, "doc_id long, high long, low long, shard long, answered boolean, later boolean")
    held = repeated.where(F.col("copies") < common_from).withColumn("shard", F.pmod("high", F.lit(shards)))
    of_document, dropped_keys, line_keys = free_names(docs, "of_document", "dropped_keys", "line_keys")
    dropped = (
        routed.groupBy("shard")
        .cogroup(held.groupBy("shard"))
        .applyInPandas(probe, "doc_id long, high long")
        .groupBy(F.col("doc_id").alias(of_document))
        .agg(F.collect_set("high").alias(dropped_keys))
    )
    joined = docs.join(dropped, F.col("doc_id") == F.col(of_document), "left").drop(of_document)
    joined = joined.withColumn(line_keys, F.when(F.col(dropped_keys).isNotNull(), _keys(F.col("text"), min_chars)))

    @releasing
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, gone = [], [], []
            columns = [batch.column(c) for c in ("text", line_keys, dropped_keys)]
            for text, keys, drop in zip(*columns, strict=True):
                text = text.as_py() or ""
                lines.append(text.count("\n") + 1)
                gone.append(0)
                if drop.is_valid:
                    out = np.isin(keys.values.to_numpy(), drop.values.to_numpy())
                    gone[-1] = int(out.sum())
                    text = "\n".join(x for x, o in zip(text.split("\n"), out.tolist(), strict=True) if not o)
                texts.append(text)
            batch = batch.drop_columns([line_keys, dropped_keys])
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(texts, pa.string()))
            yield batch.append_column("n_lines", pa.array(lines)).append_column("n_dropped", pa.array(gone))

    counts = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    return joined.mapInArrow(rebuild, T.StructType([*docs.schema.fields, *counts]))
