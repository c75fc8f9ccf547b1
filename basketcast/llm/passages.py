"""Passages that several documents share, found with a sparse suffix array.

A suffix is kept only where a document's word runs have a local minimum of their hashes: such places
are chosen by content, so every copy of a passage keeps the same ones. Each stretch of ``min_words``
words belongs to the smallest place near its beginning, which has at least ``min_words - REACH + 1`` words
of the stretch after it. Suffixes are dealt and sorted by the hash of those words, which brings copies
together. Each is then extended to the left and to the right: the hashes of the stretches that belong to
it travel with it, and neighbouring stretches with a copy join into whole passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.memory import releasing
from basketcast.llm.names import free_names
from basketcast.llm.runs import whole_runs
from basketcast.llm.shingles import WordHashes, rolling

MIN_WORDS = 50
RUN = 8  # words per hash
REACH = 20  # neighbouring hashes of which the smallest is kept
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
STEP = 0x9E3779B97F4A7C15


class Stretches:
    """Hashes of stretches of any length from running sums over a text's word hashes."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(words), STEP, dtype=np.uint64))
        self._back = np.cumprod(np.full(len(words), pow(STEP, -1, 2**64), dtype=np.uint64))
        self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * powers, dtype=np.uint64)])

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        total = (self._sums[starts + size] - self._sums[starts]) * self._back[starts]
        total ^= total >> np.uint64(31)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        return total ^ (total >> np.uint64(29))


def suffixes(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each kept suffix a hash of its first words, the first stretch that belongs to it and how many
    do; then the hashes of all stretches in order. The leftmost of equal run hashes is the smallest."""
    count = len(words) - min_words + 1
    if count < 1:
        return (np.empty(0, dtype=np.uint64), *(np.empty(0, dtype=np.int64),) * 2, np.empty(0, dtype=np.uint64))
    near = np.lib.stride_tricks.sliding_window_view(rolling(words, RUN), REACH)[:count]
    places = near.argmin(axis=1) + np.arange(count)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    stretches = Stretches(words)
    keys = stretches.at(places[first], min_words - REACH + 1)
    return keys, first, np.diff([*first, count]), stretches.at(np.arange(count), min_words)


def first_holders(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each stretch the smallest document that holds it."""
    order = np.lexsort((docs, hashes))
    ordered = hashes[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(order)]
    found = np.empty_like(docs)
    found[order] = docs[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return found


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, start, words, copy_of)``: stretches of at least ``min_words`` words that a document
    of smaller ``doc_id`` holds too; ``copy_of`` is the smallest such document for their beginning.

    ``start`` counts words from 0; words are split at ASCII white space with A-Z lower-cased.
    Overlapping stretches are one. Repeats within one document don't count, and neither do null and
    short texts or rows without a ``doc_id``.
    """
    if min_words < REACH + RUN:
        raise ValueError(f"min_words must be at least {REACH + RUN}")

    @releasing
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                rows = [suffixes(table.of(text), min_words) for text in batch.column(1).to_pylist()]
                keys, starts, sizes, hashes = (np.concatenate(part) for part in zip(*rows, strict=True))
                ids = np.repeat(batch.column(0).to_numpy(), [len(row[0]) for row in rows])
                ends = np.concatenate([[0], np.cumsum(sizes * 8)]).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(hashes)])
                columns = [pa.array(keys.view(np.int64)), pa.array(ids), pa.array(starts.astype(np.int32)), held]
                yield pa.record_batch(columns, ["key", "doc_id", "start", "stretches"])

    @releasing
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in whole_runs(batches, ["key"]):
            sizes = np.diff([*starts, len(rows)])
            rows = rows[np.repeat(sizes > 1, sizes)]
            if not len(rows):
                continue
            hashes = np.frombuffer(b"".join(rows["stretches"]), np.uint64)
            counts = rows["stretches"].map(len).to_numpy() // 8
            row = np.repeat(np.arange(len(rows)), counts)
            start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + rows["start"].to_numpy()[row]
            docs = rows["doc_id"].to_numpy()[row]
            source = first_holders(hashes, docs)
            hit = np.flatnonzero(source < docs)
            # Neighbouring stretches of one suffix leave as one row.
            opens = np.ones(len(hit), dtype=bool)
            opens[1:] = (row[hit[1:]] != row[hit[:-1]]) | (np.diff(hit) > 1)
            first, last = hit[opens], hit[np.append(opens[1:], True)[: len(hit)]]
            found = {"doc_id": docs[first], "start": start[first], "end": start[last] + min_words}
            yield pd.DataFrame(found | {"copy_of": source[first]})

    kept = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    kept = kept.mapInArrow(keep, "key long, doc_id long, start int, stretches binary")
    found = kept.repartition("key").sortWithinPartitions("key").mapInPandas(
        compare, "doc_id long, start long, end long, copy_of long"
    )
    order = Window.partitionBy("doc_id").orderBy("start", "end", "copy_of")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("start"), 0).otherwise(1)
    merged = found.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(order))
    whole = merged.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("copy_of", F.struct("start", "copy_of")).alias("copy_of")
    )
    return whole.select("doc_id", "start", (F.col("end") - F.col("start")).alias("words"), "copy_of")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` taken out of ``text``; every row and other column stays.

    Null and empty texts stay as they are. Rows that repeat a ``doc_id`` lose the same words.
    """
    of_document, cut_spans = free_names(docs, "of_document", "cut_spans")
    spans = passages.groupBy(F.col("doc_id").alias(of_document)).agg(
        F.sort_array(F.collect_list(F.struct("start", "words"))).alias(cut_spans)
    )
    # Both sides grow with the corpus, so they meet by a shuffle at any size.
    joined = docs.join(spans.hint("merge"), F.col("doc_id") == F.col(of_document), "left").drop(of_document)

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column(cut_spans).to_pylist()):
                if spans and texts[i]:
                    data = texts[i].encode()
                    words = [match.span() for match in WORD.finditer(data)]
                    left, parts = 0, []
                    for span in spans:
                        # Rows that repeat a doc_id may be shorter than the one the passage is from.
                        if span["start"] + span["words"] <= len(words):
                            parts.append(data[left : words[span["start"]][0]])
                            left = words[span["start"] + span["words"] - 1][1]
                    texts[i] = b"".join([*parts, data[left:]]).decode()
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns([cut_spans])

    return joined.mapInArrow(cut, docs.schema)
