"""Spelling variants: words one letter apart, each tied to the much more frequent form of it.

Every word's edits are generated as hashes and looked up in Bloom filters of the vocabulary, one for each
word length, that all tasks hold. Only edits that a filter reports are spelled out and joined with the
vocabulary, which removes the false ones. An insertion is the other word's deletion, and a replacement
works both ways, so half of the edits are enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.sources.tables import write_and_reload

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)
MIN_CHARS, MIN_COUNT = 6, 5
RATIO = 5
BITS = 24  # filter bits a word
MAX_BLOCKS = 8_000_000  # of 64 bits each, over all lengths
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
VALUES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)


def vocabulary(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of letters a-z and À-ÿ in ``text``, A-Z lower-cased, with their occurrences.

    Words are at least ``min_chars`` long and occur ``min_count`` times or more. Null and empty texts
    have none; every row counts, repeated ones too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = Counter()
            for text in batch.column(0).to_pylist():
                runs.update(RUN.findall(text or ""))
            runs = [(run, n) for run, n in runs.items() if len(run) >= min_chars]
            words = pa.array([run.translate(LOWER) for run, _ in runs], pa.string())
            yield pa.record_batch([words, pa.array([n for _, n in runs], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length: their places, letter codes and the terms of their hashes, one a letter."""
    sizes = words.str.len().to_numpy()
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        codes = np.frombuffer("".join(words.iloc[at]).encode("latin-1"), np.uint8).reshape(-1, size)
        yield at, codes, VALUES[codes] * _powers(size)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, STEP))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each hash its block of the filter, and the four bits that it sets there."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros(hashes.shape, dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return ((mixed >> np.uint64(24)) % np.uint64(blocks)).astype(np.int64), bits


def bloom_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A filter for each word length. Together they have at most ``MAX_BLOCKS`` blocks and one a length;
    a vocabulary that would need more gets more false reports, never fewer true ones."""
    counts = dict(words.groupBy(F.length("word")).count().collect())
    share = min(1.0, MAX_BLOCKS * 64 / BITS / max(1, sum(counts.values())))
    blocks = {size: 1 + int(n * share * BITS / 64) for size, n in counts.items()}

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, codes, terms in _by_length(rows["word"]):
                size = codes.shape[1]
                block, bits = _bits(terms.sum(axis=1, dtype=np.uint64), blocks[size])
                yield pd.DataFrame({"size": size, "block": block, "bits": bits.view(np.int64)})

    filled = words.select("word").mapInPandas(fill, "size int, block long, bits long")
    rows = filled.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {size: np.zeros(n, dtype=np.uint64) for size, n in blocks.items()}
    for size, part in rows.groupby("size"):
        filters[size][part["block"].to_numpy()] = part["bits"].to_numpy().view(np.uint64)
    return filters


def _reported(hashes: np.ndarray, filter_: np.ndarray) -> np.ndarray:
    block, bits = _bits(hashes, len(filter_))
    return filter_[block] & bits == bits


def _edits(words: pd.Series, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Each word's place with every edit of it that a filter reports."""
    for at, codes, terms in _by_length(words):
        size = codes.shape[1]
        whole = terms.sum(axis=1, dtype=np.uint64)
        before = np.zeros(len(at), dtype=np.uint64)
        for i in range(size):
            own = codes[:, i]
            if size - 1 in filters:  # without this letter; of equal neighbours only the last goes
                hashes = before + (whole - before - terms[:, i]) * BACK
                hit = _reported(hashes, filters[size - 1])
                if i + 1 < size:
                    hit &= own != codes[:, i + 1]
                for row in np.flatnonzero(hit).tolist():
                    word = words.iloc[at[row]]
                    yield at[row], word[:i] + word[i + 1 :]
            power = _powers(i + 1)[-1]
            hashes = (whole - terms[:, i])[:, None] + VALUES[LETTERS] * power
            hit = _reported(hashes, filters[size]) & (LETTERS > own[:, None])
            for row, letter in np.argwhere(hit).tolist():
                word = words.iloc[at[row]]
                yield at[row], word[:i] + chr(LETTERS[letter]) + word[i + 1 :]
            before += terms[:, i]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: each pair of ``words`` (``word``, ``n``) one letter apart, both ways."""
    filters = bloom_filters(words)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 2_000):
                some = rows.iloc[start : start + 2_000].reset_index(drop=True)
                found = pd.DataFrame(_edits(some["word"], filters), columns=["place", "near"])
                yield some.iloc[found["place"].to_numpy(int)].assign(near=found["near"].to_numpy())

    found = words.select("word", "n").mapInPandas(probe, "word string, n long, near string")
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every row of ``words`` (``word``, ``n``; each word once).

    ``n_near`` counts the words one letter apart. ``form`` is the most frequent of them, the first in
    order of code points on ties, if it occurs at least ``ratio`` times as often; else it is null.
    ``root`` is where following the forms ends, the word itself if it has none. Words hold letters
    a-z and À-ÿ only, as :func:`vocabulary` gives them; an empty table gives an empty one.
    """
    words = write_and_reload(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = words.join(found, "word", "left").withColumn("form_n", -F.col("best.less"))
    follows = F.col("form_n") >= F.col("n") * ratio
    found = write_and_reload(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(follows, F.col("best.near")).alias("form"), F.when(follows, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    # Counts grow by the ratio with each form, which bounds the steps; each join doubles those taken.
    most, least = words.agg(F.max("n"), F.min("n")).first()
    steps = math.log(most / least, ratio) if most else 0
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while steps >= 1:
        roots = write_and_reload(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps /= 2
    joined = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return joined.select("word", "n", "n_near", "form", "form_n", "root")
