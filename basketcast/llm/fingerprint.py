"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of ``words`` words is hashed, and of every ``window`` neighbouring hashes the smallest is
selected, the rightmost on ties. Two texts that share a passage of ``words + window - 1`` words
therefore select a common hash inside it, and the positions kept say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.names import free_names

WORDS = 5
WINDOW = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A text of at most 2 GiB has under 2**30 words, so a position fits below a hash's upper 34 bits.
PLACES = (1 << 30) - 1


def winnow(docs: DataFrame, text: str, marks: str, positions: str, words: int = WORDS, window: int = WINDOW) -> DataFrame:
    """``docs`` with the selected hashes of column ``text`` in ``marks`` and their word positions.

    Words are split at ASCII white space, with A-Z lower-cased. Fewer than ``words`` words make one
    hash; a null or empty text has none. Every row stays, repeated ones too. Existing columns of the two
    names are replaced.
    """
    hashes_, runs_, placed_ = free_names(docs, "_hashes", "_runs", "_placed")
    # Each step is a column of its own: an array built inside a lambda would be rebuilt per element.
    split = F.split(F.translate(text, UPPER, LOWER), "[ \t\n\x0b\x0c\r]+")
    hashes = F.transform(F.filter(F.coalesce(split, F.array().cast("array<string>")), lambda w: w != ""), lambda w: F.xxhash64(w))
    docs = docs.withColumn(hashes_, hashes)
    run = lambda i: F.xxhash64(*(F.get(hashes_, i + at) for at in range(words)))
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes_) - words, F.lit(0))), run)
    docs = docs.withColumn(runs_, F.when(F.size(hashes_) > 0, runs).otherwise(F.array().cast("array<long>")))
    # The lower bits become the position counted backwards, so the smallest value is the rightmost on ties.
    placed = lambda x, i: x.bitwiseAND(F.lit(~PLACES)).bitwiseOR(F.lit(PLACES) - i)
    docs = docs.withColumn(placed_, F.transform(runs_, placed))
    least = lambda i: F.array_min(F.slice(placed_, i, window))
    starts = F.sequence(F.lit(1), F.greatest(F.size(placed_) - (window - 1), F.lit(1)))
    selected = F.array_distinct(F.transform(starts, least))
    docs = docs.withColumn(positions, F.transform(F.array_compact(selected), lambda x: (F.lit(PLACES) - x.bitwiseAND(F.lit(PLACES))).cast("int")))
    mark = lambda at: F.when(at < F.size(runs_), F.get(runs_, at))
    return docs.withColumn(marks, F.transform(positions, mark)).drop(hashes_, runs_, placed_)


def likeness(one: str, two: str) -> Column:
    """Shared hashes of two fingerprints as a part of all their hashes, 0 to 1; two empty ones are alike."""
    every = F.size(F.array_union(one, two))
    return F.when(every > 0, F.size(F.array_intersect(one, two)) / every).otherwise(F.lit(1.0))
