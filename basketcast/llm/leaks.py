"""Benchmark passages inside training documents, in DataFrame functions only.

Each benchmark item is cut into windows of ``WORDS`` words, lower-cased and without marks. Their hashes
form a set that every task holds. Documents are scanned window by window against it, and a hit counts
once its words are found to be the window's own. What is found can then be cut out, or the document
dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.fingerprint import LOWER, UPPER
from basketcast.llm.names import free_names
from basketcast.sources.tables import write_and_reload

WORDS = 10
MAX_WINDOWS = 500_000
MARKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # all of ASCII but letters and digits
RESULTS = ["n_words", "n_hit", "leaks", "leaked_items"]


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, A-Z lower-cased; none for a null."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), f"[{MARKS}]+")
    return F.filter(split, lambda word: word != "")


def _mark(hashes: str, at: Column | int, words: int) -> Column:
    """One hash for ``words`` neighbouring word hashes. Places beyond the end are null and add nothing."""
    return F.xxhash64(*(F.get(hashes, F.lit(at) + i) for i in range(words)))


def _marks(hashes: str, words: int) -> Column:
    """The mark of the window that starts at each word."""
    return F.transform(hashes, lambda _, i: _mark(hashes, i, words))


def benchmark_windows(benchmark: DataFrame, words: int = WORDS) -> DataFrame:
    """``(window, mark, items)``: each distinct window, its hash and the ``item_id`` (as text) holding it.

    An item of fewer than ``words`` words is one window; one without any has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (words - 1), F.lit(1)))
    windows = F.explode(F.transform(starts, lambda at: F.slice("words", at, words)))
    windows = items.where(F.size("words") > 0).select("item", windows.alias("window"))
    windows = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    windows = windows.withColumn("hashes", F.transform("window", lambda word: F.xxhash64(word)))
    return windows.select("window", _mark("hashes", 0, words).alias("mark"), "items")


def _hits(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``(doc_id, version, start, size, items)`` for each window in each text; ``version`` is the text's hash."""
    scanned = docs.select("doc_id", F.xxhash64("text").alias("version"), words_of(F.col("text")).alias("words"))
    scanned = scanned.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    # One mark per word and window size, so a mark's place modulo the number of words is where it starts.
    marks = F.concat(*(_marks("hashes", n) for n in sizes))
    placed = scanned.select("doc_id", "version", "words", F.posexplode(marks).alias("place", "mark"))
    start = F.col("place") % F.size("words")
    same = F.slice("words", start + 1, F.size("window")) == F.col("window")
    found = placed.join(F.broadcast(windows), (placed["mark"] == windows["mark"]) & same)
    return found.select("doc_id", "version", start.alias("start"), F.size("window").alias("size"), "items")


def _searched(docs: DataFrame, benchmark: DataFrame, words: int, names: list[str]) -> DataFrame:
    """``docs`` with the four results of :func:`find_leaks` under ``names``, which ``docs`` doesn't have."""
    windows = write_and_reload(benchmark_windows(benchmark, words), "benchmark_windows")
    sizes = [row[0] for row in windows.select(F.size("window").alias("n")).distinct().sort("n").collect()] or [words]
    parts = max(1, -(-windows.count() // MAX_WINDOWS))
    part = F.pmod(F.col("mark"), F.lit(parts))
    hits = reduce(DataFrame.unionByName, [_hits(docs, windows.where(part == i), sizes) for i in range(parts)])

    n_words, n_hit, leaks, leaked_items = names
    own, id_, version = free_names(docs, "own_version", "leak_doc_id", "leak_version")
    found = hits.groupBy(F.col("doc_id").alias(id_), F.col("version").alias(version)).agg(
        F.collect_set(F.struct("start", "size")).alias("hits"), F.collect_set("items").alias("items")
    )
    covered = F.flatten(F.transform("hits", lambda hit: F.sequence(hit["start"], hit["start"] + hit["size"] - 1)))
    found = found.withColumn("places", F.array_sort(F.array_distinct(covered)))
    first = F.filter("places", lambda at, i: F.coalesce(F.get("places", i - 1) < at - 1, F.lit(True)))
    last = F.filter("places", lambda at, i: F.coalesce(F.get("places", i + 1) > at + 1, F.lit(True)))
    found = found.select(
        id_, version,
        F.size("places").cast("long").alias(n_hit),
        F.arrays_zip(first.alias("first"), last.alias("last")).alias(leaks),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias(leaked_items),
    )
    every = docs.withColumns({own: F.xxhash64("text"), n_words: F.size(words_of(F.col("text"))).cast("long")})
    joined = every.join(found, every["doc_id"].eqNullSafe(found[id_]) & (every[own] == found[version]), "left")
    return joined.select(
        *docs.columns,
        n_words,
        F.coalesce(n_hit, F.lit(0)).alias(n_hit),
        F.coalesce(leaks, F.array().cast("array<struct<first:int,last:int>>")).alias(leaks),
        F.coalesce(leaked_items, F.array().cast("array<string>")).alias(leaked_items),
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``leaks`` and ``leaked_items`` (replaced if present).

    ``leaks`` lists the stretches ``(first, last)`` of words, counted from 0, that lie in windows of
    ``benchmark`` (``item_id``, ``text``); ``n_hit`` is the number of those words, ``leaked_items`` the
    sorted ids of the items as text. A null or empty text has no words. Every row stays, also without a
    ``doc_id`` or with a repeated one. A benchmark of over ``MAX_WINDOWS`` windows is searched for in
    parts, which bounds what each task holds.
    """
    return _searched(docs.drop(*RESULTS), benchmark, words, RESULTS)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, columns unchanged.

    A document with more than ``max_share`` of its words hit goes whole. From the others the hit words
    are cut out together with the marks before each. Texts without a hit stay as they are, and so do
    null and empty ones.
    """
    n_words, n_hit, leaks, items = free_names(docs, *RESULTS)
    found = _searched(docs, benchmark, words, [n_words, n_hit, leaks, items])
    # Each part is a word with the marks before it; what follows the last word is the rest.
    parts = F.regexp_extract_all("text", F.lit(f"[{MARKS}]*[^{MARKS}]+"), F.lit(0))
    rest = F.substring("text", F.length(F.array_join(parts, "")) + 1, F.length("text"))
    hit = lambda i: F.exists(leaks, lambda leak: i.between(leak["first"], leak["last"]))
    cut = F.concat(F.array_join(F.filter(parts, lambda _, i: ~hit(i)), ""), rest)
    text = F.when(F.col(n_hit) > 0, cut).otherwise(F.col("text")).alias("text")
    kept = found.where(F.col(n_hit) <= F.col(n_words) * max_share)
    return kept.select(*(text if name == "text" else name for name in docs.columns))
