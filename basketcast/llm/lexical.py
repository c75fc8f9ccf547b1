"""Ranked search: the best documents for each query by weighted terms, in whole numbers.

A document's impact for a term grows with the term's share in it and shrinks with the document's length;
a score sums the impacts of the query's terms, each times the term's weight. Documents are searched in
blocks. Within a block every term has an impact list, highest first, and the Best Position Algorithm
reads the lists side by side: whatever document it meets is scored at once by direct access to all lists,
and each list remembers up to where all its documents have been met. An unmet document can score no more
than the impacts at those places together, so the search of a block ends when that sum is below the worst
score held. The scores held go on to the next block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.sources.tables import write_and_reload

BEST = 20
QUERY_CHARS = 4_000_000
CELLS = 1 << 24
DEPTH = 16
SCALE = 1_000_000_000
# A-Z to lower case, all other ASCII but letters and digits to a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> Counter:
    """How often each term occurs: runs of ASCII letters, digits and all beyond ASCII, A-Z lower-cased."""
    return Counter((text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split())


class Block:
    """Impact lists of some documents over all query terms."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        self.ids = ids
        self.direct = np.zeros((n_terms, len(ids)), dtype=np.int32)  # impacts by term and document
        self.direct[terms, docs] = impacts
        order = np.lexsort((-impacts, terms))
        self.listed, self.impacts = docs[order], impacts[order].astype(np.int64)
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, held: tuple[np.ndarray, np.ndarray], best: int) -> tuple[np.ndarray, np.ndarray]:
        """``held``, the best scores so far and their documents, improved by those of this block."""
        first, ends = self.starts[terms], self.starts[terms + 1]
        place = first.copy()  # before it, all documents of the list have been met
        met = np.zeros(len(self.ids), dtype=bool)
        read, depth = 0, DEPTH
        while True:
            open_ = place < ends
            most = int((self.impacts[place[open_]] * weights[open_]).sum())
            # An equal score may still belong to a smaller id, so only a lower bound ends the search.
            if not most or (len(held[0]) == best and most < held[0][-1]):
                return held
            at = first[:, None] + np.arange(read, read + depth)
            new = np.unique(self.listed[at[at < ends[:, None]]])
            new = new[~met[new]]
            met[new] = True
            scores = weights @ self.direct[terms[:, None], new].astype(np.int64)
            scores, ids = np.concatenate([held[0], scores]), np.concatenate([held[1], self.ids[new]])
            top = np.lexsort((ids, -scores))[:best]
            top = top[scores[top] > 0]
            held = scores[top], ids[top]
            read, depth = read + depth, depth * 2
            place = np.minimum(np.maximum(place, first + read), ends)
            moving = np.flatnonzero(place < ends)
            while len(moving):
                ahead = place[moving, None] + np.arange(64)
                inside = ahead < ends[moving, None]
                known = inside & met[self.listed[np.where(inside, ahead, 0)]]
                run = np.where(known.all(axis=1), 64, known.argmin(axis=1))
                place[moving] += run
                moving = moving[run == 64]


def _blocks(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.Table]:
    """The rows in blocks whose documents times terms stay below ``CELLS``."""
    size = max(1, CELLS // n_terms)
    held, count = [], 0
    for batch in batches:
        while count + len(batch) >= size:
            yield pa.Table.from_batches([*held, batch.slice(0, size - count)])
            batch = batch.slice(size - count)
            held, count = [], 0
        held.append(batch)
        count += len(batch)
    if count:
        yield pa.Table.from_batches(held)


def _search(docs: DataFrame, queries: list[tuple], id_type: T.DataType, best: int) -> DataFrame:
    """The results for queries given as ``(item_id, text)``, whose terms every task holds."""
    counts = [terms_of(text) for _, text in queries]
    number = {term: i for i, term in enumerate(sorted(set().union(*counts)))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column(1).to_pylist():
                found = terms_of(text)
                known = [(number[term], n) for term, n in found.items() if term in number]
                sizes.append(found.total())
                terms.extend(term for term, _ in known)
                times.extend(n for _, n in known)
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "times"])

    schema = "doc_id long, size long, terms array<int>, times array<int>"
    counted = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)
    counted = write_and_reload(counted, "term_counts")
    n_docs, length = counted.where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
    holding = np.zeros(len(number), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
    asked = [np.array([(number[term], n) for term, n in found.items()], dtype=np.int64).reshape(-1, 2) for found in counts]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.empty(0, dtype=np.int64),) * 2] * len(asked)
        for rows in _blocks(batches, max(1, len(number))):
            rows = rows.combine_chunks()
            terms, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
            owner = np.repeat(np.arange(len(rows)), rows["terms"].combine_chunks().value_lengths().to_numpy())
            slow = np.array([75 + 25 * n * n_docs // length for n in rows["size"].to_pylist()], dtype=np.int64)
            impacts = SCALE * times.astype(np.int64) // (1000 * times.astype(np.int64) + 12 * slow[owner])
            block = Block(rows["doc_id"].to_numpy(), owner, terms, impacts, len(number))
            for i, query in enumerate(asked):
                if len(query):
                    held[i] = block.search(query[:, 0], weight[query[:, 0]] * query[:, 1], held[i], best)
        query = np.repeat(np.arange(len(held)), [len(scores) for scores, _ in held])
        if len(query):
            scores, ids = (np.concatenate(part) for part in zip(*held, strict=True))
            yield pa.record_batch([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    found = counted.mapInArrow(rank, "query long, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    # First within shares of the documents, so that no task reads the results of all blocks for a query.
    for by in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        found = found.where(F.col("rank") <= best)
    names = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", id_type)])
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], names)
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents with a score above 0 for each query.

    ``queries`` holds ``item_id`` and ``text``; rows that repeat an ``item_id`` with other texts are
    queries of their own, equal rows are one. Equal scores rank by ascending ``doc_id``. Null and empty
    texts, in either table, have no terms. Documents without a ``doc_id`` are left out; rows that repeat
    one count each. Queries of more than ``QUERY_CHARS`` characters in all are searched in parts, which
    bounds what each task holds.
    """
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // QUERY_CHARS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = None
    for i in range(parts):
        some = sorted(map(tuple, queries.where(part == i).collect()), key=str)
        result = _search(docs, some, queries.schema["item_id"].dataType, best)
        found = result if found is None else found.unionByName(result)
    return found
