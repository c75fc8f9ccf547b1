"""Exact nearest vectors by integer inner product, by branch and bound over blocks of dimensions.

Vectors are stored in blocks, one array per dimension. For a query, the products accumulate a few
dimensions at a time for all vectors of a block. What the remaining dimensions can still add lies
within plus or minus the product of the two remaining norms, so a vector whose best case is below
the k-th best worst case is out, and the arrays are compacted to the survivors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024
STEP = 8


def rest_norms(columns: np.ndarray) -> np.ndarray:
    """For each dimension (row) the norm of what follows from it on, rounded up; a last row of zeros."""
    squares = np.cumsum(columns[::-1].astype(np.float64) ** 2, axis=0)[::-1]
    return np.vstack([np.sqrt(squares) * (1 + 1e-9), np.zeros(columns.shape[1])])


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best in one block, ties to smaller ids.

    ``queries`` has a row per query, ``columns`` a row per dimension.
    """
    norms = rest_norms(columns)
    query_norms = rest_norms(np.ascontiguousarray(queries.T))
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        score = np.zeros(len(alive), dtype=np.int64)
        for at in range(0, len(query), STEP):
            part = columns[at : at + STEP]
            score += query[at : at + STEP] @ (part if len(alive) == len(ids) else part[:, alive])
            rest = norms[min(at + STEP, len(query)), alive] * query_norms[min(at + STEP, len(query)), q]
            if len(alive) > k:
                worst = score - rest
                keep = score + rest >= np.partition(worst, len(worst) - k)[len(worst) - k]
                alive, score = alive[keep], score[keep]
        for i in np.lexsort((ids[alive], -score))[:k]:
            yield int(query_ids[q]), int(ids[alive[i]]), int(score[i])


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, in the narrowest type that holds them all."""
    fits = (narrow for kind in ("<i2", "<i4") if ((narrow := values.astype(kind)) == values).all())
    return next(fits, values.astype("<i8")).tobytes()


def unpacked(data: bytes, rows: int, size: int) -> np.ndarray:
    """What :func:`packed` made of ``rows`` vectors of length ``size``, as 64-bit numbers."""
    return np.frombuffer(data, f"<i{len(data) // (rows * size)}").reshape(rows, size).astype("<i8")


def _blocks(vectors: DataFrame, block: F.Column, names: tuple[str, str]) -> DataFrame:
    """Vectors of one length and block as one row: their ids and values as arrays of bytes."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(rows["values"].to_numpy()).astype("<i8")
        ids = rows["vec_id"].to_numpy("<i8").tobytes()
        return pd.DataFrame([[rows["size"].iloc[0], rows["block"].iloc[0], ids, packed(values)]])

    schema = f"size int, block long, {names[0]} binary, {names[1]} binary"
    return vectors.withColumn("block", block.cast("long")).groupBy("size", "block").applyInPandas(run, schema)


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row meeting ``is_query``, its ``k`` best others.

    ``vectors`` holds ``vec_id`` and integer ``values``. Every query meets every block, so the work
    is the number of queries times the number of vectors, less what the bounds prune. Rows with a
    null ``vec_id`` take no part; neither do vectors of another length than the query's, nor rows
    that repeat the query's id. Other repeated rows each hold a rank.
    """
    vectors = vectors.where("vec_id is not null and size(values) > 0").select(
        "vec_id", "values", F.size("values").alias("size"), is_query.alias("is_query")
    )
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    rounds = max(1, -(-vectors.where("is_query").count() // QUERY_ROWS))
    spread = F.xxhash64("vec_id", "values")
    held = _blocks(vectors, F.pmod(spread, F.lit(blocks)), ("ids", "vectors"))
    asked = _blocks(vectors.where("is_query"), F.pmod(spread, F.lit(rounds)), ("query_ids", "queries"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.query_ids, "<i8")
                columns = np.ascontiguousarray(unpacked(row.vectors, len(ids), row.size).T)
                queries = unpacked(row.queries, len(query_ids), row.size)
                yield pd.DataFrame(search_block(queries, query_ids, columns, ids, k), columns=names)

    names = ["query_id", "vec_id", "score"]
    # The queries are copied to every block, which Spark's size estimate leaves out: a broadcast of what looks
    # small would pass all copies through the driver.
    found = held.join(asked.hint("merge"), ["size", "block"]).mapInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_numbers(vectors: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """``(vec_id, values)``: each component as ``floor(scale * x)``; vectors that are null or hold a
    null or non-finite component are left out."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col(column).isNotNull() & finite).select("vec_id", values.alias("values"))
