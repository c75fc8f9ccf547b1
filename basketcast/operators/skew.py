"""Joins on a key that a few values dominate.

Item ids are skewed: the most popular item can name a tenth or more of all events, so a plain
shuffle join on the item sends all of its rows to one task. ``salted_join`` spreads the rows of
the known hot keys over ``buckets`` salt values (a hash of another column of the row, such as the
session) and replicates only the small side's rows of those keys once per salt value. The hot keys
come as a bounded array (for example the popular top 50), and the small side must hold a bounded
number of rows per key (a matrix trimmed to 50 neighbours per item and kind), so the replicated
part is at most ``len(hot) * rows per key * buckets`` rows. The result equals the plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: Column | None,
    spread_by: str,
    buckets: int = DEFAULT_BUCKETS,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join of ``big`` and ``small`` on ``key``; rows of ``big`` whose key is in ``hot`` are
    spread over ``buckets`` tasks by a hash of ``spread_by``."""
    if hot is None or buckets <= 1:
        return big.join(small, key, how)
    big_hot = F.coalesce(F.array_contains(hot, F.col(key)), F.lit(False))
    salted_big = big.withColumn(
        "_salt", F.when(big_hot, F.pmod(F.xxhash64(spread_by), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    )
    small_hot = F.coalesce(F.array_contains(hot, F.col(key)), F.lit(False))
    salted_small = small.withColumn("_hot", small_hot).select(
        "*",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ).alias("_salt"),
    ).drop("_hot")
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


ROWS_PER_TASK = 20_000


def spread_by_session(lists: DataFrame, rows: int) -> DataFrame:
    """``lists`` dealt by session over enough tasks for its ``rows``, each of which opens into many more.

    Spark sizes tasks by the lists as they travel. A task then holds, sorts and spills all that comes out of them,
    so there is a task for every ``ROWS_PER_TASK`` rows, however large the log.
    """
    spark = lists.sparkSession
    tasks = math.ceil(rows / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return lists.repartition("session")
    return lists.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "session")
