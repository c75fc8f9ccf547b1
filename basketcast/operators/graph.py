"""Iterative graph algorithms over an item edge list, as DataFrame loops.

Each round is a join and an aggregation; the lineage is cut every few rounds with
``DataFrame.checkpoint()`` (reliable storage under ``spark.checkpoint.dir``), so a lost executor
recomputes at most one block of rounds and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.sources.tables import checkpoint_root


SALTS = 32


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("aid").alias("src"), F.col("neighbor").alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(aid, component)``: component = smallest item id reachable over undirected edges.

    Min-label propagation with pointer jumping (a node adopts its label's label), so chains
    collapse in a logarithmic number of rounds.
    """
    checkpoint_root(edges.sparkSession)
    # Edges are hash-partitioned by source once and labels by node each round, with the same
    # partition count, so the per-round join moves only the labels.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    und = _undirected(edges).repartition(parts, "src").checkpoint()
    labels = und.select(F.col("src").alias("aid")).distinct().withColumn("component", F.col("aid"))
    labels = labels.repartition(parts, "aid").checkpoint()
    for _ in range(max_rounds):
        from_neighbors = und.join(labels.withColumnRenamed("aid", "src"), "src").select(
            F.col("dst").alias("aid"), "component"
        )
        prop = labels.unionByName(from_neighbors).groupBy("aid").agg(F.min("component").alias("component"))
        # In a large component most nodes carry one label, so the labels' own labels are looked up
        # over salted keys: each label's row is repeated for every salt.
        held = prop.select("component").distinct()
        labels_of = held.join(prop.toDF("held", "next"), F.col("component") == F.col("held")).select(
            "component", "next", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        )
        salted = prop.withColumn("salt", F.pmod(F.xxhash64("aid"), F.lit(SALTS)).cast("int"))
        jump = salted.join(labels_of, ["component", "salt"], "left").select(
            "aid", F.least("component", F.coalesce("next", "component")).alias("component")
        )
        new = jump.repartition(parts, "aid").checkpoint()
        changed = new.join(labels.withColumnRenamed("component", "old"), "aid").where(
            F.col("component") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_rounds: int = 300,
    block: int = 5,
) -> DataFrame:
    """``(aid, rank)``: stationary distribution of a walk that follows an out-edge with probability
    proportional to its weight and restarts uniformly with probability ``1 - damping``; nodes whose
    out-weights sum to 0 jump uniformly. Ranks sum to 1.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col("aid").alias("src"), F.col("neighbor").alias("dst"), F.col("weight").alias("w"))
    # Ranks and transitions are hash-partitioned alike, so each round shuffles only contributions.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = e.select(F.col("src").alias("aid")).unionByName(e.select(F.col("dst").alias("aid"))).distinct()
    nodes = nodes.repartition(parts, "aid").checkpoint()
    n = nodes.count()
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w")).where("out_w > 0")
    trans = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    trans = trans.repartition(parts, "src").checkpoint()
    rank = nodes.withColumn("rank", F.lit(1.0 / max(n, 1)))
    restart = F.lit((1.0 - damping) / max(n, 1))

    def step(r: DataFrame) -> DataFrame:
        # Jumps from nodes without out-edges are uniform, as restarts are: they scale all ranks alike,
        # which the final division makes up for.
        given = trans.join(r.withColumnRenamed("aid", "src"), "src").groupBy(F.col("dst").alias("aid"))
        given = given.agg(F.sum(F.col("rank") * F.col("p")).alias("given"))
        new = restart + F.lit(damping) * F.coalesce("given", F.lit(0.0))
        return nodes.join(given, "aid", "left").select("aid", new.alias("rank"))

    rounds = 0
    while rounds < max_rounds:
        prev = rank
        for _ in range(block):
            rank = step(rank)
        rounds += block
        rank = rank.checkpoint()
        delta = rank.join(prev.select("aid", F.col("rank").alias("old")), "aid").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        if delta is None or delta < tol:
            total = rank.agg(F.sum("rank")).first()[0]
            return rank.select("aid", (F.col("rank") / F.lit(total)).alias("rank"))
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")
