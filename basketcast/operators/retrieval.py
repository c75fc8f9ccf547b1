"""Retrieval: score items for each session from its recent clicks, cut to the top k, backfill
with popular items, and assemble candidate pools.

Scores are built from the last ``n`` clicks of each session row (array functions), pre-aggregated
per ``(session, aid)`` without a shuffle (the frame is still partitioned by session), joined on ``aid`` to
the item's neighbours as one list (for blended scores, each neighbour with its kinds side by side or
summed), and shuffled once by ``session``; the lists are opened only then, and the per-session sum, top-k and
list collection run without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import KIND_WEIGHT_X2
from basketcast.operators.covis import neighbor_lists
from basketcast.operators.sequences import indexed, last_n, of_type
from basketcast.operators.skew import salted_join, spread_by_session


def recent_clicks(sessions: DataFrame, n: int) -> DataFrame:
    """``(session, aid, jsum, cnt)``: the last ``n`` clicks in stored order, position ``j`` = 1 for
    the oldest kept; ``jsum`` sums ``j`` over repeats of an item and ``cnt`` counts them."""
    clicks = sessions.select("session", of_type(indexed(), "clicks").alias("c"))
    kept = clicks.select("session", last_n(F.col("c"), n).alias("c"))
    exploded = kept.select("session", F.posexplode("c").alias("p", "e")).select(
        "session", F.col("e.aid").alias("aid"), (F.col("p") + 1).alias("j")
    )
    return exploded.groupBy("session", "aid").agg(
        F.sum("j").alias("jsum"), F.count(F.lit(1)).alias("cnt")
    )


def _reached(recent: DataFrame, edges: DataFrame, weights: tuple[str, ...], hot: Column | None) -> DataFrame:
    """``(session, jsum, cnt, candidate, <weights>)``: every neighbour of every recent click, by session."""
    joined = salted_join(recent, neighbor_lists(edges, *weights), "aid", hot, "session")
    lists = spread_by_session(joined.select("session", "jsum", "cnt", "edges"), recent.count())
    opened = lists.select("session", "jsum", "cnt", F.explode("edges").alias("e"))
    return opened.select("session", "jsum", "cnt", F.col("e.neighbor").alias("candidate"), *[f"e.{w}" for w in weights])


def kind_weight_x2(kind: Column) -> Column:
    """Doubled kind weight: clicks 2, cart 3, order 4 (1.0, 1.5, 2.0 times two)."""
    expr = None
    for k, v in KIND_WEIGHT_X2.items():
        expr = (F.when(kind == F.lit(k), F.lit(v)) if expr is None else expr.when(kind == F.lit(k), F.lit(v)))
    return expr.otherwise(F.lit(0))


def score_blended(recent: DataFrame, covis: DataFrame, n: int = 20, hot: Column | None = None) -> DataFrame:
    """``(session, candidate, score)`` = sum of ``(j / n) * kind weight * edge weight``.

    Computed as ``sum(j * 2 * kind weight * weight) / (2 n)`` so that integer matrices give exact
    sums (and exact ties) whatever the partitioning. The kinds of an edge are summed first, so a click
    meets each neighbour once. ``hot`` (a bounded array of popular items) spreads the join rows of those
    items over several tasks.
    """
    edges = covis.groupBy("aid", "neighbor").agg(
        F.sum(kind_weight_x2(F.col("kind")) * F.col("weight")).alias("weight")
    )
    total = F.sum(F.col("jsum") * F.col("weight"))
    return _reached(recent, edges, ("weight",), hot).groupBy("session", "candidate").agg(
        (total / F.lit(2.0 * n)).alias("score")
    )


def score_settings(
    recent: DataFrame, covis: DataFrame, settings: list[tuple[int, float, float]], n: int = 20, hot: Column | None = None
) -> DataFrame:
    """``(session, setting, candidate, score)``: :func:`score_blended` for several kind weights in one join.

    ``settings`` holds ``(setting, cart weight, order weight)``; clicks weigh 1. Each kind is summed on its
    own, and the settings only weigh the three sums.
    """
    kinds = tuple(KIND_WEIGHT_X2)
    edges = covis.groupBy("aid", "neighbor").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0)).alias(kind) for kind in kinds]
    )
    sums = _reached(recent, edges, kinds, hot).groupBy("session", "candidate").agg(
        *[F.sum(F.col("jsum") * F.col(kind)).alias(kind) for kind in kinds]
    )
    scored = [
        F.struct(
            F.lit(setting).alias("setting"),
            ((F.col("clicks") + F.col("cart") * cart + F.col("order") * order) / float(n)).alias("score"),
        )
        for setting, cart, order in settings
    ]
    return sums.select("session", "candidate", F.explode(F.array(*scored)).alias("s")).select(
        "session", "s.setting", "candidate", "s.score"
    )


def score_recent(recent: DataFrame, covis: DataFrame, hot: Column | None = None) -> DataFrame:
    """``(session, candidate, score)`` = sum of edge weights over the recent clicks."""
    return _reached(recent, covis, ("weight",), hot).groupBy("session", "candidate").agg(
        F.sum(F.col("cnt") * F.col("weight")).alias("score")
    )


def rank_scores(scores: DataFrame, by: tuple[str, ...] = ("session",)) -> DataFrame:
    """Adds ``rank`` per session (or per ``by``) by score desc, ties by ascending candidate."""
    w = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("candidate").asc())
    return scores.withColumn("rank", F.row_number().over(w))


def top_items(scores: DataFrame, k: int, by: tuple[str, ...] = ("session",)) -> DataFrame:
    """``(session, items)``: the ``k`` best candidates per session (or per ``by``), best first."""
    top = rank_scores(scores, by).where(F.col("rank") <= k)
    return top.groupBy(*by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "candidate"))), lambda x: x["candidate"]
        ).alias("items")
    )


def empty_items() -> Column:
    return F.array().cast("array<bigint>")


def lists_for(sessions: DataFrame, lists: DataFrame) -> DataFrame:
    """``(session, items)`` for every session id, an empty list where nothing scored."""
    return sessions.select("session").join(lists, "session", "left").select(
        "session", F.coalesce("items", empty_items()).alias("items")
    )


def backfill(items: Column, popular: Column, k: int = 20) -> Column:
    """Pad a list to ``k`` from ``popular`` in order, skipping items already listed."""
    return F.slice(F.array_union(items, popular), 1, k)


def candidate_pool(
    sessions: DataFrame, scores: DataFrame, popular: Column, k: int = 50
) -> DataFrame:
    """``(session, candidate, score, source)``: the ``k`` best scored items as ``co_vis``, plus
    every popular item that got no score at all as ``popular`` with score 0.

    A popular item that was scored but ranks below ``k`` appears under neither source. Sessions in
    ``sessions`` without scores get all popular items.

    One pass over the scores: after the per-session ranking (already partitioned by session), only the
    top ``k`` and the scored popular items go on. A single aggregate per session collects them, and a left
    join to the session ids turns them into both kinds of rows.
    """
    needed = (F.col("rank") <= k) | F.array_contains(popular, F.col("candidate"))
    per_session = rank_scores(scores).where(needed).groupBy("session").agg(
        F.collect_list(
            F.when(F.col("rank") <= k, F.struct("rank", "candidate", F.col("score").cast("double").alias("score")))
        ).alias("top"),
        F.collect_list(F.when(F.array_contains(popular, F.col("candidate")), F.col("candidate"))).alias("seen"),
    )
    joined = sessions.select("session").join(per_session, "session", "left").select(
        "session", "top", F.array_except(popular, F.coalesce("seen", empty_items())).alias("missing")
    )
    co_vis = F.transform(
        F.array_sort(F.coalesce("top", F.array().cast("array<struct<rank:int,candidate:bigint,score:double>>"))),
        lambda x: F.struct(x["candidate"].alias("candidate"), x["score"].alias("score"), F.lit("co_vis").alias("source")),
    )
    pop_rows = F.transform(
        F.col("missing"),
        lambda c: F.struct(c.alias("candidate"), F.lit(0.0).alias("score"), F.lit("popular").alias("source")),
    )
    rows = joined.select("session", F.explode(F.concat(co_vis, pop_rows)).alias("r"))
    return rows.select("session", "r.candidate", "r.score", "r.source")
