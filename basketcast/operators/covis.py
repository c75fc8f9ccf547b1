"""Co-visitation matrices as edge lists ``(kind, aid, neighbor, weight)``.

Every builder follows the same plan: pair events inside each session row (array functions, no
shuffle), drop pairs of one item, route each pair to a kind, weight it, emit ``clicks`` edges in
both directions, sum per edge (partial aggregation before the shuffle on the edge key), then keep
the ``k`` heaviest neighbours per ``(kind, aid)`` with ties broken by ascending neighbour. Spark
plans the per-key top-k as a ``WindowGroupLimit`` before and after the shuffle on ``(kind, aid)``,
so a hot item never ships more than ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import (
    DEFAULT_ALPHA,
    DEFAULT_SCALE,
    exp_decay,
    hyperbolic_decay,
    time_gap,
)
from basketcast.operators.sequences import (
    consecutive_pairs,
    indexed,
    of_type,
    time_ordered,
    window_pairs,
)

DEFAULT_K = 50


def _is(c: Column, value: str) -> Column:
    return F.coalesce(c == F.lit(value), F.lit(False))


def route_pair(a_type: Column, b_type: Column, cart_kind: str = "cart") -> Column:
    """click→click is ``clicks``, click→carts is ``cart``, click→orders is ``order``; else null."""
    return (
        F.when(_is(a_type, "clicks") & _is(b_type, "clicks"), F.lit("clicks"))
        .when(_is(a_type, "clicks") & _is(b_type, "carts"), F.lit(cart_kind))
        .when(_is(a_type, "clicks") & _is(b_type, "orders"), F.lit("order"))
    )


def _explode_pairs(sessions: DataFrame, pairs: Column) -> DataFrame:
    return sessions.select(F.explode(pairs).alias("p")).select(
        F.col("p.a").alias("a"), F.col("p.b").alias("b")
    )


def emit_edges(pairs: DataFrame, kind: Column, weight: Column) -> DataFrame:
    """Directed edges ``(kind, aid, neighbor, w)`` from pair rows with struct columns ``a``, ``b``.

    Pairs of one item and unrouted pairs are dropped; ``clicks`` edges are emitted both ways.
    """
    routed = pairs.select(
        kind.alias("kind"),
        F.col("a.aid").alias("x"),
        F.col("b.aid").alias("y"),
        weight.alias("w"),
    ).where(F.col("kind").isNotNull() & (F.col("x") != F.col("y")))
    both = F.when(
        F.col("kind") == F.lit("clicks"),
        F.array(F.struct(F.col("x").alias("s"), F.col("y").alias("t")),
                F.struct(F.col("y").alias("s"), F.col("x").alias("t"))),
    ).otherwise(F.array(F.struct(F.col("x").alias("s"), F.col("y").alias("t"))))
    return routed.select("kind", F.explode(both).alias("e"), "w").select(
        "kind", F.col("e.s").alias("aid"), F.col("e.t").alias("neighbor"), "w"
    )


def accumulate(edges: DataFrame) -> DataFrame:
    """Sum ``w`` per ``(kind, aid, neighbor)``; every occurrence counts."""
    return edges.groupBy("kind", "aid", "neighbor").agg(F.sum("w").alias("weight"))


def top_neighbors(covis: DataFrame, k: int = DEFAULT_K, keys: tuple[str, ...] = ("kind", "aid")) -> DataFrame:
    """Keep the ``k`` heaviest neighbours per key, ties by ascending neighbour."""
    w = Window.partitionBy(*keys).orderBy(F.col("weight").desc(), F.col("neighbor").asc())
    return covis.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def neighbor_lists(edges: DataFrame, *weights: str) -> DataFrame:
    """``(aid, edges)``: each item's neighbours as one list of structs with their ``weights``.

    Sessions that meet an item carry its list through a shuffle as one row, not a row per neighbour.
    """
    return edges.groupBy("aid").agg(F.collect_list(F.struct("neighbor", *weights)).alias("edges"))


def adjacent_click_matrix(sessions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Consecutive clicks of the click-only sequence in stored order, weight 1 each way.

    Returns ``(aid, neighbor, weight bigint)``.
    """
    clicks = sessions.select(of_type(indexed(), "clicks").alias("c"))
    pairs = _explode_pairs(clicks, consecutive_pairs(F.col("c")))
    edges = emit_edges(pairs, F.lit("clicks"), F.lit(1).cast("bigint"))
    return top_neighbors(accumulate(edges), k).select("aid", "neighbor", "weight")


def typed_adjacent_matrix(sessions: DataFrame, k: int = DEFAULT_K, legacy: bool = False) -> DataFrame:
    """Consecutive events of the full stored-order list, sessions with at least 2 clicks.

    ``legacy=True`` reproduces the first-generation build: only pairs whose first event has a
    0-based index below ``n_clicks - 1`` count, and click→carts pairs go to kind ``order``.
    """
    ev = sessions.select(indexed().alias("ev"))
    counted = ev.select("ev", F.size(of_type(F.col("ev"), "clicks")).alias("n_clicks"))
    with_pairs = counted.where(F.col("n_clicks") >= 2).select(
        consecutive_pairs(F.col("ev")).alias("pairs"), "n_clicks"
    )
    pairs = with_pairs.select(F.explode("pairs").alias("p"), "n_clicks").select(
        F.col("p.a").alias("a"), F.col("p.b").alias("b"), "n_clicks"
    )
    if legacy:
        pairs = pairs.where(F.col("a.idx") < F.col("n_clicks") - 1)
    kind = route_pair(F.col("a.type"), F.col("b.type"), cart_kind="order" if legacy else "cart")
    edges = emit_edges(pairs, kind, F.lit(1).cast("bigint"))
    return top_neighbors(accumulate(edges), k)


def time_weighted_matrices(
    sessions: DataFrame, scale: float = DEFAULT_SCALE, k: int = DEFAULT_K
) -> DataFrame:
    """Time-ordered sessions with at least 2 clicks, pair weight ``1 / (1 + dt / scale)``.

    ``clicks`` comes from consecutive clicks of the click-only sequence; ``cart`` and ``order``
    from consecutive events of the full sequence.
    """
    ordered = sessions.select(time_ordered().alias("o")).select(
        "o", of_type(F.col("o"), "clicks").alias("c")
    )
    base = ordered.where(F.size("c") >= 2).select(
        consecutive_pairs(F.col("c")).alias("cp"), consecutive_pairs(F.col("o")).alias("fp")
    )
    click_pairs = base.select(F.explode("cp").alias("p")).select(
        F.col("p.a").alias("a"), F.col("p.b").alias("b")
    )
    full_pairs = base.select(F.explode("fp").alias("p")).select(
        F.col("p.a").alias("a"), F.col("p.b").alias("b")
    )
    weight = hyperbolic_decay(time_gap(F.col("a.ts"), F.col("b.ts")), scale)
    click_edges = emit_edges(click_pairs, F.lit("clicks"), weight)
    typed = route_pair(F.col("a.type"), F.col("b.type"))
    other_edges = emit_edges(
        full_pairs.where(~_is(F.col("b.type"), "clicks")), typed, weight
    )
    return top_neighbors(accumulate(click_edges.unionByName(other_edges)), k)


def _window_edges(sessions: DataFrame, window: int, alpha: float) -> DataFrame:
    ordered = sessions.select(time_ordered().alias("o"))
    pairs = _explode_pairs(ordered, window_pairs(F.col("o"), window))
    kind = route_pair(F.col("a.type"), F.col("b.type"))
    weight = exp_decay(time_gap(F.col("a.ts"), F.col("b.ts")), alpha)
    return emit_edges(pairs, kind, weight)


def windowed_matrices(
    sessions: DataFrame, window: int = 3, alpha: float = DEFAULT_ALPHA, k: int = DEFAULT_K
) -> DataFrame:
    """Every session in time order; each event paired with the next ``window`` events.

    Pair weight ``exp(-alpha * max(1, dt))``; edges whose weight underflows to 0 stay.
    """
    return top_neighbors(accumulate(_window_edges(sessions, window, alpha)), k)


def window_edge_sums(sessions: DataFrame, window: int = 3, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """The edges of :func:`windowed_matrices` before the cut to ``k`` neighbours, with the number of
    ``pairs`` behind each: sums to which sessions can be added and from which they can be taken."""
    edges = _window_edges(sessions, window, alpha).groupBy("kind", "aid", "neighbor")
    return edges.agg(F.sum("w").alias("weight"), F.count(F.lit(1)).alias("pairs"))
