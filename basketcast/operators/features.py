"""Ranking features for (session, candidate) pairs from session histories and a click matrix.

For candidate ``c`` and history event ``i`` of ``n``: ``s_i`` = weight of edge ``item_i → c``
(0 without an edge) and ``d_i = exp(-alpha * (max_ts - ts_i))``.

Rather than pairing every event with every candidate, the history is first reduced per
``(session, item)`` (repeat count, sum and max of ``d``, latest ts, the last event's ``d``), map-side
because histories are partitioned by session. That table is joined once to the matrix on the item,
brought to the session's candidates, and aggregated per ``(session, candidate)``. Weights are
never negative, so a missing candidate's max and sum are 0, and means and deviations divide by
``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import DEFAULT_ALPHA
from basketcast.operators.covis import neighbor_lists
from basketcast.operators.popularity import popular_array
from basketcast.operators.skew import salted_join, spread_by_session

BASE_FEATURES = (
    "base_score",
    "co_max",
    "co_mean",
    "co_sum",
    "co_max_weighted",
    "co_mean_weighted",
    "co_sum_weighted",
    "session_len",
)
EXTENDED_FEATURES = BASE_FEATURES + (
    "session_duration",
    "session_avg_interval",
    "candidate_in_session",
    "candidate_last_ts",
    "time_diff_last",
    "last_click_match",
    "co_last",
    "co_last_weighted",
    "co_std",
)


def histories_from_log(sessions: DataFrame) -> DataFrame:
    """``(session, hist)``: all events of non-empty sessions, any type, stored order."""
    return sessions.where(F.size("events") > 0).select(
        "session",
        F.transform("events", lambda e: F.struct(e["aid"].alias("aid"), e["ts"].alias("ts"))).alias("hist"),
    )


def history_items(histories: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Per-(session, item) reduction of the histories, carrying the session's statistics.

    Rows: ``(session, aid, cnt, sum_d, max_d, item_last_ts, last_d, n, max_ts, min_ts, last_aid)``
    where ``cnt`` counts the item's events, ``sum_d``/``max_d`` aggregate their recency weights,
    ``item_last_ts`` is the item's latest ts, ``last_d`` is set on the item of the session's last
    event, and ``n``, ``max_ts``, ``min_ts``, ``last_aid`` describe the whole session. Session
    statistics are computed inside each history row before the explode, so this is the only
    consumer of the histories.
    """
    ts = F.transform("hist", lambda e: e["ts"])
    stats = histories.select(
        "session",
        "hist",
        F.size("hist").cast("bigint").alias("n"),
        F.array_max(ts).alias("max_ts"),
        F.array_min(ts).alias("min_ts"),
        F.element_at("hist", -1)["aid"].alias("last_aid"),
    )
    ev = stats.select(
        "session", "n", "max_ts", "min_ts", "last_aid", F.posexplode("hist").alias("p", "e")
    ).select(
        "session", "n", "max_ts", "min_ts", "last_aid",
        F.col("e.aid").alias("aid"),
        F.col("e.ts").alias("ts"),
        F.exp(F.lit(-float(alpha)) * (F.col("max_ts") - F.col("e.ts")).cast("double")).alias("d"),
        (F.col("p") == F.col("n") - 1).alias("is_last"),
    )
    return ev.groupBy("session", "aid").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("d").alias("sum_d"),
        F.max("d").alias("max_d"),
        F.max("ts").alias("item_last_ts"),
        F.max(F.when(F.col("is_last"), F.col("d"))).alias("last_d"),
        F.first("n").alias("n"),
        F.first("max_ts").alias("max_ts"),
        F.first("min_ts").alias("min_ts"),
        F.first("last_aid").alias("last_aid"),
    )


def covis_aggregates(
    candidates: DataFrame, items: DataFrame, matrix: DataFrame, hot: Column | None = None, deviation: bool = True
) -> DataFrame:
    """``candidates`` with sums, maxima and last-event values of ``s_i`` and ``s_i * d_i`` over the session's
    history, and the candidate's latest ts in the history (``item_last_ts``) where it occurs there.

    An item travels to its session with its neighbours as one list, and so do the session's candidates. The
    lists are opened after that one shuffle, and what isn't a candidate goes before the next step.
    ``hot`` (a bounded array of popular items) spreads the join rows of those items over several
    tasks. Without ``deviation`` the variance ``co_var_matched`` is null, which saves a row per
    repeated event.
    """
    edges = neighbor_lists(matrix.select("aid", "neighbor", F.col("weight").cast("double").alias("w")), "w")
    known = items.where(F.col("aid").isNotNull()).select("session", "aid", "cnt", "sum_d", "max_d", "last_d", "item_last_ts")
    history = salted_join(known, edges, "aid", hot, "session", how="left")
    asked = candidates.groupBy("session").agg(F.collect_list(F.struct("candidate", "score")).alias("asked"))
    rows = spread_by_session(history.unionByName(asked, allowMissingColumns=True), items.count())

    # Besides its neighbours a history item reaches itself, without a score, to report its latest ts.
    entry = "struct<candidate:bigint,w:double,edge:boolean,asked:boolean,base_score:double>"
    nothing = F.array().cast(f"array<{entry}>")
    none, yes, no = F.lit(None).cast("double"), F.lit(True), F.lit(False)
    reached = F.transform("edges", lambda e: F.struct(e["neighbor"], e["w"], yes, no, none).cast(entry))
    itself = F.when(F.col("aid").isNotNull(), F.array(F.struct("aid", none, no, no, none).cast(entry)))
    wanted = F.transform("asked", lambda c: F.struct(c["candidate"], none, no, yes, c["score"].cast("double")).cast(entry))
    entries = F.concat(*[F.coalesce(part, nothing) for part in (reached, itself, wanted)])
    opened = rows.select("session", "aid", "cnt", "sum_d", "max_d", "last_d", "item_last_ts", F.explode(entries).alias("e"))
    opened = opened.select("*", "e.*").drop("e")
    if deviation:
        # One row per matched history event: each per-item row is repeated by its event count after
        # the shuffle, so Spark's stable central-moment aggregate gives the variance
        # of the matched scores. Each carries its share of the item's recency sum.
        times = F.when(F.col("edge"), F.col("cnt")).otherwise(1)
        opened = opened.withColumn("_r", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).drop("_r")
        opened = opened.withColumns({"sum_d": F.col("sum_d") / F.col("cnt"), "cnt": F.lit(1).cast("bigint")})
    w = F.col("w")
    return opened.groupBy("session", "candidate").agg(
        F.max("asked").alias("asked"),
        F.max("base_score").alias("base_score"),
        F.max(w).alias("co_max"),
        F.sum(w * F.col("cnt")).alias("co_sum"),
        F.sum(F.when(F.col("edge"), F.col("cnt"))).alias("co_matched"),
        (F.var_pop(w) if deviation else none).alias("co_var_matched"),
        F.max(w * F.col("max_d")).alias("co_max_weighted"),
        F.sum(w * F.col("sum_d")).alias("co_sum_weighted"),
        F.max(F.when(F.col("last_d").isNotNull(), w)).alias("co_last"),
        F.max(w * F.col("last_d")).alias("co_last_weighted"),
        F.max(F.when(F.col("aid") == F.col("candidate"), F.col("item_last_ts"))).alias("item_last_ts"),
    ).where("asked").drop("asked")


def hot_items(items: DataFrame, k: int = 50) -> Column:
    """The ``k`` items with most history events in :func:`history_items` rows, as an array."""
    counts = items.where(F.col("aid").isNotNull()).groupBy("aid").agg(F.sum("cnt").alias("n"))
    return popular_array(counts, k)


def features_from_items(
    candidates: DataFrame,
    items: DataFrame,
    matrix: DataFrame,
    hot: Column | None = None,
    names: tuple[str, ...] = EXTENDED_FEATURES,
) -> DataFrame:
    """``session``, ``candidate`` and the features ``names`` from :func:`history_items` rows.

    ``candidates`` is ``(session, candidate, score)``; candidates whose session has no history are
    dropped. Keeping ``items`` (see ``sources.tables.Reuse``) lets its uses here share one
    computation.
    """
    stats = items.groupBy("session").agg(
        F.max("n").alias("n"), F.max("max_ts").alias("max_ts"),
        F.max("min_ts").alias("min_ts"), F.max("last_aid").alias("last_aid"),
    )
    j = covis_aggregates(candidates, items, matrix, hot, "co_std" in names).join(stats, "session")
    z = F.lit(0.0)
    n = F.col("n")
    nd = n.cast("double")
    co_sum = F.coalesce("co_sum", z)
    mean = co_sum / nd
    # Population variance over all n events: the matched events' spread combined with the
    # unmatched events, which score 0 (the parallel form of Chan et al.). Constant scores give 0.
    matched = F.coalesce("co_matched", F.lit(0)).cast("double")
    zeros = nd - matched
    matched_mean = F.when(matched > 0, co_sum / matched).otherwise(z)
    m2 = F.coalesce("co_var_matched", z) * matched + matched_mean * matched_mean * matched * zeros / nd
    var = m2 / nd
    duration = (F.col("max_ts") - F.col("min_ts")).cast("bigint")
    last_ts = F.coalesce("item_last_ts", F.lit(0)).cast("bigint")
    return j.select(
        "session",
        "candidate",
        "base_score",
        F.coalesce("co_max", z).cast("double").alias("co_max"),
        mean.alias("co_mean"),
        co_sum.cast("double").alias("co_sum"),
        F.coalesce("co_max_weighted", z).alias("co_max_weighted"),
        (F.coalesce("co_sum_weighted", z) / nd).alias("co_mean_weighted"),
        F.coalesce("co_sum_weighted", z).alias("co_sum_weighted"),
        n.alias("session_len"),
        duration.alias("session_duration"),
        F.when(n > 1, duration.cast("double") / (nd - 1)).otherwise(z).alias("session_avg_interval"),
        F.col("item_last_ts").isNotNull().cast("int").alias("candidate_in_session"),
        last_ts.alias("candidate_last_ts"),
        F.when(last_ts > 0, F.col("max_ts") - last_ts).otherwise(F.lit(-1)).cast("bigint").alias("time_diff_last"),
        F.coalesce((F.col("last_aid") == F.col("candidate")).cast("int"), F.lit(0)).alias("last_click_match"),
        F.coalesce("co_last", z).cast("double").alias("co_last"),
        F.coalesce("co_last_weighted", z).alias("co_last_weighted"),
        F.sqrt(F.greatest(var, z)).alias("co_std"),
    ).select("session", "candidate", *names)


def extended_features(
    candidates: DataFrame, histories: DataFrame, matrix: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """The 19 columns ``session, candidate`` and :data:`EXTENDED_FEATURES`."""
    items = history_items(histories, alpha)
    return features_from_items(candidates, items, matrix, hot_items(items))


def base_features(
    candidates: DataFrame, histories: DataFrame, matrix: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """The 10 columns ``session, candidate`` and :data:`BASE_FEATURES`."""
    items = history_items(histories, alpha)
    return features_from_items(candidates, items, matrix, hot_items(items), BASE_FEATURES)
