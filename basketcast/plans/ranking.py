"""Ranker jobs: train one classifier per event type, score the test candidates, export the top 20
per session and type, and check the rankers on held-out sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.columns import EVENT_TYPES
from basketcast.operators import covis as cv
from basketcast.operators import features as ft
from basketcast.operators import labels as lb
from basketcast.operators import popularity as pop
from basketcast.operators import ranking as rk
from basketcast.operators import renewal as rn
from basketcast.operators.submission import format_typed_lists
from basketcast.plans.candidates import generate_candidates, popular_items
from basketcast.plans.features import clicked_features, stored_candidates, stored_click_matrix, test_feature_frame
from basketcast.plans.labels import TARGETS, future_labels, labeled_training_rows
from basketcast.sources.logs import load_log
from basketcast.sources.stored import click_matrix
from basketcast.sources.tables import Reuse, current_version, new_location, write_and_reload, write_submission_and_reload

RANKERS_CONF = "spark.basketcast.rankers"


def fit_and_save(labeled: DataFrame, root: str, features: tuple[str, ...] = ft.BASE_FEATURES, **params) -> DataFrame:
    """Fit the three rankers on the ``features`` of ``labeled``, save them below ``root`` and return one row per type
    with the model path, the training rows and the positive rows."""
    paths = rk.save_rankers(rk.train_rankers(labeled, features, **params), root)
    counts = labeled.agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(F.col(t)).cast("bigint").alias(t) for t in TARGETS]
    )
    per_type = counts.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("type"),
                        F.lit(paths[t]).alias("model_path"),
                        F.col(rk.target_of(t)).alias("positives"),
                    )
                    for t in EVENT_TYPES
                ]
            )
        ).alias("m"),
    )
    return per_type.select("m.type", "m.model_path", "rows", "m.positives")


def train_rankers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Fit one boosted-tree classifier per event type on the labeled training rows and save the
    three models; returns their paths with the training row and positive counts."""
    labeled = labeled_training_rows(spark, data_dir)
    return fit_and_save(labeled, new_location(spark, "rankers"), **params)


def rank_and_format(features: DataFrame, model_root: str) -> DataFrame:
    """Score ``features`` with the models saved below ``model_root`` and format the top 20 per
    session and type as submission rows."""
    models = rk.load_rankers(model_root)
    lists = rk.rank_predictions(rk.predict(features, models))
    return format_typed_lists(lists)


def model_folder(summary: DataFrame) -> str:
    """The folder that holds the rankers of a :func:`train_rankers` result."""
    path = summary.select("model_path").first()["model_path"]
    return path.rsplit("/", 1)[0]


def served_rankers(spark: SparkSession, data_dir: str, **params) -> str:
    """The folder of the rankers in service: the newest version below the name that
    ``spark.basketcast.rankers`` gives. Without the setting or a version, rankers are trained."""
    name = spark.conf.get(RANKERS_CONF, None)
    return (name and current_version(spark, name)) or model_folder(train_rankers(spark, data_dir, **params))


def ranked_submission(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Score the stored test candidates with three rankers and write each session's top 20 per
    event type as a submission CSV.

    ``model_root`` is a folder of rankers saved earlier, one subfolder per event type; without it
    the rankers are trained first.
    """
    root = model_root or model_folder(train_rankers(spark, data_dir))
    with Reuse() as keep:
        features = write_and_reload(test_feature_frame(spark, data_dir, keep), "base_features_test")
    return write_submission_and_reload(rank_and_format(features, root), "ranked_submission")


def ranker_holdout_auc(spark: SparkSession, data_dir: str, holdout_share: int = 5) -> DataFrame:
    """Area under the ROC curve of each type's ranker on held-out training sessions.

    Sessions are split by a hash of their id: one in ``holdout_share`` is held out, the rest train.
    """
    labeled = labeled_training_rows(spark, data_dir)
    held = F.pmod(F.xxhash64("session"), F.lit(holdout_share)) == 0
    fit_rows = write_and_reload(labeled.where(~held), "ranker_holdout_fit")
    test_rows = write_and_reload(labeled.where(held), "ranker_holdout_eval")
    models = rk.train_rankers(fit_rows, ft.BASE_FEATURES)
    scored = rk.predict(test_rows, models).join(
        test_rows.select("session", "candidate", *TARGETS), ["session", "candidate"]
    )
    scored = write_and_reload(scored, "ranker_holdout_scores")
    stats = scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"), *[F.sum(F.col(t)).cast("bigint").alias(t) for t in TARGETS]
    ).first()
    n_fit = fit_rows.count()
    rows = []
    for t in EVENT_TYPES:
        pos = stats[rk.target_of(t)] or 0
        value = rk.auc(scored, t) if 0 < pos < stats["holdout_rows"] else None
        rows.append((t, n_fit, stats["holdout_rows"], pos, value))
    return spark.createDataFrame(
        rows, "type string, fit_rows bigint, holdout_rows bigint, holdout_positives bigint, auc double"
    )


def log_to_ranked_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ranker chain from the logs, with every stage written as a table: training
    matrix, candidates, features, labels, training, test features, scoring and export."""
    train = load_log(spark, data_dir, "train_sessions")
    test = load_log(spark, data_dir, "test_sessions")
    matrix = write_and_reload(cv.typed_adjacent_matrix(train), "chain_matrix", ["kind"])
    cands = write_and_reload(generate_candidates(train, matrix, popular_items(train)), "chain_candidates")
    feats = write_and_reload(
        ft.base_features(cands, ft.histories_from_log(train), click_matrix(matrix)), "chain_train_features"
    )
    labels = write_and_reload(future_labels(spark, data_dir), "chain_labels")
    labeled = write_and_reload(lb.attach_labels(feats, labels), "chain_labeled")
    lb.require_both_classes(labeled, TARGETS)
    summary = fit_and_save(labeled, new_location(spark, "chain_rankers"))
    test_feats = write_and_reload(
        ft.base_features(stored_candidates(spark, data_dir), ft.histories_from_log(test), stored_click_matrix(spark, data_dir)),
        "chain_test_features",
    )
    return write_submission_and_reload(rank_and_format(test_feats, model_folder(summary)), "chain_submission")


def second_generation_submission(spark: SparkSession, data_dir: str, seed: int = 0, **params) -> DataFrame:
    """The ranker chain that needs no later log: a random cut through each training session gives the
    histories to learn from and the later events to learn to predict.

    Windowed matrix, popular items and candidates come from the histories. The rankers learn from all seventeen
    features, are saved, and then rank the candidates of the test sessions; a session without clicks gets the
    popular items. ``params`` go to the classifiers. Fails when a target has a single class.
    """
    cut = write_and_reload(rn.split_log(load_log(spark, data_dir, "train_sessions"), seed), "second_split")
    histories, futures = rn.sides(cut)
    with Reuse() as keep:
        histories = keep(histories)
        popular = pop.literal_list(pop.top_popular(pop.item_popularity(histories), 50))
        matrix = write_and_reload(cv.windowed_matrices(histories), "second_matrix", ["kind"])
        features = clicked_features(histories, matrix, popular, keep, "second_train")
        labeled = keep(lb.attach_labels(features, lb.label_events(futures)))
        lb.require_both_classes(labeled, TARGETS)
        summary = fit_and_save(labeled, new_location(spark, "second_rankers"), ft.EXTENDED_FEATURES, **params)

        test = keep(load_log(spark, data_dir, "test_sessions"))
        features = clicked_features(test, matrix, popular, keep, "second_test")
        ranked = rk.rank_predictions(rk.predict(features, rk.load_rankers(model_folder(summary))))
        every = test.select("session", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])).alias("type"))
        lists = every.join(ranked, ["session", "type"], "left").select(
            "session", "type", F.coalesce("items", F.slice(popular, 1, 20)).alias("items")
        )
        return write_submission_and_reload(format_typed_lists(lists), "second_generation_submission")
