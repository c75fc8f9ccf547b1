"""Candidate pools for the ranker: up to 100 items per session.

A pool holds the 50 items scored best by the blended co-visitation score over the session's last
20 clicks (source ``co_vis``) plus every item of the popular top 50 that got no score at all
(source ``popular``, score 0). The first-generation jobs build the matrix from a session log and
give click-less sessions the popular rows; the second-generation jobs read a stored three-kind
matrix and skip sessions without clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import covis as cv
from basketcast.operators import popularity as pop
from basketcast.operators import retrieval as rt
from basketcast.operators.sequences import indexed, of_type
from basketcast.plans.stored import stored_matrix
from basketcast.sources.logs import load_log
from basketcast.sources.tables import Reuse, no_reuse, write_and_reload

N_CLICKS = 20
N_SCORED = 50
N_POPULAR = 50


def generate_candidates(
    sessions: DataFrame,
    matrix: DataFrame,
    popular: Column,
    skip_clickless: bool = False,
    n_clicks: int = N_CLICKS,
    k: int = N_SCORED,
) -> DataFrame:
    """``(session, candidate, score, source)`` for each session of ``sessions``.

    With ``skip_clickless`` only sessions with at least one event of type exactly ``clicks`` get
    rows; otherwise click-less sessions get every popular item.
    """
    if skip_clickless:
        sessions = sessions.where(F.size(of_type(indexed(), "clicks")) > 0)
    scores = rt.score_blended(rt.recent_clicks(sessions, n_clicks), matrix, n_clicks, hot=popular)
    return rt.candidate_pool(sessions, scores, popular, k)


def popular_items(sessions: DataFrame, k: int = N_POPULAR) -> Column:
    """The ``k`` items with most events in ``sessions``, as an array-valued scalar."""
    return pop.popular_array(pop.item_popularity(sessions), k)


def pool_from_log(sessions: DataFrame, matrix_log: DataFrame, matrix: DataFrame | None = None) -> DataFrame:
    """First-generation pool: typed matrix (built here unless given) and popular list from
    ``matrix_log``."""
    if matrix is None:
        matrix = cv.typed_adjacent_matrix(matrix_log)
    return generate_candidates(sessions, matrix, popular_items(matrix_log))


def train_candidate_pool(spark: SparkSession, data_dir: str, keep=no_reuse) -> DataFrame:
    """Unwritten first-generation pool of the training sessions.

    The distinct training sessions feed the matrix, the popular list and the recent clicks; with
    a :class:`Reuse` as ``keep`` they are de-duplicated once for all three.
    """
    train = keep(load_log(spark, data_dir, "train_sessions"))
    return pool_from_log(train, train)


def train_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 candidates per training session from the typed matrix and training popularity;
    written as a table."""
    with Reuse() as keep:
        return write_and_reload(train_candidate_pool(spark, data_dir, keep), "train_candidates")


def test_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 candidates per test session, with matrix and popularity built from the test log
    itself; written as a table."""
    with Reuse() as keep:
        test = keep(load_log(spark, data_dir, "test_sessions"))
        return write_and_reload(pool_from_log(test, test), "test_candidates")


def _stored_pool(spark: SparkSession, data_dir: str, log: str, keep=no_reuse) -> DataFrame:
    sessions = keep(load_log(spark, data_dir, log))
    train = sessions if log == "train_sessions" else load_log(spark, data_dir, "train_sessions")
    return generate_candidates(
        sessions, stored_matrix(spark, data_dir), popular_items(train), skip_clickless=True
    )


def stored_matrix_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for training sessions with clicks, from the stored three-kind matrix and
    training popularity; written as a table."""
    with Reuse() as keep:
        return write_and_reload(_stored_pool(spark, data_dir, "train_sessions", keep), "stored_matrix_candidates")


def stored_matrix_test_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for test sessions with clicks, from the stored matrix and training popularity;
    written as a table."""
    return write_and_reload(
        _stored_pool(spark, data_dir, "test_sessions"), "stored_matrix_test_candidates"
    )
