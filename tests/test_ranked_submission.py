"""The ranked submission keeps its laws: one row per session and type, distinct ids that are
candidates of the session, and min(20, candidate count) ids per list."""

from collections import defaultdict

from pyspark.sql import functions as F

from basketcast.plans import ranking
from basketcast.plans import features as feature_jobs


def test_ranked_submission_laws(spark, data_root):
    path = f"{data_root}/sf0.001"
    sub = {r["session_type"]: r["labels"] for r in ranking.ranked_submission(spark, path).collect()}
    feats = feature_jobs.test_feature_frame(spark, path).select("session", "candidate").collect()
    cands = defaultdict(set)
    for r in feats:
        cands[r["session"]].add(r["candidate"])
    assert len(sub) == 3 * len(cands)
    for session, items in cands.items():
        for t in ("clicks", "carts", "orders"):
            ids = [int(x) for x in sub[f"{session}_{t}"].split(" ") if x]
            assert len(ids) == len(set(ids)) == min(20, len(items))
            assert set(ids) <= items
    assert feature_jobs.stored_candidates(spark, path).where(F.col("session").isNull()).count() == 0
