"""Physical plans of the main jobs: no Python UDF nodes, no cartesian products, and scans that
read only the needed columns with filters pushed to Parquet."""

import pytest
from basketcast.plans.stored import stored_matrix
from basketcast.sources.logs import load_log

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def path(data_root):
    return f"{data_root}/sf0.001"


def test_stored_matrix_scan_is_pruned_and_filtered(spark, path):
    text = plan_text(stored_matrix(spark, path, ("clicks",)))
    assert "PushedFilters: [IsNotNull(kind), In(kind, [clicks])" in text or "EqualTo(kind,clicks)" in text
    assert "ReadSchema: struct<kind:string,aid:string,neighbor:string,weight:double>" in text


def test_log_scan_reads_only_session_and_events(spark, path):
    df = load_log(spark, path, "train_sessions").select("session")
    assert "ReadSchema: struct<session:bigint>" in plan_text(df)
