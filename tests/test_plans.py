"""Physical plans keep the properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from claimrisk.operators import risk as R
from claimrisk.operators import triage as U
from claimrisk.plans import training
from claimrisk.schemas import CLAIM_INTAKE_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_scoring_raw_claims_is_narrow_and_jvm_only(spark, small):
    bundle = training.linear_bundle(spark, small)
    intake = spark.read.schema(CLAIM_INTAKE_SCHEMA).parquet(f"{small}/claim_intake.parquet")
    plan = _plan(training.score_submissions(bundle, intake, ["intake_id", "claim_id"]))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_weekly_top_k_is_cut_before_the_shuffle(spark, small):
    bundle = training.linear_bundle(spark, small)
    intake = spark.read.schema(CLAIM_INTAKE_SCHEMA).parquet(f"{small}/claim_intake.parquet")
    scored = training.score_submissions(bundle, U.current_claims(intake, with_count=False),
                                        ["claim_id", "intake_id", "portfolio", "status", "reported_at"])
    plan = _plan(U.priority_queue(scored, 5))
    assert "WindowGroupLimit" in plan


def test_draws_use_no_cross_join_and_one_exchange_before_generation(spark):
    portfolio = spark.range(1, 51).select(F.col("id").alias("claim_id"), F.lit(7.0).alias("pred_log"))
    draws = R.simulate_loss_draws(portfolio, 0.0, 0.5, trials=20, n_claims=50)
    plan = _plan(R.draw_intervals(draws, by=["claim_id"]))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert plan.count("Exchange") == 1
    assert not any(node in plan for node in PYTHON_NODES)
