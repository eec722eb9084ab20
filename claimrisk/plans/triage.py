"""Jobs on new claims: current state, batch scoring, routing, work queues and payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators import drift
from claimrisk.operators import triage as U
from claimrisk.operators.ranges import quantile_lines
from claimrisk.plans.common import claims_run_folder, claims_work_folder, score_errors, valid_table
from claimrisk.plans.training import split_metrics, boosted_bundle, linear_bundle, own_model_scores, score_submissions
from claimrisk.plans.preparation import prepared_claims
from claimrisk.schemas import CAT_COLUMNS, INTAKE_CONT_COLUMNS
from claimrisk.session import ensure_checkpoint_dir, input_fingerprint
from claimrisk.sources.claims_table import compact, merge_submissions, read_current
from claimrisk.sources.reports import write_reports
from claimrisk.sources.tables import packed_intake, read_table, table_path


def _intake(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "claim_intake")


def current_submissions(intake: DataFrame) -> DataFrame:
    """Per claim the newest submission without its note and channel (flat), no count."""
    return U.current_claims(intake, columns=[c for c in intake.columns if c not in ("note", "channel")], with_count=False)


def route_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier, adjuster level and queue of every candidate-scored claim by predicted dollars."""
    e = score_errors(spark, tables_dir).filter(F.col("model") == "candidate")
    return U.route_claims(e)


def _scored_current(spark, tables_dir, bundle) -> DataFrame:
    cur = current_submissions(_intake(spark, tables_dir))
    return score_submissions(bundle, cur, ["claim_id", "intake_id", "portfolio", "status", "reported_at"])


def priority_queue(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return U.priority_queue(_scored_current(spark, tables_dir, linear_bundle(spark, tables_dir)), k)


def payout_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.payout_forecast(_scored_current(spark, tables_dir, linear_bundle(spark, tables_dir)))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of the new claims has moved from the claims that the models were trained on."""
    new = U.current_claims(packed_intake(_intake(spark, tables_dir), nan_as_null=True), with_count=False,
                           columns=["intake_id", "received_at", "cat_values", "cont_values"])
    ensure_checkpoint_dir(spark)
    return drift.feature_drift(valid_table(spark, tables_dir), new.select("cat_values", "cont_values").checkpoint(),
                               new_conts=INTAKE_CONT_COLUMNS)


def batch_severity_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the current state of every new claim with the saved boosted model and assign a
    handling tier; writes the scored claims and the loaded model's test-split metrics."""
    out = out_dir or claims_run_folder(spark, tables_dir, "batch_scoring")
    bundle = boosted_bundle(spark, tables_dir)
    scored = _scored_current(spark, tables_dir, bundle).select(
        "claim_id", "intake_id", "portfolio", "status", "pred_log", "pred", U.tier(F.col("pred")).alias("tier"))
    scored.write.mode("overwrite").parquet(f"{out}/scored_claims")
    test = prepared_claims(spark, tables_dir).filter(F.col("split") == "test")
    split_metrics(bundle, test, "boosted").write.mode("overwrite").parquet(f"{out}/test_metrics")
    return spark.read.parquet(f"{out}/scored_claims")


def severity_ranges(spark: SparkSession, tables_dir: str, levels=(0.05, 0.95), out_dir: str | None = None) -> DataFrame:
    """A 90 % range around the predicted severity of every new claim, which can widen with its size.

    Two lines over the prediction are fitted to the saved model's test claims in log space. Reports
    them with the percent of those claims inside their range."""
    out = out_dir or claims_run_folder(spark, tables_dir, "severity_ranges")
    tested = (own_model_scores(spark, tables_dir).where("model = 'boosted' and split = 'test'")
              .select("pred_log", F.log1p("actual").alias("log_loss")).checkpoint())
    lines = quantile_lines(tested, "pred_log", "log_loss", levels)
    ends = [F.lit(a) + F.lit(b) * F.col("pred_log") for a, b in lines]
    lower, upper = F.least(*ends), F.greatest(*ends)
    inside = F.lit(100.0) * F.avg(F.col("log_loss").between(lower, upper).cast("double"))
    fitted = F.array(*[F.struct(F.lit(q).alias("level"), F.lit(a).alias("intercept"), F.lit(b).alias("slope"))
                       for q, (a, b) in zip(levels, lines)])
    write_reports(tested.agg(F.count(F.lit(1)).alias("n_claims"), inside.alias("inside_pct"))
                  .withColumns({"lines": fitted, "report": F.lit("severity_ranges")}), f"{out}/report", "report")
    return _scored_current(spark, tables_dir, boosted_bundle(spark, tables_dir)).select(
        "claim_id", "pred", F.expm1(lower).alias("lower"), F.expm1(upper).alias("upper"))


def open_claims_upsert(spark: SparkSession, tables_dir: str, batches: int = 4, table: str | None = None) -> DataFrame:
    """Merge claim_intake into the current-state table in ``batches`` arrival batches (by
    received_at), creating the table when absent; returns the merged table.

    Each batch only adds its own rows; they are folded into the table's base at the end."""
    intake = _intake(spark, tables_dir)
    table = table or claims_work_folder(spark, tables_dir, "open_claims")
    cuts = intake.select(F.percentile_approx(F.unix_micros("received_at"),
                                             [i / batches for i in range(1, batches)], 10_000).alias("c")).first()["c"]
    bounds = [None] + list(cuts) + [None]
    tag = input_fingerprint(spark, table_path(tables_dir, "claim_intake"))
    for i in range(batches):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("received_at") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("received_at") <= hi)
        merge_submissions(spark, table, intake.filter(cond), f"{tag}-{i + 1}-of-{batches}")
    compact(spark, table)
    return read_current(spark, table).select(
        "claim_id", "intake_id", "portfolio", "reported_at", "received_at", "status", "channel", "note",
        "cat_values", "cont_values", "submission_count")


_CUR = """
SELECT *, count(*) OVER (PARTITION BY claim_id) AS submission_count FROM (
  SELECT * FROM claim_intake QUALIFY row_number() OVER (PARTITION BY intake_id) = 1)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, intake_id DESC) = 1
"""

OPEN_CLAIMS_UPSERT_SQL = (
    "SELECT claim_id, intake_id, portfolio, reported_at, received_at, status, channel, note, ["
    + ", ".join(CAT_COLUMNS) + "] AS cat_values, [" + ", ".join(INTAKE_CONT_COLUMNS)
    + "] AS cont_values, submission_count::BIGINT AS submission_count FROM (" + _CUR + ")")

ROUTE_CLAIMS_SQL = """
SELECT claim_id, pred, tier, CASE tier WHEN 'low' THEN 'junior' WHEN 'medium' THEN 'mid' ELSE 'senior' END AS adjuster,
       CASE tier WHEN 'low' THEN 'standard' WHEN 'medium' THEN 'priority' ELSE 'expedited' END AS queue
FROM (SELECT claim_id, exp(pred_log) - 1 AS pred,
             CASE WHEN exp(pred_log) - 1 < 2000 THEN 'low' WHEN exp(pred_log) - 1 > 10000 THEN 'high' ELSE 'medium' END
             AS tier
      FROM model_scores WHERE model = 'candidate' AND pred_log IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY claim_id, model) = 1)
"""
