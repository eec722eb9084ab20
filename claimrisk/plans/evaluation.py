"""Evaluation jobs over the model_scores table (score set with dollar errors)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.operators import evaluate as E
from claimrisk.operators.triage import tier
from claimrisk.plans.common import records, score_errors
from claimrisk.session import input_fingerprint, publish_once, work_folder
from claimrisk.sources import reports
from claimrisk.sources.tables import read_table, table_path


def inverse_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct (claim_id, model): pred_log and exp(pred_log) - 1 (NULL stays NULL)."""
    s = read_table(spark, tables_dir, "model_scores").dropDuplicates(["claim_id", "model"])
    return s.select("claim_id", "model", "pred_log", F.expm1("pred_log").alias("pred"))


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_errors(spark, tables_dir).select(
        "claim_id", "model", "split", "actual", "pred", "residual", "log_residual", "abs_error", "pct_error")


def prediction_examples(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` test claims of each model with predicted and actual loss."""
    first = Window.partitionBy("model").orderBy("claim_id")
    return (score_errors(spark, tables_dir).filter(F.col("split") == "test")
            .withColumn("_place", F.row_number().over(first)).filter(F.col("_place") <= k)
            .select("model", "claim_id", "actual", "pred", "abs_error"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.regression_metrics(score_errors(spark, tables_dir))


def generalization_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.generalization_gap(E.regression_metrics(score_errors(spark, tables_dir)))


def overfit_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.overfit_grade(E.regression_metrics(score_errors(spark, tables_dir)))


def relative_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.relative_mae(score_errors(spark, tables_dir))


def residual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.residual_summary(score_errors(spark, tables_dir))


def large_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.large_errors(score_errors(spark, tables_dir))


def abs_error_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.abs_error_bands(score_errors(spark, tables_dir))


def prediction_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.prediction_grade(score_errors(spark, tables_dir))


def pct_error_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.pct_error_bands(score_errors(spark, tables_dir))


def error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.error_quantiles(score_errors(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.compare_models(score_errors(spark, tables_dir), "baseline", "candidate")


def annual_error_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.annual_error_reduction(score_errors(spark, tables_dir), "baseline", "candidate")


def compare_large_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.compare_large_errors(score_errors(spark, tables_dir), "baseline", "candidate")


def error_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.error_histograms(score_errors(spark, tables_dir))


def model_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.model_ranking(score_errors(spark, tables_dir))


def residual_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.residual_model(score_errors(spark, tables_dir))


def residual_model_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error model per model and predicted-size tier over the test split."""
    e = score_errors(spark, tables_dir).filter(F.col("split") == "test").withColumn("tier", tier(F.col("pred")))
    r = F.col("log_residual")
    return e.groupBy("model", "tier").agg(F.count(r).alias("n"), F.avg(r).alias("mu"), F.stddev_pop(r).alias("sigma"))


def claim_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(claim_id, portfolio): one row per stored claim id."""
    return records(spark, tables_dir).select(F.col("id").alias("claim_id"), "portfolio").dropDuplicates(["claim_id"])


def saved_metrics(spark: SparkSession, tables_dir: str) -> str:
    """Folder with one metrics report per model of model_scores, written on first use."""
    tag = input_fingerprint(spark, table_path(tables_dir, "model_scores"))

    def write(path):
        metrics = E.regression_metrics(score_errors(spark, tables_dir))
        reports.write_reports(reports.model_reports(metrics, E.generalization_gap(metrics)), path, "model")
    return publish_once(spark, work_folder(spark, "scores", tag, "metrics"), write)


def metrics_by_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics per model, split and portfolio (NULL portfolio its own group), with the
    portfolio's line of business. The portfolio dimension is small and fixed, so it is
    broadcast; the hot portfolio is absorbed by partial aggregation."""
    e = score_errors(spark, tables_dir).join(claim_portfolios(spark, tables_dir), on="claim_id", how="inner")
    dims = read_table(spark, tables_dir, "portfolios").select("portfolio", "line_of_business")
    m = E.regression_metrics(e, by=["model", "split", "portfolio"])
    return (m.join(F.broadcast(dims), on="portfolio", how="left")
            .select("model", "split", "portfolio", "line_of_business", "n", "mae", "rmse", "r2", "mape"))


# Score set with dollar errors in DuckDB.
ERRORS_SQL = """
SELECT claim_id, model, split, actual, pred_log, pred, actual - pred AS residual,
       ln(1 + actual) - pred_log AS log_residual, abs(actual - pred) AS abs_error,
       CASE WHEN actual <> 0 THEN 100 * abs(actual - pred) / actual END AS pct_error
FROM (SELECT claim_id, model, split, actual, pred_log, exp(pred_log) - 1 AS pred FROM model_scores
      WHERE pred_log IS NOT NULL QUALIFY row_number() OVER (PARTITION BY claim_id, model) = 1)
"""

_METRICS = """count(*)::BIGINT AS n, avg(abs_error) AS mae, sqrt(avg(residual * residual)) AS rmse,
       CASE WHEN min(actual) = max(actual) THEN CASE WHEN sum(residual * residual) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(residual * residual) / sum((actual - a_mean) * (actual - a_mean)) END AS r2,
       100 * avg(abs_error / greatest(abs(actual), 2.220446049250313e-16)) AS mape"""


def _metrics_sql(keys: str, source: str = f"({ERRORS_SQL})") -> str:
    return (f"SELECT {keys}, {_METRICS} FROM (SELECT *, avg(actual) OVER (PARTITION BY {keys}) AS a_mean "
            f"FROM {source}) GROUP BY {keys}")


INVERSE_TARGET_SQL = """
SELECT claim_id, model, pred_log, exp(pred_log) - 1 AS pred FROM model_scores
QUALIFY row_number() OVER (PARTITION BY claim_id, model) = 1
"""

PREDICTION_ERRORS_SQL = f"""
SELECT claim_id, model, split, actual, pred, residual, log_residual, abs_error, pct_error FROM ({ERRORS_SQL})
"""

REGRESSION_METRICS_SQL = _metrics_sql("model, split")

_PIVOT = f"""
SELECT model,
  max(mae) FILTER (WHERE split = 'test') - max(mae) FILTER (WHERE split = 'train') AS mae_gap,
  max(rmse) FILTER (WHERE split = 'test') - max(rmse) FILTER (WHERE split = 'train') AS rmse_gap,
  max(r2) FILTER (WHERE split = 'train') - max(r2) FILTER (WHERE split = 'test') AS r2_gap
FROM ({REGRESSION_METRICS_SQL}) GROUP BY model
"""

GENERALIZATION_GAP_SQL = f"""
SELECT *, CASE WHEN mae_gap IS NULL OR r2_gap IS NULL THEN NULL
               WHEN abs(mae_gap) < 100 AND abs(r2_gap) < 0.05 THEN 'ok'
               WHEN mae_gap > 0 THEN 'test_mae_higher' ELSE 'test_mae_not_higher' END AS verdict
FROM ({_PIVOT})
"""

OVERFIT_GRADE_SQL = f"""
SELECT model, r2_gap, CASE WHEN r2_gap IS NULL THEN NULL WHEN r2_gap < 0.05 THEN 'minimal'
                           WHEN r2_gap < 0.10 THEN 'slight' ELSE 'significant' END AS grade
FROM ({_PIVOT})
"""

RELATIVE_MAE_SQL = f"""
SELECT model, split, avg(abs_error) AS mae, quantile_cont(actual, 0.5) AS median_actual,
       CASE WHEN quantile_cont(actual, 0.5) <> 0 THEN 100 * avg(abs_error) / quantile_cont(actual, 0.5) END
       AS relative_mae_pct
FROM ({ERRORS_SQL}) GROUP BY model, split
"""

RESIDUAL_SUMMARY_SQL = f"""
SELECT model, split, count(residual)::BIGINT AS n, avg(residual) AS mean,
       CASE WHEN count(residual) >= 2 THEN stddev_samp(residual) END AS std_samp, stddev_pop(residual) AS std_pop,
       min(residual) AS min, max(residual) AS max, quantile_cont(residual, 0.5) AS median
FROM ({ERRORS_SQL}) GROUP BY model, split
"""

LARGE_ERRORS_SQL = f"""
SELECT model, split, count(*)::BIGINT AS n, count(*) FILTER (WHERE abs_error > 10000)::BIGINT AS large_count,
       count(*) FILTER (WHERE abs_error > 10000) / count(*) AS large_share
FROM ({ERRORS_SQL}) GROUP BY model, split
"""


def _bands_sql(case: str, bands) -> str:
    values = ", ".join(f"({o}, '{lbl}')" for o, lbl, _, _ in bands)
    return f"""
WITH e AS (SELECT *, {case} AS band_order FROM ({ERRORS_SQL})),
g AS (SELECT model, split, count(*) AS n FROM e GROUP BY model, split),
b AS (SELECT * FROM (VALUES {values}) t(band_order, band)),
c AS (SELECT model, split, band_order, count(*) AS cnt FROM e WHERE band_order IS NOT NULL GROUP BY ALL)
SELECT g.model, g.split, b.band_order::INTEGER AS band_order, b.band, coalesce(c.cnt, 0)::BIGINT AS count,
       coalesce(c.cnt, 0) / g.n AS share
FROM g CROSS JOIN b LEFT JOIN c ON c.model = g.model AND c.split = g.split AND c.band_order = b.band_order
"""


ABS_ERROR_BANDS_SQL = _bands_sql(
    "CASE WHEN abs_error > 10000 THEN 5 WHEN abs_error > 5000 THEN 4 WHEN abs_error > 2000 THEN 3 "
    "WHEN abs_error > 1000 THEN 2 WHEN abs_error > 0 THEN 1 END", E.ABS_ERROR_BANDS)

PCT_ERROR_BANDS_SQL = _bands_sql(
    "CASE WHEN pct_error IS NULL THEN CASE WHEN abs_error > 0 THEN 4 END WHEN pct_error >= 60 THEN 4 "
    "WHEN pct_error >= 40 THEN 3 WHEN pct_error >= 20 THEN 2 WHEN pct_error >= 0 THEN 1 END", E.PCT_ERROR_BANDS)

PREDICTION_GRADE_SQL = f"""
SELECT claim_id, model, pct_error,
       CASE WHEN pct_error IS NULL THEN 'high' WHEN pct_error < 20 THEN 'excellent' WHEN pct_error < 40 THEN 'good'
            WHEN pct_error < 60 THEN 'moderate' ELSE 'high' END AS grade
FROM ({ERRORS_SQL})
"""

ERROR_QUANTILES_SQL = f"""
SELECT model, split, avg(abs_error) AS mean_abs_error, quantile_cont(abs_error, 0.25) AS p25,
       quantile_cont(abs_error, 0.5) AS median_abs_error, quantile_cont(abs_error, 0.75) AS p75,
       quantile_cont(pct_error, 0.5) AS median_pct_error
FROM ({ERRORS_SQL}) GROUP BY model, split
"""

_PAIRED = f"""
SELECT claim_id, max(residual) FILTER (WHERE model = 'baseline') AS b_res,
       max(abs_error) FILTER (WHERE model = 'baseline') AS b_abs,
       max(residual) FILTER (WHERE model = 'candidate') AS c_res,
       max(abs_error) FILTER (WHERE model = 'candidate') AS c_abs, max(actual) AS actual
FROM ({ERRORS_SQL}) WHERE split = 'test' AND model IN ('baseline', 'candidate')
GROUP BY claim_id HAVING count(*) FILTER (WHERE model = 'baseline') > 0
   AND count(*) FILTER (WHERE model = 'candidate') > 0
"""

_PAIR_METRICS = f"""
SELECT avg(b_abs) AS b_mae, avg(c_abs) AS c_mae, sqrt(avg(b_res * b_res)) AS b_rmse, sqrt(avg(c_res * c_res)) AS c_rmse,
       CASE WHEN min(actual) = max(actual) THEN CASE WHEN sum(b_res * b_res) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(b_res * b_res) / (var_pop(actual) * count(*)) END AS b_r2,
       CASE WHEN min(actual) = max(actual) THEN CASE WHEN sum(c_res * c_res) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(c_res * c_res) / (var_pop(actual) * count(*)) END AS c_r2,
       100 * avg(b_abs / greatest(abs(actual), 2.220446049250313e-16)) AS b_mape,
       100 * avg(c_abs / greatest(abs(actual), 2.220446049250313e-16)) AS c_mape
FROM ({_PAIRED})
"""

COMPARE_MODELS_SQL = f"""
WITH m AS ({_PAIR_METRICS})
SELECT 'mae' AS metric, b_mae AS baseline_value, c_mae AS candidate_value, b_mae - c_mae AS difference,
       100 * (b_mae - c_mae) / b_mae AS improvement_pct,
       CASE WHEN c_mae < b_mae THEN 'candidate' WHEN c_mae > b_mae THEN 'baseline' ELSE 'tie' END AS better FROM m
UNION ALL
SELECT 'rmse', b_rmse, c_rmse, b_rmse - c_rmse, 100 * (b_rmse - c_rmse) / b_rmse,
       CASE WHEN c_rmse < b_rmse THEN 'candidate' WHEN c_rmse > b_rmse THEN 'baseline' ELSE 'tie' END FROM m
UNION ALL
SELECT 'r2', b_r2, c_r2, c_r2 - b_r2, CASE WHEN b_r2 > 0 THEN 100 * (c_r2 - b_r2) / b_r2 END,
       CASE WHEN c_r2 > b_r2 THEN 'candidate' WHEN c_r2 < b_r2 THEN 'baseline' ELSE 'tie' END FROM m
UNION ALL
SELECT 'mape', b_mape, c_mape, b_mape - c_mape, NULL,
       CASE WHEN c_mape < b_mape THEN 'candidate' WHEN c_mape > b_mape THEN 'baseline' ELSE 'tie' END FROM m
"""

ANNUAL_ERROR_REDUCTION_SQL = f"""
SELECT avg(b_abs) AS mae_baseline, avg(c_abs) AS mae_candidate, avg(b_abs) - avg(c_abs) AS mae_reduction,
       100000::BIGINT AS claims_per_year, (avg(b_abs) - avg(c_abs)) * 100000 AS annual_reduction
FROM ({_PAIRED})
"""

COMPARE_LARGE_ERRORS_SQL = f"""
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE b_abs > 10000)::BIGINT AS baseline_large,
       count(*) FILTER (WHERE c_abs > 10000)::BIGINT AS candidate_large,
       (count(*) FILTER (WHERE b_abs > 10000) - count(*) FILTER (WHERE c_abs > 10000))::BIGINT AS reduction
FROM ({_PAIRED})
"""

ERROR_HISTOGRAMS_SQL = f"""
WITH l AS (SELECT model, 'residual' AS measure, residual AS x FROM ({ERRORS_SQL}) WHERE split = 'test'
           UNION ALL SELECT model, 'pct_error', pct_error FROM ({ERRORS_SQL}) WHERE split = 'test'
           UNION ALL SELECT model, 'abs_error', abs_error FROM ({ERRORS_SQL}) WHERE split = 'test'),
v AS (SELECT * FROM l WHERE x IS NOT NULL AND NOT lower(CAST(x AS VARCHAR)) LIKE '%nan'),
b AS (SELECT model, measure, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY ALL),
w AS (SELECT model, measure, lo, (hi - lo) / 50.0 AS width FROM b),
c AS (SELECT v.model, v.measure, least(floor((x - lo) / width), 49)::INTEGER AS bin, count(*) AS n
      FROM v JOIN w USING (model, measure) GROUP BY ALL),
g AS (SELECT w.*, range::INTEGER AS bin FROM w CROSS JOIN range(50))
SELECT g.model, g.measure, g.bin, lo + g.bin * width AS bin_lo, lo + g.bin * width + width AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON c.model = g.model AND c.measure = g.measure AND c.bin = g.bin
"""

MODEL_RANKING_SQL = f"""
SELECT model, n, mae, r2, row_number() OVER (ORDER BY mae, model)::INTEGER AS rank,
       row_number() OVER (ORDER BY mae, model) = 1 AS best
FROM ({_metrics_sql('model', f"(SELECT * FROM ({ERRORS_SQL}) WHERE split = 'test')")})
"""

RESIDUAL_MODEL_SQL = f"""
SELECT model, count(log_residual)::BIGINT AS n, avg(log_residual) AS mu, stddev_pop(log_residual) AS sigma,
       CASE WHEN count(log_residual) < 3 THEN NULL WHEN min(log_residual) = max(log_residual) THEN 0.0
            ELSE skewness(log_residual) END AS skewness
FROM ({ERRORS_SQL}) WHERE split = 'test' GROUP BY model
"""

RESIDUAL_MODEL_BY_BAND_SQL = f"""
SELECT model, CASE WHEN pred < 2000 THEN 'low' WHEN pred > 10000 THEN 'high' ELSE 'medium' END AS tier,
       count(log_residual)::BIGINT AS n, avg(log_residual) AS mu, stddev_pop(log_residual) AS sigma
FROM ({ERRORS_SQL}) WHERE split = 'test' GROUP BY ALL
"""

METRICS_BY_PORTFOLIO_SQL = f"""
WITH c AS (SELECT id AS claim_id, portfolio FROM claim_records QUALIFY row_number() OVER (PARTITION BY id) = 1),
e AS (SELECT e.*, c.portfolio FROM ({ERRORS_SQL}) e JOIN c USING (claim_id)),
m AS ({_metrics_sql('model, split, portfolio', '(SELECT * FROM e)')})
SELECT m.model, m.split, m.portfolio, p.line_of_business, m.n, m.mae, m.rmse, m.r2, m.mape
FROM m LEFT JOIN portfolios p ON p.portfolio = m.portfolio
"""

PREDICTION_EXAMPLES_SQL = """
SELECT model, claim_id, any_value(actual) AS actual, exp(any_value(pred_log)) - 1 AS pred,
       abs(any_value(actual) - (exp(any_value(pred_log)) - 1)) AS abs_error
FROM model_scores WHERE split = 'test' AND pred_log IS NOT NULL GROUP BY model, claim_id
QUALIFY row_number() OVER (PARTITION BY model ORDER BY claim_id) <= 5
"""
