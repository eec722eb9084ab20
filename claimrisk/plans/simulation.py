"""Portfolio risk jobs: simulated loss draws, trial totals and tail measures.

Two kinds of input feed these jobs. Draws simulated here from candidate test predictions
(the portfolio of sample_claims, or every portfolio's test claims), and draws delivered
by an external engine in the loss_draws table (several runs, with repeated deliveries
and failed draws).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.keyed import keyed_normal_sql, keyed_uniform_sql
from claimrisk.functions.joins import join_groups
from claimrisk.operators import evaluate as E
from claimrisk.operators import risk as R
from claimrisk.operators.profile import histogram
from claimrisk.operators.features import train_test_split
from claimrisk.plans.common import claims_run_folder, records, score_errors
from claimrisk.plans.evaluation import ERRORS_SQL, claim_portfolios, saved_metrics
from claimrisk.plans.preparation import VALID_CLAIMS_SQL
from claimrisk.plans.training import boosted_report, own_model_scores
from claimrisk.session import fresh_folder, input_fingerprint
from claimrisk.sources import reports
from claimrisk.sources.tables import read_table, table_path

CANDIDATE = "candidate"


def _candidate_error_model(errors: DataFrame) -> DataFrame:
    return E.residual_model(errors.filter(F.col("model") == CANDIDATE), by=["model"])


def _draws(spark, tables_dir) -> DataFrame:
    return R.distinct_draws(read_table(spark, tables_dir, "loss_draws"))


def _totals(spark, tables_dir) -> DataFrame:
    return R.trial_totals(_draws(spark, tables_dir))


def _run_points(spark, tables_dir) -> DataFrame:
    """(run_id, point_estimate): sum of candidate dollar predictions over a run's claims."""
    claims = read_table(spark, tables_dir, "loss_draws").select("run_id", "claim_id").distinct()
    preds = score_errors(spark, tables_dir).filter(F.col("model") == CANDIDATE).select("claim_id", "pred")
    return (claims.join(preds, on="claim_id", how="left").groupBy("run_id")
            .agg(F.coalesce(F.sum("pred"), F.lit(0.0)).alias("point_estimate")))


def sample_claims(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return R.sample_claims(score_errors(spark, tables_dir), n=n)


def portfolio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = score_errors(spark, tables_dir)
    return R.portfolio_totals(e, by=["model", "split"])


def simulate_loss_draws(spark: SparkSession, tables_dir: str, trials: int = 10_000, n: int = 1000) -> DataFrame:
    """Draws of every sampled candidate test claim in each of ``trials`` trials."""
    e = score_errors(spark, tables_dir)
    model = _candidate_error_model(e).first()
    portfolio = R.sample_claims(e, n=n)
    return R.simulate_loss_draws(portfolio, model["mu"], model["sigma"], trials)


def trial_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir)


def loss_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.loss_distribution(_totals(spark, tables_dir))


def value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.value_at_risk(_totals(spark, tables_dir))


def tail_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.tail_value_at_risk(_totals(spark, tables_dir))


def capital_buffer(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = _totals(spark, tables_dir)
    means = totals.groupBy("run_id").agg(F.avg("total").alias("mean_total"))
    return R.capital_buffer(R.value_at_risk(totals), _run_points(spark, tables_dir), means)


def claim_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = score_errors(spark, tables_dir)
    preds = e.filter(F.col("model") == CANDIDATE).select("claim_id", "pred")
    actuals = e.groupBy("claim_id").agg(F.first("actual").alias("actual"))
    return R.claim_intervals(R.draw_intervals(_draws(spark, tables_dir)), preds, actuals)


def interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.interval_coverage(claim_intervals(spark, tables_dir))


def scenario_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    n_claims = (read_table(spark, tables_dir, "loss_draws").groupBy("run_id")
                .agg(F.count_distinct("claim_id").alias("n_claims")))
    return R.scenario_table(_totals(spark, tables_dir), n_claims)


def exceedance_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.exceedance_curve(_totals(spark, tables_dir))


def convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.convergence_trace(_totals(spark, tables_dir))


def reserve_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reserve_plan(R.tail_value_at_risk(_totals(spark, tables_dir)), _run_points(spark, tables_dir))


def _metric_rows(df: DataFrame, metrics: list[str], level=None) -> DataFrame:
    lvl = F.lit(level).cast("double") if not isinstance(level, str) else F.col(level).cast("double")
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), lvl.alias("level"), F.col(m).cast("double").alias("value"))
        for m in metrics])).alias("_m")).select("_m.*")


def portfolio_risk_simulation(spark: SparkSession, tables_dir: str, trials: int = 10_000, n: int = 1000,
                              out_dir: str | None = None) -> DataFrame:
    """Error model from candidate test predictions, simulation of a sampled portfolio, and
    the risk report as (metric, level, value) rows. Writes trial totals, per-claim 90%
    intervals and the nested risk report."""
    tag = input_fingerprint(spark, table_path(tables_dir, "model_scores"))
    out = out_dir or fresh_folder(spark, "risk", tag, f"portfolio_{n}_{trials}")
    metrics = reports.read_reports(spark, saved_metrics(spark, tables_dir), reports.MODEL_REPORT_SCHEMA)
    e = score_errors(spark, tables_dir)
    model = _candidate_error_model(e)
    model.write.mode("overwrite").parquet(f"{out}/error_model")
    model = spark.read.parquet(f"{out}/error_model")
    params = model.first()
    mu, sigma = params["mu"], params["sigma"]
    portfolio = R.sample_claims(e, n=n)
    portfolio.write.mode("overwrite").parquet(f"{out}/portfolio")
    portfolio = spark.read.parquet(f"{out}/portfolio")
    n_claims = portfolio.count()
    draws = R.simulate_loss_draws(portfolio, mu, sigma, trials, n_claims=n_claims)
    R.trial_totals(draws, by=()).write.mode("overwrite").parquet(f"{out}/trial_totals")
    intervals = R.draw_intervals(draws, by=["claim_id"]).join(portfolio.select("claim_id", "actual"), "claim_id")
    intervals = intervals.withColumn("inside", (F.col("lo") <= F.col("actual")) & (F.col("actual") <= F.col("hi")))
    intervals.write.mode("overwrite").parquet(f"{out}/claim_intervals")

    totals = spark.read.parquet(f"{out}/trial_totals").withColumn("run", F.lit(1))
    intervals = spark.read.parquet(f"{out}/claim_intervals")
    histogram(totals, "total", 80, density=True).write.mode("overwrite").parquet(f"{out}/totals_histogram")
    points = R.portfolio_totals(portfolio).withColumn("run", F.lit(1))
    dist = R.loss_distribution(totals, by=["run"])
    tail = R.tail_value_at_risk(totals, by=["run"])
    buffers = R.capital_buffer(tail.select("run", "level", "var"), points, by=["run"])
    coverage = intervals.agg((F.lit(100.0) * F.avg(F.col("inside").cast("double"))).alias("coverage_pct"))
    scen = R.total_quantiles(totals, [lvl for _, lvl in R.SCENARIOS], by=["run"]).withColumnRenamed("q", "scenario")

    rows = (_metric_rows(model, ["mu", "sigma"])
            .unionByName(_metric_rows(points, ["n_claims", "point_estimate", "actual_total"]))
            .unionByName(_metric_rows(dist, ["mean", "median", "std", "min", "max"]))
            .unionByName(_metric_rows(tail, ["var", "tvar"], "level"))
            .unionByName(_metric_rows(buffers, ["buffer_pct"], "level"))
            .unionByName(_metric_rows(coverage, ["coverage_pct"]))
            .unionByName(_metric_rows(scen, ["scenario"], "level")))
    rows.coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics")
    _write_risk_report(spark, f"{out}/metrics", f"{out}/report", n_claims, trials,
                       metrics.where(F.col("model_name") == CANDIDATE))
    return spark.read.parquet(f"{out}/metrics")


def _write_risk_report(spark, metrics_path, report_path, n_claims, trials, model_metrics):
    """Nest the flat risk metrics, and the saved metrics of the model behind them, into one indented JSON report."""
    m = spark.read.parquet(metrics_path)

    def scalar(name):
        return F.max(F.when((F.col("metric") == name) & F.col("level").isNull(), F.col("value")))

    def by_level(name, fmt=lambda lvl: F.format_string("%d", (lvl * 100).cast("int"))):
        return F.map_from_entries(F.filter(F.collect_list(F.when(F.col("metric") == name, F.struct(
            F.concat(F.lit(name + "_"), fmt(F.col("level"))).alias("k"), F.col("value").alias("v")))),
            lambda x: x.isNotNull()))

    report = m.agg(
        F.struct(F.lit(n_claims).alias("n_claims"), F.lit(trials).alias("n_simulations"),
                 scalar("mu").alias("residual_mean"), scalar("sigma").alias("residual_std")).alias("configuration"),
        F.struct(scalar("point_estimate").alias("point_estimate"), scalar("actual_total").alias("actual_total"),
                 scalar("mean").alias("mean"), scalar("median").alias("median"), scalar("std").alias("std"),
                 scalar("min").alias("min"), scalar("max").alias("max")).alias("portfolio_summary"),
        by_level("var").alias("risk_metrics"), by_level("tvar").alias("tail_risk_metrics"),
        by_level("buffer_pct").alias("capital_buffers"),
        F.struct(scalar("coverage_pct").alias("coverage_90pct_interval")).alias("calibration"),
        by_level("scenario").alias("scenarios"),
    ).withColumn("report", F.lit("portfolio_risk"))
    model = model_metrics.agg(F.first(F.struct("model_name", "train_metrics", "test_metrics")).alias("model"))  # one row
    report = report.join(F.broadcast(model))
    reports.write_reports(report, report_path, "report")


def portfolio_tail_risk(spark: SparkSession, tables_dir: str, trials: int = 1000,
                        levels=(0.95, 0.99)) -> DataFrame:
    """Simulated VaR, TVaR and buffer of every portfolio's candidate test claims, each
    portfolio its own book (NULL portfolio included)."""
    e = score_errors(spark, tables_dir)
    model = _candidate_error_model(e).first()
    claims = (e.filter((F.col("model") == CANDIDATE) & (F.col("split") == "test"))
              .join(claim_portfolios(spark, tables_dir), on="claim_id", how="inner")
              .select("claim_id", "portfolio", "pred_log", "pred"))
    points = claims.groupBy("portfolio").agg(F.count(F.lit(1)).alias("n_claims"),
                                             F.sum("pred").alias("point_estimate"))
    draws = R.simulate_loss_draws(claims, model["mu"], model["sigma"], trials, keep=["portfolio"])
    totals = R.materialize_totals(R.trial_totals(draws, by=["portfolio"]))
    tail = R.tail_value_at_risk(totals, levels, by=["portfolio"])
    return (join_groups(tail, points, "portfolio", "left")
            .select("portfolio", "level", "n_claims", "point_estimate", "var", "tvar",
                    F.when(F.col("point_estimate") != 0, F.lit(100.0) * (F.col("var") - F.col("point_estimate"))
                           / F.col("point_estimate")).alias("buffer_pct")))


def portfolio_correlation_stress(spark: SparkSession, tables_dir: str, rho: float = 0.25, trials: int = 1000,
                                 levels=(0.95, 0.99)) -> DataFrame:
    """How much more the tail costs when the claims of a portfolio share a shock: every portfolio
    as a book of its own, and all claims together."""
    e = score_errors(spark, tables_dir)
    model = _candidate_error_model(e).first()
    claims = (e.filter((F.col("model") == CANDIDATE) & (F.col("split") == "test"))
              .join(claim_portfolios(spark, tables_dir), on="claim_id", how="inner")
              .select("claim_id", "portfolio", "pred_log", "pred").checkpoint())
    draws = R.correlated_draws(claims, model["mu"], model["sigma"], rho, trials)
    sums = [F.sum("total").alias("total"), F.sum("total_independent").alias("total_independent")]
    by_portfolio = R.materialize_totals(
        draws.withColumnsRenamed({"loss": "total", "loss_independent": "total_independent"}).groupBy("portfolio", "trial").agg(*sums))
    whole = [F.lit("all").alias("scope"), F.lit(None).cast("string").alias("portfolio")]
    totals = by_portfolio.select(F.lit("portfolio").alias("scope"), "*").unionByName(
        by_portfolio.groupBy("trial").agg(*sums).select(*whole, "*"))
    sizes = [F.count(F.lit(1)).alias("n_claims"), F.sum("pred").alias("point_estimate")]
    points = claims.groupBy("portfolio").agg(*sizes).select(F.lit("portfolio").alias("scope"), "*").unionByName(
        claims.agg(*sizes).where("n_claims > 0").select(*whole, "*"))
    return R.correlation_stress(totals, points, levels)


def portfolio_mix_stress(spark: SparkSession, tables_dir: str, trials: int = 1000, levels=(0.95, 0.99)) -> DataFrame:
    """How much more capital buffer the book of all candidate test claims needs when one line of
    business doubles, for each line in turn. Claims of unknown portfolios form the line NULL."""
    e = score_errors(spark, tables_dir)
    model = _candidate_error_model(e).first()
    lines = read_table(spark, tables_dir, "portfolios").select("portfolio", "line_of_business")
    claims = (e.filter((F.col("model") == CANDIDATE) & (F.col("split") == "test"))
              .join(claim_portfolios(spark, tables_dir), on="claim_id", how="inner").join(lines, "portfolio", "left")
              .select("claim_id", "line_of_business", "pred_log", "pred").checkpoint())
    draws = R.doubled_draws(claims, model["mu"], model["sigma"], trials, keep=["line_of_business"])
    totals = R.materialize_totals(draws.groupBy("line_of_business", "trial").agg(
        F.sum("loss").alias("total"), F.sum("loss_copy").alias("total_copy")))
    points = claims.groupBy("line_of_business").agg(F.count(F.lit(1)).alias("added_claims"),
                                                    F.sum("pred").alias("added_estimate"))
    return R.mix_stress(totals, points, "line_of_business", levels)


def own_model_risk(spark: SparkSession, tables_dir: str, trials: int = 10_000, levels=R.VAR_LEVELS,
                   out_dir: str | None = None) -> DataFrame:
    """Risk of the test claims as the library's own boosted model sees them: VaR, TVaR and capital
    buffer per level. Writes them with the model's saved metrics as one nested report."""
    out = out_dir or claims_run_folder(spark, tables_dir, "own_model_risk")
    metrics = reports.read_reports(spark, f"{boosted_report(spark, tables_dir)}/report", reports.MODEL_REPORT_SCHEMA)
    scores = own_model_scores(spark, tables_dir).where("model = 'boosted' and split = 'test'")
    error = F.log1p("actual") - F.col("pred_log")
    point = scores.agg(F.avg(error).alias("mu"), F.stddev_pop(error).alias("sigma"), F.count(F.lit(1)).alias("n_claims"),
                       F.sum(F.expm1("pred_log")).alias("point_estimate"), F.sum("actual").alias("actual_total")).first()
    draws = R.simulate_loss_draws(scores, point["mu"], point["sigma"], trials, n_claims=point["n_claims"], for_totals=True)
    totals = R.materialize_totals(R.trial_totals(draws, by=()).withColumn("run", F.lit(1)))
    estimate = F.lit(point["point_estimate"])
    (R.tail_value_at_risk(totals, levels, by=["run"])
     .select("level", F.lit(point["n_claims"]).cast("bigint").alias("n_claims"), estimate.alias("point_estimate"),
             F.lit(point["actual_total"]).alias("actual_total"), "var", "tvar",
             (F.lit(100.0) * (F.col("var") - estimate) / F.nullif(estimate, F.lit(0.0))).alias("buffer_pct"))
     .coalesce(1).write.parquet(f"{out}/risk"))
    risk = spark.read.parquet(f"{out}/risk")
    by_level = risk.agg(F.array_sort(F.collect_list(F.struct("level", "var", "tvar", "buffer_pct"))).alias("risk"))
    model = metrics.select(F.struct("model_name", "train_metrics", "test_metrics").alias("model"))
    reports.write_reports(model.join(F.broadcast(by_level)).select(
        F.lit("own_model_risk").alias("report"), F.struct(
            F.lit(trials).alias("n_simulations"), F.lit(point["n_claims"]).alias("n_claims"), F.lit(point["mu"]).alias("residual_mean"),
            F.lit(point["sigma"]).alias("residual_std")).alias("configuration"), "model", "risk"), f"{out}/report", "report")
    return risk


def severity_reserve_entry(spark: SparkSession, tables_dir: str, trials: int = 1000,
                           levels=R.VAR_LEVELS) -> DataFrame:
    """How much to reserve for the test portfolio: a one-feature log-linear model of claim
    size on cont1, its Normal error model, simulated trial totals, and per level VaR, TVaR
    and the capital buffer over the point estimate."""
    from claimrisk.operators.validation import loss_is_valid
    from claimrisk.sources.tables import nan_to_null
    v = (records(spark, tables_dir).filter(loss_is_valid())
         .select("id", nan_to_null("cont1").alias("cont1"), "loss")
         .filter(F.col("cont1").isNotNull()).dropDuplicates(["id"]))
    s = train_test_split(v, "id").withColumn("log_loss", F.log1p("loss"))
    # Model parameters are one-row summaries: bring them to the driver once.
    fit = s.filter(F.col("split") == "train").agg(F.regr_slope("log_loss", "cont1").alias("b"),
                                                   F.regr_intercept("log_loss", "cont1").alias("a")).first()
    test = s.filter(F.col("split") == "test").select(
        F.col("id").alias("claim_id"), "log_loss", (F.lit(fit["a"]) + F.lit(fit["b"]) * F.col("cont1")).alias("pred_log"))
    err = test.agg(F.avg(F.col("log_loss") - F.col("pred_log")).alias("mu"),
                   F.stddev_pop(F.col("log_loss") - F.col("pred_log")).alias("sigma"),
                   F.sum(F.expm1("pred_log")).alias("point"), F.count(F.lit(1)).alias("n")).first()
    draws = R.simulate_loss_draws(test, err["mu"], err["sigma"], trials, n_claims=err["n"])
    totals = R.materialize_totals(R.trial_totals(draws, by=()).withColumn("run", F.lit(1)))
    tail = R.tail_value_at_risk(totals, levels, by=["run"])
    point = F.lit(err["point"])
    return tail.select("level", "var", "tvar", (F.col("var") - point).alias("buffer"),
                       (F.lit(100.0) * (F.col("var") - point) / point).alias("buffer_pct"))


# ---- reference SQL (DuckDB) ----

_DRAWS = "(SELECT DISTINCT run_id, trial, claim_id, loss FROM loss_draws)"
TRIAL_TOTALS_SQL = f"""
SELECT run_id, trial, count(loss)::BIGINT AS n_draws, coalesce(sum(loss), 0.0) AS total
FROM {_DRAWS} GROUP BY run_id, trial
"""
_TOTALS = f"({TRIAL_TOTALS_SQL})"

LOSS_DISTRIBUTION_SQL = f"""
SELECT run_id, count(*)::BIGINT AS trials, avg(total) AS mean, quantile_cont(total, 0.5) AS median,
       stddev_pop(total) AS std, min(total) AS min, max(total) AS max, max(total) - min(total) AS total_range
FROM {_TOTALS} GROUP BY run_id
"""

VALUE_AT_RISK_SQL = "\nUNION ALL\n".join(
    f"SELECT run_id, {lvl} AS level, quantile_cont(total, {lvl}) AS var FROM {_TOTALS} GROUP BY run_id"
    for lvl in R.VAR_LEVELS)

TAIL_VALUE_AT_RISK_SQL = f"""
WITH v AS ({VALUE_AT_RISK_SQL})
SELECT v.run_id, v.level, v.var, count(*)::BIGINT AS tail_trials, avg(t.total) AS tvar
FROM v JOIN {_TOTALS} t ON t.run_id = v.run_id AND t.total >= v.var GROUP BY v.run_id, v.level, v.var
"""

_RUN_POINTS = f"""
SELECT d.run_id, coalesce(sum(e.pred), 0.0) AS point_estimate
FROM (SELECT DISTINCT run_id, claim_id FROM loss_draws) d
LEFT JOIN (SELECT claim_id, pred FROM ({ERRORS_SQL}) WHERE model = 'candidate') e USING (claim_id)
GROUP BY d.run_id
"""

CAPITAL_BUFFER_SQL = f"""
WITH v AS ({VALUE_AT_RISK_SQL}), p AS ({_RUN_POINTS}),
m AS (SELECT run_id, avg(total) AS mean_total FROM {_TOTALS} GROUP BY run_id)
SELECT v.run_id, v.level, p.point_estimate, v.var, v.var - p.point_estimate AS buffer,
       CASE WHEN p.point_estimate <> 0 THEN 100 * (v.var - p.point_estimate) / p.point_estimate END AS buffer_pct,
       CASE WHEN m.mean_total <> 0 THEN 100 * (v.var - m.mean_total) / m.mean_total END AS buffer_over_mean_pct
FROM v LEFT JOIN p USING (run_id) LEFT JOIN m USING (run_id)
"""

CLAIM_INTERVALS_SQL = f"""
WITH i AS (SELECT run_id, claim_id, count(loss)::BIGINT AS n_draws, quantile_cont(loss, 0.05) AS lo,
                  quantile_cont(loss, 0.95) AS hi FROM {_DRAWS} WHERE loss IS NOT NULL GROUP BY run_id, claim_id),
p AS (SELECT claim_id, pred FROM ({ERRORS_SQL}) WHERE model = 'candidate'),
a AS (SELECT claim_id, max(actual) AS actual FROM ({ERRORS_SQL}) GROUP BY claim_id)
SELECT i.run_id, i.claim_id, n_draws, lo, hi, hi - lo AS width, p.pred,
       CASE WHEN p.pred <> 0 THEN (hi - lo) / p.pred END AS width_ratio, a.actual,
       CASE WHEN a.actual IS NULL THEN NULL ELSE lo <= a.actual AND a.actual <= hi END AS inside
FROM i LEFT JOIN p USING (claim_id) LEFT JOIN a USING (claim_id)
"""

INTERVAL_COVERAGE_SQL = f"""
SELECT run_id, count(*)::BIGINT AS claims, count(*) FILTER (WHERE inside)::BIGINT AS inside_count,
       100.0 * count(*) FILTER (WHERE inside) / count(*) AS coverage_pct,
       100.0 * count(*) FILTER (WHERE inside) / count(*) BETWEEN 85 AND 95 AS calibrated
FROM ({CLAIM_INTERVALS_SQL}) WHERE inside IS NOT NULL GROUP BY run_id
"""

SCENARIO_TABLE_SQL = f"""
WITH q AS (SELECT run_id, """ + ", ".join(
    f"quantile_cont(total, {lvl}) AS q{i}" for i, (_, lvl) in enumerate(R.SCENARIOS)) + f""" FROM {_TOTALS} GROUP BY run_id),
n AS (SELECT run_id, count(DISTINCT claim_id) AS n_claims FROM loss_draws GROUP BY run_id)
""" + "UNION ALL\n".join(
    f"SELECT run_id, '{name}' AS scenario, {lvl} AS level, q{i} AS total, q{i} - q2 AS vs_expected, "
    f"q{i} / n_claims AS per_claim FROM q JOIN n USING (run_id)\n" for i, (name, lvl) in enumerate(R.SCENARIOS))

EXCEEDANCE_CURVE_SQL = f"""
SELECT run_id, trial, total, row_number() OVER (PARTITION BY run_id ORDER BY total, trial)::BIGINT AS position,
       1 - row_number() OVER (PARTITION BY run_id ORDER BY total, trial) / count(*) OVER (PARTITION BY run_id)
       AS exceedance,
       1 - row_number() OVER (PARTITION BY run_id ORDER BY total, trial) / count(*) OVER (PARTITION BY run_id)
       <= 0.05 AS tail
FROM {_TOTALS}
"""

CONVERGENCE_TRACE_SQL = f"""
WITH t AS (SELECT run_id, trial, total, row_number() OVER (PARTITION BY run_id ORDER BY trial)::BIGINT AS i,
                  avg(total) OVER (PARTITION BY run_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  AS running_mean,
                  stddev_pop(total) OVER (PARTITION BY run_id ORDER BY trial
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rstd,
                  stddev_pop(total) OVER (PARTITION BY run_id) AS s FROM {_TOTALS})
SELECT run_id, i, trial, running_mean, running_mean - 1.96 * s / sqrt(i) AS band_lo,
       running_mean + 1.96 * s / sqrt(i) AS band_hi, CASE WHEN (i - 1) % 50 = 0 THEN rstd END AS running_std
FROM t
"""

RESERVE_PLAN_SQL = f"""
WITH t AS ({TAIL_VALUE_AT_RISK_SQL}), p AS ({_RUN_POINTS})
SELECT run_id, max(var) FILTER (WHERE level = 0.95) AS reserve, max(var) FILTER (WHERE level = 0.95)
       AS reinsurance_trigger, max(var) FILTER (WHERE level = 0.95) - max(point_estimate) AS risk_margin,
       max(var) FILTER (WHERE level = 0.99) AS regulatory_capital, max(tvar) FILTER (WHERE level = 0.99) AS stress_loss,
       max(var) FILTER (WHERE level = 0.99) - max(var) FILTER (WHERE level = 0.95) AS extra_capital,
       max(tvar) FILTER (WHERE level = 0.95) AS loss_if_triggered
FROM t LEFT JOIN p USING (run_id) GROUP BY run_id
"""

_SAMPLE = f"""
SELECT claim_id, actual, pred_log, row_number() OVER (ORDER BY u, claim_id)::INTEGER AS sample_rank
FROM (SELECT *, {keyed_uniform_sql('sample', 'claim_id')} AS u FROM ({ERRORS_SQL})
      WHERE model = 'candidate' AND split = 'test')
QUALIFY row_number() OVER (ORDER BY u, claim_id) <= 1000
"""
SAMPLE_CLAIMS_SQL = _SAMPLE

PORTFOLIO_TOTALS_SQL = f"""
SELECT model, split, count(*)::BIGINT AS n_claims, sum(exp(pred_log) - 1) AS point_estimate,
       sum(actual) AS actual_total
FROM ({ERRORS_SQL}) GROUP BY model, split
"""

_CANDIDATE_MODEL = f"""
SELECT avg(log_residual) AS mu, stddev_pop(log_residual) AS sigma FROM ({ERRORS_SQL})
WHERE model = 'candidate' AND split = 'test'
"""

SIMULATE_LOSS_DRAWS_SQL = f"""
SELECT t.range::BIGINT AS trial, s.claim_id,
       greatest(exp(s.pred_log + m.mu + m.sigma * {keyed_normal_sql('mc', 't.range', 's.claim_id')}) - 1, 0.0) AS loss
FROM ({_SAMPLE}) s CROSS JOIN ({_CANDIDATE_MODEL}) m CROSS JOIN range(1, 10001) t
"""

PORTFOLIO_MIX_STRESS_SQL = f"""
WITH p AS (SELECT id AS claim_id, any_value(portfolio) AS portfolio FROM claim_records GROUP BY id),
c AS (SELECT e.claim_id, line_of_business, pred, pred_log FROM ({ERRORS_SQL}) e JOIN p USING (claim_id)
      LEFT JOIN portfolios USING (portfolio) WHERE model = 'candidate' AND split = 'test'),
t AS (SELECT t.range AS trial, line_of_business,
             sum(greatest(exp(pred_log + mu + sigma * {keyed_normal_sql('mc', 't.range', 'claim_id')}) - 1, 0)) AS total,
             sum(greatest(exp(pred_log + mu + sigma * {keyed_normal_sql('mix', 't.range', 'claim_id')}) - 1, 0)) AS copy
      FROM c CROSS JOIN ({_CANDIDATE_MODEL}) CROSS JOIN range(1, 1001) t GROUP BY ALL),
b AS (SELECT trial, sum(total) AS book FROM t GROUP BY trial),
s AS (SELECT line_of_business, book + copy AS total FROM t JOIN b USING (trial)),
v AS (SELECT line_of_business, unnest([0.95, 0.99])::DOUBLE AS level, unnest(q) AS var
      FROM (SELECT line_of_business, quantile_cont(total, [0.95, 0.99]) AS q FROM s GROUP BY ALL)),
w AS (SELECT unnest([0.95, 0.99])::DOUBLE AS level, unnest(q) AS base FROM (SELECT quantile_cont(book, [0.95, 0.99]) AS q FROM b)),
a AS (SELECT line_of_business, count(*) AS added_claims, sum(pred) AS added_estimate FROM c GROUP BY ALL)
SELECT v.line_of_business, level, added_claims, added_estimate, var,
       (SELECT avg(total) FROM s WHERE s.line_of_business IS NOT DISTINCT FROM v.line_of_business AND total >= var) AS tvar,
       var - base - added_estimate AS added_buffer,
       CASE WHEN added_estimate <> 0 THEN 100 * (var - base - added_estimate) / added_estimate END AS added_buffer_pct
FROM v JOIN w USING (level) JOIN a ON a.line_of_business IS NOT DISTINCT FROM v.line_of_business
"""

_ENTRY_SPLIT = f"""
SELECT id, cont1, ln(1 + loss) AS log_loss,
       CASE WHEN row_number() OVER (ORDER BY u, id) <= ceil(count(*) OVER () / 5) THEN 'test' ELSE 'train' END AS split
FROM (SELECT id, cont1, loss, {keyed_uniform_sql('split', 'id')} AS u FROM ({VALID_CLAIMS_SQL})
      WHERE cont1 IS NOT NULL AND NOT lower(CAST(cont1 AS VARCHAR)) LIKE '%nan')
"""

SEVERITY_RESERVE_ENTRY_SQL = f"""
WITH s AS ({_ENTRY_SPLIT}),
f AS (SELECT regr_intercept(log_loss, cont1) AS a, regr_slope(log_loss, cont1) AS b FROM s WHERE split = 'train'),
t AS (SELECT s.id AS claim_id, s.log_loss, f.a + f.b * s.cont1 AS pred_log FROM s, f WHERE s.split = 'test'),
e AS (SELECT avg(log_loss - pred_log) AS mu, stddev_pop(log_loss - pred_log) AS sigma,
             sum(exp(pred_log) - 1) AS point FROM t),
d AS (SELECT r.range AS trial,
             greatest(exp(t.pred_log + e.mu + e.sigma * {keyed_normal_sql('mc', 'r.range', 't.claim_id')}) - 1, 0.0)
             AS loss FROM t CROSS JOIN e CROSS JOIN range(1, 1001) r),
tot AS (SELECT trial, sum(loss) AS total FROM d GROUP BY trial),
v AS (SELECT 0.75 AS level, quantile_cont(total, 0.75) AS var FROM tot
      UNION ALL SELECT 0.9, quantile_cont(total, 0.9) FROM tot
      UNION ALL SELECT 0.95, quantile_cont(total, 0.95) FROM tot
      UNION ALL SELECT 0.99, quantile_cont(total, 0.99) FROM tot)
SELECT v.level::DOUBLE AS level, v.var, (SELECT avg(total) FROM tot WHERE total >= v.var) AS tvar,
       v.var - e.point AS buffer, 100 * (v.var - e.point) / e.point AS buffer_pct
FROM v, e
"""
