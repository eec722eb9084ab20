"""Training, scoring and model-persistence jobs.

Models are fitted on the train split of the prepared claims and saved as bundles (model,
vocabulary, feature order) below the shared work folder; later jobs on the same inputs
load the saved bundle instead of refitting.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.functions.joins import one_per_key
from claimrisk.functions.keyed import keyed_uniform
from claimrisk.functions.stats import regression_metric_columns
from claimrisk.operators import models as M
from claimrisk.operators.boosting import fit_ensembles, held_out_predictions
from claimrisk.operators.evaluate import LARGE_ERROR, generalization_gap
from claimrisk.operators.features import align_features, label_encode
from claimrisk.plans.common import claims_run_folder, claims_work_folder, valid_table
from claimrisk.plans.preparation import prepared_claims, prepared_folder
from claimrisk.schemas import FEATURES
from claimrisk.session import publish_once
from claimrisk.sources import reports
from claimrisk.sources.artifacts import ModelBundle, load_bundle, save_bundle
from claimrisk.sources.tables import read_table


def _bundle_folder(spark, tables_dir, kind):
    return claims_work_folder(spark, tables_dir, "models", kind)


def _prepared_vocabulary(spark, tables_dir):
    return spark.read.parquet(f"{prepared_folder(spark, tables_dir)}/vocabulary")


def linear_bundle(spark: SparkSession, tables_dir: str) -> ModelBundle:
    """The least-squares baseline bundle, fitted and saved on first use."""
    folder = _bundle_folder(spark, tables_dir, "linear")

    def fit(path):
        train = prepared_claims(spark, tables_dir).filter(F.col("split") == "train")
        save_bundle(spark, path, "linear", M.fit_linear(train), _prepared_vocabulary(spark, tables_dir), FEATURES)
    return load_bundle(spark, publish_once(spark, folder, fit))


def boosted_bundle(spark: SparkSession, tables_dir: str) -> ModelBundle:
    """The gradient-boosted bundle with the fixed settings, fitted and saved on first use."""
    folder = _bundle_folder(spark, tables_dir, "boosted")

    def fit(path):
        train = prepared_claims(spark, tables_dir).filter(F.col("split") == "train")
        save_bundle(spark, path, "boosted", M.fit_boosted(train), _prepared_vocabulary(spark, tables_dir), FEATURES)
    return load_bundle(spark, publish_once(spark, folder, fit))


def _split_errors(bundle: ModelBundle, prepared: DataFrame) -> DataFrame:
    """(split, actual, residual, abs_error) of prepared claims in dollars (actual = stored loss)."""
    scored = M.score(bundle.model, prepared, ["id", "split", "loss"], bundle.feature_order)
    return scored.select("split", F.col("loss").alias("actual"),
                         (F.col("loss") - F.col("pred")).alias("residual")).withColumn("abs_error", F.abs("residual"))


def split_metrics(bundle: ModelBundle, prepared: DataFrame, name: str) -> DataFrame:
    """Dollar metrics per split of a saved model on prepared claims."""
    return _split_errors(bundle, prepared).groupBy("split").agg(*regression_metric_columns()).select(
        F.lit(name).alias("model"), "split", "n", "mae", "rmse", "r2", "mape")


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and one coefficient per feature of the least-squares baseline."""
    b = linear_bundle(spark, tables_dir)
    return spark.createDataFrame(M.linear_coefficients(b.model, b.feature_order), "term string, coefficient double")


def baseline_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the baseline, evaluate it in dollars per split, write its metrics report."""
    return spark.read.parquet(f"{baseline_report(spark, tables_dir)}/metrics")


def baseline_report(spark: SparkSession, tables_dir: str) -> str:
    """Folder with the baseline's metrics table and report, written on first use."""
    out = claims_work_folder(spark, tables_dir, "reports", "baseline")

    def evaluate(path):
        b = linear_bundle(spark, tables_dir)
        split_metrics(b, prepared_claims(spark, tables_dir), "baseline").write.parquet(f"{path}/metrics")
        metrics = spark.read.parquet(f"{path}/metrics")
        reports.write_reports(reports.model_reports(metrics, generalization_gap(metrics)), f"{path}/report", "model")
    return publish_once(spark, out, evaluate)


def fit_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted boosted ensemble: one row per tree with its weight, node count and depth."""
    b = boosted_bundle(spark, tables_dir)
    rows = []
    for i, gains in enumerate(b.model.gains, start=1):
        splits = (gains > 0).nonzero()[0] + 1  # nodes are numbered level by level, so place p is on level log2(p)
        rows.append((i, M.BOOSTED_SETTINGS.rate, 2 * len(splits) + 1, int(splits.max(initial=0)).bit_length()))
    return spark.createDataFrame(rows, "tree int, weight double, num_nodes int, depth int")


def feature_importance(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    b = boosted_bundle(spark, tables_dir)
    return M.feature_importance(b.model, b.feature_order, k=k, spark=spark)


def boosted_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the boosted model; write importances and a report with settings, the
    comparison with the baseline (read back from its report) and the top 10 features."""
    return spark.read.parquet(f"{boosted_report(spark, tables_dir)}/metrics")


def boosted_report(spark: SparkSession, tables_dir: str) -> str:
    """Folder with the boosted model's metrics, importances and report, written on first use."""
    return publish_once(spark, claims_work_folder(spark, tables_dir, "reports", "boosted"),
                        lambda path: _boosted_report(spark, tables_dir, path))


def _boosted_report(spark: SparkSession, tables_dir: str, out: str) -> None:
    b = boosted_bundle(spark, tables_dir)
    split_metrics(b, prepared_claims(spark, tables_dir), "boosted").write.parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    imp = M.feature_importance(b.model, b.feature_order, spark=spark)
    imp.write.parquet(f"{out}/feature_importance")

    base = reports.read_reports(spark, f"{baseline_report(spark, tables_dir)}/report", reports.MODEL_REPORT_SCHEMA)
    # One-row summaries: the two test metrics and the ten top features.
    b_test = base.select(F.col("test_metrics.mae").alias("mae"), F.col("test_metrics.r2").alias("r2")).first()
    test = metrics.filter(F.col("split") == "test").select("mae", "r2").first()
    top10 = [r["feature"] for r in imp.filter(F.col("rank") <= 10).orderBy("rank").collect()]
    test_claims = prepared_claims(spark, tables_dir).filter(F.col("split") == "test")
    large = [_split_errors(x, test_claims).agg(F.count_if(F.col("abs_error") > LARGE_ERROR)).first()[0]
             for x in (linear_bundle(spark, tables_dir), b)]
    mae, r2 = F.lit(test["mae"]), F.lit(test["r2"])
    b_mae, b_r2 = F.lit(b_test["mae"]), F.lit(b_test["r2"])
    report = (reports.model_reports(metrics, generalization_gap(metrics))
              .withColumn("hyperparameters", F.struct(*[F.lit(v).alias(k) for k, v in M.reported_settings(M.BOOSTED_SETTINGS).items()]))
              .withColumn("comparison_with_baseline", F.struct(
                  (F.lit(100.0) * (b_mae - mae) / b_mae).alias("mae_improvement_pct"),
                  F.when(b_r2 > 0, F.lit(100.0) * (r2 - b_r2) / b_r2).alias("r2_improvement_pct"),
                  (b_mae - mae).alias("mae_reduction_per_claim"),
                  F.lit(large[0] - large[1]).alias("fewer_large_errors")))
              .withColumn("top_10_features", F.array(*[F.lit(f) for f in top10]).cast("array<string>")))
    reports.write_reports(report, f"{out}/report", "model")


def boosted_tuning(spark: SparkSession, tables_dir: str, depths=(3, 5), trees=(50, 100), folds: int = 3) -> DataFrame:
    """Compare tree depths and numbers of trees by cross-validation on the train claims, then fit the best
    setting to all of them, save it as a bundle and report it on the test claims.

    All folds and depths grow in the same passes over the data, and a short ensemble is the beginning
    of the long one, so the whole grid costs little more passes than one fit."""
    def tune(path):
        prepared = prepared_claims(spark, tables_dir)
        train = prepared.filter(F.col("split") == "train").withColumns({
            "features": M.feature_array(), "fold": F.floor(folds * keyed_uniform("fold", "id")).cast("int")})
        settings = [replace(M.BOOSTED_SETTINGS, depth=d, trees=max(trees), leave_out=f) for d in depths for f in range(folds)]
        models = fit_ensembles(train, settings, "log_loss", fold=F.col("fold"))
        by_depth = {d: models[i * folds:(i + 1) * folds] for i, d in enumerate(depths)}
        grid = [(d, t) for d in depths for t in trees]
        scored = train.select("loss", F.explode(F.arrays_zip(
            F.array(*[F.struct(F.lit(d).alias("max_depth"), F.lit(t).alias("trees")) for d, t in grid]).alias("setting"),
            held_out_predictions([(by_depth[d], t) for d, t in grid])("features", "fold").alias("pred_log"))).alias("x"))
        mae = (scored.groupBy("x.setting.max_depth", "x.setting.trees")
               .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("loss") - F.expm1("x.pred_log"))).alias("mae")))
        rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("mae", "trees", "max_depth"))  # one row per setting
        mae.withColumn("rank", rank.cast("int")).write.parquet(f"{path}/ranking")
        best = spark.read.parquet(f"{path}/ranking").filter(F.col("rank") == 1).first()
        chosen = replace(M.BOOSTED_SETTINGS, depth=best["max_depth"], trees=best["trees"])
        save_bundle(spark, f"{path}/bundle", "boosted", M.fit_boosted(train, settings=chosen),
                    _prepared_vocabulary(spark, tables_dir), FEATURES)
        test = prepared.filter(F.col("split") == "test")
        split_metrics(load_bundle(spark, f"{path}/bundle"), test, "tuned").write.parquet(f"{path}/test_metrics")
    folder = claims_work_folder(spark, tables_dir, "tuning", "-".join(map(str, (*depths, *trees, folds))))
    return spark.read.parquet(f"{publish_once(spark, folder, tune)}/ranking")


def score_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear predictions of every prepared claim, in log space and dollars."""
    b = linear_bundle(spark, tables_dir)
    prepared = prepared_claims(spark, tables_dir)
    return M.score(b.model, prepared, ["id", "split", "log_loss"], b.feature_order).select(
        "id", "split", "pred_log", "pred", F.expm1("log_loss").alias("actual"))


def own_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both saved models' predictions for every valid claim, written as a table shaped like model_scores.

    Evaluation and risk operators take such a table, so they run on the library's own models too."""
    def score(path):
        prepared = prepared_claims(spark, tables_dir)
        for name, b in (("baseline", linear_bundle(spark, tables_dir)), ("boosted", boosted_bundle(spark, tables_dir))):
            (M.score(b.model, prepared, ["id", "split", "loss"], b.feature_order)
             .select(F.col("id").alias("claim_id"), F.lit(name).alias("model"), "split", F.col("loss").alias("actual"),
                     "pred_log").write.mode("append").parquet(path))
    return spark.read.parquet(publish_once(spark, claims_work_folder(spark, tables_dir, "own_model_scores"), score))


def score_submissions(bundle: ModelBundle, intake: DataFrame, keep) -> DataFrame:
    """Score raw submissions end to end: align to the training features (absent as 0),
    encode with the bundle's vocabulary (NULL as 'nan', unseen as 0) and predict."""
    aligned = align_features(intake, keep=list(keep))
    return M.score_raw_claims(bundle.model, bundle.vocabulary, aligned, key=keep[0], keep=list(keep),
                              order=bundle.feature_order)


def score_raw_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear predictions of every distinct submission of claim_intake."""
    b = linear_bundle(spark, tables_dir)
    intake = one_per_key(read_table(spark, tables_dir, "claim_intake"), "intake_id")
    return score_submissions(b, intake, ["intake_id", "claim_id"]).select("intake_id", "claim_id", "pred_log", "pred")


def model_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save the baseline with vocabulary and feature order, reload all three, and score the
    test claims with both: the prediction columns must agree."""
    from claimrisk.operators.features import train_test_split
    folder = folder or claims_run_folder(spark, tables_dir, "roundtrip", "linear")
    prepared = prepared_claims(spark, tables_dir)
    model = M.fit_linear(prepared.filter(F.col("split") == "train"))  # straight from the fit, never saved before
    saved = M.score(model, prepared.filter(F.col("split") == "test"), ["id"]).select("id", F.col("pred_log").alias("pred_log_saved"))
    save_bundle(spark, folder, "linear", model, _prepared_vocabulary(spark, tables_dir), FEATURES)
    reloaded = load_bundle(spark, folder)
    raw_test = train_test_split(valid_table(spark, tables_dir), "id").filter(F.col("split") == "test")
    encoded = label_encode(raw_test.select("id", "cat_values", "cont_values"), reloaded.vocabulary, key="id")
    again = M.score(reloaded.model, encoded, ["id"], reloaded.feature_order).select("id", F.col("pred_log").alias("pred_log_reloaded"))
    return saved.join(again, on="id", how="full")
