"""Severity models on the log target: least squares with Spark MLlib and gradient-boosted
trees, scoring in log space and dollars, and feature importances.

Category codes enter the models as plain numbers (no categorical metadata), and NULL
numeric features as 0. A claim's feature vector follows the order that a model was trained
on: by default the 116 codes and then the 14 numeric values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.operators.boosting import BoostedModel, BoostedSettings, fit_ensembles
from claimrisk.operators.features import label_encode
from claimrisk.schemas import FEATURES

BOOSTED_SETTINGS = BoostedSettings(trees=100, depth=5, rate=0.1, row_share=0.8, column_share=0.8, l2=1.0, seed=42)


def reported_settings(settings: BoostedSettings) -> dict[str, float]:
    """The settings of a boosted fit under the names that metrics reports use. There is no L1 penalty."""
    return {"n_estimators": settings.trees, "max_depth": settings.depth, "learning_rate": settings.rate,
            "subsample": settings.row_share, "colsample_bytree": settings.column_share, "reg_alpha": 0.0,
            "reg_lambda": settings.l2, "random_state": settings.seed}


def feature_array(order: Sequence[str] = FEATURES, cat_codes: str = "cat_codes", cont_values: str = "cont_values") -> Column:
    """The codes and the numeric values (NULL as 0) as doubles, in the given order of features."""
    values = F.concat(F.transform(cat_codes, lambda x: x.cast("double")),
                      F.transform(cont_values, lambda x: F.coalesce(x, F.lit(0.0))))
    if list(order) == FEATURES:
        return values
    return F.transform(F.array(*[F.lit(FEATURES.index(name) + 1) for name in order]), lambda i: F.element_at(values, i))


def with_features(df: DataFrame, order: Sequence[str] = FEATURES) -> DataFrame:
    return df.withColumn("features", array_to_vector(feature_array(order)))


def fit_linear(train: DataFrame, label: str = "log_loss", order: Sequence[str] = FEATURES):
    """Unpenalised least squares with intercept (normal equations, one pass over the data)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="pred_log",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False,
                          solver="normal")
    return lr.fit(with_features(train, order).select("features", label))


def linear_coefficients(model, feature_names: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    return [("intercept", float(model.intercept))] + [
        (name, float(b)) for name, b in zip(feature_names, model.coefficients.toArray())]


def fit_boosted(train: DataFrame, label: str = "log_loss", settings: BoostedSettings = BOOSTED_SETTINGS,
                order: Sequence[str] = FEATURES) -> BoostedModel:
    """Squared-error gradient-boosted trees; no tuning and no early stopping."""
    return fit_ensembles(train.withColumn("features", feature_array(order)), [settings], label)[0]


def score(model, encoded: DataFrame, keep: Sequence[str], order: Sequence[str] = FEATURES) -> DataFrame:
    """``keep`` columns plus pred_log (model output) and pred = exp(pred_log) - 1."""
    out = model.transform(with_features(encoded, order)).select(*keep, F.col("pred_log").cast("double"))
    return out.withColumn("pred", F.expm1("pred_log"))


def score_raw_claims(model, vocab: DataFrame, packed: DataFrame, key: str, keep: Sequence[str],
                     present_cats: Sequence[str] | None = None, order: Sequence[str] = FEATURES) -> DataFrame:
    """Encode packed raw claims with the vocabulary (NULL as 'nan', unseen as 0), then score.

    ``packed`` carries cat_values and cont_values; ``order`` is the feature order saved with the model.
    """
    encoded = label_encode(packed, vocab, key=key, present=present_cats)
    return score(model, encoded, keep, order)


def feature_importance(model: BoostedModel, feature_names: Sequence[str] = FEATURES, k: int | None = None, spark=None):
    """(feature, importance, rank): normalised total gain, rank 1 the largest, ties by name."""
    imp = model.importances(len(feature_names))
    rows = sorted(((name, float(v)) for name, v in zip(feature_names, imp)), key=lambda r: (-r[1], r[0]))
    rows = [(name, v, rank) for rank, (name, v) in enumerate(rows, start=1)]
    if k is not None:
        rows = rows[:k]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
