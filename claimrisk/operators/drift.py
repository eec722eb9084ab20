"""How far the features of new claims have moved from those of the claims a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.running import running_totals
from claimrisk.operators.features import MISSING_LEVEL
from claimrisk.schemas import CAT_COLUMNS, CONT_COLUMNS


def _values(packed: DataFrame, column: str, names: Sequence[str], old: bool) -> DataFrame:
    """(feature, value, old): one row per claim and feature."""
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1)
    return packed.select(F.posexplode(column).alias("i", "value")).select(name.alias("feature"), "value", F.lit(old).alias("old"))


def _counts(old: DataFrame, new: DataFrame, value: Column) -> DataFrame:
    """(feature, value, n_old, n_new, null_old, null_new), each value once."""
    return old.unionByName(new).groupBy("feature", value.alias("value")).agg(
        F.count_if("old").alias("n_old"), F.count_if(~F.col("old")).alias("n_new"),
        F.count_if(F.col("old") & F.col("value").isNull()).alias("null_old"),
        F.count_if(~F.col("old") & F.col("value").isNull()).alias("null_new"))


def feature_drift(old: DataFrame, new: DataFrame, new_cats: Sequence[str] = CAT_COLUMNS,
                  new_conts: Sequence[str] = CONT_COLUMNS) -> DataFrame:
    """Per feature: distance, unseen_pct, missing_old_pct and missing_new_pct.

    Both tables hold one row per claim with packed cat_values and cont_values (missing numbers as
    NULL); ``new_cats`` and ``new_conts`` name the features that the new ones have, in order. The
    distance runs from 0 to 1. Of a category it is half the sum of the differences between the
    shares of its values, a missing one being a value as well; of a number it is the largest gap
    between the two distribution functions of its values, NULL without a value on either side.
    unseen_pct is the share of new claims whose category the old ones lack.
    """
    n_old, n_new = F.lit(old.count()), F.lit(new.count())
    share = lambda part, whole: F.try_divide(part, whole)
    pct = lambda part, whole: F.lit(100.0) * share(part, whole)

    cats = _counts(_values(old, "cat_values", CAT_COLUMNS, True), _values(new, "cat_values", new_cats, False),
                   F.coalesce("value", F.lit(MISSING_LEVEL)))
    categorical = cats.groupBy("feature").agg(
        (F.sum(F.abs(share(F.col("n_old"), n_old) - share(F.col("n_new"), n_new))) / 2).alias("distance"),
        pct(F.sum(F.when(F.col("n_old") == 0, F.col("n_new")).otherwise(0)), n_new).alias("unseen_pct"),
        F.sum("null_old").alias("null_old"), F.sum("null_new").alias("null_new"), F.sum("n_new").alias("given"))

    conts = _counts(_values(old, "cont_values", CONT_COLUMNS, True), _values(new, "cont_values", new_conts, False),
                    F.col("value")).checkpoint()
    sizes = conts.groupBy("feature").agg(
        F.sum(F.col("n_old") - F.col("null_old")).alias("all_old"), F.sum(F.col("n_new") - F.col("null_new")).alias("all_new"),
        F.sum("null_old").alias("null_old"), F.sum("null_new").alias("null_new"), F.sum("n_new").alias("given"))
    running = running_totals(conts.where("value is not null").select("feature", "value", "n_old", "n_new"), ["feature"],
                             ["value"], {"upto_old": "n_old", "upto_new": "n_new"})
    gap = F.abs(share(F.col("upto_old"), F.col("all_old")) - share(F.col("upto_new"), F.col("all_new")))
    gaps = running.join(sizes.select("feature", "all_old", "all_new"), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    numeric = sizes.join(gaps, "feature", "left").select("feature", "distance", F.lit(None).cast("double").alias("unseen_pct"),
                                                         "null_old", "null_new", "given")

    names = old.sparkSession.createDataFrame([(n,) for n in (*CAT_COLUMNS, *CONT_COLUMNS)], "feature string")
    absent = F.coalesce(F.col("given"), F.lit(0)) == 0
    return names.join(categorical.unionByName(numeric), "feature", "left").select(
        "feature", "distance", "unseen_pct", pct(F.col("null_old"), n_old).alias("missing_old_pct"),
        F.when(absent, 100.0).otherwise(pct(F.col("null_new"), n_new)).alias("missing_new_pct"))
