"""Exact linear-interpolation quantiles that never gather a whole group into one task.

For sorted values x0..x(n-1) the p-quantile sits at position (n-1)p and is
interpolated between its two neighbours (the rule of numpy's default percentile).

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which
does not hold for claim-sized groups. Here an approximate sketch first brackets each
target rank from both sides; one pass then counts the values below each bracket and
keeps only the values inside it, and the exact order statistics are read off those few
values. Work per group beyond the sketch is bounded by the bracket, about
6·n/accuracy values. Groups whose bracket misses (which the sketch's rank guarantee
rules out) are recomputed with Spark's exact percentile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.joins import join_groups

DEFAULT_ACCURACY = 100_000


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Rows (by..., prob, quantile): exact quantiles of ``value`` per group.

    NULL and NaN values are skipped; groups without values give no rows.
    """
    user_by = list(by)
    keys = user_by or ["_g"]
    probs = sorted(float(p) for p in probs)
    n_probs = len(probs)
    margin = 3.0 / accuracy
    lo_q = [min(max(p - margin, 0.0), 1.0) for p in probs]
    hi_q = [min(max(p + margin, 0.0), 1.0) for p in probs]
    group_cols = [F.col(k) for k in user_by] or [F.lit(0).alias("_g")]

    data = df.select(*group_cols, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))

    approx = F.percentile_approx("_v", F.array(*[F.lit(q) for q in lo_q + hi_q]), accuracy)
    brackets = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), approx.alias("_b")).select(
        *keys, "_n",
        F.slice("_b", 1, n_probs).alias("_lo"),
        F.slice("_b", n_probs + 1, n_probs).alias("_hi"),
    )

    # Each value emits one record naming the first bracket it lies below (only counted)
    # and one record per bracket that contains it (kept with its value).
    n_lo_at_or_below = F.size(F.filter("_lo", lambda x: x <= F.col("_v")))
    below = F.when(n_lo_at_or_below < n_probs,
                   F.array(F.struct(n_lo_at_or_below.alias("i"), F.lit(None).cast("double").alias("v"))))
    inside = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(n_probs - 1)),
                 lambda i: (F.element_at("_lo", i + 1) <= F.col("_v")) & (F.col("_v") <= F.element_at("_hi", i + 1))),
        lambda i: F.struct(i.alias("i"), F.col("_v").alias("v")))
    records = F.concat(F.coalesce(below, F.array().cast("array<struct<i:int,v:double>>")), inside)

    counted = (join_groups(data, brackets.select(*keys, "_lo", "_hi"), keys)
               .select(*keys, F.explode(records).alias("_r"))
               .groupBy(*keys, F.col("_r.i").alias("i"), F.col("_r.v").alias("v"))
               .agg(F.count(F.lit(1)).alias("_c")))

    # Values below bracket i are the records below a bracket j <= i.
    grid = brackets.select(*keys, "_n", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "prob"))
    below_counts = counted.filter(F.col("v").isNull()).select(*keys, F.col("i").alias("j"), "_c")
    cum_below = (join_groups(grid, below_counts, keys, "left")
                 .groupBy(*keys, "i", "prob", "_n")
                 .agg(F.coalesce(F.sum(F.when(F.col("j") <= F.col("i"), F.col("_c"))), F.lit(0)).alias("_lt")))

    w = Window.partitionBy(*keys, "i").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    pos = (F.col("_n") - 1) * F.col("prob")
    k0, k1 = F.floor(pos), F.ceil(pos)
    inside_rows = (join_groups(counted.filter(F.col("v").isNotNull()), cum_below, keys + ["i"])
                   .withColumn("_before", F.col("_lt") + F.coalesce(F.sum("_c").over(w), F.lit(0))))
    hit0 = (F.col("_before") <= k0) & (k0 < F.col("_before") + F.col("_c"))
    hit1 = (F.col("_before") <= k1) & (k1 < F.col("_before") + F.col("_c"))
    picked = inside_rows.groupBy(*keys, "i").agg(
        F.max(F.when(hit0, F.col("v"))).alias("_x0"),
        F.max(F.when(hit1, F.col("v"))).alias("_x1"))
    result = (join_groups(cum_below, picked, keys + ["i"], "left")
              .select(*keys, "prob",
                      (F.col("_x0") + (pos - k0) * (F.col("_x1") - F.col("_x0"))).alias("quantile"),
                      (F.col("_x0").isNull() | F.col("_x1").isNull()).alias("_miss")))

    good = result.filter(~F.col("_miss")).drop("_miss")
    missed = result.filter(F.col("_miss")).select(*keys).distinct()
    exact = (join_groups(data, missed, keys, "left_semi")
             .groupBy(*keys)
             .agg(F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("_q"))
             .select(*keys, F.posexplode("_q").alias("i", "quantile"))
             .select(*keys, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("prob"),
                     "quantile"))
    out = good.unionByName(exact)
    return out.drop("_g") if not user_by else out


def quantile_columns(df: DataFrame, value: str, named_probs: dict[str, float], by: Sequence[str] = (),
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group with one column per named quantile, e.g. {"p25": 0.25, "median": 0.5}."""
    by = list(by)
    q = exact_quantiles(df, value, list(named_probs.values()), by, accuracy)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(name)
            for name, p in named_probs.items()]
    if by:
        return q.groupBy(*by).agg(*aggs)
    return q.agg(*aggs)
