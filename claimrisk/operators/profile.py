"""Profiling operators over a claims table: shape, moments, missing values, cardinality,
histograms and box-plot statistics.

Whole-table statistics are computed in a single wide aggregation (partial aggregates
per task, one small final merge) and reshaped into one row per column afterwards, so a
profile is one pass over the data, not one job per column. Quantiles use the exact
bracketed algorithm of :mod:`claimrisk.functions.quantiles`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk.functions.joins import join_groups
from claimrisk.functions.quantiles import DEFAULT_ACCURACY, quantile_columns
from claimrisk.functions.stats import finite, skew_shape, skewness_corrected


def _long(df: DataFrame, columns: Sequence[str], value: str = "value", cast: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias(value)) for c in columns
    ])).alias("_kv")).select("_kv.column_name", f"_kv.{value}")


def _rows_from_wide(wide: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Reshape a one-row result with fields named '<column>__<field>' into one row per column."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{c}__{f}`").alias(f) for f in fields])
        for c in columns
    ])).alias("_r")).select("_r.*")


def sql_type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def table_overview(df: DataFrame) -> DataFrame:
    """One row per stored column type: n_columns of that type and the stored row count."""
    counts: dict[str, int] = {}
    for field in df.schema.fields:
        name = sql_type_name(field.dataType)
        counts[name] = counts.get(name, 0) + 1
    spark = df.sparkSession
    types = spark.createDataFrame(list(counts.items()), "data_type string, n_columns bigint")
    n_rows = df.select(F.count(F.lit(1)).alias("n_rows"))
    return types.select("data_type", "n_columns", n_rows.scalar().alias("n_rows"))


def preview(df: DataFrame, key: str = "id", n: int = 5) -> DataFrame:
    """The n rows with the smallest key (a top-k, never a full sort)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def moment_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column over finite values: count, mean, sample std, min, max, bias-corrected skewness."""
    aggs = []
    for c in columns:
        v = F.when(finite(c), F.col(c).cast("double"))
        n = F.count(v)
        aggs += [
            n.alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.when(n >= 2, F.stddev_samp(v)).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            skewness_corrected(v).alias(f"{c}__skewness"),
        ]
    return _rows_from_wide(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max", "skewness"])


def numeric_summary(df: DataFrame, columns: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """count, mean, std (sample), min, p25, median, p75, max per column; NULL and NaN skipped."""
    moments = moment_summary(df, columns)
    quarts = quantile_columns(_long(df, columns), "value", {"p25": 0.25, "median": 0.5, "p75": 0.75},
                              by=["column_name"], accuracy=accuracy)
    return (moments.join(quarts, on="column_name", how="left")
            .select("column_name", "count", "mean", "std", "min", "p25", "median", "p75", "max"))


def approx_numeric_summary(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As numeric_summary with approximate quartiles (rank error about 1/accuracy), one pass."""
    aggs = []
    for c in columns:
        v = F.when(finite(c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
            F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"{c}__q"),
        ]
    rows = _rows_from_wide(df.agg(*aggs), columns, ["count", "mean", "min", "max", "q"])
    return rows.select("column_name", "count", "mean", "min",
                       F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"),
                       "max")


def skew_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, bias-corrected skewness and its shape label per column."""
    m = moment_summary(df, columns)
    return m.select("column_name", F.col("count").alias("n"), "skewness",
                    skew_shape(F.col("skewness")).alias("shape"))


def missing_counts(df: DataFrame) -> DataFrame:
    """(Column, Missing) for every column: NULL, or NaN in floating columns."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        miss = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"{field.name}__missing"))
    names = [f.name for f in df.schema.fields]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    return wide.select(F.col("__rows").alias("n_rows"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("Column"), F.col(f"`{n}__missing`").alias("Missing")) for n in names
    ])).alias("_r")).select("_r.Column", "_r.Missing", "n_rows")


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing values: count and percent (half-even, 2 places), largest first."""
    m = missing_counts(df)
    return (m.filter(F.col("Missing") > 0)
            .select("Column", "Missing",
                    F.bround(F.lit(100.0) * F.col("Missing") / F.col("n_rows"), 2).alias("Percentage"))
            .orderBy(F.desc("Missing"), F.asc("Column")))


def cardinality(df: DataFrame, columns: Sequence[str], high: int = 100, array_col: str | None = None) -> DataFrame:
    """Distinct non-NULL values per column (verbatim) and a flag above ``high`` levels.

    With ``array_col`` the columns are read from that packed array, in ``columns`` order.
    """
    values = F.col(array_col) if array_col else F.array(*[F.col(c) for c in columns])
    pairs = df.select(F.posexplode(values).alias("pos", "value"))
    distinct = pairs.filter(F.col("value").isNotNull()).distinct()
    counts = distinct.groupBy("pos").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "pos int, column_name string")
    return (names.join(counts, on="pos", how="left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
            .withColumn("high_cardinality", F.col("n_distinct") > high))


def approx_cardinality(df: DataFrame, columns: Sequence[str], high: int = 100, rsd: float = 0.01,
                       array_col: str | None = None) -> DataFrame:
    """HyperLogLog++ distinct counts per column (relative error about ``rsd``).

    Values are unpivoted and counted with one sketch per column group, so the sketches of
    many columns never share one aggregation row.
    """
    values = F.col(array_col) if array_col else F.array(*[F.col(c) for c in columns])
    counts = (df.select(F.posexplode(values).alias("pos", "value"))
              .groupBy("pos").agg(F.approx_count_distinct("value", rsd).alias("n_distinct")))
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "pos int, column_name string")
    return (names.join(counts, on="pos", how="left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
            .withColumn("high_cardinality", F.col("n_distinct") > high))


def histogram(df: DataFrame, value: str, bins: int = 50, by: Sequence[str] = (), density: bool = False) -> DataFrame:
    """Equal-width histogram from min to max per group; the max falls in the last bin.

    A constant group spans value - 0.5 to value + 0.5. Rows: by..., bin, bin_lo, bin_hi,
    count; empty bins are kept with count 0. With ``density`` a column density =
    count / (n * width) is added, so the bars integrate to 1 (as for trial totals).
    """
    by = list(by)
    v = F.col(value).cast("double")
    data = df.select(*by, v.alias("_x")).filter(finite("_x"))
    bounds = data.groupBy(*by).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    bounds = bounds.select(
        *by,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    if by:
        binned = join_groups(data, bounds, by)
    else:
        # One group: its bounds are a one-row summary, fixed once for the plan.
        b = bounds.first()
        binned = data.select("_x", F.lit(b["_lo"]).alias("_lo"), F.lit(b["_w"]).alias("_w"))
        bounds = bounds.sparkSession.createDataFrame([(b["_lo"], b["_w"])], "_lo double, _w double") \
            if b["_lo"] is not None else bounds
    idx = F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(bins - 1))
    counts = binned.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = (join_groups(grid, counts, by + ["bin"], "left")
           .select(*by, "bin", "_w",
                   (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
                   (F.col("_lo") + F.col("bin") * F.col("_w") + F.col("_w")).alias("bin_hi"),
                   F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
    if density:
        from pyspark.sql import Window
        n = F.sum("count").over(Window.partitionBy(*by)) if by else F.sum("count").over(Window.partitionBy())
        out = out.withColumn("density", F.col("count") / (n * F.col("_w")))
    return out.drop("_w")


def box_stats(df: DataFrame, columns: Sequence[str], whis: float = 1.5,
              accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within whis*IQR, and outlier counts."""
    long = _long(df, columns).filter(finite("value"))
    quarts = quantile_columns(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                              by=["column_name"], accuracy=accuracy)
    fences = quarts.select("column_name", "q1", "median", "q3",
                           (F.col("q3") - F.col("q1")).alias("iqr")).select(
        "*", (F.col("q1") - whis * F.col("iqr")).alias("_lf"), (F.col("q3") + whis * F.col("iqr")).alias("_uf"))
    stats = (long.join(F.broadcast(fences.select("column_name", "_lf", "_uf")), on="column_name")
             .groupBy("column_name").agg(
                 F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
                 F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"),
                 F.count_if(F.col("value") < F.col("_lf")).alias("outliers_low"),
                 F.count_if(F.col("value") > F.col("_uf")).alias("outliers_high")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(fences, on="column_name", how="left").join(stats, on="column_name", how="left")
            .select("column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    F.coalesce("outliers_low", F.lit(0)).cast("bigint").alias("outliers_low"),
                    F.coalesce("outliers_high", F.lit(0)).cast("bigint").alias("outliers_high")))


def distribution_summary(df: DataFrame, value: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: n, mean, median, std (sample), min, max, bias-corrected skewness of ``value``."""
    v = F.when(finite(value), F.col(value).cast("double"))
    moments = df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                     F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
                     F.min(v).alias("min"), F.max(v).alias("max"), skewness_corrected(v).alias("skewness"))
    median = quantile_columns(df, value, {"median": 0.5}, accuracy=accuracy)
    return moments.select("n", "mean", median.select("median").scalar().alias("median"),
                          "std", "min", "max", "skewness")


def log_transform_effect(df: DataFrame, value: str = "loss", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Distribution of ``value`` before ('raw') and after ('log1p') the ln(1 + x) transform."""
    data = df.select(F.col(value).cast("double").alias("raw"), F.log1p(value).alias("log1p"))
    raw = distribution_summary(data, "raw", accuracy).select(F.lit("raw").alias("form"), "*")
    logged = distribution_summary(data, "log1p", accuracy).select(F.lit("log1p").alias("form"), "*")
    return raw.unionByName(logged)
