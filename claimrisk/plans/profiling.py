"""Profiling jobs over the raw claims table, as stored (repeats count as rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.stats import finite
from claimrisk.operators import profile
from claimrisk.plans.common import claims_run_folder, records
from claimrisk.schemas import CAT_COLUMNS, CONT_COLUMNS, NUMERIC_PROFILE_COLUMNS
from claimrisk.sources.tables import packed_claims, table_path


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and the number of columns of each stored type."""
    return profile.table_overview(spark.read.parquet(table_path(tables_dir, "claim_records")))


def claims_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n stored claims with the smallest id, all columns (features packed)."""
    return profile.preview(packed_claims(records(spark, tables_dir)), "id", n)


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.numeric_summary(records(spark, tables_dir), NUMERIC_PROFILE_COLUMNS)


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_numeric_summary(records(spark, tables_dir), NUMERIC_PROFILE_COLUMNS)


def skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.skew_profile(records(spark, tables_dir), NUMERIC_PROFILE_COLUMNS)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_report(records(spark, tables_dir))


def cardinality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.cardinality(records(spark, tables_dir), CAT_COLUMNS)


def approx_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_cardinality(records(spark, tables_dir), CAT_COLUMNS)


def value_histogram(spark: SparkSession, tables_dir: str, column: str = "loss", bins: int = 50) -> DataFrame:
    return profile.histogram(records(spark, tables_dir), column, bins)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(records(spark, tables_dir), NUMERIC_PROFILE_COLUMNS)


def _distinct_counts(df: DataFrame, names: list[str], cast: str) -> DataFrame:
    """(column_name, n_distinct) of non-missing values, by unpivoting into (position, value)
    pairs deduplicated with partial aggregation (no per-column distinct aggregate)."""
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct bigint")
    def present(n):
        c = F.col(f"`{n}`").cast(cast)
        return F.when(finite(c), c) if cast == "double" else c
    label = F.array(*[F.lit(n) for n in names])
    return (df.select(F.posexplode(F.array(*[present(n) for n in names])).alias("pos", "v"))
            .filter(F.col("v").isNotNull()).distinct()
            .groupBy("pos").agg(F.count(F.lit(1)).alias("n_distinct"))
            .select(F.element_at(label, F.col("pos") + 1).alias("column_name"), "n_distinct"))


def column_profile(df: DataFrame, key: str = "id", target: str = "loss", group: str = "portfolio",
                   high: int = 100) -> DataFrame:
    """One row per column: role, rows, missing (NULL or NaN), distinct non-missing values,
    moments and skewness (numeric and target columns), high-cardinality flag."""
    fields = df.schema.fields
    roles = {}
    for f in fields:
        if f.name == key:
            roles[f.name] = "key"
        elif f.name == target:
            roles[f.name] = "target"
        elif f.name == group:
            roles[f.name] = "group"
        elif f.dataType.simpleString() == "string":
            roles[f.name] = "categorical"
        else:
            roles[f.name] = "numeric"
    measured = [f.name for f in fields if roles[f.name] in ("numeric", "target")]
    order = df.sparkSession.createDataFrame(
        [(f.name, i, roles[f.name]) for i, f in enumerate(fields)], "column_name string, _pos int, role string")
    missing = profile.missing_counts(df).select(F.col("Column").alias("column_name"), F.col("Missing").alias("missing"),
                                                "n_rows")
    moments = profile.moment_summary(df, measured).drop("count")
    strings = [f.name for f in fields if f.dataType.simpleString() == "string"]
    floats = [f.name for f in fields if f.dataType.simpleString() in ("double", "float")]
    integers = [f.name for f in fields if f.name not in strings and f.name not in floats]
    distinct = (_distinct_counts(df, strings, "string").unionByName(_distinct_counts(df, floats, "double"))
                .unionByName(_distinct_counts(df, integers, "bigint")))
    out = (order.join(missing, "column_name", "left").join(distinct, "column_name", "left")
           .join(moments, "column_name", "left"))
    return out.orderBy("_pos").select(
        "column_name", "role", "n_rows", "missing",
        F.bround(F.lit(100.0) * F.col("missing") / F.col("n_rows"), 2).alias("missing_pct"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "mean", "std", "min", "max", "skewness",
        (F.col("role").isin("categorical", "group") & (F.coalesce("n_distinct", F.lit(0)) > high))
        .alias("high_cardinality"))


def claims_exploration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the raw claims column by column and write the profile, the missing-value
    report and the loss and log-loss histograms; returns the profile as written."""
    from claimrisk.schemas import CLAIM_RECORDS_SCHEMA
    from claimrisk.sources.tables import table_path
    out = out_dir or claims_run_folder(spark, tables_dir, "exploration")
    raw = spark.read.schema(CLAIM_RECORDS_SCHEMA).parquet(table_path(tables_dir, "claim_records"))
    column_profile(raw).write.mode("overwrite").parquet(f"{out}/column_profile")
    prof = spark.read.parquet(f"{out}/column_profile")
    # The missing-value report is the profile's missing counts, so it needs no second pass.
    (prof.filter(F.col("missing") > 0)
     .select(F.col("column_name").alias("Column"), F.col("missing").alias("Missing"),
             F.col("missing_pct").alias("Percentage"))
     .orderBy(F.desc("Missing"), F.asc("Column"))
     .coalesce(1).write.mode("overwrite").parquet(f"{out}/missing_report"))
    hists = profile.histogram(raw.select(F.lit("loss").alias("measure"), F.col("loss").alias("value")).unionByName(
        raw.select(F.lit("log_loss").alias("measure"), F.log1p("loss").alias("value"))), "value", 50, by=["measure"])
    hists.write.mode("overwrite").parquet(f"{out}/histograms")
    return prof


_NUM_COLS = NUMERIC_PROFILE_COLUMNS
_DOUBLE_COLS = set(CONT_COLUMNS + ["loss"])
_ALL_COLUMNS = ["id", "portfolio"] + CAT_COLUMNS + CONT_COLUMNS + ["loss"]


def _union(template: str, cols) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in cols)


def _missing(c: str) -> str:
    return f"{c} IS NULL OR lower(CAST({c} AS VARCHAR)) LIKE '%nan'" if c in _DOUBLE_COLS else f"{c} IS NULL"


TABLE_OVERVIEW_SQL = """
SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       count(*)::BIGINT AS n_columns, (SELECT count(*) FROM claim_records)::BIGINT AS n_rows
FROM information_schema.columns WHERE table_name = 'claim_records' GROUP BY 1
"""

CLAIMS_PREVIEW_SQL = (
    "SELECT id, portfolio, [" + ", ".join(CAT_COLUMNS) + "] AS cat_values, ["
    + ", ".join(CONT_COLUMNS) + "] AS cont_values, loss FROM claim_records ORDER BY id LIMIT 5")

NUMERIC_SUMMARY_SQL = _union(
    "SELECT '{c}' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean, "
    "CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, "
    "quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS p75, max(x) AS max "
    "FROM (SELECT CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END AS x FROM claim_records)", _NUM_COLS)

SKEW_PROFILE_SQL = _union(
    "SELECT '{c}' AS column_name, n, s AS skewness, CASE WHEN s IS NULL THEN NULL WHEN s > 1 THEN 'right-skewed' "
    "WHEN s < -1 THEN 'left-skewed' ELSE 'symmetric' END AS shape FROM ("
    "SELECT count(x)::BIGINT AS n, CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0.0 "
    "ELSE sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) "
    "END AS s FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' "
    "THEN NULL ELSE {c} END AS x FROM claim_records)))",
    _NUM_COLS)

MISSING_REPORT_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"Column\", count(*) FILTER (WHERE {_missing(c)})::BIGINT AS \"Missing\", "
    f"round_even(100.0 * count(*) FILTER (WHERE {_missing(c)}) / count(*), 2)::DOUBLE AS \"Percentage\" "
    f"FROM claim_records" for c in _ALL_COLUMNS) + ") WHERE \"Missing\" > 0 ORDER BY \"Missing\" DESC, \"Column\""

CARDINALITY_REPORT_SQL = _union(
    "SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS n_distinct, count(DISTINCT {c}) > 100 "
    "AS high_cardinality FROM claim_records", CAT_COLUMNS)

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT loss AS x FROM claim_records WHERE loss IS NOT NULL AND NOT lower(CAST(loss AS VARCHAR)) LIKE '%nan'),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 50.0 AS width FROM b),
c AS (SELECT least(floor((x - lo) / width), 49)::INTEGER AS bin, count(*) AS n FROM v, w GROUP BY 1),
g AS (SELECT range::INTEGER AS bin FROM range(50))
SELECT g.bin, lo + g.bin * width AS bin_lo, lo + g.bin * width + width AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""

BOX_STATS_SQL = _union(
    "SELECT '{c}' AS column_name, q1, med AS median, q3, q3 - q1 AS iqr, "
    "(SELECT min({c}) FROM claim_records WHERE {c} >= q1 - 1.5 * (q3 - q1) AND NOT lower(CAST({c} AS VARCHAR)) LIKE '%nan') AS lower_whisker, "
    "(SELECT max({c}) FROM claim_records WHERE {c} <= q3 + 1.5 * (q3 - q1) AND NOT lower(CAST({c} AS VARCHAR)) LIKE '%nan') AS upper_whisker, "
    "(SELECT count(*) FROM claim_records WHERE {c} < q1 - 1.5 * (q3 - q1) AND NOT lower(CAST({c} AS VARCHAR)) LIKE '%nan')::BIGINT "
    "AS outliers_low, "
    "(SELECT count(*) FROM claim_records WHERE {c} > q3 + 1.5 * (q3 - q1) AND NOT lower(CAST({c} AS VARCHAR)) LIKE '%nan')::BIGINT "
    "AS outliers_high "
    "FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3 "
    "FROM claim_records WHERE NOT lower(CAST({c} AS VARCHAR)) LIKE '%nan')", _NUM_COLS)
