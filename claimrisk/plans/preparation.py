"""Validation and feature-preparation jobs: from raw claims to model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.joins import one_per_key
from claimrisk.functions.keyed import keyed_uniform_sql
from claimrisk.operators import features as feat
from claimrisk.operators import profile
from claimrisk.operators.validation import quarantined_claims, validate_claims, validation_counts
from claimrisk.plans.common import claims_run_folder, claims_work_folder, records, split_valid, valid, valid_table
from claimrisk.session import publish_once
from claimrisk.schemas import CAT_COLUMNS, CONT_COLUMNS, FEATURES, INTAKE_CONT_COLUMNS
from claimrisk.sources.tables import read_table, table_path


def claims_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per claim id with its status and repeat count; writes the quarantined claims
    with their reason and the row counts, and publishes the valid claims as the shared
    table that the split and the preparation read."""
    raw = records(spark, tables_dir)
    out = out_dir or claims_run_folder(spark, tables_dir, "validation")
    report = validate_claims(raw)
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    valid_table(spark, tables_dir)
    quarantined_claims(raw).write.mode("overwrite").parquet(f"{out}/quarantined_claims")
    validation_counts(report).coalesce(1).write.mode("overwrite").json(f"{out}/counts")
    return report


def log_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid claims with the model target ln(1 + loss)."""
    return feat.log_target(valid(spark, tables_dir).select("id", "loss"))


def feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, packed features and log target of every valid claim; loss and portfolio dropped."""
    return feat.select_features(feat.log_target(valid(spark, tables_dir)))


def feature_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of each stored column, from the file's own schema."""
    return feat.feature_roles(spark.read.parquet(table_path(tables_dir, "claim_records")))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.fit_vocabulary(valid(spark, tables_dir))


def _distinct_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_key(read_table(spark, tables_dir, "claim_intake"), "intake_id")


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training codes of each distinct submission's categorical values (unseen: 0)."""
    vocab = feat.fit_vocabulary(valid_table(spark, tables_dir))
    intake = _distinct_intake(spark, tables_dir)
    packed = intake.select("intake_id", F.array(*[F.col(c) for c in CAT_COLUMNS]).alias("cat_values"))
    return feat.label_encode(packed, vocab, key="intake_id").select("intake_id", "cat_codes")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.one_hot_indicators(valid_table(spark, tables_dir))


def encoding_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = valid(spark, tables_dir)
    card = profile.cardinality(v, CAT_COLUMNS, array_col="cat_values")
    return feat.encoding_width(card)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_valid(spark, tables_dir).select("id", "u", "split")


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = split_valid(spark, tables_dir).withColumn("log_loss", F.log1p("loss"))
    return feat.split_balance(s)


def standardize_feature(spark: SparkSession, tables_dir: str, column: str = "cont1") -> DataFrame:
    s = split_valid(spark, tables_dir)
    pos = CONT_COLUMNS.index(column)
    s = s.select("id", "split", F.col("cont_values")[pos].alias(column))
    return feat.standardize(s, column, F.col("split") == "train").select("id", "split", column, f"{column}_scaled")


def align_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct submissions conformed to the training feature order (absent features as 0)."""
    return feat.align_features(_distinct_intake(spark, tables_dir), keep=["intake_id"])


def preparation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.preparation_summary(split_valid(spark, tables_dir))


def log_transform_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.log_transform_effect(valid_table(spark, tables_dir), "loss")


def prepared_folder(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the shared preparation of these inputs, written on first use."""
    return publish_once(spark, claims_work_folder(spark, tables_dir, "prepared"),
                        lambda path: _prepare(spark, tables_dir, path))


def prepared_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written model input of claims_preparation (with the stored loss), preparing it
    first if absent."""
    return spark.read.parquet(f"{prepared_folder(spark, tables_dir)}/splits")


def claims_preparation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model input per valid claim: id, split, cat_codes, cont_values, log_loss.

    Writes the splits as a folder partitioned by split, the claims left out because of their
    loss (with the reason), the vocabulary, the feature order and the preparation summary, and returns the written splits. Without
    ``out_dir`` the shared preparation of these inputs is used, written on first use.
    """
    if out_dir is None:
        return prepared_claims(spark, tables_dir).select("id", "split", "cat_codes", "cont_values", "log_loss")
    _prepare(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/splits").select("id", "split", "cat_codes", "cont_values", "log_loss")


def _prepare(spark: SparkSession, tables_dir: str, out: str) -> None:
    quarantined_claims(records(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/quarantine")
    v = valid_table(spark, tables_dir)
    vocab = feat.fit_vocabulary(v)
    vocab.write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    split = feat.train_test_split(v, "id")
    feat.preparation_summary(split).coalesce(1).write.mode("overwrite").json(f"{out}/summary")
    (spark.createDataFrame(list(enumerate(FEATURES, start=1)), "position int, feature string")
     .coalesce(1).write.mode("overwrite").parquet(f"{out}/feature_order"))
    encoded = feat.label_encode(split, vocab, key="id").select(
        "id", "split", "cat_codes", "cont_values", F.log1p("loss").alias("log_loss"), "loss")
    # Written one after the other: partitionBy would sort all the wide rows of a task to keep one file open at a time.
    for name in ("train", "test"):
        encoded.filter(F.col("split") == name).drop("split").write.mode("overwrite").parquet(f"{out}/splits/split={name}")


# Valid claims in DuckDB: one row per id, loss defined on the log scale.
VALID_CLAIMS_SQL = """
SELECT * FROM claim_records WHERE loss IS NOT NULL AND loss > -1
QUALIFY row_number() OVER (PARTITION BY id) = 1
"""

# The exact keyed split of the valid claims.
SPLIT_SQL = f"""
SELECT *, CASE WHEN row_number() OVER (ORDER BY u, id) <= ceil(count(*) OVER () / 5) THEN 'test' ELSE 'train' END
       AS split
FROM (SELECT *, {keyed_uniform_sql('split', 'id')} AS u FROM ({VALID_CLAIMS_SQL}))
"""

CLAIMS_VALIDATION_SQL = """
SELECT id, CASE WHEN max(loss) IS NOT NULL AND max(loss) > -1 THEN 'valid' ELSE 'invalid_loss' END AS status,
       (count(*) - 1)::BIGINT AS repeats, max(loss) AS loss
FROM claim_records GROUP BY id
"""

LOG_TARGET_SQL = f"SELECT id, loss, ln(1 + loss) AS log_loss FROM ({VALID_CLAIMS_SQL})"

_CONT_NULLED = ", ".join(f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END" for c in CONT_COLUMNS)
FEATURE_SELECTION_SQL = (
    "SELECT id, [" + ", ".join(CAT_COLUMNS) + "] AS cat_values, [" + _CONT_NULLED
    + "] AS cont_values, ln(1 + loss) AS log_loss FROM (" + VALID_CLAIMS_SQL + ")")

FIT_VOCABULARY_SQL = "SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)" \
    "::INTEGER AS code FROM (" + "\nUNION\n".join(
        f"SELECT '{c}' AS column_name, coalesce({c}, 'nan') AS value FROM ({VALID_CLAIMS_SQL})"
        for c in CAT_COLUMNS) + ")"

TRAIN_TEST_SPLIT_SQL = f"SELECT id, u, split FROM ({SPLIT_SQL})"

SPLIT_BALANCE_SQL = f"""
SELECT split, count(*)::BIGINT AS n_rows, count(*) / (SELECT count(*) FROM ({VALID_CLAIMS_SQL})) AS share,
       avg(ln(1 + loss)) AS label_mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(ln(1 + loss)) END AS label_std
FROM ({SPLIT_SQL}) GROUP BY split
"""

STANDARDIZE_FEATURE_SQL = f"""
WITH s AS (SELECT id, split, CASE WHEN lower(CAST(cont1 AS VARCHAR)) LIKE '%nan' THEN NULL ELSE cont1 END AS cont1 FROM ({SPLIT_SQL})),
f AS (SELECT avg(cont1) AS m, CASE WHEN stddev_pop(cont1) = 0 THEN 1.0 ELSE stddev_pop(cont1) END AS sd
      FROM s WHERE split = 'train')
SELECT id, split, cont1, (cont1 - m) / sd AS cont1_scaled FROM s, f
"""

_INTAKE_DISTINCT = "SELECT * FROM claim_intake QUALIFY row_number() OVER (PARTITION BY intake_id) = 1"
ALIGN_FEATURES_SQL = (
    "SELECT intake_id, [" + ", ".join(CAT_COLUMNS) + "] AS cat_values, ["
    + ", ".join(f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END" if c in INTAKE_CONT_COLUMNS else "0.0"
                for c in CONT_COLUMNS)
    + "] AS cont_values FROM (" + _INTAKE_DISTINCT + ")")

PREPARATION_SUMMARY_SQL = f"""
SELECT 130::BIGINT AS original_features, 130::BIGINT AS encoded_features, 116::BIGINT AS categorical_features,
       14::BIGINT AS numerical_features, 'label_encoding' AS encoding_method, 'log1p' AS target_transformation,
       count(*) FILTER (WHERE split = 'train')::BIGINT AS train_samples,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS test_samples,
       avg(ln(1 + loss)) FILTER (WHERE split = 'train') AS train_target_mean,
       stddev_samp(ln(1 + loss)) FILTER (WHERE split = 'train') AS train_target_std,
       CASE WHEN min(loss) = max(loss) THEN 0.0 ELSE skewness(loss) END AS original_target_skewness,
       CASE WHEN min(loss) = max(loss) THEN 0.0 ELSE skewness(ln(1 + loss)) END AS transformed_target_skewness
FROM ({SPLIT_SQL})
"""

LOG_TRANSFORM_EFFECT_SQL = " UNION ALL ".join(
    f"SELECT '{form}' AS form, count(x)::BIGINT AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, "
    f"stddev_samp(x) AS std, min(x) AS min, max(x) AS max, "
    f"CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0.0 ELSE skewness(x) END AS skewness "
    f"FROM (SELECT {expr} AS x FROM ({VALID_CLAIMS_SQL}))"
    for form, expr in (("raw", "loss"), ("log1p", "ln(1 + loss)")))

ENCODING_WIDTH_SQL = "SELECT 130::BIGINT AS label_columns, (14 + " + " + ".join(
    f"greatest(count(DISTINCT {c}) - 1, 0)" for c in CAT_COLUMNS) + ")::BIGINT AS onehot_columns, (14 + " + " + ".join(
    f"greatest(count(DISTINCT {c}) - 1, 0)" for c in CAT_COLUMNS) + ") / 130.0 AS ratio FROM (" + VALID_CLAIMS_SQL + ")"

ONE_HOT_ENCODE_SQL = (
    "WITH v AS (" + VALID_CLAIMS_SQL + "), "
    "u AS (SELECT id, unnest(range(1, 117)) AS pos, unnest([" + ", ".join(CAT_COLUMNS) + "]) AS level FROM v), "
    "f AS (SELECT pos, min(level) AS first_level FROM u WHERE level IS NOT NULL GROUP BY pos) "
    "SELECT id, 'cat' || u.pos AS column_name, level, 1 AS indicator FROM u JOIN f USING (pos) "
    "WHERE level IS NOT NULL AND level <> first_level")

LABEL_ENCODE_SQL = (
    "WITH vocab AS (" + FIT_VOCABULARY_SQL + "), i AS (" + _INTAKE_DISTINCT + "), "
    "u AS (SELECT intake_id, unnest(range(1, 117)) AS pos, unnest([" + ", ".join(CAT_COLUMNS) + "]) AS val FROM i) "
    "SELECT intake_id, list(coalesce(v.code, 0) ORDER BY u.pos)::INTEGER[] AS cat_codes "
    "FROM u LEFT JOIN vocab v ON v.column_name = 'cat' || u.pos AND v.value = coalesce(u.val, 'nan') "
    "GROUP BY intake_id")

FEATURE_ROLES_SQL = """
SELECT column_name, ordinal_position::INTEGER AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       CASE WHEN column_name = 'id' THEN 'key' WHEN column_name = 'loss' THEN 'target'
            WHEN column_name = 'portfolio' THEN 'group' WHEN data_type = 'VARCHAR' THEN 'categorical'
            ELSE 'numeric' END AS role
FROM information_schema.columns WHERE table_name = 'claim_records'
"""
