"""Declared schemas and column lists of the claim tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "id"
TARGET = "loss"
LOG_TARGET = "log_loss"
GROUP = "portfolio"

# Categorical features cat1..cat116 and numeric features cont1..cont14, in feature order.
CAT_COLUMNS = [f"cat{i}" for i in range(1, 117)]
CONT_COLUMNS = [f"cont{i}" for i in range(1, 15)]
FEATURES = CAT_COLUMNS + CONT_COLUMNS

# The submission feed lacks cont3 and cont9.
INTAKE_CONT_COLUMNS = [c for c in CONT_COLUMNS if c not in ("cont3", "cont9")]

# Numeric columns profiled by the summaries (the key is not a measure).
NUMERIC_PROFILE_COLUMNS = CONT_COLUMNS + [TARGET]


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


CLAIM_RECORDS_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType(), True), T.StructField(GROUP, T.StringType(), True)]
    + _fields(CAT_COLUMNS, T.StringType())
    + _fields(CONT_COLUMNS, T.DoubleType())
    + [T.StructField(TARGET, T.DoubleType(), True)]
)

CLAIM_INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("intake_id", T.LongType(), True),
        T.StructField("claim_id", T.LongType(), True),
        T.StructField("portfolio", T.StringType(), True),
        T.StructField("reported_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
    ]
    + _fields(CAT_COLUMNS, T.StringType())
    + _fields(INTAKE_CONT_COLUMNS, T.DoubleType())
)

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("split", T.StringType(), True),
    T.StructField("actual", T.DoubleType(), True),
    T.StructField("pred_log", T.DoubleType(), True),
])

LOSS_DRAWS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("trial", T.LongType(), True),
    T.StructField("claim_id", T.LongType(), True),
    T.StructField("loss", T.DoubleType(), True),
])

PORTFOLIOS_SCHEMA = T.StructType([
    T.StructField("portfolio", T.StringType(), True),
    T.StructField("portfolio_name", T.StringType(), True),
    T.StructField("line_of_business", T.StringType(), True),
    T.StructField("annual_claims", T.LongType(), True),
    T.StructField("inception_year", T.IntegerType(), True),
])

TABLE_SCHEMAS = {
    "claim_records": CLAIM_RECORDS_SCHEMA,
    "claim_intake": CLAIM_INTAKE_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "loss_draws": LOSS_DRAWS_SCHEMA,
    "portfolios": PORTFOLIOS_SCHEMA,
}
