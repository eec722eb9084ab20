"""Feature preparation: log target, roles, category vocabulary, label and one-hot
encoding, the exact seeded train/test split, scaling and feature alignment.

Claims travel in packed form (id, cat_values array<string>, cont_values array<double>,
...), so every encoding is a single narrow projection over two arrays instead of a
chain of 130 column rewrites.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk.functions.joins import join_groups
from claimrisk.functions.keyed import DEFAULT_SEED, keyed_uniform
from claimrisk.functions.stats import finite, skewness_corrected
from claimrisk.schemas import CAT_COLUMNS, CONT_COLUMNS

MISSING_LEVEL = "nan"
# Vocabularies up to this many entries are inlined into the plan as literal maps;
# larger ones are applied with a join.
INLINE_VOCABULARY_LIMIT = 200_000
LEVELS_PER_BUCKET = 16


def log_target(df: DataFrame, col: str = "loss", out: str = "log_loss") -> DataFrame:
    """Adds ``out`` = ln(1 + col)."""
    return df.withColumn(out, F.log1p(col))


def inverse_target(col: str | Column) -> Column:
    """exp(x) - 1, with no bias correction and no floor at zero."""
    return F.expm1(col)


def select_features(packed: DataFrame, key: str | None = "id", target: str = "log_loss") -> DataFrame:
    """Key (when present), the packed features and the target; drops loss and portfolio."""
    cols = ([key] if key and key in packed.columns else []) + ["cat_values", "cont_values", target]
    return packed.select(*cols)


def feature_roles(df: DataFrame, key: str = "id", target: str = "loss", group: str = "portfolio") -> DataFrame:
    """One row per column: 1-based position, SQL type name and role from the stored type."""
    rows = []
    for pos, field in enumerate(df.schema.fields, start=1):
        if field.name == key:
            role = "key"
        elif field.name == target:
            role = "target"
        elif field.name == group:
            role = "group"
        elif isinstance(field.dataType, T.StringType):
            role = "categorical"
        elif isinstance(field.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "other"
        rows.append((field.name, pos, field.dataType.simpleString(), role))
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string, role string")


def fit_vocabulary(packed: DataFrame, columns: Sequence[str] = CAT_COLUMNS,
                   array_col: str = "cat_values") -> DataFrame:
    """(column_name, value, code): each column's distinct values, NULL read as 'nan', numbered
    0..k-1 in code-point order (UTF-8 byte order is code-point order)."""
    names = F.array(*[F.lit(c) for c in columns])
    pairs = (packed.select(F.posexplode(array_col).alias("pos", "value"))
             .select(F.element_at(names, F.col("pos") + 1).alias("column_name"),
                     F.coalesce("value", F.lit(MISSING_LEVEL)).alias("value"))
             .distinct())
    w = Window.partitionBy("column_name").orderBy("value")
    return pairs.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def _inline_maps(vocab: DataFrame, columns: Sequence[str]) -> dict[str, tuple[Column, int]] | None:
    """Per column a literal array of small maps, one for each hash bucket of its values, and the
    number of buckets; None when the vocabulary is too large to inline. A map lookup walks all
    its entries, so buckets keep it equally fast for columns with few and with very many levels."""
    if vocab.count() > INLINE_VOCABULARY_LIMIT:
        return None
    levels: dict[str, list] = {c: [] for c in columns}
    for row in vocab.select("column_name", "value", "code", F.xxhash64("value").alias("hash")).collect():
        if row["column_name"] in levels:
            levels[row["column_name"]].append(row)
    out = {}
    for c, rows in levels.items():
        buckets: list[dict[str, int]] = [{} for _ in range(1 + len(rows) // LEVELS_PER_BUCKET)]
        for row in rows:
            buckets[row["hash"] % len(buckets)][row["value"]] = int(row["code"])
        out[c] = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>"), len(buckets)
    return out


def label_encode(df: DataFrame, vocab: DataFrame, key: str, columns: Sequence[str] = CAT_COLUMNS,
                 array_col: str = "cat_values", out: str = "cat_codes", unseen: int = 0,
                 present: Sequence[str] | None = None) -> DataFrame:
    """Replaces the packed categorical values with their vocabulary codes.

    NULL looks up the level 'nan'; a value (or 'nan') missing from the column's vocabulary
    gets ``unseen``. Columns listed in ``columns`` but not in ``present`` (absent from the
    input) get ``unseen`` too. Text is compared verbatim. ``array_col`` is replaced by
    ``out``.
    """
    present = list(columns if present is None else present)
    maps = _inline_maps(vocab, columns)
    if maps is not None:
        elems = []
        pos = {c: i for i, c in enumerate(present)}
        for c in columns:
            if c in pos:
                v = F.coalesce(F.element_at(array_col, pos[c] + 1), F.lit(MISSING_LEVEL))
                buckets, n = maps[c]
                bucket = F.element_at(buckets, (F.pmod(F.xxhash64(v), F.lit(n)) + 1).cast("int")) if n > 1 \
                    else F.element_at(buckets, 1)
                elems.append(F.coalesce(F.try_element_at(bucket, v), F.lit(unseen)))
            else:
                elems.append(F.lit(unseen))
        return df.withColumn(out, F.array(*elems).cast("array<int>")).drop(array_col)
    return _label_encode_by_join(df, vocab, key, columns, array_col, out, unseen, present)


def _label_encode_by_join(df, vocab, key, columns, array_col, out, unseen, present) -> DataFrame:
    """Join form for vocabularies too large to inline: explode, join on (column, value), regroup.

    Rows are regrouped by key and a hash of their values, so that rows which share a key but
    not their values keep their own codes."""
    df = df.withColumn("_values", F.xxhash64(array_col))
    names = F.array(*[F.lit(c) for c in present])
    exploded = (df.dropDuplicates([key, "_values"]).select(key, "_values", F.posexplode(array_col).alias("pos", "value"))
                .select(key, "_values", F.element_at(names, F.col("pos") + 1).alias("column_name"),
                        F.coalesce("value", F.lit(MISSING_LEVEL)).alias("value")))
    coded = (exploded.join(vocab, on=["column_name", "value"], how="left")
             .groupBy(key, "_values").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "code"))).alias("_m")))
    codes = F.array(*[F.coalesce(F.try_element_at(F.col("_m"), F.lit(c)), F.lit(unseen)) for c in columns])
    return (join_groups(df.drop(array_col), coded, [key, "_values"], "left")
            .withColumn(out, codes.cast("array<int>")).drop("_m", "_values"))


def first_levels(packed: DataFrame, columns: Sequence[str] = CAT_COLUMNS, array_col: str = "cat_values") -> DataFrame:
    """(column_name, first_level): the smallest non-NULL value of each column."""
    names = F.array(*[F.lit(c) for c in columns])
    return (packed.select(F.posexplode(array_col).alias("pos", "value"))
            .filter(F.col("value").isNotNull())
            .groupBy("pos").agg(F.min("value").alias("first_level"))
            .select(F.element_at(names, F.col("pos") + 1).alias("column_name"), "first_level"))


def one_hot_indicators(packed: DataFrame, key: str = "id", columns: Sequence[str] = CAT_COLUMNS,
                       array_col: str = "cat_values") -> DataFrame:
    """Sparse one-hot with the first sorted level dropped: (key, column_name, level, indicator=1)
    for every non-NULL value that is not its column's first level."""
    firsts = {r["column_name"]: r["first_level"] for r in first_levels(packed, columns, array_col).collect()}
    first_arr = F.array(*[F.lit(firsts.get(c)).cast("string") for c in columns])
    names = F.array(*[F.lit(c) for c in columns])
    return (packed.select(key, F.posexplode(array_col).alias("pos", "level"))
            .filter(F.col("level").isNotNull() & (F.col("level") != F.element_at(first_arr, F.col("pos") + 1)))
            .select(key, F.element_at(names, F.col("pos") + 1).alias("column_name"), "level",
                    F.lit(1).alias("indicator")))


def encoding_width(card: DataFrame, n_numeric: int = len(CONT_COLUMNS)) -> DataFrame:
    """Column counts of label and one-hot (first level dropped) encoding, from the cardinalities."""
    return card.agg(
        (F.count(F.lit(1)) + F.lit(n_numeric)).cast("bigint").alias("label_columns"),
        (F.sum(F.greatest(F.col("n_distinct") - 1, F.lit(0))) + F.lit(n_numeric)).cast("bigint").alias("onehot_columns"),
    ).withColumn("ratio", F.col("onehot_columns") / F.col("label_columns"))


def exact_test_count(n: int, test: float) -> int:
    """ceil(test * n) in exact rational arithmetic."""
    frac = Fraction(str(test))
    return -((-n * frac.numerator) // frac.denominator)


def train_test_split(df: DataFrame, key: str = "id", test: float = 0.2, seed: int = DEFAULT_SEED,
                     tag: str = "split", buckets: int = 1 << 16) -> DataFrame:
    """Adds u (the keyed uniform of the key) and split: exactly ceil(test*n) rows with the
    smallest (u, key) are 'test', the rest 'train'.

    The cut is found without sorting the table: rows are counted per u-bucket (u is
    uniform, so buckets are even), and only the one bucket holding the cut is ordered.
    The split itself is then a projection.
    """
    with_u = df.withColumn("u", keyed_uniform(tag, key, seed=seed))
    bucket = F.floor(F.col("u") * F.lit(float(buckets))).cast("int")
    counts = sorted((r[0], r[1]) for r in with_u.groupBy(bucket.alias("b")).count().collect())
    n = sum(c for _, c in counts)
    k = exact_test_count(n, test)
    if k == 0:
        return with_u.withColumn("split", F.lit("train"))
    if k >= n:
        return with_u.withColumn("split", F.lit("test"))
    seen = 0
    for b, c in counts:
        if seen + c >= k:
            cut_bucket, rank = b, k - seen
            break
        seen += c
    cut = (with_u.filter(bucket == cut_bucket).select("u", key)
           .orderBy("u", key).offset(rank - 1).limit(1).collect()[0])
    is_test = (F.col("u") < F.lit(cut["u"])) | ((F.col("u") == F.lit(cut["u"])) & (F.col(key) <= F.lit(cut[key])))
    return with_u.withColumn("split", F.when(is_test, "test").otherwise("train"))


def split_balance(df: DataFrame, label: str = "log_loss", split: str = "split") -> DataFrame:
    """Rows, share of all rows, label mean and sample std per split."""
    total = df.select(F.count(F.lit(1))).scalar()
    per = df.groupBy(split).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(label).alias("label_mean"),
                                F.when(F.count(label) >= 2, F.stddev_samp(label)).alias("label_std"))
    return per.select(split, "n_rows", (F.col("n_rows") / total).alias("share"), "label_mean", "label_std")


def standardize(df: DataFrame, col: str, fit_on: Column) -> DataFrame:
    """Adds ``<col>_scaled`` = (x - mean)/std with mean and population std fitted on the rows
    where ``fit_on`` holds (finite values only); std 0 divides by 1."""
    v = F.when(fit_on & finite(col), F.col(col))
    stats = df.agg(F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"))
    mean = stats.select("mean").scalar()
    std = stats.select(F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))).scalar()
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    return df.withColumn(col, x).withColumn(f"{col}_scaled", (F.col(col) - mean) / std)


def aligned_feature_columns(df: DataFrame, cat_names: Sequence[str] = CAT_COLUMNS,
                            cont_names: Sequence[str] = CONT_COLUMNS, fill=0) -> tuple[Column, Column]:
    """The training feature list packed from a flat table: (cat_values, cont_values).

    Absent features become ``fill`` (as text for categoricals), extra columns are left out,
    and training order is restored. NaN numerics are read as NULL.
    """
    present = set(df.columns)
    cats = [F.col(c) if c in present else F.lit(str(fill)) for c in cat_names]
    conts = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) if c in present
             else F.lit(float(fill)) for c in cont_names]
    return F.array(*cats).alias("cat_values"), F.array(*conts).alias("cont_values")


def align_features(df: DataFrame, keep: Sequence[str] = (), cat_names: Sequence[str] = CAT_COLUMNS,
                   cont_names: Sequence[str] = CONT_COLUMNS, fill=0) -> DataFrame:
    """``keep`` columns plus the aligned, packed features (see aligned_feature_columns)."""
    return df.select(*keep, *aligned_feature_columns(df, cat_names, cont_names, fill))


def preparation_summary(split_claims: DataFrame, loss: str = "loss", n_categorical: int = len(CAT_COLUMNS),
                        n_numeric: int = len(CONT_COLUMNS)) -> DataFrame:
    """One row recording the preparation: feature counts, methods, split sizes, train target
    mean and sample std, and target skewness before and after ln(1 + loss)."""
    lg = F.log1p(loss)
    train_lg = F.when(F.col("split") == "train", lg)
    return split_claims.agg(
        F.lit(n_categorical + n_numeric).cast("bigint").alias("original_features"),
        F.lit(n_categorical + n_numeric).cast("bigint").alias("encoded_features"),
        F.lit(n_categorical).cast("bigint").alias("categorical_features"),
        F.lit(n_numeric).cast("bigint").alias("numerical_features"),
        F.lit("label_encoding").alias("encoding_method"),
        F.lit("log1p").alias("target_transformation"),
        F.count_if(F.col("split") == "train").alias("train_samples"),
        F.count_if(F.col("split") == "test").alias("test_samples"),
        F.avg(train_lg).alias("train_target_mean"),
        F.stddev_samp(train_lg).alias("train_target_std"),
        skewness_corrected(F.col(loss)).alias("original_target_skewness"),
        skewness_corrected(lg).alias("transformed_target_skewness"),
    )
