"""Reading the claim tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.schemas import CAT_COLUMNS, CONT_COLUMNS, INTAKE_CONT_COLUMNS, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when one is known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def nan_to_null(col: Column | str) -> Column:
    """NaN read as NULL; other values unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def cat_values(columns=CAT_COLUMNS) -> Column:
    """The categorical features packed into one array, text verbatim."""
    return F.array(*[F.col(c) for c in columns]).alias("cat_values")


def cont_values(columns=CONT_COLUMNS, nan_as_null: bool = False) -> Column:
    """The numeric features packed into one array, NaN kept or read as NULL."""
    cols = [nan_to_null(c) if nan_as_null else F.col(c) for c in columns]
    return F.array(*cols).alias("cont_values")


def packed_claims(df: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """Claim records as (id, portfolio, cat_values, cont_values, loss).

    Packing the 130 features into two arrays keeps later plans narrow, so projections
    stay inside whole-stage code generation (which stops above 100 fields).
    """
    return df.select("id", "portfolio", cat_values(), cont_values(nan_as_null=nan_as_null), "loss")


def packed_intake(df: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """Submissions with their features packed: cat_values (116) and cont_values (12 fed columns)."""
    return df.select(
        "intake_id", "claim_id", "portfolio", "reported_at", "received_at", "status", "channel", "note",
        cat_values(), cont_values(INTAKE_CONT_COLUMNS, nan_as_null=nan_as_null),
    )
