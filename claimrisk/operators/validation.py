"""Validation of raw claims: one row per claim id, repeats counted, invalid losses quarantined.

A loss can be modelled on the log scale only when ln(1 + loss) exists: NULL losses and
losses at or below -1 are quarantined. Rows sharing an id are exact copies of one
claim, so keeping any one of them is keeping the claim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.joins import one_per_key
from claimrisk.sources.tables import packed_claims


def loss_is_valid(loss: str = "loss") -> Column:
    return F.col(loss).isNotNull() & (F.col(loss) > -1)


def validate_claims(records: DataFrame, key: str = "id", loss: str = "loss") -> DataFrame:
    """One row per distinct id: status ('valid' or 'invalid_loss'), repeats, loss as stored."""
    per_id = records.groupBy(key).agg(
        (F.count(F.lit(1)) - 1).alias("repeats"),
        F.first(loss, ignorenulls=True).alias(loss),
    )
    status = F.when(loss_is_valid(loss), "valid").otherwise("invalid_loss")
    return per_id.select(key, status.alias("status"), "repeats", loss)


def valid_claims(records: DataFrame) -> DataFrame:
    """Valid claims in packed form, one row per id, NaN features read as NULL.

    Columns: id, portfolio, cat_values (116), cont_values (14), loss.
    """
    return one_per_key(packed_claims(records.filter(loss_is_valid()), nan_as_null=True), "id")


def quarantined_claims(records: DataFrame) -> DataFrame:
    """Claims whose loss cannot be log-transformed, one row per id, with the reason."""
    reason = F.when(F.col("loss").isNull(), "loss_missing").otherwise("loss_at_or_below_minus_one")
    return one_per_key(packed_claims(records.filter(~loss_is_valid()), nan_as_null=True), "id").withColumn("reason", reason)


def validation_counts(report: DataFrame) -> DataFrame:
    """One row: stored rows, distinct claims, repeats, valid and quarantined claims."""
    return report.agg(
        (F.sum("repeats") + F.count(F.lit(1))).alias("stored_rows"),
        F.count(F.lit(1)).alias("claims"),
        F.sum("repeats").alias("repeats"),
        F.count_if(F.col("status") == "valid").alias("valid_claims"),
        F.count_if(F.col("status") != "valid").alias("quarantined_claims"),
    )
