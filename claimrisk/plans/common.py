"""Shared inputs of the jobs: claim tables, valid claims, the split and work folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators.evaluate import prediction_errors
from claimrisk.operators.features import train_test_split
from claimrisk.operators.validation import valid_claims
from claimrisk.session import fresh_folder, input_fingerprint, publish_once, work_folder
from claimrisk.sources.tables import read_table, table_path


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "claim_records")


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_claims(records(spark, tables_dir))


def valid_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid claims, written once per set of inputs and read back.

    Jobs that scan the valid claims several times (the split counts, finds its cut and
    projects; preparation also fits the vocabulary) then deduplicate the raw table once
    instead of once per pass.
    """
    folder = claims_work_folder(spark, tables_dir, "valid_claims")
    return spark.read.parquet(publish_once(
        spark, folder, lambda path: valid(spark, tables_dir).write.parquet(path)))


def split_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid packed claims with u and split (exact 80/20 by keyed uniform)."""
    return train_test_split(valid_table(spark, tables_dir), "id")


def score_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score set of model_scores with dollar predictions and errors."""
    return prediction_errors(read_table(spark, tables_dir, "model_scores"))


def claims_work_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Work folder for outputs derived from this folder's claim_records (cached artifacts)."""
    tag = input_fingerprint(spark, table_path(tables_dir, "claim_records"))
    return work_folder(spark, "claims", tag, *parts)


def claims_run_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A fresh folder for the outputs of one run of a job on this folder's claims."""
    tag = input_fingerprint(spark, table_path(tables_dir, "claim_records"))
    return fresh_folder(spark, "claims", tag, *parts)
