"""Round trips through files: raw claims as CSV, and model metrics as nested JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators import evaluate as E
from claimrisk.plans.common import claims_run_folder, records, score_errors
from claimrisk.schemas import CAT_COLUMNS, CLAIM_RECORDS_SCHEMA, CONT_COLUMNS
from claimrisk.session import fresh_folder, input_fingerprint
from claimrisk.sources import reports
from claimrisk.sources.csv import read_csv, write_csv
from claimrisk.sources.tables import packed_claims, table_path


def claims_csv_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every stored claim row to a CSV folder with a header (replacing it) and read
    it back with the declared schema; returns the rows read back, features packed."""
    folder = folder or claims_run_folder(spark, tables_dir, "csv", "claim_records")
    write_csv(records(spark, tables_dir), folder)
    return packed_claims(read_csv(spark, folder, CLAIM_RECORDS_SCHEMA))


def metrics_report_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write one indented JSON metrics report per model and read all reports back as
    (model, section, metric, value) rows."""
    tag = input_fingerprint(spark, table_path(tables_dir, "model_scores"))
    folder = folder or fresh_folder(spark, "reports", tag, "model_metrics")
    metrics = E.regression_metrics(score_errors(spark, tables_dir))
    reports.write_reports(reports.model_reports(metrics, E.generalization_gap(metrics)), folder, "model")
    back = reports.read_reports(spark, folder, reports.MODEL_REPORT_SCHEMA)
    return reports.flatten_model_reports(back)


CLAIMS_CSV_ROUNDTRIP_SQL = (
    "SELECT id, portfolio, [" + ", ".join(CAT_COLUMNS) + "] AS cat_values, [" + ", ".join(CONT_COLUMNS)
    + "] AS cont_values, loss FROM claim_records")
