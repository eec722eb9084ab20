"""Streaming jobs over the claim_intake table of a tables folder.

The table file is read as the stream source; the query runs until everything available
has been processed and stops. Sinks and checkpoints live below the shared work folder,
so running a job again resumes from its committed progress and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.plans.training import boosted_bundle, linear_bundle
from claimrisk.schemas import CAT_COLUMNS, INTAKE_CONT_COLUMNS
from claimrisk.session import source_tag, work_folder
from claimrisk.sources.tables import table_path
from claimrisk.streaming import intake as S

_GLOB = "claim_intake.parquet"


def _source(spark, tables_dir):
    """(folder, file filter) to stream claim_intake from: a single file is picked out of the
    tables folder; a folder of part files is streamed as it is."""
    path = table_path(tables_dir, "claim_intake")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return tables_dir, _GLOB


def _folder(spark, tables_dir, name):
    """One folder per source path and job: it stays the same when files arrive, so that a job started
    again reads only those. A file replaced in place is not read again."""
    return work_folder(spark, "streams", source_tag(spark, table_path(tables_dir, "claim_intake")), name)


def intake_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct submission landed exactly once in a table."""
    base = _folder(spark, tables_dir, "landed")
    source, glob = _source(spark, tables_dir)
    return S.land_submissions(spark, source, f"{base}/table", f"{base}/checkpoint", glob=glob).select(
        "intake_id", "claim_id", "portfolio", "reported_at", "received_at", "status", "channel", "note",
        "cat_values", "cont_values")


def intake_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct submission scored once with the saved boosted model."""
    base = _folder(spark, tables_dir, "scored")
    source, glob = _source(spark, tables_dir)
    return S.score_submissions_stream(spark, boosted_bundle(spark, tables_dir), source, f"{base}/table",
                                      f"{base}/checkpoint", glob=glob)


def payout_forecast_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending-payout forecast kept current from the submission stream (linear model)."""
    base = _folder(spark, tables_dir, "payout_submissions")
    source, glob = _source(spark, tables_dir)
    return S.payout_forecast_stream(spark, linear_bundle(spark, tables_dir), source, f"{base}/table",
                                    f"{base}/checkpoint", glob=glob)


# Every distinct submission as stored, features packed.
INTAKE_DEDUP_STREAM_SQL = (
    "SELECT intake_id, claim_id, portfolio, reported_at, received_at, status, channel, note, ["
    + ", ".join(CAT_COLUMNS) + "] AS cat_values, [" + ", ".join(INTAKE_CONT_COLUMNS)
    + "] AS cont_values FROM claim_intake QUALIFY row_number() OVER (PARTITION BY intake_id) = 1")
