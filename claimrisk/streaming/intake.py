"""Streaming jobs over claim submissions landing as files.

Each job reads a folder of submission files as a stream with the declared schema, keeps
its progress in a checkpoint folder and can be stopped and restarted at any point: a
restarted query resumes from the last committed micro-batch, and its sinks are written so
that replaying a batch leaves them unchanged.

- ``land_submissions``: distinct submissions appended to a Parquet table (exactly once
  through the file sink's commit log).
- ``score_submissions_stream``: each distinct submission scored on its own with a saved
  model; one output folder per micro-batch, overwritten if the batch is replayed.
- ``payout_forecast_stream``: the newest submission of each claim in a micro-batch, scored
  and appended as one output folder; the forecast is worked out from them on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators import models as M
from claimrisk.operators.features import align_features
from claimrisk.operators.triage import current_claims, payout_forecast, tier
from claimrisk.schemas import CLAIM_INTAKE_SCHEMA
from claimrisk.session import path_exists
from claimrisk.sources.artifacts import ModelBundle
from claimrisk.sources.tables import packed_intake


def read_submissions(spark: SparkSession, source: str, glob: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Submission files under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(CLAIM_INTAKE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def distinct_submissions(stream: DataFrame) -> DataFrame:
    """Drop repeated submissions by intake_id.

    A submission can arrive at any time after others, so no watermark lets state expire: the
    state store (RocksDB, on local disk) keeps one small key for each submission seen.
    """
    return stream.dropDuplicates(["intake_id"])


def _run(query, timeout: float | None):
    """Wait until all available input is processed. After ``timeout`` seconds the query is stopped
    with an error, as its table would be incomplete; a later run resumes from its progress."""
    if not query.awaitTermination(timeout) and timeout is not None:
        query.stop()
        raise TimeoutError(f"the stream had not processed all its input after {timeout} seconds")
    exc = query.exception()
    if exc is not None:
        raise exc


def land_submissions(spark: SparkSession, source: str, sink: str, checkpoint: str, glob: str | None = None,
                     files_per_batch: int | None = None, timeout: float | None = None) -> DataFrame:
    """Append every distinct submission, packed, to the Parquet table ``sink`` and return it."""
    stream = distinct_submissions(read_submissions(spark, source, glob, files_per_batch))
    q = (packed_intake(stream).writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    _run(q, timeout)
    return spark.read.schema(packed_intake(stream).schema).parquet(sink)


def score_submissions_stream(spark: SparkSession, bundle: ModelBundle, source: str, sink: str, checkpoint: str,
                             glob: str | None = None, files_per_batch: int | None = None,
                             timeout: float | None = None) -> DataFrame:
    """Score each distinct submission once with ``bundle``; returns the scored table."""
    stream = distinct_submissions(read_submissions(spark, source, glob, files_per_batch))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        aligned = align_features(batch, keep=["intake_id", "claim_id", "received_at"])
        scored = M.score_raw_claims(bundle.model, bundle.vocabulary, aligned, key="intake_id",
                                    keep=["intake_id", "claim_id", "received_at"], order=bundle.feature_order)
        (scored.withColumn("tier", tier(F.col("pred")))
         .write.mode("overwrite").parquet(f"{sink}/batch={batch_id:09d}"))

    q = (stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q, timeout)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "intake_id bigint, claim_id bigint, received_at timestamp, "
                                         "pred_log double, pred double, tier string")
    return spark.read.parquet(sink).select("intake_id", "claim_id", "received_at", "pred_log", "pred", "tier")


def payout_forecast_stream(spark: SparkSession, bundle: ModelBundle, source: str, sink: str, checkpoint: str,
                           glob: str | None = None, files_per_batch: int | None = None,
                           timeout: float | None = None) -> DataFrame:
    """Keep the pending-payout forecast per portfolio and month of report current as
    submissions stream in; corrections replace their claim's earlier state.

    A batch is encoded and scored as a table of its own, because a large vocabulary is applied
    with joins and groups that a stream does not allow.
    """
    keep = ["claim_id", "intake_id", "received_at", "reported_at", "portfolio", "status"]

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        newest = current_claims(batch, with_count=False)
        scored = M.score_raw_claims(bundle.model, bundle.vocabulary, align_features(newest, keep=keep),
                                    key="intake_id", keep=keep, order=bundle.feature_order)
        scored.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:09d}")

    q = (read_submissions(spark, source, glob, files_per_batch).writeStream.foreachBatch(score_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q, timeout)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "portfolio string, month date, n_claims bigint, expected_payout double")
    return payout_forecast(current_claims(spark.read.parquet(sink).drop("batch"), with_count=False))
