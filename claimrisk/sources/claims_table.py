"""The current state of new claims, kept as a log of submissions that is merged when it is read.

A batch only writes its own rows, below ``log/``. Compaction folds the log into a base of one row per
claim and the submissions seen so far, and then names that base, with the batches it holds, in a new
file below ``states/``. The state with the highest number counts. Each can be created only once, so
readers and writers never see half a compaction, and nothing is renamed, replaced or removed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators.triage import current_claims
from claimrisk.session import hadoop_path
from claimrisk.sources.tables import packed_intake


@dataclass
class _State:
    number: int
    base: str | None
    batches: set[str]


def _names(spark: SparkSession, folder: str) -> list[str]:
    _, path, fs = hadoop_path(spark, folder)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []


def _state(spark: SparkSession, table: str) -> _State:
    """The latest state that was written to its end."""
    for name in reversed(_names(spark, f"{table}/states")):
        _, path, fs = hadoop_path(spark, f"{table}/states/{name}")
        stream = fs.open(path)
        text = bytes(stream.readAllBytes()).decode()
        stream.close()
        if text.endswith("\n"):
            return _State(int(name), **{k: set(v) if k == "batches" else v for k, v in json.loads(text).items()})
    return _State(0, None, set())


def _logged(spark: SparkSession, table: str) -> list[str]:
    """Batches that were written to their end."""
    def whole(name):
        _, path, fs = hadoop_path(spark, f"{table}/log/{name}/_SUCCESS")
        return fs.exists(path)
    return [name for name in _names(spark, f"{table}/log") if whole(name)]


def merge_submissions(spark: SparkSession, table: str, batch: DataFrame, name: str | None = None) -> None:
    """Add a batch of raw submissions to the table, which is created when absent.

    Batches may come in any order, and merging one again changes nothing. One with the ``name`` of a
    batch in the log isn't even written.
    """
    name = name or uuid.uuid4().hex
    if name not in _logged(spark, table):
        packed_intake(batch).dropDuplicates(["intake_id"]).write.mode("overwrite").parquet(f"{table}/log/{name}")


def _merged(spark: SparkSession, table: str, state: _State, batches: list[str]) -> tuple[DataFrame, DataFrame]:
    """The newest submission of each claim, and all distinct (claim_id, intake_id)."""
    rows = [spark.read.parquet(f"{table}/log/{b}") for b in batches if b not in state.batches]
    seen = [r.select("claim_id", "intake_id") for r in rows]
    if state.base:
        rows.append(spark.read.parquet(f"{table}/{state.base}/current"))
        seen.append(spark.read.parquet(f"{table}/{state.base}/seen"))
    if not rows:
        raise FileNotFoundError(f"no submissions were merged into {table}")
    return current_claims(reduce(DataFrame.unionByName, rows), with_count=False), reduce(DataFrame.unionByName, seen).distinct()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """One row per claim: its newest submission (latest received_at, ties to the larger intake_id),
    and submission_count, the distinct submissions merged so far."""
    newest, seen = _merged(spark, table, _state(spark, table), _logged(spark, table))
    return newest.join(seen.groupBy("claim_id").agg(F.count(F.lit(1)).alias("submission_count")), "claim_id")


def compact(spark: SparkSession, table: str) -> None:
    """Fold all batches merged so far into a new base, so that reading needn't merge them again."""
    state, batches = _state(spark, table), _logged(spark, table)
    if set(batches) <= state.batches:
        return
    base = f"base/{uuid.uuid4().hex}"
    newest, seen = _merged(spark, table, state, batches)
    newest.write.parquet(f"{table}/{base}/current")
    seen.write.parquet(f"{table}/{base}/seen")
    _, path, fs = hadoop_path(spark, f"{table}/states/{state.number + 1:09d}")
    try:
        out = fs.create(path, False)
    except Py4JJavaError:
        if not fs.exists(path):
            raise
        return  # another compaction was first; this one's base stays unused
    out.write(bytearray((json.dumps({"base": base, "batches": sorted(state.batches | set(batches))}) + "\n").encode()))
    out.close()
