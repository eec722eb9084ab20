"""Joins on grouping columns, in which NULL is a group like any other."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir

# Repeated keys up to this many are sent to every executor.
BROADCAST_KEYS = 1_000_000


def join_groups(left: DataFrame, right: DataFrame, by: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the columns ``by``, matching NULL with NULL; the result has them once, from ``left``.

    ``how`` is inner, left or left_semi.
    """
    by = [by] if isinstance(by, str) else list(by)
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in by})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in by])
    return left.join(renamed, same, how).drop(*[f"_right_{c}" for c in by])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row of each value of ``key``, NULL being a value like any other.

    Keys are counted first. Only rows whose key repeats are then shuffled and sorted; all others,
    usually nearly the whole table, stay where they are, so a task that reads many wide rows needn't
    hold them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    repeated = (df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select("_repeated").checkpoint())
    n = repeated.count()
    if n == 0:
        return df
    if n <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").dropDuplicates([key]))
