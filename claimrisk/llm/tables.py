"""Joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables of up to so many (narrow) rows are sent to every executor.
BROADCAST_ROWS = 1_000_000


def small_side(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if a count shows that it is small enough; else Spark shuffles.

    Meant for tables that are stored or checkpointed, so that counting costs nothing.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
