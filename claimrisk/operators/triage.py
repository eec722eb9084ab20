"""Claim triage on predicted severity: routing tiers, weekly work queues and expected payouts,
plus the current state of claims from their submissions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOW, HIGH = 2000.0, 10000.0
PENDING_STATUSES = ("OPEN", "PENDING")
# Handling by tier: (tier, adjuster level, queue).
ROUTING = [("low", "junior", "standard"), ("medium", "mid", "priority"), ("high", "senior", "expedited")]


def tier(pred: Column, low: float = LOW, high: float = HIGH) -> Column:
    """'low' below ``low``, 'high' above ``high``, else 'medium' (both bounds are medium)."""
    return F.when(pred < low, "low").when(pred > high, "high").otherwise("medium")


def route_claims(scored: DataFrame, key: str = "claim_id", low: float = LOW, high: float = HIGH) -> DataFrame:
    """Per claim: pred, tier, adjuster level and queue."""
    t = tier(F.col("pred"), low, high)
    adjuster = F.create_map(*[F.lit(x) for tr, adj, _ in ROUTING for x in (tr, adj)])
    queue = F.create_map(*[F.lit(x) for tr, _, q in ROUTING for x in (tr, q)])
    return scored.select(key, "pred", t.alias("tier")).select(
        key, "pred", "tier", F.element_at(adjuster, F.col("tier")).alias("adjuster"),
        F.element_at(queue, F.col("tier")).alias("queue"))


def current_claims(submissions: DataFrame, key: str = "claim_id", columns: Sequence[str] | None = None,
                   with_count: bool = True) -> DataFrame:
    """The newest submission of each claim: latest received_at, ties to the larger intake_id.

    Computed as an aggregation (max_by with partial aggregation per task), so a claim with
    very many submissions never has to sit in one task. Exact repeats change nothing.
    """
    columns = [c for c in (columns or submissions.columns) if c != key]
    order = F.struct("received_at", "intake_id")
    aggs = [F.max_by(F.struct(*columns), order).alias("_s")]
    if with_count:
        aggs.append(F.count_distinct("intake_id").alias("submission_count"))
    out = submissions.groupBy(key).agg(*aggs).select(key, "_s.*", *(["submission_count"] if with_count else []))
    return out


def utc_date(ts: str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def week_start(ts: str) -> Column:
    """Monday of the ISO week of the UTC date of ``ts``."""
    d = utc_date(ts)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def month_start(ts: str) -> Column:
    return F.trunc(utc_date(ts), "month")


def is_pending(status: str = "status") -> Column:
    return F.col(status).isin(*PENDING_STATUSES) & F.col(status).isNotNull()


def priority_queue(scored_current: DataFrame, k: int = 100, key: str = "claim_id") -> DataFrame:
    """Per week of report: the k pending claims with the largest pred, ties to the smaller key.

    ``row_number() <= k`` lets Spark cut each task's rows to the top k per week before the
    shuffle (window group limit), so a busy week never gathers all its claims in one task.
    """
    p = scored_current.filter(is_pending()).withColumn("week_start", week_start("reported_at"))
    w = Window.partitionBy("week_start").orderBy(F.col("pred").desc(), F.col(key).asc())
    return (p.select("week_start", key, "portfolio", "pred", F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= k)
            .select("week_start", F.col("rank").cast("int"), key, "portfolio", "pred"))


def payout_forecast(scored_current: DataFrame) -> DataFrame:
    """Pending claims reserved at their prediction, summed per portfolio and month of report."""
    p = scored_current.filter(is_pending())
    return (p.groupBy("portfolio", month_start("reported_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_claims"), F.sum("pred").alias("expected_payout")))
