"""Development of paid losses and of case reserves for claims already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.operators.triage import current_claims, is_pending, month_start


def loss_triangle(submissions: DataFrame, payments: DataFrame) -> DataFrame:
    """(report_month, age, n_claims, paid, cumulative_paid): payments by months since the report.

    A claim counts in the month in which its current state says it was reported. Payments are
    counted once each and only for known claims; those made before the report have age 0. Every
    month has all ages up to the latest month in the data, also without payments.
    """
    claims = (current_claims(submissions, columns=["intake_id", "received_at", "reported_at"], with_count=False)
              .select("claim_id", month_start("reported_at").alias("report_month")))
    paid = payments.dropDuplicates(["payment_id"]).select("claim_id", month_start("paid_at").alias("paid_month"),
                                                          F.col("amount").cast("decimal(18,2)").alias("amount"))
    months = claims.groupBy("report_month").agg(F.count(F.lit(1)).alias("n_claims"))
    latest = (months.select(F.col("report_month").alias("month")).unionByName(paid.select(F.col("paid_month").alias("month")))
              .agg(F.max("month")))
    between = lambda late, early: F.months_between(late, early).cast("int")
    grid = months.select("report_month", "n_claims", F.explode(F.sequence(
        F.lit(0), between(latest.scalar(), F.col("report_month")))).alias("age"))
    sums = (paid.join(claims, "claim_id")
            .groupBy("report_month", F.greatest(F.lit(0), between(F.col("paid_month"), F.col("report_month"))).alias("age"))
            .agg(F.sum("amount").alias("paid")))
    upto = Window.partitionBy("report_month").orderBy("age")  # one row per month of age
    amount = F.coalesce("paid", F.lit(0))
    return (grid.join(sums, ["report_month", "age"], "left")
            .select("report_month", "age", "n_claims", amount.cast("double").alias("paid"),
                    F.sum(amount).over(upto).cast("double").alias("cumulative_paid")))


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Project each report month's paid losses to their final amount from the development of older months.

    ``triangle`` comes from ``loss_triangle``. From one age to the next, paid losses grow by the
    factor that all months with both ages show together (1 where they had paid nothing). Returns
    report_month, n_claims, age (the last one known), paid, to_ultimate (the product of the factors
    still ahead), ultimate and reserve = ultimate - paid, which may be negative. Nothing is assumed
    to develop after the largest age in the triangle.
    """
    months = Window.partitionBy("report_month").orderBy("age")
    steps = triangle.withColumn("_next", F.lead("cumulative_paid").over(months))
    both = F.col("_next").isNotNull()
    base = F.sum(F.when(both, F.col("cumulative_paid")))
    factors = steps.groupBy("age").agg(F.when(base != 0, F.sum("_next") / F.nullif(base, F.lit(0.0))).otherwise(1.0).alias("_factor"))
    ahead = Window.partitionBy(F.lit(0)).orderBy(F.desc("age"))  # one row per month of age
    factors = factors.select("age", F.product("_factor").over(ahead).alias("to_ultimate"))
    ultimate = F.col("cumulative_paid") * F.col("to_ultimate")
    return (steps.where(~both).join(factors, "age")
            .select("report_month", "n_claims", "age", F.col("cumulative_paid").alias("paid"), "to_ultimate",
                    F.round(ultimate, 2).alias("ultimate"), F.round(ultimate - F.col("cumulative_paid"), 2).alias("reserve")))


def backtest(reserve: DataFrame, predicted: DataFrame) -> DataFrame:
    """Compare what each report month's claims have cost so far with what their predictions imply by that age.

    ``reserve`` comes from ``chain_ladder``, ``predicted`` is (report_month, predicted) with the sum of
    the claims' predictions.
    """
    expected = F.col("predicted") / F.nullif("to_ultimate", F.lit(0.0))
    return (reserve.join(predicted, "report_month")
            .select("report_month", "n_claims", "age", "predicted", expected.alias("expected_paid"), "paid")
            .withColumn("paid_ratio_pct", F.lit(100.0) * F.col("paid") / F.nullif("expected_paid", F.lit(0.0))))


def reserve_rollforward(scored: DataFrame, payments: DataFrame) -> DataFrame:
    """How case reserves moved each month: opening, added, released, revised, closing.

    ``scored`` has the distinct submissions with their prediction. At a month's end a claim is in its
    newest state until then; while it is pending, its reserve is the prediction less what was paid,
    at least 0. A change counts as added in the month of the first submission, as released when
    the claim stops being pending, else as revised. Only months in which something happened to a
    claim are worked out for it. Every month from the first submission to the last submission or
    payment has a row.
    """
    month = month_start("received_at")
    states = (scored.groupBy("claim_id", month.alias("month"))
              .agg(F.max_by(F.struct("pred", is_pending().alias("pending")), F.struct("received_at", "intake_id")).alias("state")))
    distinct = payments.dropDuplicates(["payment_id"]).select("claim_id", month_start("paid_at").alias("month"), "amount")
    paid = distinct.groupBy("claim_id", "month").agg(F.sum(F.col("amount").cast("decimal(18,2)")).alias("paid"))
    sofar = Window.partitionBy("claim_id").orderBy("month")  # one row per month of a claim at most
    reserve = F.when(F.col("state.pending"), F.greatest(F.col("state.pred") - F.coalesce(F.col("paid").cast("double"), F.lit(0.0)),
                                                        F.lit(0.0))).otherwise(0.0)
    before = lambda c, default: F.coalesce(F.lag(c).over(sofar), F.lit(default))
    moves = (states.join(paid, ["claim_id", "month"], "full")
             .select("claim_id", "month", F.last("state", ignorenulls=True).over(sofar).alias("state"),
                     F.sum("paid").over(sofar).alias("paid"))
             .where("state is not null")  # payments before a claim is known, or for none
             .select("claim_id", "month", F.col("state.pending").alias("pending"), reserve.alias("reserve"))
             .select("month", "pending", before("pending", False).alias("was_pending"),
                     (F.row_number().over(sofar) == 1).alias("new"),
                     (F.col("reserve") - before("reserve", 0.0)).alias("change")))
    kind = (F.when(F.col("new"), "added").when(F.col("was_pending") & ~F.col("pending"), "released").otherwise("revised"))
    columns = ["added", "released", "revised"]
    sums = moves.groupBy("month").agg(
        F.sum(F.col("pending").cast("long") - F.col("was_pending").cast("long")).alias("n"),
        *[F.sum(F.when(kind == c, F.col("change")).otherwise(0.0)).alias(c) for c in columns])
    ends = (states.agg(F.min("month").alias("first"), F.max("month").alias("last"))
            .crossJoin(distinct.agg(F.max("month").alias("paid"))))  # one row each
    months = ends.where("first is not null").select(F.explode(F.sequence("first", F.greatest("last", "paid"), F.expr("interval 1 month"))).alias("month"))
    upto = Window.partitionBy(F.lit(0)).orderBy("month")  # one row per month
    filled = months.join(sums, "month", "left").fillna(0)
    change = F.col("added") + F.col("released") + F.col("revised")
    return (filled.select("month", F.sum("n").over(upto).alias("n_pending"), *columns, F.sum(change).over(upto).alias("closing"))
            .select("month", "n_pending", F.coalesce(F.lag("closing").over(upto), F.lit(0.0)).alias("opening"), *columns, "closing"))
