"""Jobs for reserving, reinsurance and capital on delivered payments and loss draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators import reserving, risk
from claimrisk.operators.triage import current_claims, month_start
from claimrisk.plans.evaluation import claim_portfolios
from claimrisk.plans.training import boosted_bundle, score_submissions
from claimrisk.sources.tables import read_table


def loss_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid losses by month of report and months since."""
    return reserving.loss_triangle(read_table(spark, tables_dir, "claim_intake"),
                                   read_table(spark, tables_dir, "claim_payments"))


def chain_ladder_reserve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What claims already reported will still cost, by month of report."""
    return reserving.chain_ladder(loss_triangle(spark, tables_dir))


def severity_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What new claims have cost so far against what the saved model predicted on their arrival.

    Each claim counts with the prediction for its first submission, so corrections don't improve it."""
    intake = read_table(spark, tables_dir, "claim_intake")
    first = intake.groupBy("claim_id").agg(F.min_by(F.struct(*[c for c in intake.columns if c not in ("claim_id", "note")]),
                                                    F.struct("received_at", "intake_id")).alias("s")).select("claim_id", "s.*")
    scored = score_submissions(boosted_bundle(spark, tables_dir), first, ["claim_id"])
    months = current_claims(intake, columns=["intake_id", "received_at", "reported_at"], with_count=False)
    predicted = (scored.join(months, "claim_id").groupBy(month_start("reported_at").alias("report_month"))
                 .agg(F.sum("pred").alias("predicted")))
    return reserving.backtest(chain_ladder_reserve(spark, tables_dir), predicted)


def reserve_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the case reserves of new claims moved each month, at the saved model's predictions."""
    intake = read_table(spark, tables_dir, "claim_intake").drop("note").dropDuplicates(["intake_id"])
    scored = score_submissions(boosted_bundle(spark, tables_dir), intake, ["intake_id", "claim_id", "received_at", "status"])
    return reserving.reserve_rollforward(scored, read_table(spark, tables_dir, "claim_payments"))


def reinsurance_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What two stop-loss layers above the 95 % VaR would cost on average, per simulation run."""
    draws = risk.distinct_draws(read_table(spark, tables_dir, "loss_draws"))
    return risk.stop_loss_layers(risk.trial_totals(draws))


def capital_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each portfolio's part in the expected loss and in the 99 % tail of every simulation run."""
    return risk.allocate_tail(risk.distinct_draws(read_table(spark, tables_dir, "loss_draws")),
                              claim_portfolios(spark, tables_dir))


LOSS_TRIANGLE_SQL = """
WITH c AS (SELECT claim_id, date_trunc('month', arg_max(reported_at, (received_at, intake_id)))::DATE AS m
           FROM claim_intake GROUP BY claim_id),
p AS (SELECT claim_id, date_trunc('month', paid_at)::DATE AS pm, amount::DECIMAL(18,2) AS amount FROM claim_payments
      QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
v AS (SELECT max(x) AS v FROM (SELECT m AS x FROM c UNION ALL SELECT pm FROM p)),
g AS (SELECT m, n, unnest(range(datediff('month', m, (SELECT v FROM v)) + 1)) AS age
      FROM (SELECT m, count(*) AS n FROM c GROUP BY m)),
s AS (SELECT m, greatest(0, datediff('month', m, pm)) AS age, sum(amount) AS paid FROM p JOIN c USING (claim_id) GROUP BY ALL)
SELECT m AS report_month, age::INT AS age, n AS n_claims, coalesce(paid, 0)::DOUBLE AS paid,
       sum(coalesce(paid, 0)) OVER (PARTITION BY m ORDER BY age)::DOUBLE AS cumulative_paid
FROM g LEFT JOIN s USING (m, age)
"""

CHAIN_LADDER_RESERVE_SQL = f"""
WITH t AS ({LOSS_TRIANGLE_SQL}),
s AS (SELECT *, lead(cumulative_paid) OVER (PARTITION BY report_month ORDER BY age) AS later FROM t),
f AS (SELECT age, CASE WHEN sum(cumulative_paid) <> 0 THEN sum(later) / sum(cumulative_paid) ELSE 1 END AS factor
      FROM s WHERE later IS NOT NULL GROUP BY age),
m AS (SELECT * FROM s WHERE later IS NULL),
u AS (SELECT m.*, coalesce((SELECT product(factor) FROM f WHERE f.age >= m.age), 1) AS to_ultimate FROM m)
SELECT report_month, n_claims, age, cumulative_paid AS paid, to_ultimate,
       round(cumulative_paid * to_ultimate, 2) AS ultimate, round(cumulative_paid * to_ultimate - cumulative_paid, 2) AS reserve
FROM u
"""

_TOTALS_SQL = """d AS (SELECT * FROM loss_draws QUALIFY row_number() OVER (PARTITION BY run_id, trial, claim_id) = 1),
t AS (SELECT run_id, trial, coalesce(sum(loss), 0) AS total FROM d GROUP BY ALL),
q AS (SELECT run_id, quantile_cont(total, 0.95) AS v95, quantile_cont(total, 0.99) AS v99 FROM t GROUP BY run_id)"""

REINSURANCE_PRICING_SQL = f"""
WITH {_TOTALS_SQL},
l AS (SELECT run_id, 'working' AS layer, v95 AS attachment, v99 - v95 AS layer_limit FROM q
      UNION ALL SELECT run_id, 'top', v99, NULL FROM q),
x AS (SELECT l.*, total > attachment AS hit, least(greatest(total - attachment, 0), coalesce(layer_limit, 1e300)) AS ceded
      FROM l JOIN t USING (run_id))
SELECT run_id, layer, attachment, layer_limit, avg(ceded) AS expected_ceded, stddev_pop(ceded) AS std_ceded,
       100.0 * avg(hit::INT) AS hit_pct,
       CASE WHEN layer_limit <> 0 THEN 100.0 * avg(ceded) / layer_limit END AS rate_on_line_pct
FROM x GROUP BY run_id, layer, attachment, layer_limit
"""

CAPITAL_ALLOCATION_SQL = f"""
WITH {_TOTALS_SQL},
f AS (SELECT run_id, trial, total, total >= v99 AS tail FROM t JOIN q USING (run_id)),
r AS (SELECT run_id, count(*) AS n, count(*) FILTER (tail) AS nt, avg(total) FILTER (tail) AS tvar FROM f GROUP BY run_id),
c AS (SELECT id AS claim_id, any_value(portfolio) AS portfolio FROM claim_records GROUP BY id)
SELECT run_id, portfolio, count(DISTINCT claim_id) AS n_claims, coalesce(sum(loss), 0) / any_value(n) AS expected_loss,
       coalesce(sum(loss) FILTER (tail), 0) / any_value(nt) AS tail_loss,
       100.0 * (coalesce(sum(loss) FILTER (tail), 0) / any_value(nt)) / any_value(tvar) AS tail_share_pct
FROM d JOIN f USING (run_id, trial) JOIN r USING (run_id) LEFT JOIN c USING (claim_id) GROUP BY run_id, portfolio
"""
