"""Portfolio loss risk from prediction error, as distributed table operators.

A portfolio is a table of claims with a log prediction. Each claim's loss in trial t is
max(exp(pred_log + mu + sigma*z) - 1, 0) with z the keyed normal of (t, claim_id), so the
draws are generated inside the tasks that hold the claims and can be regenerated instead
of stored. Trial totals are partial sums per task, shuffled once by trial; every
measure downstream (VaR, TVaR, buffers, scenarios, curves) works on one row per trial.

Claims are independent given the error model: the simulated tail carries no shared
shock across claims.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.joins import join_groups
from claimrisk.functions.keyed import DEFAULT_SEED, SeriesOfNormals, keyed_normal, keyed_uniform
from claimrisk.functions.running import running_totals

VAR_LEVELS = (0.75, 0.9, 0.95, 0.99)
# Named loss scenarios: (name, percentile level of the trial totals).
SCENARIOS = [
    ("Best Case (10th %ile)", 0.10),
    ("Optimistic (25th %ile)", 0.25),
    ("Expected (50th %ile)", 0.50),
    ("Conservative (75th %ile)", 0.75),
    ("Stressed (90th %ile)", 0.90),
    ("Severe (95th %ile)", 0.95),
    ("Catastrophic (99th %ile)", 0.99),
]
# Draws generated per task when spreading a portfolio over the cluster.
DRAWS_PER_TASK = 4_000_000


def sample_claims(errors: DataFrame, n: int = 1000, model: str = "candidate", split: str = "test",
                  seed: int = DEFAULT_SEED, key: str = "claim_id", by: Sequence[str] = ()) -> DataFrame:
    """Exactly n claims without replacement: the n smallest keyed uniforms u('sample'; key).

    With ``by``, n claims per group; ``row_number() <= n`` is cut per task before the
    shuffle, so a large group never gathers in one task.
    """
    rows = errors.filter((F.col("model") == model) & (F.col("split") == split))
    u = keyed_uniform("sample", key, seed=seed)
    if by:
        w = Window.partitionBy(*by).orderBy("_u", key)
        return (rows.select(*by, key, "actual", "pred_log", u.alias("_u"))
                .select("*", F.row_number().over(w).cast("int").alias("sample_rank"))
                .filter(F.col("sample_rank") <= n).drop("_u"))
    top = rows.select(key, "actual", "pred_log", u.alias("_u")).orderBy("_u", key).limit(n)
    w = Window.orderBy("_u", key)
    return top.select(key, "actual", "pred_log", F.row_number().over(w).cast("int").alias("sample_rank"))


def portfolio_totals(portfolio: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n_claims, point_estimate = sum(exp(pred_log) - 1) and actual_total = sum(actual)."""
    return portfolio.groupBy(*by).agg(F.count(F.lit(1)).alias("n_claims"),
                                      F.sum(F.expm1("pred_log")).alias("point_estimate"),
                                      F.sum("actual").alias("actual_total"))


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def _spread(portfolio: DataFrame, trials: int, key: str, n_claims: int | None) -> DataFrame:
    """The portfolio, dealt over enough tasks to generate the draws of its claims.

    Claims are hash-partitioned, whatever their number; results do not depend on the partition count.
    """
    if n_claims is None:
        n_claims = portfolio.count()
    floor = portfolio.sparkSession.sparkContext.defaultParallelism
    parts = max(floor, min(math.ceil(n_claims * trials / DRAWS_PER_TASK), 100_000))
    # An explicit exchange with a fixed partition count: AQE never coalesces it, and the
    # hashed key keeps the optimizer from treating an upstream partitioning by the same key
    # (often a handful of rows after a dedup) as good enough.
    return portfolio.repartition(parts, F.xxhash64(key))


def _claim_trials(portfolio: DataFrame, trials: int, key: str, keep: Sequence[str], n_claims: int | None) -> DataFrame:
    """One row per (trial, claim), generated in the task that holds the claim."""
    spread = _spread(portfolio.select(key, "pred_log", *keep), trials, key, n_claims)
    return spread.select(key, "pred_log", *keep,
                         F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(trials).cast("bigint"))).alias("trial"))


def _loss(error: Column, mu, sigma) -> Column:
    return F.greatest(F.expm1(F.col("pred_log") + _as_col(mu) + _as_col(sigma) * error), F.lit(0.0))


def simulate_loss_draws(portfolio: DataFrame, mu, sigma, trials: int = 10_000, seed: int = DEFAULT_SEED,
                        key: str = "claim_id", keep: Sequence[str] = (), n_claims: int | None = None,
                        for_totals: bool = False) -> DataFrame:
    """One row per (trial, claim): loss = max(exp(pred_log + mu + sigma*z) - 1, 0).

    ``mu`` and ``sigma`` are numbers or one-value columns. With ``for_totals`` all trials of a claim are
    drawn together in numpy, which is many times faster and gives the same losses. Spark then no longer
    knows that they lie together by claim, so measures per claim would shuffle them again.
    """
    if not for_totals:
        z = keyed_normal("mc", "trial", key, seed=seed)
        return _claim_trials(portfolio, trials, key, keep, n_claims).select("trial", key, *keep, _loss(z, mu, sigma).alias("loss"))
    mu, sigma = _as_col(mu), _as_col(sigma)
    # Without a prediction or an error model a loss is 0.
    centre = F.coalesce(F.when(sigma.isNotNull(), F.col("pred_log") + mu), F.lit(-math.inf))

    @F.arrow_udf("array<double>")
    def losses(keys: pa.Array, centres: pa.Array, sigmas: pa.Array) -> pa.Array:
        normals, out = SeriesOfNormals("mc", trials, seed), np.empty((len(keys), trials))
        for i, (text, centre, sigma) in enumerate(zip(keys.to_pylist(), centres.to_pylist(), sigmas.to_pylist())):
            out[i] = np.maximum(np.expm1(centre + sigma * normals(text)), 0.0)
        return pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * trials, pa.array(out.ravel()))

    drawn = losses(F.col(key).cast("string"), centre, F.coalesce(sigma, F.lit(0.0)))
    return (_spread(portfolio.select(key, "pred_log", *keep), trials, key, n_claims)
            .select(key, *keep, F.posexplode(drawn).alias("_before", "loss"))
            .select((F.col("_before") + 1).cast("long").alias("trial"), key, *keep, "loss"))


def correlated_draws(portfolio: DataFrame, mu, sigma, rho: float, trials: int = 1000, seed: int = DEFAULT_SEED,
                     key: str = "claim_id", group: str = "portfolio") -> DataFrame:
    """One row per (trial, claim) with two losses: ``loss``, where claims of one ``group`` share a shock in
    each trial, and ``loss_independent``, the draw of ``simulate_loss_draws``.

    ``rho`` is the correlation of two claims' errors within a group. The shared shock is keyed by
    trial and group (NULL as the empty text), so every task computes it on its own.
    """
    own = keyed_normal("mc", "trial", key, seed=seed)
    shared = keyed_normal("shock", "trial", F.coalesce(F.col(group), F.lit("")), seed=seed)
    return _claim_trials(portfolio, trials, key, [group], None).select(
        "trial", key, group, _loss(math.sqrt(rho) * shared + math.sqrt(1 - rho) * own, mu, sigma).alias("loss"),
        _loss(own, mu, sigma).alias("loss_independent"))


def doubled_draws(portfolio: DataFrame, mu, sigma, trials: int = 1000, seed: int = DEFAULT_SEED, key: str = "claim_id",
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per (trial, claim) with two losses: ``loss``, the draw of ``simulate_loss_draws``, and
    ``loss_copy``, that of a second claim just like it."""
    own, copy = (keyed_normal(tag, "trial", key, seed=seed) for tag in ("mc", "mix"))
    return _claim_trials(portfolio, trials, key, keep, None).select(
        "trial", key, *keep, _loss(own, mu, sigma).alias("loss"), _loss(copy, mu, sigma).alias("loss_copy"))


def mix_stress(totals: DataFrame, points: DataFrame, group: str, levels: Sequence[float] = (0.95, 0.99)) -> DataFrame:
    """Per group and level: how much more capital buffer the whole book needs when the group doubles.

    ``totals`` has the trial totals of each group and of its copy (total, total_copy), ``points`` its
    added_claims and added_estimate.
    """
    book = totals.groupBy("trial").agg(F.sum("total").alias("_book"))
    stressed = totals.join(book, "trial").select(group, "trial", (F.col("_book") + F.col("total_copy")).alias("total"))
    base = value_at_risk(book.select("trial", F.col("_book").alias("total")), levels, ()).select("level", F.col("var").alias("_base"))
    buffer = F.col("var") - F.col("_base") - F.col("added_estimate")
    return (join_groups(tail_value_at_risk(stressed, levels, [group]), points, group).join(base, "level")
            .select(group, "level", "added_claims", "added_estimate", "var", "tvar", buffer.alias("added_buffer"),
                    (F.lit(100.0) * buffer / F.nullif("added_estimate", F.lit(0.0))).alias("added_buffer_pct")))


def correlation_stress(totals: DataFrame, points: DataFrame, levels: Sequence[float] = (0.95, 0.99),
                       by: Sequence[str] = ("scope", "portfolio")) -> DataFrame:
    """Per book and level: var and tvar of ``total``, var_independent of ``total_independent``, and the uplift in percent.

    ``points`` gives n_claims and point_estimate per book.
    """
    by = list(by)
    tail = tail_value_at_risk(totals, levels, by)
    alone = (value_at_risk(totals.select(*by, F.col("total_independent").alias("total")), levels, by)
             .withColumnRenamed("var", "var_independent"))
    uplift = F.lit(100.0) * (F.col("var") - F.col("var_independent")) / F.nullif("var_independent", F.lit(0.0))
    return join_groups(join_groups(tail, alone, [*by, "level"]), points, by).select(
        *by, "level", "n_claims", "point_estimate", "var", "tvar", "var_independent", uplift.alias("uplift_pct"))


def distinct_draws(draws: DataFrame) -> DataFrame:
    """Draws with exact repeats of (run_id, trial, claim_id) counted once.

    Deduplication and the later per-trial sums are both partial aggregations, so a run or
    a trial holding most of the draws is combined inside each task before any shuffle.
    """
    return draws.dropDuplicates(["run_id", "trial", "claim_id"])


def trial_totals(draws: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """(by..., trial, n_draws, total): NULL draws are skipped and add nothing."""
    return draws.groupBy(*by, "trial").agg(F.count("loss").alias("n_draws"),
                                           F.coalesce(F.sum("loss"), F.lit(0.0)).alias("total"))


def materialize_totals(totals: DataFrame) -> DataFrame:
    """Checkpoint a table of trial totals (one row per trial) to the shared checkpoint folder.

    Every tail measure reads the totals more than once; without this each read would
    regenerate all the draws behind them.
    """
    from claimrisk.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(totals.sparkSession)
    return totals.checkpoint(eager=True)


def loss_distribution(totals: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """trials, mean, median, population std, min, max and range of the trial totals."""
    t = F.col("total")
    return totals.groupBy(*by).agg(
        F.count(t).alias("trials"), F.avg(t).alias("mean"), F.percentile(t, F.lit(0.5)).alias("median"),
        F.stddev_pop(t).alias("std"), F.min(t).alias("min"), F.max(t).alias("max"),
        (F.max(t) - F.min(t)).alias("total_range"))


def total_quantiles(totals: DataFrame, levels: Sequence[float], by: Sequence[str] = ("run_id",)) -> DataFrame:
    """(by..., level, q): linear-interpolation quantiles of the totals.

    A group is one run's trials, bounded by the trial count, so Spark's exact percentile
    (which keeps a group's values in one buffer) is safe here.
    """
    levels = [float(x) for x in levels]
    q = totals.groupBy(*by).agg(F.percentile("total", F.array(*[F.lit(x) for x in levels])).alias("_q"))
    return q.select(*by, F.posexplode("_q").alias("_i", "q")).select(
        *by, F.element_at(F.array(*[F.lit(x) for x in levels]), F.col("_i") + 1).alias("level"), "q")


def value_at_risk(totals: DataFrame, levels: Sequence[float] = VAR_LEVELS, by: Sequence[str] = ("run_id",)) -> DataFrame:
    return total_quantiles(totals, levels, by).withColumnRenamed("q", "var")


def tail_value_at_risk(totals: DataFrame, levels: Sequence[float] = VAR_LEVELS,
                       by: Sequence[str] = ("run_id",), var: DataFrame | None = None) -> DataFrame:
    """Per group and level: var, tail_trials (totals >= var) and tvar (their mean)."""
    by = list(by)
    var = value_at_risk(totals, levels, by) if var is None else var
    tail = (join_groups(totals, var, by).filter(F.col("total") >= F.col("var"))
            .groupBy(*by, "level").agg(F.count(F.lit(1)).alias("tail_trials"), F.avg("total").alias("tvar")))
    return join_groups(var, tail, by + ["level"], "left").select(*by, "level", "var", "tail_trials", "tvar")


def capital_buffer(var: DataFrame, points: DataFrame, means: DataFrame | None = None,
                   by: Sequence[str] = ("run_id",)) -> DataFrame:
    """var - point_estimate in dollars and percent of the point estimate (not clamped), and
    the VaR over the mean total in percent when ``means`` (by..., mean_total) is given."""
    by = list(by)
    out = join_groups(var, points.select(*by, "point_estimate"), by, "left")
    cols = [*by, "level", "point_estimate", "var",
            (F.col("var") - F.col("point_estimate")).alias("buffer"),
            F.when(F.col("point_estimate") != 0,
                   F.lit(100.0) * (F.col("var") - F.col("point_estimate")) / F.col("point_estimate"))
            .alias("buffer_pct")]
    if means is not None:
        out = join_groups(out, means.select(*by, "mean_total"), by, "left")
        cols.append(F.when(F.col("mean_total") != 0,
                           F.lit(100.0) * (F.col("var") - F.col("mean_total")) / F.col("mean_total"))
                    .alias("buffer_over_mean_pct"))
    return out.select(*cols)


def sorted_quantile(sorted_values: Column, p: float) -> Column:
    """Linear-interpolation p-quantile of an ascending array (position (n-1)p)."""
    n = F.size(sorted_values)
    pos = (n - 1) * F.lit(float(p))
    k0, k1 = F.floor(pos).cast("int"), F.ceil(pos).cast("int")
    a0, a1 = F.element_at(sorted_values, k0 + 1), F.element_at(sorted_values, k1 + 1)
    return a0 + (pos - k0) * (a1 - a0)


def draw_intervals(draws: DataFrame, lo: float = 0.05, hi: float = 0.95,
                   by: Sequence[str] = ("run_id", "claim_id")) -> DataFrame:
    """Per claim: n_draws and the lo/hi quantiles of its draws.

    A claim's draws are bounded by the trial count, so they are gathered and sorted per
    claim. Grouping also by the hash that spread the claims (functionally dependent on
    claim_id) lets simulated draws be summarised in the tasks that generated them, with no
    shuffle.
    """
    g = (draws.filter(F.col("loss").isNotNull())
         .groupBy(F.xxhash64("claim_id").alias("_part"), *by)
         .agg(F.array_sort(F.collect_list("loss")).alias("_s")))
    return g.select(*by, F.size("_s").cast("bigint").alias("n_draws"), sorted_quantile(F.col("_s"), lo).alias("lo"),
                    sorted_quantile(F.col("_s"), hi).alias("hi"))


def claim_intervals(intervals: DataFrame, preds: DataFrame, actuals: DataFrame) -> DataFrame:
    """Adds width, pred, width_ratio, actual and inside (lo <= actual <= hi) to draw intervals.

    ``preds`` is (claim_id, pred), ``actuals`` is (claim_id, actual), one row per claim.
    """
    out = intervals.join(preds, on="claim_id", how="left").join(actuals, on="claim_id", how="left")
    inside = F.when(F.col("actual").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.col("lo") <= F.col("actual")) & (F.col("actual") <= F.col("hi")))
    return out.select("run_id", "claim_id", "n_draws", "lo", "hi", (F.col("hi") - F.col("lo")).alias("width"),
                      "pred",
                      F.when(F.col("pred").isNotNull() & (F.col("pred") != 0),
                             (F.col("hi") - F.col("lo")) / F.col("pred")).alias("width_ratio"),
                      "actual", inside.alias("inside"))


def interval_coverage(intervals: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Percent of claims whose actual lies inside the interval; calibrated within 85-95%."""
    i = intervals.filter(F.col("inside").isNotNull())
    out = i.groupBy(*by).agg(F.count(F.lit(1)).alias("claims"), F.count_if("inside").alias("inside_count"))
    pct = F.lit(100.0) * F.col("inside_count") / F.col("claims")
    return out.select(*by, "claims", "inside_count", pct.alias("coverage_pct"),
                      ((pct >= 85) & (pct <= 95)).alias("calibrated"))


def scenario_table(totals: DataFrame, n_claims: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Seven named percentile scenarios per group, against the median and per claim.

    ``n_claims`` is (by..., n_claims).
    """
    by = list(by)
    q = total_quantiles(totals, [lvl for _, lvl in SCENARIOS], by)
    names = F.create_map(*[x for name, lvl in SCENARIOS for x in (F.lit(lvl), F.lit(name))])
    med = q.filter(F.col("level") == 0.5).select(*by, F.col("q").alias("_med"))
    return (join_groups(join_groups(q, med, by), n_claims, by, "left")
            .select(*by, F.element_at(names, F.col("level")).alias("scenario"), "level",
                    F.col("q").alias("total"), (F.col("q") - F.col("_med")).alias("vs_expected"),
                    (F.col("q") / F.col("n_claims")).alias("per_claim")))


def exceedance_curve(totals: DataFrame, by: Sequence[str] = ("run_id",), tail: float = 0.05) -> DataFrame:
    """Totals in ascending order (ties by trial) with exceedance 1 - i/N and the tail flag.

    Positions are running totals over ranges of the order, so a run of any length is shared by all tasks."""
    by = list(by)
    placed = running_totals(totals.select(*by, "trial", "total"), by, ["total", "trial"], {"position": F.lit(1).cast("bigint")})
    exc = F.lit(1.0) - F.col("position") / F.col("_n")
    return (join_groups(placed, totals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")), by)
            .select(*by, "trial", "total", "position", exc.alias("exceedance"), (exc <= tail).alias("tail")))


def convergence_trace(totals: DataFrame, by: Sequence[str] = ("run_id",), every: int = 50) -> DataFrame:
    """Running mean of totals in trial order with a 95% band from the final population std,
    and the running population std at i = 1, 1 + every, 1 + 2*every, ..."""
    by = list(by)
    # Sums run over differences from the mean, which keeps the squares small.
    runs = totals.groupBy(*by).agg(F.avg("total").alias("_mean"), F.stddev_pop("total").alias("_s"))
    apart = join_groups(totals, runs, by).select(*by, "trial", "_mean", "_s", (F.col("total") - F.col("_mean")).alias("_d"))
    out = running_totals(apart, by, ["trial"], {"i": F.lit(1).cast("bigint"), "_sum": "_d", "_squares": "_d * _d"})
    mean = F.col("_mean") + F.col("_sum") / F.col("i")
    std = F.sqrt(F.greatest(F.col("_squares") / F.col("i") - F.pow(F.col("_sum") / F.col("i"), F.lit(2)), F.lit(0.0)))
    half = F.lit(1.96) * F.col("_s") / F.sqrt(F.col("i").cast("double"))
    return out.select(*by, "i", "trial", mean.alias("running_mean"), (mean - half).alias("band_lo"),
                      (mean + half).alias("band_hi"), F.when((F.col("i") - 1) % every == 0, std).alias("running_std"))


def reserve_plan(tvar: DataFrame, points: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Reserve, reinsurance trigger, risk margin, regulatory capital, stress loss, extra capital."""
    by = list(by)

    def at(col, lvl):
        return F.max(F.when(F.col("level") == lvl, F.col(col)))

    p = tvar.groupBy(*by).agg(at("var", 0.95).alias("_v95"), at("var", 0.99).alias("_v99"),
                              at("tvar", 0.95).alias("_t95"), at("tvar", 0.99).alias("_t99"))
    p = join_groups(p, points.select(*by, "point_estimate"), by, "left")
    return p.select(*by, F.col("_v95").alias("reserve"), F.col("_v95").alias("reinsurance_trigger"),
                    (F.col("_v95") - F.col("point_estimate")).alias("risk_margin"),
                    F.col("_v99").alias("regulatory_capital"), F.col("_t99").alias("stress_loss"),
                    (F.col("_v99") - F.col("_v95")).alias("extra_capital"),
                    F.col("_t95").alias("loss_if_triggered"))


def stop_loss_layers(totals: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Expected ceded loss, its spread and hit rate of two stop-loss layers per group.

    The working layer runs from the 95 % to the 99 % VaR, the top layer from there without limit.
    """
    by = list(by)
    var = value_at_risk(totals, [0.95, 0.99], by).groupBy(*by).agg(
        F.max(F.when(F.col("level") == 0.95, F.col("var"))).alias("_v95"),
        F.max(F.when(F.col("level") == 0.99, F.col("var"))).alias("_v99"))
    layers = F.array(
        F.struct(F.lit("working").alias("layer"), F.col("_v95").alias("attachment"),
                 (F.col("_v99") - F.col("_v95")).alias("layer_limit")),
        F.struct(F.lit("top").alias("layer"), F.col("_v99").alias("attachment"),
                 F.lit(None).cast("double").alias("layer_limit")))
    above = F.greatest(F.col("total") - F.col("attachment"), F.lit(0.0))
    ceded = F.least(above, F.col("layer_limit"))  # least() passes over a NULL limit
    return (join_groups(totals, var.select(*by, F.explode(layers).alias("_l")).select(*by, "_l.*"), by)
            .groupBy(*by, "layer", "attachment", "layer_limit")
            .agg(F.avg(ceded).alias("expected_ceded"), F.stddev_pop(ceded).alias("std_ceded"),
                 (F.lit(100.0) * F.avg((F.col("total") > F.col("attachment")).cast("double"))).alias("hit_pct"))
            .withColumn("rate_on_line_pct", F.when(F.col("layer_limit") != 0,
                                                   F.lit(100.0) * F.col("expected_ceded") / F.col("layer_limit"))))


def allocate_tail(draws: DataFrame, portfolios: DataFrame, level: float = 0.99) -> DataFrame:
    """Split each run's expected loss and tail loss over the portfolios of its claims.

    ``portfolios`` is (claim_id, portfolio), one row per claim; claims it lacks belong to the
    portfolio NULL. Draws are summed per claim before they meet their portfolio.
    """
    totals = trial_totals(draws)
    var = value_at_risk(totals, [level])
    trials = (join_groups(totals, var.select("run_id", "var"), "run_id")
              .select("run_id", "trial", "total", (F.col("total") >= F.col("var")).alias("_tail")))
    runs = trials.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_tail").alias("_n_tail"),
                                        F.avg(F.when(F.col("_tail"), F.col("total"))).alias("_tvar"))
    claims = (draws.join(trials.drop("total"), ["run_id", "trial"]).groupBy("run_id", "claim_id")
              .agg(F.sum("loss").alias("_loss"), F.sum(F.when(F.col("_tail"), F.col("loss"))).alias("_in_tail")))
    shares = (claims.join(portfolios, "claim_id", "left").groupBy("run_id", "portfolio")
              .agg(F.count(F.lit(1)).alias("n_claims"), F.coalesce(F.sum("_loss"), F.lit(0.0)).alias("_loss"),
                   F.coalesce(F.sum("_in_tail"), F.lit(0.0)).alias("_in_tail")))
    return (shares.join(runs, "run_id")
            .select("run_id", "portfolio", "n_claims", (F.col("_loss") / F.col("_n")).alias("expected_loss"),
                    (F.col("_in_tail") / F.col("_n_tail")).alias("tail_loss"), "_tvar")
            .withColumn("tail_share_pct", F.when(F.col("_tvar") != 0, F.lit(100.0) * F.col("tail_loss") / F.col("_tvar")))
            .drop("_tvar"))
