"""Aggregate expressions with the conventions of the claim reports.

- Skewness is bias-corrected: g1 * sqrt(n(n-1)) / (n-2), with g1 from population
  moments; 0 when every value is equal, NULL when fewer than three values.
- Standard deviations are always named sample (n-1) or population (n).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest positive double step at 1.0; the floor of the MAPE denominator.
MAPE_EPSILON = 2.220446049250313e-16


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def skewness_corrected(col) -> Column:
    """Bias-corrected sample skewness of the non-NULL values of ``col`` (an aggregate)."""
    c = _c(col)
    n = F.count(c).cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.max(c) == F.min(c), F.lit(0.0))
            .otherwise(F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2)))


def skew_shape(skew: Column) -> Column:
    """Label a skewness value: right-skewed above 1, left-skewed below -1, else symmetric."""
    return (F.when(skew.isNull(), F.lit(None).cast("string"))
            .when(skew > 1, "right-skewed")
            .when(skew < -1, "left-skewed")
            .otherwise("symmetric"))


def finite(col) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def r2_score(residual, actual) -> Column:
    """1 - SS_res / SS_tot; for a constant target, 1 if every residual is 0, else 0 (an aggregate)."""
    r, y = _c(residual), _c(actual)
    n = F.count(y).cast("double")
    ss_res = F.sum(r * r)
    ss_tot = F.var_pop(y) * n
    return (F.when(F.max(y) == F.min(y), F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - ss_res / ss_tot))


def regression_metric_columns(residual="residual", abs_error="abs_error", actual="actual") -> list[Column]:
    """n, mae, rmse, r2 and mape (percent, denominator floored at MAPE_EPSILON)."""
    r, a, y = _c(residual), _c(abs_error), _c(actual)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(a).alias("mae"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        r2_score(r, y).alias("r2"),
        (F.lit(100.0) * F.avg(a / F.greatest(F.abs(y), F.lit(MAPE_EPSILON)))).alias("mape"),
    ]
