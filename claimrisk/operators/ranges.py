"""Ranges around predictions: lines fitted by quantile regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A fit ends when its loss is proven to be at most this share above the smallest possible.
TOLERANCE = 1e-4


class _Ellipse:
    """The ellipsoid method in two dimensions: an ellipse that holds the best line and shrinks with every gradient."""

    def __init__(self, centre: Sequence[float], radii: Sequence[float]) -> None:
        self.centre, self.shape = np.array(centre), np.diag(np.square(np.array(radii)))
        self.best, self.best_loss, self.least = self.centre, np.inf, 0.0

    def done(self) -> bool:
        return self.best_loss < np.inf and self.best_loss - self.least <= TOLERANCE * self.best_loss

    def cut(self, loss: float, gradient: np.ndarray) -> None:
        """Take the loss and its gradient at the centre, and move on to the part that can be better."""
        if loss < self.best_loss:
            self.best, self.best_loss = self.centre, loss
        reach = float(np.sqrt(max(gradient @ self.shape @ gradient, 0.0)))
        self.least = max(self.least, loss - reach)  # nowhere in the ellipse is the loss smaller
        if self.done():
            return
        depth = min((loss - self.best_loss) / reach, 0.99)
        step = self.shape @ gradient / reach
        self.centre = self.centre - (1 + 2 * depth) / 3 * step
        self.shape = 4 * (1 - depth ** 2) / 3 * (self.shape - 2 * (1 + 2 * depth) / (3 * (1 + depth)) * np.outer(step, step))


def quantile_lines(rows: DataFrame, x: str, y: str, levels: Sequence[float]) -> list[tuple[float, float]]:
    """(intercept, slope) per level of the line below which that share of ``y`` lies, given ``x``.

    The sum of q * (y - line) above the line and (1 - q) * (line - y) below it is within TOLERANCE
    of its minimum. Every step is one aggregate over ``rows`` for all levels; store or checkpoint
    them before. Rows with a null are left out. Without any row the lines are (0, 0), and with a
    single value of ``x`` they are level.
    """
    rows = rows.select(F.col(x).alias("x"), F.col(y).alias("y")).where("x is not null and y is not null")
    n, mean_x, sd, mean_y = rows.agg(F.count(F.lit(1)), F.avg("x"), F.stddev_pop("x"), F.avg("y")).first()
    if not n:
        return [(0.0, 0.0)] * len(levels)
    scaled = rows.select(((F.col("x") - mean_x) / (sd or 1.0)).alias("x"), (F.col("y") - mean_y).alias("y"))
    spread_x, spread_y = scaled.agg(F.avg(F.abs("x")), F.avg(F.abs("y"))).first()
    fits = []
    for q in levels:
        # A line no worse than the level one through the mean can't be farther away than this.
        far = spread_y * (max(q, 1 - q) / min(q, 1 - q) + 1) or 1.0
        fits.append(_Ellipse((0.0, 0.0), (2 ** 0.5 * far, 2 ** 0.5 * 2 * far / (spread_x or 1.0))))
    while open_ := [(q, fit) for q, fit in zip(levels, fits) if not fit.done()]:
        sums = []
        for q, fit in open_:
            a, b = fit.centre.tolist()
            off = F.col("y") - (F.lit(a) + F.lit(b) * F.col("x"))
            pull = F.when(off > 0, -q).otherwise(1 - q)
            sums += [F.avg(-pull * off), F.avg(pull), F.avg(pull * F.col("x"))]
        found = scaled.agg(*sums).first()
        for i, (_, fit) in enumerate(open_):
            fit.cut(found[3 * i], np.array(found[3 * i + 1:3 * i + 3]))
    slopes = [fit.best[1] / (sd or 1.0) if sd else 0.0 for fit in fits]
    return [(float(mean_y + fit.best[0] - slope * mean_x), float(slope)) for fit, slope in zip(fits, slopes)]
