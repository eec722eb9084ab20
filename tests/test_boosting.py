"""The boosted learner against a direct computation, and what its fits must not depend on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.operators import boosting
from claimrisk.operators.boosting import BoostedModel, BoostedSettings, fit_ensembles, held_out_predictions
from claimrisk.plans import training


def _data(n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 4, n), rng.integers(0, 3, n), rng.random(n), np.zeros(n)]).astype(float)
    return x, 2.0 * (x[:, 0] == 3) + x[:, 1] * (x[:, 2] > 0.4) + rng.normal(0, 0.1, n)


def _table(spark, x, y):
    rows = [(i, f.tolist(), float(t), i % 3) for i, (f, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, features array<double>, y double, fold int")


def _grow(x, residual, depth, l2):
    """Predictions of one exact tree, by trying every threshold."""
    score = lambda r: r.sum() ** 2 / (len(r) + l2)
    best = (1e-6, None)
    if depth:
        for f in range(x.shape[1]):
            for cut in np.unique(x[:, f])[:-1]:
                left = x[:, f] <= cut
                gain = score(residual[left]) + score(residual[~left]) - score(residual)
                if gain > best[0] + 1e-9:
                    best = (gain, left)
    if best[1] is None:
        return np.full(len(x), residual.sum() / (len(x) + l2))
    out, left = np.zeros(len(x)), best[1]
    out[left] = _grow(x[left], residual[left], depth - 1, l2)
    out[~left] = _grow(x[~left], residual[~left], depth - 1, l2)
    return out


def test_trees_equal_exhaustive_search(spark):
    x, y = _data(150)
    settings = BoostedSettings(trees=12, depth=3, rate=0.5, row_share=1.0, column_share=1.0, l2=2.0)
    model = fit_ensembles(_table(spark, x, y).repartition(3), [settings], "y")[0]
    want = np.full(len(y), y.mean())
    for trees in range(1, 13):
        want += 0.5 * _grow(x, y - want, 3, 2.0)
        assert np.allclose(model.predict(x, trees), want)
    assert np.allclose(model.first(4).predict(x), model.predict(x, 4))


def test_fit_ignores_partitions_and_held_out_rows(spark):
    x, y = _data()
    settings = [BoostedSettings(trees=11, depth=2), BoostedSettings(trees=5, depth=3, leave_out=1)]
    whole, held = fit_ensembles(_table(spark, x, y).coalesce(1), settings, "y", fold=F.col("fold"))
    y_other = np.where(np.arange(len(y)) % 3 == 1, 99.0, y)
    other = fit_ensembles(_table(spark, x, y_other).repartition(7), [settings[1]], "y", fold=F.col("fold"))[0]
    again = fit_ensembles(_table(spark, x, y).repartition(7), [settings[0]], "y")[0]
    assert np.allclose(held.predict(x), other.predict(x)) and np.allclose(whole.predict(x), again.predict(x))
    assert len(whole.leaves) == 11 and len(held.leaves) == 5
    # Every tree drew three of the four columns, and the constant one never splits.
    assert all(len(set(f[g > 0])) <= 3 and 3 not in f[g > 0] for f, g in zip(whole.features, whole.gains))
    folds = held_out_predictions([([whole, held, whole], 5)])
    for r in _table(spark, x, y).select("id", "fold", folds("features", "fold").alias("p")).collect():
        assert r.p == [pytest.approx((held if r.fold == 1 else whole).predict(x[r.id:r.id + 1], 5)[0])]


def test_saved_model_predicts_the_same(spark, scratch_dir):
    x, y = _data()
    model = fit_ensembles(_table(spark, x, y), [BoostedSettings(trees=4)], "y")[0]
    model.save(spark, f"{scratch_dir}/model")
    assert np.array_equal(BoostedModel.load(spark, f"{scratch_dir}/model").predict(x), model.predict(x))
    assert model.importances(4).sum() == pytest.approx(1) and model.importances(4)[3] == 0


def test_nothing_to_learn_from(spark):
    empty = _table(spark, *_data()).where("id < 0")
    assert fit_ensembles(empty, [BoostedSettings(trees=2)], "y")[0].predict(np.zeros((2, 4))).tolist() == [0.0, 0.0]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_boosted_beats_the_baseline_on_test_claims(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    mae = lambda job: job(spark, tables).where("split = 'test'").first()["mae"]
    assert mae(training.boosted_training) < mae(training.baseline_training)


def test_shared_columns_keep_every_bin():
    rng = np.random.default_rng(5)
    widths = np.array([2, 700, 3, 1, 2, 40, 9])
    rows, layout = np.column_stack([rng.integers(0, w, 300) for w in widths]).astype(float), boosting._Layout.of(widths)
    codes = layout.encode(rows, [np.arange(w - 1) + 0.5 for w in widths])
    assert codes.shape[1] < len(widths)
    bins = np.column_stack([layout.bins[f, codes[:, c]] for f, c in enumerate(layout.column)])
    assert np.array_equal(bins, rows + layout.offsets[:-1])
    sums = layout.by_bin([np.bincount(codes[:, c], minlength=n)[None] for c, n in enumerate(layout.codes)])
    assert np.array_equal(sums[0], np.bincount(bins.ravel().astype(int), minlength=widths.sum()))


def test_sums_of_several_tasks_are_merged(spark, monkeypatch):
    x, y = _data()
    settings = [BoostedSettings(trees=6, depth=3), BoostedSettings(trees=3, depth=2, leave_out=1)]
    one = fit_ensembles(_table(spark, x, y), settings, "y", fold=F.col("fold"))
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 50)
    many = fit_ensembles(_table(spark, x, y).repartition(7), settings, "y", fold=F.col("fold"))
    assert all(np.allclose(a.predict(x), b.predict(x)) for a, b in zip(one, many))
