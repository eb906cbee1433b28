"""Model selection against NumPy fits of the same folds, and drift without rows."""


import numpy as np
import pytest

from tablewise.plans import models


def newton(x, y, c):
    """C times the summed log loss plus half the squared coefficients, the
    intercept free."""
    z, free = np.hstack([x, np.ones((len(x), 1))]), np.append(np.ones(x.shape[1]), 0)
    theta = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ theta))
        step = np.linalg.solve(c * (z * (p * (1 - p))[:, None]).T @ z + np.diag(free), c * z.T @ (p - y) + free * theta)
        theta -= step
        if np.abs(step).max() < 1e-12:
            return theta


def auc(y, p):
    order = np.argsort(p, kind="stable")
    values, inverse, counts = np.unique(p[order], return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[inverse]
    n = y.sum()
    return (ranks[y[order] == 1].sum() - n * (n + 1) / 2) / (n * (len(y) - n))


def test_penalties_equal_numpy_fits(spark, mid_dir, tmp_path):
    scores = {r.penalty_c: r for r in models.run_buyer_model_selection(spark, mid_dir, str(tmp_path)).collect()}
    rows = spark.read.parquet(f"{tmp_path}/validation/folds").toPandas()
    x, y, fold = np.array(rows.features.tolist()), rows.label.to_numpy(), rows.fold.to_numpy()
    assert len(rows) == models.buyer_training_rows(spark, mid_dir).count()
    customers = rows.groupby("customer_id").fold
    assert (customers.nunique() == 1).all()
    sizes = customers.first().value_counts()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert sorted(scores) == models.BUYER_PENALTIES
    for c, got in scores.items():
        p = np.empty(len(y))
        for left_out in range(5):
            train, held = fold != left_out, fold == left_out
            mean, scale = x[train, -5:].mean(axis=0), x[train, -5:].std(axis=0)
            z = np.hstack([x[:, :-5], (x[:, -5:] - mean) / scale])
            theta = newton(z[train], y[train], c)
            p[held] = 1 / (1 + np.exp(-(z[held] @ theta[:-1] + theta[-1])))
        assert got.log_loss == pytest.approx(-np.log(np.where(y == 1, p, 1 - p)).mean(), abs=1e-8)
        assert got.auc == pytest.approx(auc(y, p), abs=1e-6)
    best = min(scores.values(), key=lambda r: (r.log_loss, r.penalty_c))
    assert [r.penalty_c for r in scores.values() if r.chosen] == [best.penalty_c]
    held_out = spark.read.parquet(f"{tmp_path}/validation/held_out")
    assert held_out.count() == 5 * len(rows) and {"fold", "probability", "penalty_c"} <= set(held_out.columns)
    prospects = spark.read.parquet(f"{mid_dir}/prospects.parquet")
    scored = models.score_buyers_with_saved_model(spark, f"{tmp_path}/model", prospects)
    assert scored.where("p_buyer is not null").count() > 0


def test_drift_without_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("b", None), (None, 3)], "c string, n int")
    got = {r.feature: tuple(r)[1:] for r in models.feature_drift(rows, rows.limit(0), ["c"], ["n"]).collect()}
    assert got == {"c": (2, 0, None, 0), "n": (2, 0, None, 0)}
    got = {r.feature: tuple(r)[1:] for r in models.feature_drift(rows.limit(0), rows, ["c"], ["n"]).collect()}
    assert got == {"c": (0, 2, None, 2), "n": (0, 2, None, 2)}
