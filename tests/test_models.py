import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.operators import features as fe
from tablewise.operators import models as mo


def _toy(spark, n=400, seed=11):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c = ["a", "b", "c"][rng.integers(0, 3)]
        g = ["F", "M"][rng.integers(0, 2)]
        x1, x2 = rng.normal(), rng.normal() * 3 + 1
        logit = 0.8 * x1 - 0.3 * x2 + (0.7 if c == "a" else 0) + (-0.4 if g == "F" else 0)
        y = int(rng.random() < 1 / (1 + np.exp(-logit)))
        rows.append((i, c, g, float(x1), float(x2), y, float(2 + x1 - 0.5 * x2 + (0.3 if c == "b" else 0)
                                                           + rng.normal() * 0.1)))
    return spark.createDataFrame(rows, "id long, c string, g string, x1 double, x2 double, y int, t double")


def _newton(X, y, w, c=1.0):
    """Minimize c * sum w*logloss + 0.5 * |beta|^2 with an unpenalized intercept."""
    n, d = X.shape
    Z = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    pen = np.ones(d + 1); pen[-1] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Z @ theta))
        grad = c * Z.T @ (w * (p - y)) + pen * theta
        hess = c * (Z * (w * p * (1 - p))[:, None]).T @ Z + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta[:-1], theta[-1]


@pytest.mark.parametrize("weights", [None, {0: 0.5, 1: 0.5}, {0: 0.3, 1: 1.7}])
def test_logistic_fit_matches_newton(spark, weights):
    df = _toy(spark)
    spec = fe.fit_spec(df, ["c", "g"], ["x1", "x2"])
    model = mo.fit_logistic(df, spec, "y", class_weights=weights)
    pdf = df.select(spec.array().alias("f"), "y").toPandas()
    X = np.array(pdf["f"].tolist()); y = pdf["y"].to_numpy().astype(float)
    w = np.ones(len(y)) if weights is None else np.where(y == 1, weights[1], weights[0])
    beta, b = _newton(X, y, w)
    assert model.coefficients.toArray() == pytest.approx(beta, abs=1e-5)
    assert model.intercept == pytest.approx(b, abs=1e-5)


def test_least_squares_predictions_match_lstsq(spark):
    df = _toy(spark)
    spec = fe.fit_spec(df, ["c", "g"], ["x1", "x2"])
    model = mo.fit_least_squares(df, spec, "t")
    coefs = mo.full_coefficients(spec, model)
    got = df.select(mo.linear_prediction(spec, coefs, model.intercept).alias("p")).toPandas()["p"].to_numpy()
    pdf = df.select(spec.array().alias("f"), "t").toPandas()
    X = np.hstack([np.array(pdf["f"].tolist()), np.ones((len(pdf), 1))])
    sol, *_ = np.linalg.lstsq(X, pdf["t"].to_numpy(), rcond=None)
    assert got == pytest.approx(X @ sol, rel=1e-9, abs=1e-9)


def test_category_levels_sort_by_code_point(spark):
    # made-up category values, including a decomposed and a composed spelling
    decomposed, composed = "A\u030a", "\u00c5"
    values = ["b", "B", "a", "a", decomposed, composed]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "c string")
    rows = fe.category_levels(df, ["c"]).orderBy("level_index").collect()
    assert [r.level for r in rows] == sorted(set(values))
    assert [r.n_rows for r in rows if r.level == "a"] == [2]


def test_spec_flags_unseen_levels_and_keeps_width(spark):
    df = _toy(spark, 50)
    spec = fe.fit_spec(df, ["c", "g"], ["x1"], standardize=False)
    new = spark.createDataFrame([("a", "F", 1.0), ("z", "F", 1.0), ("a", None, 1.0)], "c string, g string, x1 double")
    rows = new.select(spec.array().alias("f"), spec.unseen().alias("u"), spec.missing().alias("m")).collect()
    assert len(rows[0].f) == spec.width == 6
    assert [r.u for r in rows] == [False, True, False] and [r.m for r in rows] == [False, False, True]


def test_holdout_split_exact_size_and_layout_independent(spark):
    base = [(i % 97, i % 5) for i in range(1000)] + [(1, 1)] * 300   # a hot repeated row
    df = spark.createDataFrame(base, "a int, b int")
    a = fe.holdout_split(df.repartition(3), ["a", "b"], 9988, 0.3)
    b = fe.holdout_split(df.repartition(11).orderBy(F.rand(1)), ["a", "b"], 9988, 0.3)
    assert a.where("is_test").count() == 390 == b.where("is_test").count()
    key = lambda r: (r.a, r.b, r.is_test)
    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))
    assert a.count() == 1300
    counts_in = {k: v for k, v in df.groupBy("a", "b").count().rdd.map(lambda r: ((r.a, r.b), r["count"])).collect()}
    counts_out = {k: v for k, v in a.groupBy("a", "b").count().rdd.map(lambda r: ((r.a, r.b), r["count"])).collect()}
    assert counts_in == counts_out
    other = fe.holdout_split(df, ["a", "b"], 42, 0.3)
    assert sorted(map(key, other.collect())) != sorted(map(key, a.collect()))


def test_holdout_size_uses_exact_ceiling(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "a int")
    assert fe.holdout_split(df, ["a"], 1, 0.3).where("is_test").count() == 3
