import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.operators import distributions, summaries
from tablewise.operators.quantiles import approx_quantiles, exact_quantiles

VALUES = [1.0, 2.0, 3.0, 4.0, 5.0, 21.0]


def _values(spark, values=VALUES, group="g"):
    return spark.createDataFrame([(group, v) for v in values], "g string, value double")


def test_describe_matches_known_values(spark):
    row = summaries.describe(_values(spark), ["value"]).first()
    assert row.n == 6 and row.mean == pytest.approx(6.0)
    assert (row.q25, row.median, row.q75) == pytest.approx((2.25, 3.5, 4.75))
    assert row.std == pytest.approx(7.483315, abs=1e-6)
    assert (row.min, row.max) == (1.0, 21.0)


def test_std_is_null_for_a_single_value(spark):
    row = summaries.describe(_values(spark, [3.0]), ["value"]).first()
    assert row.n == 1 and row.std is None and row.median == 3.0


def test_exact_quantiles_match_numpy_on_skewed_groups(spark):
    rng = np.random.default_rng(7)
    hot = rng.integers(0, 50, 3000).astype(float)          # one group with a third of the rows
    rows = [("hot", float(v)) for v in hot]
    rows += [(f"g{i % 40}", float(v)) for i, v in enumerate(rng.normal(size=6000))]
    rows += [("hot", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    probs = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q90": 0.9}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "value", probs).collect()}
    assert "nulls" not in got
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        assert got[g].n == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_ignore_partitioning(spark):
    df = _values(spark, [float(v) for v in range(100)] * 3)
    a = exact_quantiles(df.repartition(1), ["g"], "value", {"m": 0.5}).first()
    b = exact_quantiles(df.repartition(17), ["g"], "value", {"m": 0.5}).first()
    assert a == b


def test_approx_quantiles_stay_within_rank_error(spark):
    vals = [float(v) for v in range(1, 2001)]
    row = approx_quantiles(_values(spark, vals), ["g"], "value", {"q50": 0.5, "q90": 0.9}).first()
    assert row.n == 2000
    assert abs(vals.index(row.q50) + 1 - 1000) <= 20
    assert abs(vals.index(row.q90) + 1 - 1800) <= 20


def test_histogram_counts_and_empty_bins(spark):
    rows = distributions.histogram(_values(spark), ["g"], "value", bins=10).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 2, 1, 0, 0, 0, 0, 0, 0, 1]
    assert rows[0].lower == 1.0 and rows[-1].upper == 21.0


def test_histogram_of_a_constant_column(spark):
    rows = distributions.histogram(_values(spark, [4.0, 4.0]), ["g"], "value", bins=10).orderBy("bin").collect()
    assert rows[0].lower == pytest.approx(3.5) and rows[-1].upper == pytest.approx(4.5)
    assert sum(r.n for r in rows) == 2


def test_box_stats_whiskers_and_outliers(spark):
    row = distributions.box_stats(_values(spark), ["g"], "value").first()
    assert (row.lower_whisker, row.upper_whisker, row.n_outliers) == (1.0, 5.0, 1)


def test_kernel_density_bandwidth_and_mass(spark):
    rows = distributions.kernel_density(_values(spark), ["g"], "value", points=100, extend=2.0) \
        .orderBy("point").collect()
    assert len(rows) == 100
    assert rows[0].bandwidth == pytest.approx(5.229543, abs=1e-6)
    h = rows[0].bandwidth
    xs = np.array(VALUES)
    for r in (rows[0], rows[50], rows[99]):
        expected = np.exp(-0.5 * ((r.x - xs) / h) ** 2).sum() / (np.sqrt(2 * np.pi) * len(xs) * h)
        assert r.density == pytest.approx(expected, rel=1e-9)
    assert rows[0].x == pytest.approx(1.0 - 2 * h) and rows[-1].x == pytest.approx(21.0 + 2 * h)


def test_kernel_density_skips_constant_groups(spark):
    assert distributions.kernel_density(_values(spark, [2.0, 2.0]), ["g"], "value").count() == 0


def test_null_counts_treat_markers_as_missing(spark):
    # made-up rows with the missing-value markers of an export
    df = spark.createDataFrame([("NA", 1), ("  ", None), ("NULL", 2), ("x", 3), (None, 4)], "s string, i int")
    got = {r.column_name: (r.n_missing, r.n_rows) for r in summaries.null_counts(df, "t").collect()}
    assert got == {"s": (4, 5), "i": (1, 5)}


def test_count_rank_shares_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1)], "k string, n long")
    got = {r.k: r.rank for r in summaries.count_rank(df, "n").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_previous_in_order_matches_a_plain_lag_with_a_hot_group(spark):
    from pyspark.sql import Window

    from tablewise.operators.ordering import previous_in_order
    rows = [("hot", i // 3, i) for i in range(900)] + [(f"g{i % 7}", i, i) for i in range(70)]
    df = spark.createDataFrame(rows, "k string, t long, id long").repartition(4)
    got = previous_in_order(df, ["k"], "t", "id", "id", "prev", pieces=16)
    want = df.withColumn("prev", F.lag("id").over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(map(tuple, got.select("k", "id", "prev").collect())) == \
        sorted(map(tuple, want.select("k", "id", "prev").collect()))
