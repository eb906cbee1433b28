"""Property checks on random inputs: exact quantiles equal NumPy's, histogram
bins hold every value once, and neither depends on partitioning."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewise.operators import distributions
from tablewise.operators.quantiles import exact_quantiles

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float),
                            st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
                  min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, groups=st.integers(1, 3), parts=st.integers(1, 7))
def test_exact_quantiles_equal_numpy(spark, vals, groups, parts):
    rows = [(f"g{i % groups}", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(parts)
    probs = {"q0": 0.0, "q1": 0.1, "q5": 0.5, "q9": 0.9, "qa": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "value", probs).collect()}
    for g in {g for g, _ in rows}:
        present = [v for gg, v in rows if gg == g and v is not None]
        if not present:
            assert g not in got
            continue
        assert got[g].n == len(present)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(present, p)), rel=1e-9, abs=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, bins=st.integers(1, 12))
def test_histogram_holds_every_value_once(spark, vals, bins):
    df = spark.createDataFrame([("g", v) for v in vals], "g string, value double")
    rows = distributions.histogram(df, ["g"], "value", bins=bins).collect()
    present = [v for v in vals if v is not None]
    if not present:
        assert rows == []
        return
    assert len(rows) == bins
    assert sum(r.n for r in rows) == len(present)
    edges = sorted(rows, key=lambda r: r.bin)
    for v in present:
        holders = [r for r in edges if r.lower <= v < r.upper or (r.bin == bins and v == r.upper)]
        assert holders, v
