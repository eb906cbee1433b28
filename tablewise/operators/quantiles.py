"""Exact and approximate quantiles per group.

``exact_quantiles`` never holds a whole group in one buffer: repeated values
are first counted (map-side combined), the distinct values get running
counts from ``running_totals``, and each requested order statistic is picked
by a conditional aggregate.  Quantiles interpolate linearly between order
statistics at position p * (n - 1) counted from 0, as pandas and NumPy do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.ordering import attach_one_row, running_totals


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs: dict[str, float], count_name: str = "n") -> DataFrame:
    """One row per group of ``keys`` with at least one non-NULL ``value``:
    ``count_name`` = number of non-NULL values and one column per entry of
    ``probs`` (name -> probability)."""
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counts, keys, ["_v"], ["_c"])
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    staged = ranked.join(totals, on=keys, how="inner") if keys else attach_one_row(ranked, totals)

    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        covers_lo = (F.col("_c_before") <= lo) & (lo < F.col("_c_before") + F.col("_c"))
        covers_hi = (F.col("_c_before") <= hi) & (hi < F.col("_c_before") + F.col("_c"))
        staged = staged.withColumn(f"_lo_{name}", F.when(covers_lo, F.col("_v"))) \
                       .withColumn(f"_hi_{name}", F.when(covers_hi, F.col("_v"))) \
                       .withColumn(f"_frac_{name}", pos - lo)
        aggs += [F.max(f"_lo_{name}").alias(f"_lo_{name}"), F.max(f"_hi_{name}").alias(f"_hi_{name}"),
                 F.max(f"_frac_{name}").alias(f"_frac_{name}")]
    picked = staged.groupBy(*keys).agg(F.max("_n").alias(count_name), *aggs)
    out = [F.col(k) for k in keys] + [F.col(count_name)]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_frac_{name}")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*out)


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 10_000, count_name: str = "n") -> DataFrame:
    """Per-group quantiles from ``percentile_approx`` (a mergeable sketch), with
    an exact count.  Each result is a value present in the group whose rank
    is within n / accuracy of the exact rank."""
    v = F.col(value).cast("double")
    cleaned = df.where(v.isNotNull() & ~F.isnan(v))
    names = list(probs)
    sketch = F.percentile_approx(v, [float(probs[k]) for k in names], accuracy)
    grouped = cleaned.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), sketch.alias("_q"))
    return grouped.select(*keys, count_name, *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
