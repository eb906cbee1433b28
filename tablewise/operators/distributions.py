"""Distribution summaries returned as tables: histograms, box-plot numbers
and Gaussian kernel densities.

Each works on long data (group keys, one numeric value column) so many
columns and classes are summarised in a single job.  Per-group statistics
are small (one row per group) and are joined back; the planner broadcasts
them when their measured size allows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.ordering import attach_one_row
from tablewise.operators.quantiles import exact_quantiles


def _join_stats(values: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    return values.join(stats, on=keys, how="inner") if keys else attach_one_row(values, stats)


def layout_from_stats(stats: DataFrame) -> DataFrame:
    """Bin layout from per-group ``_a`` (min), ``_b`` (max) and ``_bins``:
    adds ``_lo``, ``_hi`` and the width ``_w``.  A constant group spans
    [v - 0.5, v + 0.5]."""
    const = F.col("_a") == F.col("_b")
    return stats.withColumn("_lo", F.when(const, F.col("_a") - 0.5).otherwise(F.col("_a"))) \
        .withColumn("_hi", F.when(const, F.col("_b") + 0.5).otherwise(F.col("_b"))) \
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))


def equal_width_bins(values: DataFrame, keys: list[str], value: str, bins: int) -> DataFrame:
    """Per-group layout of ``bins`` equal-width bins over [min, max]."""
    v = F.col(value)
    stats = values.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("_n"), F.min(v).alias("_a"), F.max(v).alias("_b"))
    return layout_from_stats(stats.withColumn("_bins", F.lit(bins).cast("int")))


def bin_counts(values: DataFrame, layout: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Count values per bin [lo + (i-1)w, lo + iw), the last bin closed,
    and add empty bins, for the per-group ``layout`` of ``equal_width_bins``."""
    v = F.col(value).cast("double")
    staged = _join_stats(values.where(v.isNotNull()).select(*keys, v.alias("_x")), layout, keys)
    raw = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int") + 1

    def lower(i):
        return F.col("_lo") + (i - 1) * F.col("_w")

    guess = F.least(F.greatest(raw, F.lit(1)), F.col("_bins"))
    fixed = (F.when((F.col("_x") < lower(guess)) & (guess > 1), guess - 1)
             .when((F.col("_x") >= lower(guess + 1)) & (guess < F.col("_bins")), guess + 1)
             .otherwise(guess))
    counts = staged.withColumn("bin", fixed).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = layout.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_bins"))))
    filled = grid.join(counts, on=[*keys, "bin"], how="left")
    return filled.select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        F.when(F.col("bin") == F.col("_bins"), F.col("_hi"))
         .otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("_n").alias("_total"))


def histogram(values: DataFrame, keys: list[str], value: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram per group over [min, max], empty bins included;
    groups without values give no rows."""
    layout = equal_width_bins(values, keys, value, bins)
    return bin_counts(values, layout, keys, value).drop("_total")


def box_stats(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR of the box,
    never inside it) and the number of values beyond them, per group."""
    quarts = exact_quantiles(values, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    v = F.col(value).cast("double")
    staged = _join_stats(values.where(v.isNotNull()).select(*keys, v.alias("_x")), quarts, keys)
    iqr = F.col("q3") - F.col("q1")
    reach = staged.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_x") >= F.col("q1") - 1.5 * iqr, F.col("_x"))).alias("_lw"),
        F.max(F.when(F.col("_x") <= F.col("q3") + 1.5 * iqr, F.col("_x"))).alias("_uw"))
    bounds = reach.select(*keys, "n", "q1", "median", "q3",
                          F.least(F.col("q1"), F.col("_lw")).alias("lower_whisker"),
                          F.greatest(F.col("q3"), F.col("_uw")).alias("upper_whisker"))
    outl = _join_stats(values.where(v.isNotNull()).select(*keys, v.alias("_x")),
                       bounds.select(*keys, "lower_whisker", "upper_whisker"), keys) \
        .groupBy(*keys).agg(F.count_if((F.col("_x") < F.col("lower_whisker"))
                                       | (F.col("_x") > F.col("upper_whisker"))).alias("n_outliers"))
    return _join_stats(bounds, outl, keys).select(
        *keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower_whisker",
        "upper_whisker", F.col("n_outliers").cast("long").alias("n_outliers"))


_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def kernel_density(values: DataFrame, keys: list[str], value: str, points: int = 100,
                   extend: float = 2.0) -> DataFrame:
    """Gaussian kernel density on an even grid per group.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample std); the grid
    has ``points`` points from min - extend*h to max + extend*h inclusive.
    Groups with n < 2 or s = 0 have no curve.  Repeated values are counted
    first, then every distinct value contributes to every grid point; the
    per-point sums are combined map-side.
    """
    v = F.col(value).cast("double")
    clean = values.where(v.isNotNull()).select(*keys, v.alias("_x"))
    stats = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                                     F.min("_x").alias("_a"), F.max("_x").alias("_b"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)) \
        .withColumn("bandwidth", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)) \
        .withColumn("_g0", F.col("_a") - extend * F.col("bandwidth")) \
        .withColumn("_step", (F.col("_b") - F.col("_a") + 2 * extend * F.col("bandwidth")) / (points - 1))
    counted = clean.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    staged = _join_stats(counted, stats, keys).withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    grid_x = F.col("_g0") + (F.col("point") - 1) * F.col("_step")
    z = (grid_x - F.col("_x")) / F.col("bandwidth")
    contrib = F.col("_c") * F.exp(-0.5 * z * z) * _INV_SQRT_2PI
    summed = staged.groupBy(*keys, "point").agg(
        F.sum(contrib).alias("_k"), F.first("_n").alias("_n"), F.first("bandwidth").alias("bandwidth"),
        F.first("_g0").alias("_g0"), F.first("_step").alias("_step"))
    return summed.select(
        *keys, F.col("point").cast("int").alias("point"),
        (F.col("_g0") + (F.col("point") - 1) * F.col("_step")).alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("bandwidth"))).alias("density"), "bandwidth")
