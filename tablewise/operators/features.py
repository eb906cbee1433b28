"""Feature encoding: category levels, one-hot blocks, standardization and a
reproducible holdout split.

Encoders are fitted once (levels and moments are small and reach the
driver) and applied as native column expressions, so scoring new rows never
refits them: a level unseen in training is flagged, never shifted into
another column.
"""

from __future__ import annotations

import json
from fractions import Fraction
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators.ordering import attach_one_row, explode_positions, running_totals

# Guard against encoding an identifier-like column: vocabularies are
# collected to the driver, so their size must stay bounded.
MAX_LEVELS_PER_COLUMN = 10_000


def category_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, level, level_index, n_rows): every distinct non-NULL
    value of each column with its row count; level_index is 0-based in
    ascending code-point order of the level text."""
    longf = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "level").where(F.col("level").isNotNull())
    counts = longf.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy("level")
    return counts.withColumn("level_index", (F.row_number().over(w) - 1).cast("int")).select(
        "column_name", "level", "level_index", "n_rows")


@dataclass
class FeatureSpec:
    """How to turn a row into a feature vector: one-hot blocks for the
    categorical columns (levels in order), then numeric columns, optionally
    standardized with the stored means and standard deviations."""

    categorical: list[str]
    levels: dict[str, list[str]]
    numeric: list[str]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [f"{c}={lv}" for c in self.categorical for lv in self.levels[c]] + list(self.numeric)

    @property
    def width(self) -> int:
        return len(self.names)

    def indicator_columns(self) -> list[Column]:
        return [(F.col(c).cast("string") == F.lit(lv)).cast("double")
                for c in self.categorical for lv in self.levels[c]]

    def numeric_columns(self) -> list[Column]:
        out = []
        for c in self.numeric:
            x = F.col(c).cast("double")
            if c in self.means:
                x = (x - F.lit(self.means[c])) / F.lit(self.stds[c])
            out.append(x)
        return out

    def array(self) -> Column:
        return F.array(*self.indicator_columns(), *self.numeric_columns())

    def vector(self) -> Column:
        return array_to_vector(self.array())

    def missing(self) -> Column:
        """True when any feature input is NULL."""
        cond = F.lit(False)
        for c in [*self.categorical, *self.numeric]:
            cond = cond | F.col(c).isNull()
        return cond

    def unseen(self) -> Column:
        """True when a categorical value is present but was not a training level."""
        cond = F.lit(False)
        for c in self.categorical:
            cond = cond | (F.col(c).isNotNull() & ~F.col(c).cast("string").isin(*self.levels[c]))
        return cond

    def to_json(self) -> str:
        return json.dumps(self.__dict__, ensure_ascii=False)

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        return FeatureSpec(**json.loads(text))


def fit_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted vocabularies of the categorical columns (bounded in size)."""
    rows = category_levels(df, columns).select("column_name", "level", "level_index").collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r.column_name, r.level_index)):
        levels[r.column_name].append(r.level)
    for c, lv in levels.items():
        if len(lv) > MAX_LEVELS_PER_COLUMN:
            raise ValueError(f"column {c} has {len(lv)} levels; too many to one-hot encode")
    return levels


def fit_standardizer(df: DataFrame, columns: list[str]) -> tuple[dict[str, float], dict[str, float]]:
    """Mean and population standard deviation of each column (σ = 0 → 1)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = {c: float(row[f"m_{c}"]) for c in columns}
    stds = {c: (float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0) for c in columns}
    return means, stds


def fit_spec(df: DataFrame, categorical: list[str], numeric: list[str], standardize: bool = True) -> FeatureSpec:
    levels = fit_levels(df, categorical)
    means, stds = fit_standardizer(df, numeric) if standardize else ({}, {})
    return FeatureSpec(categorical, levels, numeric, means, stds)


def save_spec(spark: SparkSession, spec: FeatureSpec, path: str) -> None:
    spark.createDataFrame([(spec.to_json(),)], "spec string").coalesce(1).write.mode("overwrite").json(path)


def load_spec(spark: SparkSession, path: str) -> FeatureSpec:
    return FeatureSpec.from_json(spark.read.json(path).first()["spec"])


def holdout_split(df: DataFrame, content: list[str], seed: int, test_fraction: float,
                  flag: str = "is_test") -> DataFrame:
    """Seeded, unstratified holdout of exactly ceil(test_fraction * n) rows.

    Membership depends only on row content and the seed, never on
    partitioning or row order: identical rows are counted together, groups
    are ordered by a seeded hash of their content, and the first
    ceil(f * n) positions of that order are test rows.  Identical copies
    are interchangeable, so a group straddling the cut is split by count.
    Returns the ``content`` columns plus ``flag``, one row per input row.
    """
    grouped = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_c"))
    salted = [F.lit(f"{seed}:"), *[F.col(c) for c in content]]
    grouped = grouped.withColumn("_h", F.xxhash64(*salted)).withColumn(
        "_h2", F.xxhash64(F.lit(f"{seed}:tie"), *[F.col(c) for c in content]))
    ranked = running_totals(grouped, [], ["_h", "_h2"], ["_c"])
    total = grouped.agg(F.sum("_c").alias("_n"))
    # ceil(f * n) in exact integer arithmetic (0.3 * 10 is 3, not 3.0000000000000004).
    frac = Fraction(test_fraction).limit_denominator(1_000_000)
    cut = F.floor((F.col("_n") * frac.numerator + (frac.denominator - 1)) / frac.denominator)
    staged = attach_one_row(ranked, total).withColumn(
        "_k", F.least(F.greatest(cut - F.col("_c_before"), F.lit(0)), F.col("_c")))
    rows = explode_positions(staged.withColumn("_zero", F.lit(0).cast("long")), "_zero", "_c", "_pos")
    return rows.select(*content, (F.col("_pos") <= F.col("_k")).alias(flag))
