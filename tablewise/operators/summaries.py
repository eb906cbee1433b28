"""Summary statistics, counts and shapes of tables.

Several columns are summarised in one pass: the columns are unpivoted into
(column_name, value) rows and grouped once, so the number of scans does not
grow with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.ordering import attach_one_row, running_totals
from tablewise.operators.quantiles import exact_quantiles

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def long_values(df: DataFrame, columns: list[str], keys: list[str] | None = None,
                name_col: str = "column_name", value_col: str = "value",
                value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (keys..., column_name, value) rows."""
    keys = keys or []
    cast = df.select(*keys, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(keys, columns, name_col, value_col)


def describe(df: DataFrame, columns: list[str], keys: list[str] | None = None,
             name_col: str | None = "column_name") -> DataFrame:
    """n, mean, sample std, min, quartiles and max of each column.

    With ``name_col`` None and one column, the result has no column-name
    column.  NULLs are skipped; std is NULL when n < 2.
    """
    keys = keys or []
    if name_col is None:
        longf = df.select(*keys, F.col(columns[0]).cast("double").alias("value"))
        group = list(keys)
    else:
        longf = long_values(df, columns, keys, name_col)
        group = [*keys, name_col]
    longf = longf.where(F.col("value").isNotNull())
    moments = longf.groupBy(*group).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles(longf, group, "value", QUARTILES)
    joined = quarts.join(moments, on=group, how="inner") if group else attach_one_row(quarts, moments)
    return joined.select(*group, F.col("n").cast("long").alias("n"), "mean", "std", "min",
                         "q25", "median", "q75", "max")


def median_by(df: DataFrame, keys: list[str], value: str, count_name: str = "n",
              median_name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the middle two when even)."""
    return exact_quantiles(df, keys, value, {median_name: 0.5}, count_name)


def medians_wide(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Exact medians of several columns per group in one pass: the columns
    are unpivoted, one quantile job runs over all of them, and the results
    are turned back into one column each (``columns`` maps input column to
    output name).  Groups where a column has no values get NULL for it."""
    longf = long_values(df, list(columns), keys).where(F.col("value").isNotNull())
    med = exact_quantiles(longf, [*keys, "column_name"], "value", {"median": 0.5})
    wide = med.groupBy(*keys).agg(*[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(name)
                                    for c, name in columns.items()])
    return wide


def null_counts(df: DataFrame, table_name: str, missing_markers: tuple[str, ...] = ("NA", "NULL")) -> DataFrame:
    """Missing values per column in one aggregate: NULL, strings that are
    empty or white space only, and the given marker strings count as missing."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if field.dataType.typeName() == "string":
            missing = missing | c.rlike(r"(?U)^\s*$") | c.isin(*missing_markers)
        aggs.append(F.count_if(missing).alias(field.name))
    counted = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    names = [f.name for f in df.schema.fields]
    return counted.unpivot(["_rows"], names, "column_name", "n_missing").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("n_missing").cast("long").alias("n_missing"), F.col("_rows").cast("long").alias("n_rows"))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, column count and 'name:type' list of a table."""
    types = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), F.col("n_rows").cast("long"),
        F.lit(len(types)).cast("int").alias("n_columns"),
        F.array(*[F.lit(t) for t in types]).alias("column_types"))


def value_counts(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Rows per distinct value, NULL included as its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def count_rank(df: DataFrame, count_col: str, rank_name: str = "rank") -> DataFrame:
    """Rank groups by descending count, ties sharing the smallest rank
    (1, 1, 3): one plus the number of groups with a larger count.

    Groups are first collapsed per distinct count, and the running totals
    avoid a single-task global window however many groups there are.
    """
    per_count = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_groups"))
    ranked = running_totals(per_count, [], [count_col], ["_groups"], descending=True)
    ranks = ranked.select(count_col, (F.col("_groups_before") + 1).cast("int").alias(rank_name))
    return df.join(ranks, on=count_col, how="inner")
