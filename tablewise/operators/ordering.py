"""Running totals and ranks in a global order, without a single-task window.

A bare ``Window.orderBy`` (or ``partitionBy(key)`` with a hot key) sends all
rows of the ordering to one task.  ``running_totals`` instead cuts the order
key into ranges at approximate quantile boundaries, runs the window inside
each (key, range) piece, and adds each piece's offset, which comes from a
small per-piece aggregate.  Approximate boundaries only affect balance,
never the result.

Callers first collapse repeated order values with an aggregate (see
``exact_quantiles``), so a value held by a third of all rows is one row.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import materialize

_RANGE = "_range_id"


def _range_count(df: DataFrame, pieces: int | None) -> int:
    if pieces:
        return pieces
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, min(4 * parts, 4096))


def assign_ranges(df: DataFrame, order_col: str, pieces: int | None = None) -> DataFrame:
    """Add ``_range_id``: which of about ``pieces`` equal-count ranges of
    ``order_col`` a row falls in.  Only the boundaries reach the driver."""
    n = _range_count(df, pieces)
    probs = [i / n for i in range(1, n)]
    numeric = df.select(F.col(order_col).cast("double").alias("_o")).where(F.col("_o").isNotNull())
    bounds = numeric.approxQuantile("_o", probs, 1.0 / (4 * n)) if n > 1 else []
    splits = [float("-inf")] + sorted({b for b in bounds if b == b}) + [float("inf")]
    if len(splits) < 3:
        # No boundary (no values, or all equal): one range holds everything.
        return df.withColumn(_RANGE, F.lit(0.0))
    bucketizer = Bucketizer(splits=splits, inputCol="_o_range_src", outputCol=_RANGE,
                            handleInvalid="keep")
    staged = df.withColumn("_o_range_src", F.col(order_col).cast("double"))
    return bucketizer.transform(staged).drop("_o_range_src")


def running_totals(df: DataFrame, keys: list[str], order_cols: list[str],
                   weights: list[str], descending: bool = False,
                   pieces: int | None = None) -> DataFrame:
    """For each row, the sums of ``weights`` over rows of the same ``keys``
    strictly before it in ``order_cols`` order (``<w>_before`` columns).

    Rows must be unique in (keys, order_cols): collapse ties with an
    aggregate first.  The first order column must be numeric; it defines the
    ranges.
    """
    lead = order_cols[0]
    # The boundaries and the totals both read the input: write it once (it
    # is an aggregate, far smaller than the rows it summarises) rather than
    # running its whole upstream plan twice.
    df = materialize(df)
    ranged = assign_ranges(df, lead, pieces)
    if descending:
        ranged = ranged.withColumn(_RANGE, -F.col(_RANGE))
        order_exprs = [F.col(c).desc() for c in order_cols]
    else:
        order_exprs = [F.col(c).asc() for c in order_cols]

    piece_totals = ranged.groupBy(*keys, _RANGE).agg(
        *[F.sum(w).alias(f"_piece_{w}") for w in weights])
    offset_window = (Window.partitionBy(*keys).orderBy(_RANGE)
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = piece_totals.select(
        *keys, _RANGE,
        *[F.coalesce(F.sum(f"_piece_{w}").over(offset_window), F.lit(0)).alias(f"_offset_{w}")
          for w in weights])

    local_window = (Window.partitionBy(*keys, _RANGE).orderBy(*order_exprs)
                    .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select(
        "*", *[F.coalesce(F.sum(w).over(local_window), F.lit(0)).alias(f"_local_{w}")
               for w in weights])
    joined = local.join(offsets, on=[*keys, _RANGE], how="inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_offset_{w}") + F.col(f"_local_{w}")).alias(f"{w}_before") for w in weights])


def explode_positions(df: DataFrame, start_col: str, count_col: str, out_col: str,
                      chunk: int = 1_000_000) -> DataFrame:
    """Turn each row into ``count`` rows numbered ``start + 1 .. start + count``.

    Large counts are first split into chunks and re-spread over tasks, so one
    row standing for a third of the data does not generate all its copies in
    a single task.
    """
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("long"))))
    spread = chunks.repartition("_chunk", start_col) if chunk else chunks
    lo = F.col(start_col) + F.col("_chunk") * chunk + 1
    hi = F.least(F.col(start_col) + F.col(count_col), F.col(start_col) + (F.col("_chunk") + 1) * chunk)
    return spread.withColumn(out_col, F.explode(F.sequence(lo.cast("long"), hi.cast("long")))).drop("_chunk")


def previous_in_order(df: DataFrame, keys: list[str], order_col: str, tie_col: str, value_col: str,
                      out_col: str, pieces: int | None = None) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row just before each row within
    its ``keys`` group, ordering by (``order_col``, ``tie_col``); NULL for the
    first row.

    Like ``running_totals``, the order is cut into ranges so that a group
    holding a third of all rows is spread over many tasks: the lag runs
    inside each (group, range) piece, and the first row of a piece takes
    the last row of the nearest earlier non-empty piece, found from a small
    per-piece aggregate.
    """
    is_time = dict(df.dtypes)[order_col].startswith("timestamp")
    numeric = F.unix_micros(F.col(order_col)) if is_time else F.col(order_col)
    ranged = assign_ranges(df.withColumn("_ord", numeric), "_ord", pieces)
    order = F.struct(F.col(order_col), F.col(tie_col))
    last_of_piece = ranged.groupBy(*keys, _RANGE).agg(F.max_by(F.col(value_col), order).alias("_last"))
    carry_window = Window.partitionBy(*keys).orderBy(_RANGE)
    carried = last_of_piece.select(*keys, _RANGE, F.lag("_last").over(carry_window).alias("_carry"))
    inner_window = Window.partitionBy(*keys, _RANGE).orderBy(F.col(order_col), F.col(tie_col))
    lagged = ranged.withColumn("_inner", F.lag(value_col).over(inner_window)) \
        .withColumn("_first", F.row_number().over(inner_window) == 1)
    joined = lagged.join(carried, on=[*keys, _RANGE], how="inner")
    return joined.withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_inner"))) \
        .drop("_inner", "_carry", "_first", "_ord", _RANGE)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of ``one_row`` (a global aggregate, so exactly one
    row) to every row of ``df``.  The one row is broadcast; no row pairs are
    formed."""
    return df.crossJoin(F.broadcast(one_row))
