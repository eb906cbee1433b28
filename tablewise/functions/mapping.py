"""Apply a user's own Python function to a column.

The slow path, for rules that have no Spark expression: values travel to
Python workers in Arrow batches (``pandas_udf``), never one row per call.
Prefer native expressions (see ``customers`` and ``listings``) wherever one
exists.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.pandas.types import to_arrow_type


def map_column(column: Column, fn: Callable[..., Any], return_type: T.DataType,
               vectorized: bool = False) -> Column:
    """``fn`` applied to every value of ``column``.

    With ``vectorized`` False, ``fn`` takes one value and is mapped over
    each Arrow batch; missing values stay NULL without calling it.  With
    ``vectorized`` True, ``fn`` takes and returns a whole pandas Series.
    """
    if vectorized:
        @pandas_udf(return_type)
        def apply_series(values: pd.Series) -> pd.Series:
            return fn(values)
        return apply_series(column)

    @pandas_udf(return_type)
    def apply_values(values: pd.Series) -> pd.Series:
        mask = values.isna()
        out = values.astype(object).where(~mask, None)
        out[~mask] = [fn(v) for v in values[~mask]]
        return out
    return apply_values(column)


def map_values(column: Column, fn: Callable[[Any], Any], return_type: T.DataType) -> Column:
    """``fn`` applied to every value of ``column``, missing ones included.

    Values arrive as plain Python values (whole numbers stay whole where others
    are missing), NULL as None; a None that ``fn`` returns becomes NULL.
    """
    @arrow_udf(return_type)
    def apply_all(values: pa.Array) -> pa.Array:
        return pa.array([fn(value) for value in values.to_pylist()], to_arrow_type(return_type))
    return apply_all(column)
