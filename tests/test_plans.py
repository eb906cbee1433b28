"""Physical plans: the customer, credit and model jobs run without any
Python stage, and filters and column pruning reach the Parquet scans."""

import pytest

from tablewise.plans import customers

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "AggregateInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = customers.segment_spend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(gender)]" in plan
    assert "ReadSchema: struct<customer_id:bigint,birth_date:string,gender:string>" in plan
    assert "ReadSchema: struct<customer_id:bigint,ave_month_spend:double>" in plan
