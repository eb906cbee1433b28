import os
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("n", T.IntegerType())])


def test_only_a_missing_path_counts_as_no_state(spark, tmp_path):
    import pytest

    from tablewise.sources.state import read_if_present

    assert read_if_present(spark, f"{tmp_path}/none/batch=*") is None
    (tmp_path / "batch=0").mkdir()
    (tmp_path / "batch=0" / "part.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Exception):
        read_if_present(spark, f"{tmp_path}/batch=*").collect()
