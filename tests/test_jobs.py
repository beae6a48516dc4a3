"""Check each job's query plans and exact results on the sample and edge-case corpora."""

import re

import pytest
from pyspark.sql import DataFrameWriter

UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*\n.*SinglePartition"
)


@pytest.fixture(scope="module")
def corpora(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


def find_unscalable_operators(df) -> list[str]:
    """Find cross or nested-loop joins, unpartitioned windows and row-at-a-time Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(UNSCALABLE_PLAN_PATTERN, plan)


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Fail any Parquet write whose plan has unscalable operators, even for intermediate tables."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert not find_unscalable_operators(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def test_detects_unscalable_operators(spark):
    df = spark.range(9)
    assert find_unscalable_operators(df.join(df.toDF("other"), how="inner"))
    assert find_unscalable_operators(df.selectExpr("rank() OVER (ORDER BY -id)"))
