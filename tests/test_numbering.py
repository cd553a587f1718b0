"""Tests for row numbering with automatic broadcast joins disabled."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import to_multiset, configured, get_physical_plan, rows_of
from tillbook.operators import ordered, sizing


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_number_handles_duplicates_and_nulls_in_one_balanced_shuffle(
    spark, monkeypatch, keys
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    df = spark.range(12_000).selectExpr(
        "if(id % 4 = 0, id % 50, -1) AS key",
        "if(id % 3 = 0, id % 70, null) AS position",
    )
    expected_df = df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*keys).orderBy("position", "key")),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = ordered.with_row_number(df, keys, ["position", "key"], "place")
        assert rows_of(numbered_df) == rows_of(expected_df)
        assert (
            len(re.findall(r"Exchange \w+partitioning", get_physical_plan(numbered_df)))
            == 1
        )
        assert (
            max(
                to_multiset(
                    rows_of(numbered_df.select(F.spark_partition_id()))
                ).values()
            )
            < 3000
        )
