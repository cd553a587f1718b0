"""Tests for the shuffle cost of writing the full sales history."""

import re

from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan, rows_of, tables
from tillbook.plans.export.rows import sales_history_table


def test_history_is_numbered_and_partitioned_by_day_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, path, **options):
        if "/sales_history/" in path:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    tickets = [
        {"id": day, "date_creation": f"2024-01-{day} 10:00:00"} for day in (15, 16)
    ]
    lines = [{"mvm_caisse_id": day} for day in (15, 15, 16)]
    source = tables(spark, devices=[{}], tickets=tickets, lines=lines)

    history_df = sales_history_table(spark, source, str(tmp_path))

    assert rows_of(history_df, "VTE_ORDRE", "row_no") == [(15, 1), (15, 2), (16, 1)]
    assert len([*tmp_path.glob("sales_history/*/export_date=*")]) == 2
    assert [len(re.findall(r"Exchange \w+partitioning", plan)) for plan in plans] == [1]
