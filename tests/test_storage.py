"""Tests for versioned tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tillbook.schemas import LONG, STRING, record
from tillbook.storage import folders
from tillbook.storage.table import Table, publish, read_table

SCHEMA = record(key=STRING, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, ["key"])


def test_upsert_replaces_rows_for_matching_keys_and_deletes_cleared_keys(table, pairs):
    assert rows_of(table.read()) == []
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(pairs(("a", 5), ("d", 6), ("d", 6)), clear=pairs(("a", 0), ("b", 0)))

    assert rows_of(table.read()) == [("a", 5), ("c", 4), ("d", 6), ("d", 6)]
    assert rows_of(table.written_at(1)) == [("a", 5), ("d", 6), ("d", 6)]
    assert len(rows_of(table.read(version=0))) == 4


def test_append_is_idempotent_per_version(spark, tmp_path, pairs):
    log_table = Table(spark, str(tmp_path), SCHEMA)
    for version in (1, 2, 2, 1):
        log_table.append(pairs(("a", version)), version)
    assert rows_of(log_table.read()) == [("a", 1), ("a", 2)]


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="power cut"):
        table.replace(pairs(("a", 2)).withColumn("value", F.raise_error("power cut")))

    assert (table.version, rows_of(table.read())) == (0, [("a", 1)])


def test_compaction_preserves_rows_and_supersedes_older_folders(table, pairs):
    for value in range(3):
        table.upsert(pairs(("a", value), (str(value), value)))
    rows_before = rows_of(table.read())

    table.compact()

    assert (table.version, rows_of(table.read())) == (2, rows_before)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    table.upsert(pairs(("a", 9)))
    assert len(table.superseded()) == 3


def test_read_table_requires_only_path(spark, tmp_path, pairs):
    keyed_table = Table(spark, f"{tmp_path}/keyed", SCHEMA, ["key"])
    keyed_table.upsert(pairs(("a", 1)))
    keyed_table.upsert(pairs(("a", 2)))
    Table(spark, f"{tmp_path}/split", SCHEMA, partition_by=["key"]).replace(
        pairs(("007", 1))
    )

    assert rows_of(read_table(spark, f"{tmp_path}/keyed")) == [("a", 2)]
    assert rows_of(read_table(spark, f"{tmp_path}/split")) == [("007", 1)]
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/absent")


def test_scratch_scope_uses_shared_folder_and_deletes_only_its_own_files(spark):
    shared_dir = spark.conf.get(
        folders.SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    unscoped_df = folders.materialize(spark.range(3), "lasting")
    with folders.scratch_scope(spark):
        (scoped_file,) = folders.materialize(
            spark.range(3).coalesce(1), "passing"
        ).inputFiles()
        assert folders.glob_paths(spark, scoped_file)[0].startswith(
            folders.qualify_path(spark, shared_dir)
        )

    assert folders.glob_paths(spark, scoped_file) == []
    assert unscoped_df.count() == 3


def test_rejects_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "any")


def test_rejects_path_with_glob_characters(spark, tmp_path, pairs):
    with pytest.raises(ValueError, match="must not hold"):
        publish(pairs(("a", 1)), f"{tmp_path}/out[1]")
    with pytest.raises(ValueError, match="must not hold"):
        folders.resolve_output_folder(spark, f"{tmp_path}/out[1]")
    assert list(tmp_path.iterdir()) == []
