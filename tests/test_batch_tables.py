from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from gradeloom.sources import batch_tables
from gradeloom.sources.batch_tables import AppendTable, KeyedTable
from tests.comparison import assert_same_rows, executed_plan
from tests.workload import measure_workload

SCHEMA = "key string, version int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = KeyedTable(spark, str(tmp_path / "new"), SCHEMA, ["key"]).read()
    assert df.dtypes == [("key", "string"), ("version", "int"), ("value", "string")]
    assert df.isEmpty()


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1, "x")), 0)
    table.append(rows(("a", 1, "x")), 0)
    uncommitted_writer = rows(("half", 1, "written")).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(table.folder(1))
    assert_same_rows(table.read(), [("a", 1, "x")])

    table.append(rows(("b", 1, "y")), 1)
    assert_same_rows(table.read(), [("a", 1, "x"), ("b", 1, "y")])


def test_replace_inserts_updates_and_deletes_keys(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        rows(("kept", 1, "x"), ("changed", 1, "x"), ("gone", 1, "x"), (None, 1, "x")), 0
    )
    keys = spark.sql("VALUES ('changed'), ('gone'), ('new'), ('never')").toDF("key")
    table.replace(keys, rows(("changed", 0, None), ("new", 1, "y")), 1)
    expected = [("kept", 1, "x"), ("changed", 0, None), ("new", 1, "y"), (None, 1, "x")]
    assert_same_rows(table.read(), expected)


def test_stale_versions_are_ignored_after_compaction(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], snapshot_every=2
    )
    batches = [
        [("a", 5, "new"), ("b", 1, "set")],
        [("b", 3, None)],
        [("a", 4, "late")],
        [("b", 2, "late"), ("c", 1, "set")],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(rows(*batch), batch_id, remove_where="value IS NULL")
    assert_same_rows(table.read(), [("a", 5, "new"), ("c", 1, "set")])
    assert "Exchange" not in executed_plan(table.read())

    superseded = table.superseded_folders()
    assert superseded and all(Path(folder).is_dir() for folder in superseded)
    assert not any(
        f"{folder}/" in file
        for folder in superseded
        for file in table.read().inputFiles()
    )


def test_incremental_compaction_rewrites_only_recent_batches(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2, cluster_by="key"
    )
    for batch_id in range(7):
        table.upsert(
            rows((f"own{batch_id}", 0, "x"), ("shared", batch_id, "x")), batch_id
        )
    expected = [
        *((f"own{batch_id}", 0, "x") for batch_id in range(7)),
        ("shared", 6, "x"),
    ]
    assert_same_rows(table.read(), expected)
    scanned_dirs = {
        "/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()
    }
    assert scanned_dirs == {"folds/batch-3", "folds/batch-5", "changes/batch-6"}
    assert spark.read.parquet(str(tmp_path / "folds/batch-5")).count() == 3

    table.compact()
    table.upsert(rows(("shared", 7, None)), 7, remove_where="value IS NULL")
    assert_same_rows(table.read(), expected[:-1])


def test_read_returns_latest_rows_in_bounded_partitions_despite_key_skew(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "ROWS_PER_TASK", 500, raising=False)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    versions = spark.range(20_000).selectExpr(
        "IF(id < 10000, string(id div 2), NULL) AS key",
        "int(id) AS version",
        "'v' || id AS value",
    )
    table.upsert(versions, 0)

    workload = measure_workload(
        lambda: table.read().selectExpr("*", "spark_partition_id()")
    )
    expected = [(str(key), 2 * key + 1, f"v{2 * key + 1}") for key in range(5_000)]
    assert_same_rows(
        [row[:-1] for row in workload.rows], [*expected, (None, 19_999, "v19999")]
    )
    assert max(Counter(row[-1] for row in workload.rows).values()) <= 250
    assert workload.shuffled("key") < 10_500
