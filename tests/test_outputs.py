"""Tests for output tables under retries and failures, and for scratch storage."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from pulseward.operators.timeline import Timeline
from pulseward.plans.runs import run_concurrently, resolve_run_number
from pulseward.sources import scratch
from pulseward.sources.folders import Folder
from pulseward.sources.outputs import (
    AppendOnlyTable,
    KeyedTable,
    SnapshotTable,
    last_cell,
)
from pulseward.sources.stores import MergeOnReadTable
from pulseward.sources.tables import read_parquet
from tests.support import column, get_file_stats

pytestmark = pytest.mark.side_by_side


def cells(spark, *rows):
    return spark.createDataFrame(rows, "key string, a int, b int")


def collect_by_key(df):
    return {row.key: (row.a, row.b) for row in df.collect()}


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    assert table.write(spark.range(2), 0)
    assert not table.write(spark.range(5), 0)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(80, numPartitions=1).selectExpr(
                "IF(id = 79, raise_error('lost'), id) AS id"
            ),
            1,
        )
    assert column(AppendOnlyTable(spark, str(tmp_path)).read(), "id") == [0, 1]
    assert not list(tmp_path.glob("_draft-*"))
    assert table.write(spark.range(7, 8), 1)
    assert (table.batches(), column(table.read_newest(), "id")) == ([0, 1], [7])


def test_upserts_replace_rows_or_cells(spark, tmp_path):
    by_row = KeyedTable(spark, f"{tmp_path}/rows", ["key"])
    by_cell = KeyedTable(spark, f"{tmp_path}/cells", ["key"], merge=last_cell)
    for table in (by_row, by_cell):
        table.upsert(cells(spark, ("x", 1, 1), (None, 2, 2)), 0)
        table.upsert(cells(spark, ("x", None, 3)), 1)
    assert collect_by_key(by_row.read()) == {"x": (None, 3), None: (2, 2)}
    assert collect_by_key(by_cell.read()) == {"x": (1, 3), None: (2, 2)}


def test_keyed_table_compacts_and_reads_state_as_of_batch(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"], merge_every=3).upsert(
        cells(spark, ("k0", 0, 0)), 0
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_every=3)
    for batch_id in range(1, 8):
        table.upsert(
            cells(spark, ("last", batch_id, 0), (f"k{batch_id}", 0, 0)), batch_id
        )
    # Batch 0 is also superseded, but is retained because an earlier run wrote it.
    assert table.changes.batches() == [0, 3, 4, 5, 6, 7]
    assert table.before(0) is None
    for batch_id in (4, 6, 7, 8):
        assert collect_by_key(table.before(batch_id)) == {"last": (batch_id - 1, 0)} | {
            f"k{i}": (0, 0) for i in range(batch_id)
        }
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=6",
        "batch=7",
    }


@pytest.mark.parametrize(
    ("cumulative", "expected"), [(False, [0, 0, 1, 2, 3]), (True, [0, 0, 1, 0, 2])]
)
def test_changed_input_or_settings_start_a_new_run(
    spark, tmp_path, cumulative, expected
):
    source = tmp_path / "input.bin"
    output = str(tmp_path / "output")
    source.write_bytes(b"a")
    run_numbers = [
        resolve_run_number(spark, output, [str(source)], setting, cumulative=cumulative)
        for setting in (4, 4, 5, 4)
    ]
    os.utime(source, (1, 1))
    assert [
        *run_numbers,
        resolve_run_number(spark, output, [str(source)], 4, cumulative=cumulative),
    ] == expected


def test_snapshot_table_exposes_only_latest_run(spark, tmp_path):
    for run in (2, 10):
        SnapshotTable(spark, str(tmp_path)).write(spark.range(run, run + 1), run)
    assert column(SnapshotTable(spark, str(tmp_path)).read(), "id") == [10]
    assert column(read_parquet(spark, str(tmp_path), "id long"), "id") == [10]
    with pytest.raises(PySparkException):
        spark.read.parquet(str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns name"):
        read_parquet(spark, str(tmp_path), "id long, name string")


def test_merge_on_read_table_merges_and_compacts_only_changed_partitions(
    spark, tmp_path
):
    table = MergeOnReadTable(
        spark, str(tmp_path), ["key"], "left(key, 1)", merge=last_cell, merge_after=2
    )
    table.upsert(
        cells(spark, ("a1", 0, 0), ("a2", 0, 0), ("b1", 0, 0), (None, 0, 0)), 0
    )
    for batch_id in range(1, 5):
        table.upsert(
            cells(
                spark, ("a1", None, batch_id), ("a3" * 20, 3, 3), (None, batch_id, 0)
            ),
            batch_id,
        )
    assert not table.upsert(cells(spark, ("a1", 9, 9)), 4)
    assert collect_by_key(table.read()) == {
        "a1": (0, 4),
        "a2": (0, 0),
        "a3" * 20: (3, 3),
        "b1": (0, 0),
        None: (4, 0),
    }
    assert collect_by_key(table.read(["a"], before=4)) == {
        "a1": (0, 3),
        "a2": (0, 0),
        "a3" * 20: (3, 3),
    }
    assert (
        table.versions() == [(0, 0), (2, 0), (3, 0), (4, 0)] and not table.superseded()
    )
    assert [
        path.split("/")[-3]
        for path in table.read().inputFiles()
        if "version=0.0" in path
    ] == ["part=b"]
    assert (
        "Exchange"
        not in table.read(["b"])._jdf.queryExecution().executedPlan().toString()
    )


def test_rewrite_preserves_other_partitions_and_files_from_earlier_runs(
    spark, tmp_path
):
    def open_table():
        return MergeOnReadTable(spark, str(tmp_path), ["key"], "left(key, 1)")

    open_table().upsert(
        cells(spark, ("a1", 1, 0), ("b1", 1, 0), ("b2", 2, 0), ("c1", 3, 0)), 0
    )
    stats_before = get_file_stats(tmp_path)
    open_table().rewrite(["a", "b"], lambda df: df.where("a <> 1"))
    assert sorted(collect_by_key(open_table().read())) == [
        "b2",
        "c1",
    ] and open_table().versions() == [(0, 0), (0, 1)]
    assert stats_before.items() < get_file_stats(tmp_path).items()
    assert sorted(path.split("/")[-2] for path in open_table().superseded()) == [
        "part=a",
        "part=b",
    ]
    open_table().rewrite(None, lambda df: df.limit(0))
    assert open_table().read().isEmpty() and open_table().upsert(
        cells(spark, ("a2", 5, 5)), 1
    )
    assert collect_by_key(open_table().read()) == {"a2": (5, 5)}


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = scratch.materialize(spark.range(3), "test")
    scoped_files = []
    with scratch.scratch_scope():
        run_concurrently(
            spark,
            lambda: scoped_files.extend(
                scratch.materialize(spark.range(3), "test").inputFiles()
            ),
        )
    assert scoped_files and not any(
        Folder(spark, path).exists() for path in scoped_files
    )
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert scratch.new_scratch_path(
        make_cluster_session({scratch.CHECKPOINT_SETTING: "hdfs:///shared"}), "test"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(make_cluster_session({}), "test")
    stub_df = SimpleNamespace(sparkSession=make_cluster_session({}))
    for operation in (
        lambda: scratch.materialize_if_large(stub_df, "test"),
        lambda: Timeline.of(stub_df, ["key"], ["ts"]),
    ):
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
            operation()
