"""Tests for atomic table writes, compaction, and session-configured scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pollhouse.schemas import EVENTS, REPOS, STORED_TABLES
from pollhouse.storage import files, scratch
from pollhouse.storage.table import ParquetTable
from pollhouse.storage.warehouse import Warehouse
from tests.support import (
    expire_folders,
    make_df,
    collect_sorted,
    settings,
    make_table_df,
    write_table,
)

SCHEMA = "key int, value string"


@pytest.fixture
def keyed(spark, tmp_path):
    return ParquetTable(
        spark, str(tmp_path / "odd [name] {1}*"), SCHEMA, ["key"], bucket="key"
    )


def test_missing_table_reads_as_empty_only_if_its_schema_is_declared(
    spark, keyed, tmp_path
):
    assert not keyed.exists()
    assert collect_sorted(keyed.read()) == []
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, str(tmp_path / "missing")).read()


def test_writes_are_applied_in_order(spark, keyed):
    keyed.append(make_df(spark, SCHEMA, [(0, "gone")]))
    keyed.replace(make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (2, "c"), (3, "d")]))
    keyed.append(make_df(spark, "value string, key int", [("e", 4)]))
    keyed.upsert(make_df(spark, SCHEMA, [(2, "f"), (3, "g"), (5, "h")]))
    keyed.upsert(make_df(spark, SCHEMA, [(3, None), (3, "i")]))
    assert collect_sorted(keyed.read(flag_upserts="revised")) == [
        (1, "a", False),
        (2, "f", True),
        (3, None, True),
        (3, "i", True),
        (4, "e", False),
        (5, "h", True),
    ]


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, keyed, write):
    keyed.replace(make_df(spark, SCHEMA, [(1, "kept")]))
    fail_last_task_expr = "if(id < 7, 'x', raise_error('stop')) AS value"
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "int(id) AS key", fail_last_task_expr
    )
    with pytest.raises(Exception, match="stop"):
        getattr(keyed, write)(failing_df)
    assert collect_sorted(keyed.read()) == [(1, "kept")]


def test_uncommitted_files_are_ignored(spark, keyed):
    keyed.replace(make_df(spark, SCHEMA, [(1, "kept")]))
    partial_df = make_df(spark, SCHEMA, [(1, "partial")])
    writer_without_marker = partial_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{keyed.path}/0000000002-full-00000000")
    assert collect_sorted(keyed.read()) == [(1, "kept")]
    keyed.append(make_df(spark, SCHEMA, [(2, "next")]))
    assert collect_sorted(keyed.read()) == [(1, "kept"), (2, "next")]


def test_readers_keep_their_snapshot_during_self_overwrite(spark, keyed):
    keyed.replace(make_df(spark, SCHEMA, [(1, "a")]))
    snapshot_df = keyed.read()
    keyed.replace(snapshot_df.selectExpr("key", "upper(value) AS value"))
    assert (collect_sorted(snapshot_df), collect_sorted(keyed.read())) == (
        [(1, "a")],
        [(1, "A")],
    )


def test_upserts_rewrite_only_affected_buckets_and_reads_need_no_join(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], bucket="key div 100"
    )
    table.replace(make_df(spark, SCHEMA, [(key, "old") for key in range(1000)]))
    for i in range(40):
        table.upsert(make_df(spark, SCHEMA, [(999, str(i)), (1000 + i, "new")]))
    expected = [
        *((key, "old") for key in range(999)),
        (999, "39"),
        *((key, "new") for key in range(1000, 1040)),
    ]
    assert collect_sorted(table.read()) == expected
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()
    assert len(list(Path(table.path).iterdir())) == 41
    assert {path.name for path in Path(table.path).glob("*-upsert-*/bucket=*")} == {
        "bucket=9",
        "bucket=10",
    }
    assert len(table.superseded()) == 39
    expire_folders(table.superseded())
    assert collect_sorted(table.read()) == expected


def test_upsert_can_delete_keys(spark, keyed):
    keyed.replace(make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    keyed.upsert(
        make_df(spark, SCHEMA, [(2, "d")]),
        clearing=make_df(spark, "key int", [(1,), (2,)]),
    )
    keyed.upsert(make_df(spark, SCHEMA, []), clearing=make_df(spark, "key int", [(3,)]))
    assert collect_sorted(keyed.read()) == [(2, "d")]


def test_concurrent_compactions_do_not_duplicate_keys(spark, keyed, monkeypatch):
    concurrent_writer = ParquetTable(spark, keyed.path, SCHEMA, keyed.key, "key")
    concurrent_writer.append(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    original_write = keyed._write

    def write_after_concurrent_commits(*args, **kwargs):
        concurrent_writer.compact()
        concurrent_writer.upsert(make_df(spark, SCHEMA, [(2, "c")]))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(keyed, "_write", write_after_concurrent_commits)
    keyed.compact()
    assert collect_sorted(keyed.read()) == [(1, "a"), (2, "c")]


def test_read_does_not_list_full_table_history(spark, warehouse, monkeypatch):
    table = warehouse.mart("live")
    for version in range(100, 5000):
        version_dir = Path(
            table.path, f"shelf-{version // 100:08d}", f"{version:010d}-full-00000000"
        )
        version_dir.mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    table.append(make_df(spark, SCHEMA, [(2, "b")]))
    assert len(warehouse.superseded()) == 4900

    listing_calls = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listing_calls.append(args) or original_matching(*args),
    )
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]
    assert len(listing_calls) == 2


def test_compaction_preserves_concurrent_writes(spark, keyed, monkeypatch):
    concurrent_writer = ParquetTable(spark, keyed.path, SCHEMA, keyed.key, "key")
    concurrent_writer.append(make_df(spark, SCHEMA, [(1, "old"), (2, "old")]))
    original_write = keyed._write

    def write_after_concurrent_commits(*args, **kwargs):
        concurrent_writer.append(make_df(spark, SCHEMA, [(3, "new")]))
        concurrent_writer.upsert(make_df(spark, SCHEMA, [(1, "new")]))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(keyed, "_write", write_after_concurrent_commits)
    keyed.compact()
    assert collect_sorted(keyed.read()) == [(1, "new"), (2, "old"), (3, "new")]
    assert len(keyed.superseded()) == 1


def test_create_tables_preserves_existing_tables(spark, warehouse):
    warehouse.table(EVENTS).append(
        make_table_df(spark, EVENTS, [{"event_id": "1", "event_type": "PushEvent"}])
    )
    warehouse.create_tables()
    assert [warehouse.read(spec).count() for spec in STORED_TABLES] == [1, 0, 0, 0]
    assert (
        spark.read.parquet(f"{warehouse.table(REPOS).path}/*").columns == REPOS.columns
    )


def test_modifying_warehouse_copy_leaves_source_unchanged(spark, landing):
    write_table(landing, EVENTS, [{"event_id": "1"}])
    files_before = sorted(Path(landing).rglob("*"))
    copy = Warehouse.copy_of(spark, landing, EVENTS)
    copy.table(EVENTS).append(make_table_df(spark, EVENTS, [{"event_id": "2"}]))
    copy.table(EVENTS).compact()
    assert collect_sorted(copy.read(EVENTS), "event_id") == [("1",), ("2",)]
    assert sorted(Path(landing).rglob("*")) == files_before
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir"))
        for path in copy.table(EVENTS).superseded()
    )


def test_adopted_tables_persist_and_cannot_be_adopted_again(spark, warehouse, landing):
    with pytest.raises(FileNotFoundError):
        Warehouse.adopt(spark, warehouse.root, landing)
    write_table(landing, EVENTS, [{"event_id": "1"}])
    Warehouse.adopt(spark, warehouse.root, landing)
    assert collect_sorted(
        Warehouse(spark, warehouse.root).read(EVENTS), "event_id"
    ) == [("1",)]
    with pytest.raises(FileExistsError):
        Warehouse.adopt(spark, warehouse.root, landing)


def test_checkpoints_use_directory_configured_at_runtime(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            _, metrics = scratch.checkpoint_with_metrics(
                spark.range(4), total="sum(id)"
            )
    assert metrics == {"total": 6}
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_staged_data_is_deleted_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("staged-*"))
    with scratch.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert len(set(checkpoint_dir.glob("staged-*")) - dirs_before) == 1
    assert set(checkpoint_dir.glob("staged-*")) == dirs_before


def test_cluster_without_checkpoint_dir_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(fake_spark)
