"""Tests for scratch tables, published tables and file I/O."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stallbook.storage.files import (
    list_files,
    resolve_task_folder,
    with_content,
    write_files,
)
from stallbook.storage.folders import Folder
from stallbook.storage.restate import stage_upsert
from stallbook.storage.scratch import materialize, new_scratch_path, scratch_scope
from stallbook.storage.store import Store
from tests.comparing import collect_sorted_tuples


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_path = Path(
            materialize(spark.range(3), "inside")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "any")


def test_staged_rows_stay_invisible_until_committed(spark, store):
    store.replace("t", spark.range(1), run=1)
    change = store.stage("t", spark.range(5))
    assert Store(spark, store.root).read("t").count() == 1
    store.commit(change, run=2)
    reopened_store = Store(spark, store.root)
    assert (reopened_store.read("t").count(), reopened_store.properties) == (
        5,
        {"run": 2},
    )


def test_new_column_is_null_for_existing_rows(spark, store):
    store.append("odd name/[1]", spark.range(1))
    store.append("odd name/[1]", spark.range(1, 2).selectExpr("'x' AS note", "id"))
    assert collect_sorted_tuples(store.read("odd name/[1]")) == [(0, None), (1, "x")]


def test_latest_commit_is_found_without_directory_listing(spark, store, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    for run in range(1, 12):
        store.commit(run=run)
        assert Store(spark, store.root).properties == {"run": run}


def test_concurrent_commit_is_rejected(spark, store):
    concurrent_writer = Store(spark, store.root)
    store.commit(run=1)
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(run=2)


def test_writer_deletes_only_its_own_superseded_output(spark, store):
    previous_run_df = store.replace("t", spark.range(1))
    reopened_store = Store(spark, store.root)
    for row_count in range(2, 6):
        reopened_store.replace("t", spark.range(row_count))
    assert len(list(Path(store.root, "tables", "t").iterdir())) == 3
    assert previous_run_df.count() == 1


@pytest.mark.parametrize("partition_by", [None, "'a b/c'"])
def test_compaction_limits_folder_count_and_preserves_change_tracking(
    spark, store, partition_by
):
    for row_id in range(5):
        version_before_append = store.version
        store.commit(
            store.stage(
                "t", spark.range(row_id, row_id + 1, 1, 1), partition_by, replaces=()
            )
        )
        version_after_append = store.version
        store.compact(["t", "absent"], max_folders=3)
        assert (row_id,) in collect_sorted_tuples(
            store.read("t", after_version=version_before_append)
        )
        assert not store.has_grown("t", version_after_append)
    compacted_df = Store(spark, store.root).read("t")
    assert collect_sorted_tuples(compacted_df) == [(row_id,) for row_id in range(5)]
    assert len(compacted_df.inputFiles()) == 1


def test_compaction_skips_large_folders(spark, store):
    for _ in range(2):
        store.append("t", spark.range(1))
    store.compact(["t"], max_folders=2, max_bytes=10)
    assert store.version == 2


def test_upsert_moves_keys_and_rewrites_only_affected_partitions(spark, store):
    initial_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c")], "k int, p string"
    )
    store.commit(stage_upsert(store, "t", initial_df, "k", "p"))
    unaffected_files = store.read("t", {"c"}).inputFiles()
    store.commit(
        stage_upsert(
            store,
            "t",
            spark.createDataFrame([(1, "b", 9)], "k int, p string, extra int"),
            "k",
            "p",
        )
    )
    assert collect_sorted_tuples(store.read("t")) == [
        (1, "b", 9),
        (2, "b", None),
        (3, "c", None),
    ]
    assert store.read("t", {"c"}).inputFiles() == unaffected_files


def test_named_files_round_trip(spark, tmp_path):
    chunks = [
        ("a b/_x (1).csv.gz", 1, b"second"),
        ("a b/_x (1).csv.gz", 0, b"first,"),
        ("я:%20/empty", 0, b""),
    ]
    chunks_df = spark.createDataFrame(
        chunks, "file_path string, chunk_no int, content binary"
    )
    assert write_files(chunks_df, str(tmp_path)) == 2
    files_df = with_content(
        list_files(spark, str(tmp_path)).drop("modified_at"), str(tmp_path)
    )
    assert collect_sorted_tuples(files_df) == [
        ("a b/_x (1).csv.gz", b"first,second"),
        ("я:%20/empty", b""),
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    chunks_df = spark.createDataFrame(
        [("../escaped", 0, b"")], "file_path string, chunk_no int, content binary"
    )
    with pytest.raises(Exception, match="would leave its folder"):
        write_files(chunks_df, str(tmp_path / "inner"))


def test_task_paths_resolve_against_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./out", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://shared")
    try:
        assert resolve_task_folder(spark, "/out/csv").uri == "viewfs://shared/out/csv"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
