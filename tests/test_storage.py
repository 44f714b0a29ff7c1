"""Tests for commits, upserts and the shared scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from spokework.schemas import LONG, record
from spokework.storage import files, store
from spokework.storage.keyed import KeyedTable
from spokework.storage.scratch import new_scratch_path, get_shared_folder
from spokework.storage.store import Store
from tests.builders import make_df
from tests.compare import assert_rows_equal

ID_SCHEMA = record(id=LONG)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_failed_transaction_writes_are_not_visible(spark, tmp_path):
    table_store = Store(spark, tmp_path / "odd, but a valid name")
    with table_store.transaction("first") as txn:
        txn.write("ids", spark.range(1))
    with pytest.raises(InterruptedError), table_store.transaction("second") as txn:
        txn.write("ids", spark.range(5))
        raise InterruptedError
    assert [commit.label for commit in table_store.commits()] == ["first"]
    assert_rows_equal(table_store.read_latest("ids", ID_SCHEMA), [(0,)])
    with pytest.raises(FileNotFoundError):
        table_store.read_saved("ids", "second")


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    first_txn = Store(spark, tmp_path).begin("one")
    second_txn = Store(spark, tmp_path).begin("other")
    first_txn.commit()
    with pytest.raises(RuntimeError, match="another writer"):
        second_txn.commit()


def test_upsert_results_are_consistent_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, record(ID_SCHEMA, value=LONG), ["id"], compact_every=2
    )
    expected = {}
    for batch in [{1: 1, 2: 2}, {2: None}, {3: 3}, {}, {1: 9}]:
        table.upsert(make_df(spark, "id long, value long", batch.items()))
        expected |= batch
        assert_rows_equal(table.read(), expected.items())
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1


def test_commit_lists_only_latest_marker_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_MARKERS_PER_PAGE", 4)
    writer = Store(spark, tmp_path)
    reader = Store(spark, tmp_path)
    assert reader.latest() is None
    for commit_number in range(1, 23):
        writer.begin(f"n{commit_number}").commit()
    assert [commit.number for commit in reader.commits()] == list(range(1, 23))
    assert Store(spark, tmp_path).find("n2").number == 2

    listed_dirs = []
    original_list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_dirs.append(args[1]) or original_list_names(*args),
    )
    writer.begin("last").commit()
    assert {directory.rsplit("/", 1)[1] for directory in listed_dirs} == {"5"}


def test_writer_expires_only_its_own_commits(spark, tmp_path):
    for run_index, upsert_count in enumerate([2, 7]):
        table = KeyedTable(
            spark, tmp_path, record(ID_SCHEMA, value=LONG), ["id"], compact_every=2
        )
        for i in range(upsert_count):
            table.upsert(
                make_df(spark, "id long, value long", [(10 * run_index + i, run_index)])
            )
    retained_commits = sorted(
        int(path.name[len("commit=") :][:10]) for path in (tmp_path / "rows").iterdir()
    )
    assert (
        retained_commits
        == [commit.number for commit in Store(spark, tmp_path).commits()]
        == [1, 2, 6, 7, 8, 9]
    )
    assert table.read().count() == 9
