import json
from pathlib import Path

import pytest

from proxyledger.frames import create_local_dataframe
from proxyledger.schemas import Table
from proxyledger.session import run_in_parallel
from proxyledger.sources import store as store_module
from proxyledger.sources.filesystem import Location
from proxyledger.sources.layout import rows_per_folder
from proxyledger.sources.scratch import (
    materialize,
    scratch_scope,
    get_scratch_root,
    create_scratch_folder,
)
from proxyledger.sources.store import ConcurrentRunError, TableStore
from tests.comparing import collect_sorted

NOTES = Table("notes", "shelf int, note string", "shelf int")


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    with store.run():
        store.append(NOTES, make_notes_df(spark, (1, "a"), (2, "b")))
    return store


def make_notes_df(spark, *rows):
    return create_local_dataframe(spark, rows, NOTES.ddl)


def test_changes_are_visible_to_other_readers_only_after_commit(spark, store):
    snapshot_df = store.read(NOTES)
    with store.run():
        store.replace(NOTES, make_notes_df(spark, (1, "c")), {(1,)})
        assert collect_sorted(store.read(NOTES)) == [(1, "c"), (2, "b")]
        assert collect_sorted(TableStore(spark, store.root.path).read(NOTES)) == [
            (1, "a"),
            (2, "b"),
        ]
    assert collect_sorted(TableStore(spark, store.root.path).read(NOTES)) == [
        (1, "c"),
        (2, "b"),
    ]
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]


def test_failed_run_rolls_back(store):
    with pytest.raises(KeyboardInterrupt), store.run():
        store.drop(NOTES, {(1,)})
        store.properties["half"] = "done"
        raise KeyboardInterrupt
    assert (store.version, store.partitions(NOTES), store.properties) == (
        1,
        {(1,), (2,)},
        {},
    )


def test_second_concurrent_commit_is_rejected(spark, store):
    concurrent_store = TableStore(spark, store.root.path)
    with pytest.raises(ConcurrentRunError), store.run():
        store.drop(NOTES, {(1,)})
        with concurrent_store.run():
            concurrent_store.drop(NOTES, {(2,)})
    assert store.partitions(NOTES) == {(1,)}


def test_stale_commit_is_rejected_after_old_versions_are_deleted(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FULL_LIST_EVERY", 1)
    concurrent_store = TableStore(spark, store.root.path)
    with pytest.raises(ConcurrentRunError), store.run():
        store.drop(NOTES, {(1,)})
        for change in range(2):
            with concurrent_store.run():
                concurrent_store.properties["change"] = change
        for path in concurrent_store.retired_paths():
            Path(path).unlink()


def test_path_with_wildcards_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="wildcards"):
        TableStore(spark, str(tmp_path / "store[1]"))


def test_retired_paths_exclude_live_and_in_progress_folders(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FULL_LIST_EVERY", 1)
    dropped_folder, live_folder = store.folders(NOTES)
    with pytest.raises(KeyboardInterrupt), store.run() as aborted_run_id:
        store.append(NOTES, make_notes_df(spark, (2, "lost")))
        raise KeyboardInterrupt
    with store.run():
        store.drop(NOTES, {dropped_folder.partition})
    with store.run():
        store.append(NOTES, make_notes_df(spark, (3, "c")))
        retired_paths = TableStore(spark, store.root.path).retired_paths()
    expected = [
        "_versions/00000001.json",
        f"notes/{dropped_folder.path}",
        f"notes/run_id={aborted_run_id}",
    ]
    assert retired_paths == [f"{store.root.path}/{path}" for path in expected]
    assert all(
        Path(path).exists() for path in retired_paths
    ) and live_folder in store.folders(NOTES)


def test_large_manifest_is_read_once_and_commits_are_incremental(
    spark, tmp_path, monkeypatch
):
    paths = [
        f"run_id={run_id}/shelf={shelf}"
        for run_id in range(2000)
        for shelf in range(100)
    ]
    (tmp_path / "_versions").mkdir()
    (tmp_path / "_versions/00000001.json").write_text(
        json.dumps({"properties": {}, "folders": {"notes": paths}})
    )
    files_read = []
    original_read_text = Location.read_text
    monkeypatch.setattr(
        Location,
        "read_text",
        lambda file: files_read.append(file) or original_read_text(file),
    )
    store = TableStore(spark, str(tmp_path))
    for shelf in (100, 101):
        with store.run():
            store.append(NOTES, make_notes_df(spark, (shelf, "new")))
    assert len(store.partitions(NOTES)) == 102 and len(files_read) == 1
    assert (tmp_path / "_versions/00000003.json").stat().st_size < 200
    assert TableStore(spark, str(tmp_path)).folders(NOTES) == store.folders(NOTES)


def test_refreshed_and_new_readers_are_consistent_across_full_manifests(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FULL_LIST_EVERY", 3)
    stale_reader = TableStore(spark, store.root.path)
    for shelf in range(1, 5):
        with store.run():
            store.replace(NOTES, make_notes_df(spark, (shelf + 2, "c")), {(shelf,)})
            store.properties[f"shelf{shelf}"] = shelf
    for path in store.retired_paths():
        if path.endswith(".json"):
            Path(path).unlink()
    for reader in (stale_reader.refresh(), TableStore(spark, store.root.path)):
        assert (reader.partitions(NOTES), reader.properties) == (
            {(5,), (6,)},
            store.properties,
        )


def test_read_prunes_partitions(store):
    [file] = store.read(NOTES, {(2,), (9,)}).inputFiles()
    assert "shelf=2" in file


def test_changes_require_active_run(store):
    with pytest.raises(RuntimeError, match="inside"):
        store.drop(NOTES, {(1,)})


def test_rows_are_clustered_only_when_ordered_by_partition_key(spark):
    df = spark.range(1000, numPartitions=10)
    assert rows_per_folder(df.selectExpr("id div 25 AS shelf")) == (
        {(shelf,): 25 for shelf in range(40)},
        True,
    )
    assert rows_per_folder(df.selectExpr("id % 40 AS shelf")) == (
        {(shelf,): 25 for shelf in range(40)},
        False,
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope() as retain:
        result_df = retain(materialize(spark.range(2)))
        [scratch_folder] = run_in_parallel(
            spark, [lambda: create_scratch_folder(spark, "test")]
        )
        assert scratch_folder.exists() and scratch_folder.path.startswith(
            get_scratch_root(spark)
        )
    assert not scratch_folder.exists()
    assert (outer_df.count(), result_df.count()) == (3, 2)
