"""Tests for atomic commits, time travel, and shared temporary storage and its cleanup."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from changefold.sources import store as store_module
from changefold.sources.store import CommitConflict, Store
from changefold.sources.workspace import Workspace, get_checkpoint_dir
from tests.support import bag, frame, physical_plan


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_commits_are_atomic_and_earlier_versions_remain_readable(spark, store):
    with store.draft() as draft:
        draft.replace("a", spark.range(1))
        draft.replace("b", spark.range(2))
        assert store.head().tables == {}
    with store.draft() as draft:
        draft.append("a", spark.range(5, 6))
    assert store.head().number == 2
    assert bag(store.head().table("a")) == bag([(0,), (5,)])
    assert store.head().table("b").count() == 2
    assert bag(store.version(1).table("a")) == bag([(0,)])
    assert store.head().find("c") is None


def test_failed_draft_removes_only_its_own_files(spark, store):
    Path(store.root).mkdir()
    (Path(store.root) / "notes.txt").write_text("kept")
    with pytest.raises(ZeroDivisionError), store.draft() as draft:
        draft.replace("a", spark.range(1))
        raise ZeroDivisionError
    assert [path.name for path in Path(store.root).iterdir()] == ["notes.txt"]


def test_second_concurrent_writer_raises_commit_conflict(spark, store):
    first, second = store.draft(), store.draft()
    first.replace("a", spark.range(1))
    second.replace("a", spark.range(2))
    first.commit()
    with pytest.raises(CommitConflict):
        second.commit()
    assert store.head().table("a").count() == 1


def test_head_returns_latest_version_after_each_commit(store):
    for version_number in range(1, 20):
        store.draft().commit()
        assert store.head().number == version_number


def test_appended_folders_are_compacted_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    for start in range(7):
        with store.draft() as draft:
            batch_df = spark.range(start, start + 2)
            draft.append("all", batch_df)
            draft.append("distinct", batch_df, shrink=lambda df: df.distinct())
    head = store.head()
    assert [folder["generation"] for folder in head.tables["all"]["folders"]] == [
        2,
        1,
        0,
    ]
    assert bag(head.table("all")) == bag(
        (n + offset,) for n in range(7) for offset in (0, 1)
    )
    assert set(bag(head.table("distinct"))) == {(n,) for n in range(8)}
    assert head.table("distinct").count() < head.table("all").count()


def test_grouping_by_bucket_key_across_folders_avoids_shuffle(spark, store):
    for _ in range(2):
        with store.draft() as draft:
            draft.append(
                "ids", frame(spark, [(1,), (2,), (None,)], "id INT"), bucket_by=["id"]
            )
    counts_df = store.head().table("ids").groupBy("id").count()
    assert bag(counts_df) == bag([(1, 2), (2, 2), (None, 2)])
    assert "Exchange" not in physical_plan(counts_df)


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "it's a 100% störe"))
    with store.draft() as draft:
        draft.append("ids", spark.range(50), bucket_by=["id"])
    initial_metadata = store.head().tables["ids"]
    bucket_bytes = initial_metadata["folders"][0]["bytes"] // (
        2 * initial_metadata["buckets"]
    )
    monkeypatch.setattr(store_module, "BUCKET_BYTES", bucket_bytes)
    with store.draft() as draft:
        draft.append("ids", spark.range(50, 60), bucket_by=["id"])
    head = store.head()
    lookup_keys_df = spark.range(49, 70, 10)
    assert head.tables["ids"]["buckets"] >= 2 * initial_metadata["buckets"]
    assert bag(head.lookup("ids", lookup_keys_df, ["id"])) == bag([(49,), (59,)])
    assert bag(head.unseen("ids", lookup_keys_df, ["id"])) == bag([(69,)])
    assert not spark.catalog.listTables(pattern="changefold*")


def test_partitions_are_pruned_and_string_values_are_preserved(spark, store):
    rows = [("007", 1), ("a/b c", 2), ("7", 3)]
    events_df = frame(spark, rows, "batch_id STRING, n INT")
    with store.draft() as draft:
        draft.append("events", events_df, partition_by="batch_id")
    batch_df = store.head().table("events").filter("batch_id = '007'")
    assert bag(store.head().table("events")) == bag(rows)
    assert bag(batch_df) == bag(rows[:1])
    assert "PartitionFilters: [isnotnull(batch_id" in physical_plan(batch_df)


def test_workspace_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with Workspace(spark) as workspace:
        (file,) = workspace.keep(spark.range(0, 3, 1, 1)).inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in file
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"
