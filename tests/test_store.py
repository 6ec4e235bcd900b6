from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import to_multiset, make_df
from tillstar.sources import store as store_module
from tillstar.sources.scratch import materialize, get_shared_root, temporary_workspace
from tillstar.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store [a]"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, key="bigint", value="string")


def reopen_store(store):
    return TableStore(store.spark, store.folder)


def test_commit_publishes_changes_atomically(store, pairs):
    with store.transaction(step=1):
        store.replace_all({"a": pairs((1, "x")), "b": pairs()})
        assert "a" in store and "a" not in reopen_store(store)
    assert to_multiset(reopen_store(store).read("a")) == to_multiset([(1, "x")])
    assert reopen_store(store).read("b").isEmpty()
    assert reopen_store(store).notes == {"step": 1}


def test_error_rolls_back_transaction(store, pairs):
    with store.transaction():
        store.replace("a", pairs((1, "x")))
    with pytest.raises(ZeroDivisionError), store.transaction(step=2):
        store.append("a", pairs((2, "y")))
        store.upsert("a", pairs((1, "z")), ["key"])
        raise ZeroDivisionError
    for reader in (store, reopen_store(store)):
        assert to_multiset(reader.read("a")) == to_multiset([(1, "x")])
        assert reader.notes == {}


def test_patch_merging_and_compaction_preserve_latest_upsert(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    with store.transaction():
        snapshot_df = store.replace("a", pairs((1, "old"), (9, "kept")))
        for n in range(2, 6):
            store.upsert("a", pairs((1, str(n)), (n, None)), ["key"])
    expected = to_multiset([(1, "5"), (9, "kept"), *((n, None) for n in range(2, 6))])
    assert to_multiset(store.read("a")) == expected
    assert len(store.folders_in_use()) == 3

    with store.transaction():
        store.compact("a")
    assert to_multiset(store.read("a")) == expected
    assert len(store.folders_in_use()) == 1
    assert to_multiset(snapshot_df) == to_multiset([(1, "old"), (9, "kept")])


def test_repeated_appends_are_merged_into_few_parts(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_FOLD", 3)
    for n in range(13):
        with store.transaction():
            store.append("a", pairs((n, None)))
    assert reopen_store(store).version == 13
    assert to_multiset(reopen_store(store).read("a")) == to_multiset(
        [(n, None) for n in range(13)]
    )
    assert len(store.folders_in_use()) == 3


def test_temporary_workspace_removes_only_its_own_folder(spark):
    persistent_df = materialize(spark.range(3))
    with temporary_workspace(spark) as folder:
        assert materialize(persistent_df, folder).count() == 3
    assert not Path(folder).exists() and persistent_df.count() == 3


def test_concurrent_writer_cannot_overwrite_commit(store):
    stale_store = reopen_store(store)
    with store.transaction(writer="first"):
        pass
    with pytest.raises(FileExistsError), stale_store.transaction(writer="second"):
        pass
    assert stale_store.notes == {"writer": "first"}


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 5, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
