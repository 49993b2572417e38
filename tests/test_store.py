"""Tests that commits are atomic and reads are plain scans of the latest directories."""

from pathlib import Path

import pytest

from pointscope.sources.files import Folder
from pointscope.sources.merges import merge_aggregates, merge_rows
from pointscope.sources.store import Store, Table
from tests.samples import frame, collect_sorted

SCHEMA = "key INT, value STRING"
LOG_TABLE = Table("log", SCHEMA, appended=True)
STATE_TABLE = Table("state", SCHEMA)
DAYS_TABLE = Table("days", SCHEMA, partition_by=("key",))


def test_unwritten_tables(store):
    assert store.read(LOG_TABLE).isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read(Table("undeclared"))


def test_aborted_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path / "odd name [1]")
    with store.commit("first") as commit:
        commit.add(LOG_TABLE, frame(spark, SCHEMA, [(1, "a")]))
        commit.replace(STATE_TABLE, frame(spark, SCHEMA, [(1, "old")]))
    with pytest.raises(KeyboardInterrupt), store.commit("second") as commit:
        commit.add(LOG_TABLE, frame(spark, SCHEMA, [(2, "lost")]))
        commit.replace(STATE_TABLE, frame(spark, SCHEMA, [(2, "lost")]))
        raise KeyboardInterrupt
    assert store.has_commit("first") and not store.has_commit("second")
    with Store(spark, store.path).commit("second") as commit:
        commit.add(LOG_TABLE, frame(spark, SCHEMA, [(1, "b")]))
    assert collect_sorted(store.read(LOG_TABLE)) == [(1, "a"), (1, "b")]
    assert collect_sorted(store.read(STATE_TABLE)) == [(1, "old")]


def test_replace_overwrites_selected_partitions_or_entire_table(spark, store, capsys):
    steps = [
        ([(1, "a"), (1, "b"), (2, "c"), (3, "d")], None, "abcd"),
        ([(1, "e"), (1, "f")], [(1,), (2,)], "def"),
        ([], [], "def"),
        ([(4, "g")], None, "g"),
        ([], [(4,)], ""),
    ]
    snapshots = []
    for rows, partitions, _ in steps:
        with store.commit() as commit:
            commit.replace(DAYS_TABLE, frame(spark, SCHEMA, rows), partitions)
        snapshots.append(store.read(DAYS_TABLE))
    for snapshot, (*_, expected) in zip(snapshots, steps):
        assert snapshot.columns == ["key", "value"]
        assert collect_sorted(snapshot, "value") == list(zip(expected))
    assert store.unwritten(DAYS_TABLE, [(2,), (5,)]) == [(5,)]
    snapshots[1].explain()
    assert "Join" not in capsys.readouterr().out


def test_merges_rewrite_only_affected_partitions_and_retain_old_versions(spark, store):
    with store.commit() as commit:
        commit.replace(
            DAYS_TABLE, frame(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
        )
    with store.commit() as commit:
        changes_df = frame(spark, SCHEMA, [(1, "a"), (1, "new"), (2, "c")])
        merge_rows(commit, DAYS_TABLE, changes_df, ["value"], keep="value = 'new'")
    assert collect_sorted(store.read(DAYS_TABLE)) == [(1, "b"), (1, "new"), (3, "d")]
    with store.commit() as commit:
        merge_aggregates(
            commit, DAYS_TABLE, frame(spark, SCHEMA, [(1, "m"), (5, "z")]), value="max"
        )
    assert collect_sorted(store.read(DAYS_TABLE)) == [(1, "new"), (3, "d"), (5, "z")]
    assert collect_sorted(store.read(DAYS_TABLE, [(3,), (9,)])) == [(3, "d")]

    superseded = [Path(folder) for folder in store.superseded(DAYS_TABLE)]
    assert [folder.name for folder in superseded] == ["key=1", "key=2", "key=1"]
    assert all(folder.is_dir() for folder in superseded)


def test_reads_do_not_relist_full_commit_history(spark, store, monkeypatch):
    def commit_value(value):
        with store.commit() as commit:
            commit.replace(STATE_TABLE, frame(spark, SCHEMA, [(1, value)]))
            commit.replace(DAYS_TABLE, frame(spark, SCHEMA, [(1, value)]), [(1,)])

    def glob_spy(folder, pattern, original_glob=Folder.glob):
        listings.append(original_glob(folder, pattern))
        return listings[-1]

    commit_value("old")
    reader, listings = Store(spark, store.path), []
    for i in range(110):
        with store.commit(f"idle-{i}"):
            assert not reader.has_commit(f"idle-{i}")
        assert reader.has_commit(f"idle-{i}")
    commit_value("new")
    monkeypatch.setattr(Folder, "glob", glob_spy)
    assert (
        collect_sorted(reader.read(STATE_TABLE))
        == collect_sorted(reader.read(DAYS_TABLE, [(1,)]))
        == [(1, "new")]
    )
    assert reader.location(STATE_TABLE).endswith("store_version=112/store_table=state")
    assert len(listings) <= 5 and sum(map(len, listings)) <= 3


def test_commit_enforces_table_write_mode(spark, store):
    with store.commit() as commit:
        with pytest.raises(ValueError, match="only be replaced"):
            commit.add(STATE_TABLE, frame(spark, SCHEMA, []))
        with pytest.raises(ValueError, match="only be added to"):
            commit.replace(LOG_TABLE, frame(spark, SCHEMA, []))
