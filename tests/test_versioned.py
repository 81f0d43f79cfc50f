from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shopstream.sinks import versioned
from shopstream.sinks.blocklist import Blocklist
from shopstream.sinks.versioned import (
    KeyedTable,
    PartitionedTable,
    VersionedTable,
    read_current,
)
from tests.failures import InjectedFailure, stop_at
from tests.tables import make_df, collect_sorted_rows

SCHEMA = "key string, value bigint"


@pytest.fixture
def few_folders(monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)


@pytest.mark.usefixtures("few_folders")
def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]), {}
    for changes in [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"b": 0},
        {None: 2, "c": 0},
        {"b": 3},
        {"a": 0},
        {"d": 1},
    ]:
        table.upsert(
            make_df(spark, list(changes.items()), SCHEMA), delete_if=col("value") == 0
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(collect_sorted_rows(read_current(spark, str(tmp_path)))) == expected
        assert len(table.latest().folders) <= 3
    assert collect_sorted_rows(
        table.read(among=make_df(spark, [(None,), ("a",), ("b",)], "key string"))
    ) == [(None, 2), ("b", 3)]


@pytest.mark.usefixtures("few_folders")
def test_compaction_drops_only_rows_failing_retention_predicate(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for value in range(4):
        table.append(
            make_df(spark, [("a", value)], SCHEMA),
            {f"step {value}": value},
            retain=col("value") >= 2,
        )
    assert collect_sorted_rows(table.read()) == [("a", 2), ("a", 3)]
    assert len(table.latest().progress) == 4
    assert len(table.unused_folders()) == 3


def test_failed_write_is_invisible_and_readers_have_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [("old", 1)], SCHEMA))
    snapshot = table.read()
    with stop_at(VersionedTable, "_publish"), pytest.raises(InjectedFailure):
        table.replace(make_df(spark, [("lost", 2)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("old", 1)]

    table.replace(make_df(spark, [("new", 3)], SCHEMA))
    assert (collect_sorted_rows(snapshot), collect_sorted_rows(table.read())) == (
        [("old", 1)],
        [("new", 3)],
    )


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (
        VersionedTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    stale_version = slow_writer.latest()
    fast_writer.append(make_df(spark, [("fast", 1)], SCHEMA))
    monkeypatch.setattr(slow_writer, "latest", lambda: stale_version)
    with pytest.raises(FileExistsError):
        slow_writer.append(make_df(spark, [("slow", 1)], SCHEMA))
    assert collect_sorted_rows(fast_writer.read()) == [("fast", 1)]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, col("value"))
    table.replace(
        make_df(spark, [("kept", -1), ("changed", 2), ("emptied", 3)], SCHEMA)
    )
    original_files = table.read([-1]).inputFiles()
    table.replace(make_df(spark, [("new", 2)], SCHEMA), {2, 3})
    assert collect_sorted_rows(table.read()) == [("kept", -1), ("new", 2)]
    assert table.read([-1]).inputFiles() == original_files
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=2",
        "part=3",
    ]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path))


@pytest.mark.usefixtures("few_folders")
def test_blocklist_deduplicates_ips_and_keeps_first_rule(spark, tmp_path):
    blocklist = Blocklist(spark, str(tmp_path))
    for rule, ips in enumerate(
        [["a", "a", None], ["a", ""], ["b"], ["c", "b"], ["a "]]
    ):
        blocklist.add(make_df(spark, [(ip,) for ip in ips], "ip string"), str(rule))
    version = blocklist.latest()
    blocklist.add(make_df(spark, [("a",), (None,)], "ip string"), "again")
    assert blocklist.latest() == version

    blocklist.expose("stored_ips")
    assert collect_sorted_rows(spark.table("stored_ips")) == [
        ("", "1"),
        ("a", "0"),
        ("a ", "4"),
        ("b", "2"),
        ("c", "3"),
    ]


def test_concurrent_blocklist_additions_both_succeed(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (Blocklist(spark, str(tmp_path)) for _ in range(2))
    stale_versions = [slow_writer.latest()]
    fast_writer.add(make_df(spark, [("a",), ("b",)], "ip string"), "fast")
    monkeypatch.setattr(
        slow_writer,
        "latest",
        lambda: stale_versions.pop() if stale_versions else fast_writer.latest(),
    )
    slow_writer.add(make_df(spark, [("b",), ("c",)], "ip string"), "slow")
    assert collect_sorted_rows(fast_writer.read()) == [
        ("a", "fast"),
        ("b", "fast"),
        ("c", "slow"),
    ]


def test_adds_ips_to_blocklist_too_large_to_broadcast(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    blocklist = Blocklist(spark, str(tmp_path))
    blocklist.add(
        spark.range(50_000).select(col("id").cast("string").alias("ip")), "old"
    )
    blocklist.add(make_df(spark, [("7",), ("new",)], "ip string"), "new")
    assert collect_sorted_rows(blocklist.read().groupBy("rule").count()) == [
        ("new", 1),
        ("old", 50_000),
    ]
