"""Tests for the item jobs. JDBC tests use an embedded Derby database running in the test JVM."""

import json
import math
import uuid

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from shopstream.jobs import items as jobs
from shopstream.operators import items
from shopstream.plans import items as plans
from shopstream.schemas import ITEM_FIELDS, ITEMS, TEXT_FILES
from shopstream.sinks.catalog import replace_table
from shopstream.sinks.item_table import CatalogItemTable, item_table
from shopstream.sinks.versioned import open_table
from tests.failures import InjectedFailure, stop_at
from tests.tables import (
    add_parquet_file,
    make_df,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
)

HEADER = "item_id,title,description,category\n"


def pad_item(item_id, title, description, category):
    return (item_id, title.ljust(50), description, category.ljust(50))


class Loader:
    def __init__(self, spark, folder, in_database):
        self.spark = spark
        self.folder = folder
        self.name = f"item_{uuid.uuid4().hex[:8]}"
        self.url = f"jdbc:derby:memory:{self.name};create=true" if in_database else None
        self.table = item_table(spark, self.name, str(folder / "table"), self.url)
        (folder / "files").mkdir()

    def load(self, **files):
        for file_name, content in files.items():
            (self.folder / "files" / file_name).write_text(HEADER + content)
        locations = (
            f"text:{self.folder}/files",
            self.name,
            f"{self.folder}/rejected",
            f"{self.folder}/table",
        )
        jobs.load_items(self.spark, *locations, self.url)
        return collect_sorted_rows(self.table.read())


@pytest.fixture(params=["catalog", "database"])
def loader(request, spark, tmp_path):
    return Loader(spark, tmp_path, request.param == "database")


def test_loads_each_file_once_and_assigns_sequential_ids(spark, loader):
    initial_rows = [pad_item(1, "it's", "", "3"), pad_item(2, "", 'a "b"', "")]
    assert (
        loader.load(
            b='1000,it\'s,,3,extra\n\n1001\n1002,,a "b",\n1003,' + "x" * 51 + ",d,1"
        )
        == initial_rows
    )
    assert loader.load() == initial_rows
    assert loader.load(a="1000,lamp" + " " * 60 + ",d,7\n") == [
        *initial_rows,
        pad_item(3, "lamp", "d", "7"),
    ]

    rejected_rows = collect_sorted_rows(
        spark.read.json(f"{loader.folder}/rejected").select(
            "line_no", "reject_reason", "file_name"
        )
    )
    assert [(*row[:2], row[2][-2:]) for row in rejected_rows] == [
        (3, "too_few_fields", "/b"),
        (5, "title_too_long", "/b"),
    ]


def test_export_and_shuffle_support_catalog_and_jdbc_tables(spark, loader):
    loaded_rows = loader.load(a="\n".join(f"1000,lamp {i},d,7" for i in range(40)))
    for _ in range(2):
        jobs.export_items(spark, loader.name, f"{loader.folder}/export", loader.url)
    assert (
        collect_sorted_rows(spark.read.schema(ITEMS).json(f"{loader.folder}/export"))
        == loaded_rows
    )
    shuffled_df = jobs.shuffle_items(spark, loader.name, 1, loader.url)
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(
        items.shuffle_ids(make_df(spark, loaded_rows, ITEMS), 1)
    )


def test_failed_catalog_load_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    loader = Loader(spark, tmp_path, in_database=False)
    initial_rows = loader.load(a="1,first,d,1")
    with stop_at(CatalogItemTable, "loaded_files", call=2), pytest.raises(
        InjectedFailure
    ):
        loader.load(b="1,second,d,1")
    assert collect_sorted_rows(loader.table.read()) == initial_rows
    assert loader.load() == [*initial_rows, pad_item(2, "second", "d", "1")]


def test_catalog_load_writes_only_new_items(spark, tmp_path):
    loader = Loader(spark, tmp_path, in_database=False)
    loader.load(a="1,first,d,1")
    assert loader.load(b="1,second,d,1") == collect_sorted_rows(
        spark.read.schema(ITEMS).parquet(f"{tmp_path}/table/*")
    )


def test_catalog_load_supports_unpartitioned_table(spark, tmp_path):
    loader = Loader(spark, tmp_path, in_database=False)
    initial_rows = [pad_item(7, "first", "d", "1")]
    replace_table(
        make_df(spark, initial_rows, ITEMS), loader.name, str(tmp_path / "declared")
    )
    assert (
        loader.load(a="1,second,d,1")
        == loader.load()
        == [*initial_rows, pad_item(8, "second", "d", "1")]
    )


def test_jdbc_load_rolls_back_on_duplicate_key(spark, tmp_path):
    loader = Loader(spark, tmp_path, in_database=True)
    initial_rows = loader.load(a="1,first,d,1")
    conflicting_df = make_df(
        spark, [pad_item(2, "fine", "d", "1"), pad_item(1, "taken id", "d", "1")], ITEMS
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        loader.table.add(conflicting_df, make_df(spark, [("b",)], "file_name string"))
    assert collect_sorted_rows(loader.table.read()) == initial_rows
    assert loader.table.loaded_files().count() == 1


@pytest.mark.parametrize(
    "row",
    [
        (1, "again", None, "1"),
        (2, None, "d", "1"),
        (2, "t", "d", None),
        (None, "t", "d", "1"),
    ],
)
def test_validation_rejects_duplicate_ids_and_null_required_fields(spark, row):
    with pytest.raises(ValueError, match="repeated or lacks"):
        items.validate(make_df(spark, [(1, "t", None, "1"), row], ITEMS))


def test_export_item_table_json(spark, small_shop, odd_shop):
    for data_dir in (small_shop, odd_shop):
        exported_rows = collect_sorted_rows(
            plans.export_item_table_json(spark, data_dir)
        )
        catalog_rows = sort_rows(
            [tuple(row.values()) for row in read_table_rows(data_dir, "item_catalog")]
        )
        assert [row[:-1] for row in exported_rows] == catalog_rows
        for *values, json_line in exported_rows:
            assert list(json.loads(json_line).items()) == list(
                zip(ITEM_FIELDS, values, strict=True)
            )


def test_publish_item_list_overwrites_only_when_forced(spark, tmp_path):
    target_dir = tmp_path / "list"
    old_path = add_parquet_file(
        tmp_path / "old", [pad_item(1, ' "a,b" \\', None, "")], ITEMS
    )
    new_path = add_parquet_file(
        tmp_path / "new", [pad_item(2, "", "x\r\ny", "7")], ITEMS
    )
    initial_rows = [("1", ' "a b" \\', "description of item 1", "")]
    (target_dir / "_temporary").mkdir(parents=True)

    assert (
        collect_sorted_rows(jobs.publish_item_list(spark, old_path, str(target_dir)))
        == initial_rows
    )
    (csv_path,) = target_dir.glob("*.csv")
    assert csv_path.read_text() == HEADER + ",".join(initial_rows[0]) + "\n"
    assert (
        collect_sorted_rows(jobs.publish_item_list(spark, new_path, str(target_dir)))
        == initial_rows
    )
    assert list(target_dir.glob("*.csv")) == [csv_path]
    assert collect_sorted_rows(
        jobs.publish_item_list(spark, new_path, str(target_dir), force=True)
    ) == [("2", "item #2", "x  y", "7")]


def test_reports_corrupt_export_files(spark, tmp_path):
    # The second file is intentionally truncated.
    files_path = add_parquet_file(
        tmp_path / "files",
        [("whole", '{"item_id": 1} '), ("cut", '{"item_id": 2}{"it')],
        TEXT_FILES,
    )
    assert (
        jobs.recover_item_export(spark, files_path, str(tmp_path / "report")).count()
        == 2
    )
    assert collect_sorted_rows(spark.read.json(str(tmp_path / "report"))) == [
        ("cut", 1)
    ]


def test_sync_replicates_catalog_and_is_idempotent(spark, odd_shop, tmp_path):
    catalog_path = f"{odd_shop}/item_catalog.parquet"
    export_path = f"{odd_shop}/item_export_files.parquet"
    assert not jobs.sync_items(
        spark, catalog_path, str(tmp_path), export_path
    ).isEmpty()
    replica = open_table(spark, str(tmp_path))
    version = replica.latest()
    assert collect_sorted_rows(replica.read()) == collect_sorted_rows(
        items.trim_padding(spark.read.parquet(catalog_path))
    )
    assert jobs.sync_items(spark, catalog_path, str(tmp_path), export_path).isEmpty()
    assert replica.latest() == version


def test_shuffle_ids_depends_on_seed_but_not_partitioning(spark, medium_shop):
    shuffled_rows = collect_sorted_rows(plans.shuffle_item_ids(spark, medium_shop))
    positions = [position for _, position in shuffled_rows]
    assert sorted(positions) == list(range(1, len(positions) + 1))
    assert abs(np.corrcoef(positions, range(len(positions)))[0, 1]) < 5 / math.sqrt(
        len(positions)
    )

    repartitioned_df = spark.read.parquet(
        f"{medium_shop}/item_catalog.parquet"
    ).repartition(5)
    assert collect_sorted_rows(items.shuffle_ids(repartitioned_df, 42)) == shuffled_rows
    assert collect_sorted_rows(items.shuffle_ids(repartitioned_df, 43)) != shuffled_rows
