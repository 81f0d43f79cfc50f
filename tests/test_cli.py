import inspect
import json
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame

from shopstream import cli
from shopstream.commands import PLANS, REPORT_TABLES, REPORTS
from shopstream.plans.statistics import VIEW_STATISTICS_FROM_LOGS_SQL
from shopstream.schemas import IPS, VIEWS
from shopstream.sinks.versioned import VersionedTable
from tests.compare import sql_rows
from tests.tables import (
    add_parquet_file,
    make_df,
    collect_sorted_rows,
    read_table_rows,
    view,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def parse(command_line):
    return cli.build_parser().parse_args(command_line.split())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse(f"{command.replace('_', '-')} --help")
    assert "options:" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    time_options = "--run-time 2021-01-04T09:30 --since 2021-01-04T09:00+02:00"
    export_args = parse(f"export-hourly-views --views v --output o {time_options}")
    assert export_args.run_time == datetime(2021, 1, 4, 9, 30, tzinfo=UTC)
    assert export_args.since == datetime(2021, 1, 4, 7, tzinfo=UTC)
    detect_args = parse("detect-ips --landed l --blocklist b --year 2020 --month 12")
    assert (detect_args.month, detect_args.threshold, detect_args.table) == (
        12,
        5,
        None,
    )
    assert parse(
        "label-spam --reviews r --table t --path p --patterns win prize"
    ).patterns == ["win", "prize"]
    assert parse("publish-item-list --catalog c --target t --force").force is True
    with pytest.raises(SystemExit, match="2"):
        parse("export-logs --source clicks --events e --output o")


def test_job_prints_row_counts(tmp_path, capsys):
    views_path = add_parquet_file(tmp_path / "views", [view("a"), view("b")], VIEWS)
    blocked_path = add_parquet_file(tmp_path / "blocked", [("a",)], IPS)
    options = f"--source views --events {views_path} --blocked {blocked_path} --output {tmp_path}/out"
    cli.main(["append-filtered-events", *options.split()])
    assert json.loads(capsys.readouterr().out) == {
        "rows_read": 2,
        "blocked_count": 1,
        "rows_written": 1,
    }


def test_report_reads_input_paths_and_applies_options(spark, tmp_path):
    views_path = add_parquet_file(
        tmp_path / "views", [view("a")] * 3 + [view("b")] * 2, VIEWS
    )
    blocked_path = add_parquet_file(
        tmp_path / "blocked", [("a",), ("b",), ("gone",)], IPS
    )
    options = f"--views {views_path} --blocked {blocked_path} --rule burst --threshold 2 --save-to {tmp_path}/result"
    cli.main(["harmless-ips", *options.split()])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("b",),
        ("gone",),
    ]


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_input_table_has_schema(report):
    parameters = inspect.signature(REPORTS[report]).parameters
    table_params = {
        name
        for name, parameter in parameters.items()
        if parameter.annotation is DataFrame
    }
    assert table_params == parameters.keys() & REPORT_TABLES.keys()


def test_maintenance_commands_show_table_and_list_unused_folders(
    spark, tmp_path, capsys
):
    table = VersionedTable(spark, str(tmp_path), "name string")
    table.replace(make_df(spark, [("outdated",)], "name string"))
    (stale_folder,) = table.latest().folders
    table.replace(make_df(spark, [("current",)], "name string"))

    cli.main(["show-table", "--path", str(tmp_path)])
    assert "current" in capsys.readouterr().out
    cli.main(["list-unused-folders", "--path", str(tmp_path)])
    assert capsys.readouterr().out == f"{tmp_path}/data/{stale_folder}\n"


def test_end_to_end_pipeline_ranks_items_from_log_files(spark, small_shop, tmp_path):
    for log_file in read_table_rows(small_shop, "view_log_files"):
        path = tmp_path / "inbox" / log_file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(log_file["file_text"].encode())
        os.utime(path, (log_file["arrived_at"].timestamp(),) * 2)

    commands = """
        import-blocklist --ips {shop}/blocked_ips.parquet --blocklist {run}/blocklist
        ingest-logs --source views --logs text:{run}/inbox --landed {run}/landed --checkpoint {run}/checkpoint
        detect-ips --landed {run}/landed --blocklist {run}/blocklist --year 2021 --month 1 --rule burst
        filter-events --source views --events json:{run}/landed --blocked versioned:{run}/blocklist --output {run}/kept
        rank-items --clean-views json:{run}/kept --items {shop}/item_catalog.parquet --save-to {run}/top
    """
    for command in commands.strip().splitlines():
        cli.main([arg.format(shop=small_shop, run=tmp_path) for arg in command.split()])
    expected_sql = f"SELECT label::BIGINT, view_count FROM ({VIEW_STATISTICS_FROM_LOGS_SQL}) WHERE statistic = 'item'"
    actual_df = spark.read.parquet(f"{tmp_path}/top").select("item_id", "view_count")
    assert collect_sorted_rows(actual_df) == sorted(sql_rows(expected_sql, small_shop))


def test_run_plan_prints_or_saves_result(spark, small_shop, tmp_path, capsys):
    command = ["run-plan", "--name", "device_distribution", "--data-dir", small_shop]
    cli.main(command)
    assert "view_share" in capsys.readouterr().out
    cli.main([*command, "--save-to", f"{tmp_path}/result"])
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(
        PLANS["device_distribution"](spark, small_shop)
    )
