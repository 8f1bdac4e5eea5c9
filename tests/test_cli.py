"""Tests for the command-line interface."""

import json
import uuid
from dataclasses import asdict

import pytest

from loadbay.cli import main
from loadbay.plans import fixed_width, landing, operations
from loadbay.plans.sandbox import SANDBOX_DATABASE_PREFIX
from tests.helpers import (
    ORDERS,
    ORDERS_HEADER,
    write_landing_file,
    collect_rows,
    collect_values,
)

JOBS_HEADER = "table_name,job_kind,catalog_name,database_name,raw_file_folder,input_path,layout_path"


@pytest.fixture
def database() -> str:
    return f"club_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def folders(spark, bucket, tmp_path) -> list[str]:
    return [
        "--data-root",
        str(bucket),
        "--log-root",
        str(tmp_path / "logs"),
        "--no-archive-copy",
    ]


@pytest.fixture
def orders_job(bucket, folders, database) -> list[str]:
    mapping_path = write_landing_file(bucket, "orders.json", json.dumps(asdict(ORDERS)))
    return [
        *folders,
        "--table-name",
        "orders",
        "--database-name",
        database,
        "--mapping",
        str(mapping_path),
    ]


@pytest.fixture
def cards_job(bucket, folders, database) -> list[str]:
    write_landing_file(bucket, "cards.csv", ["Start,End,Field_Name", "1,2,id"])
    layout_args = ["--input-path", "feeds/cards", "--layout-path", "cards.csv"]
    return [
        *folders,
        "--table-name",
        "cards",
        "--database-name",
        database,
        *layout_args,
    ]


def test_fixed_width_loads_then_skips_or_fails(
    spark, bucket, cards_job, database, capsys
):
    write_landing_file(bucket, "raw/cards/a.txt", ["abc"])
    command = ["fixed-width", *cards_job]
    assert [main(command), main(command), main([*command, "--on-missing", "fail"])] == [
        0,
        0,
        1,
    ]
    assert main([*command, "--catalog-name", ""]) == 1
    statuses = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert statuses == ["SUCCESS", "SKIPPED", "FAILED", "REFUSED"]
    assert collect_values(spark.table(f"{database}.cards")) == ["ab"]


@pytest.mark.parametrize("command", ["monthly-extract", "backfill"])
def test_extract_commands_accept_mapping_file(
    spark, bucket, orders_job, database, command
):
    write_landing_file(
        bucket, "raw/orders/a.G0875V00", [ORDERS_HEADER, "a,2026-01-05,1"]
    )
    assert main([command, *orders_job]) == 0
    assert collect_values(spark.table(f"{database}.orders")) == ["a"]


def test_undo_rolls_back_load_by_printed_id(
    spark, bucket, orders_job, database, capsys
):
    table = f"{database}.orders"
    write_landing_file(
        bucket,
        "raw/orders/a.G0875V00",
        [ORDERS_HEADER, "jan,2026-01-05,1", "feb,2026-02-05,1", "x,,1", "x,,1"],
    )
    assert main(["monthly-extract", *orders_job]) == 0
    write_landing_file(
        bucket, "raw/orders/b.G0875V00", [ORDERS_HEADER, "wrong,2026-01-06,1"], day=2
    )
    assert main(["monthly-extract", *orders_job, "--mode", "undoable"]) == 0
    load_id = (
        capsys.readouterr().out.splitlines()[-1].split("\t")[2].removeprefix("load ")
    )
    for command in (
        ["undo", table, load_id],
        ["delete-months", table, "202602"],
        ["clean-undated", table],
    ):
        assert main(command) == 0
    assert main(["compact", table]) == 0
    assert collect_values(spark.table(table)) == ["jan", "x"]


def test_monthly_extract_upserts_by_merge_key(spark, bucket, orders_job, database):
    for day, records in enumerate(
        [["a,2026-01-05,1", "b,2026-01-05,2"], ["b,2026-01-05,3"]], start=1
    ):
        write_landing_file(
            bucket, "raw/orders/a.G0875V00", [ORDERS_HEADER, *records], day
        )
        assert main(["monthly-extract", *orders_job, "--merge-by", "id", "day"]) == 0
    assert collect_rows(spark.table(f"{database}.orders").select("id", "fee")) == {
        ("a", 1): 1,
        ("b", 3): 1,
    }


def test_follow_extracts_loads_late_arriving_files(
    spark, bucket, orders_job, database, tmp_path
):
    command = [
        "follow-extracts",
        *orders_job,
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    write_landing_file(
        bucket,
        "raw/orders/new é.G0875V00",
        [ORDERS_HEADER, "new feb,2026-02-05,1"],
        day=30,
    )
    assert main(command) == 0
    write_landing_file(
        bucket,
        "raw/orders/late/old.G0875V00",
        [ORDERS_HEADER, "jan,2026-01-05,1", "old feb,2026-02-05,1"],
        day=1,
    )
    assert main(command) == 0
    assert collect_values(spark.table(f"{database}.orders")) == ["jan", "new feb"]


def test_follow_snapshots_ignores_older_snapshots(
    spark, bucket, cards_job, database, tmp_path
):
    for day, expected in [(2, "2"), (1, "2"), (3, "3"), (4, "4")]:
        write_landing_file(bucket, f"raw/cards/{day}.txt", [str(day)], day)
        assert (
            main(
                [
                    "follow-snapshots",
                    *cards_job,
                    "--checkpoint",
                    str(tmp_path / "progress"),
                ]
            )
            == 0
        )
        assert collect_values(spark.table(f"{database}.cards")) == [expected]


def test_follow_extracts_loads_reused_file_name_and_multipart_delivery(
    spark, bucket, orders_job, database, tmp_path
):
    command = [
        "follow-extracts",
        *orders_job,
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    write_landing_file(
        bucket, "raw/orders/x.G0875V00", [ORDERS_HEADER, "old jan,2026-01-05,1"], day=1
    )
    assert main(command) == 0
    write_landing_file(
        bucket, "raw/orders/x.G0875V00", [ORDERS_HEADER, "new jan,2026-01-05,1"], day=2
    )
    for file_name, lines in {
        "1": [ORDERS_HEADER],
        "2": ["feb,2026-02-05,1"],
        "_SUCCESS": [],
    }.items():
        write_landing_file(bucket, f"raw/orders/big.G0875V00/{file_name}", lines, day=3)
    assert main(command) == 0
    assert collect_values(spark.table(f"{database}.orders")) == ["feb", "new jan"]


def test_loads_empty_snapshot_and_skips_superseded_snapshot(
    spark, bucket, cards_job, database, tmp_path
):
    command = [
        "follow-snapshots",
        *cards_job,
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    write_landing_file(bucket, "raw/cards/old.txt", ["ol"], day=1)
    write_landing_file(bucket, "raw/cards/new.txt", ["ne"], day=2)
    assert main(command) == main(["fixed-width", *cards_job]) == 0
    assert collect_values(spark.table(f"{database}.cards")) == ["ne"]
    write_landing_file(bucket, "raw/cards/empty.txt", [], day=3)
    assert main(command) == 0
    assert collect_values(spark.table(f"{database}.cards")) == []


def test_monthly_extract_inserts_by_column_position(
    spark, bucket, orders_job, database
):
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(
        f"CREATE TABLE {database}.orders (a string, b date, c decimal(18,2), d timestamp_ntz) USING parquet"
    )
    write_landing_file(
        bucket, "raw/orders/a.G0875V00", [ORDERS_HEADER, "jan,2026-01-05,1"]
    )
    assert main(["monthly-extract", *orders_job, "--by-position"]) == 0
    assert collect_values(spark.table(f"{database}.orders"), "a") == ["jan"]


def test_audit_records_runs_and_capture_exports_plan_inputs(
    spark, bucket, folders, cards_job, database, tmp_path
):
    write_landing_file(bucket, "raw/cards/loaded.txt", ["ab"])
    assert main(["fixed-width", *cards_job, "--archive-copy"]) == 0
    assert (
        main(["audit", f"{database}.runs", "--log-root", str(tmp_path / "logs")]) == 0
    )
    assert collect_values(spark.table(f"{database}.runs"), "status") == ["SUCCESS"]
    write_landing_file(bucket, "raw/cards/waiting.txt", ["cd", "too long"], day=2)
    jobs_path = write_landing_file(
        bucket,
        "jobs.csv",
        [JOBS_HEADER, f"cards,fixed_width,spark_catalog,{database},raw,feed,cards.csv"],
    )
    capture_dir = str(tmp_path / "captured")
    assert main(["capture", *folders, str(jobs_path), capture_dir]) == 0
    assert collect_values(
        landing.unprocessed_files(spark, capture_dir), "object_key"
    ) == ["raw/cards/waiting.txt"]
    line_audit_df = fixed_width.fixed_width_line_audit(spark, capture_dir)
    assert collect_rows(line_audit_df.select("line_count", "long_lines")) == {(2, 1): 1}
    assert collect_values(
        operations.table_freshness(spark, capture_dir), "succeeded"
    ) == [1]
    ledger_df = operations.archive_ledger(spark, capture_dir)
    assert collect_rows(ledger_df.select("file_name", "size_bytes")) == {
        ("loaded.txt", 3): 1
    }


def test_run_all_reports_each_job(bucket, folders, database, capsys):
    jobs = [
        f"cards,fixed_width,lake,{database},raw,feed,cards.csv",
        "sales,monthly_extract,lake,,raw,,",
    ]
    assert (
        main(
            [
                "run-all",
                *folders,
                str(write_landing_file(bucket, "jobs.csv", [JOBS_HEADER, *jobs])),
            ]
        )
        == 1
    )
    lines = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert lines == [["SKIPPED", "cards"], ["REFUSED", "sales"]]


def test_plan_writes_parquet_output(spark, datasets, tmp_path):
    output_path = str(tmp_path / "months")
    assert (
        main(["plan", "staged_months", datasets["edge"], "--output", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 5


def test_plan_cleans_up_sandbox_databases(spark, datasets, capsys):
    assert main(["plan", "month_replace_backup", datasets["edge"]]) == 0
    assert "transactiondate" in capsys.readouterr().out
    assert spark.catalog.listDatabases(f"{SANDBOX_DATABASE_PREFIX}*") == []
