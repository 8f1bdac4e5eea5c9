"""End-to-end tests for the extract jobs, using real files and a test-specific mapping."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from loadbay import (
    MONTHLY_EXTRACT,
    Job,
    JobFailed,
    backfill,
    load_monthly_extract,
    load_strictly,
    load_with_quarantine,
)
from loadbay.errors import ColumnCountError, ColumnNameError, FileCountError
from loadbay.functions.csv_fields import MAX_FIELDS
from loadbay.jobs.maintenance import replace_staged
from loadbay.sinks.month_table import TableChange
from tests.helpers import (
    ORDERS,
    ORDERS_HEADER,
    write_landing_file,
    read_logged_statuses,
    collect_rows,
    collect_values,
)

JOB = Job("orders", MONTHLY_EXTRACT, "spark_catalog", "club", suffix_pattern=r"\.csv")


@pytest.fixture(autouse=True)
def no_archive_copies(site):
    site.landing.copy_to_archive = False


def write_orders_file(bucket, name, records, day=1):
    write_landing_file(bucket, f"raw/orders/{name}.csv", [ORDERS_HEADER, *records], day)


def base(site):
    return site.base_table(JOB, ORDERS).read()


def inject_archive_failure(patch, site, file_name):
    def failing_archive(file, key):
        if file.name == file_name:
            raise OSError("copy refused")

    patch.setattr(site.landing, "archive", failing_archive)


def test_loads_create_base_table_then_overwrite_affected_months(spark, site, bucket):
    write_orders_file(
        bucket,
        "first",
        ["jan,2026-01-05,1", "feb,2026-02-05,2", "last feb,2025-02-05,3", "undated,,4"],
    )
    load_monthly_extract(JOB, site, mapping=ORDERS)
    write_landing_file(
        bucket,
        "raw/orders/second.csv",
        ['fee , "ORDER.DAY",order #,', "1.005,2026-2-9,new", "$5,9/2/2026,bad"],
        2,
    )
    run = load_monthly_extract(
        JOB, site, mapping=ORDERS, apply=partial(replace_staged, count_deleted=True)
    )
    assert run.change == TableChange(["202602"], staged_rows=2, deleted_rows=1)
    assert collect_values(base(site)) == ["bad", "jan", "last feb", "new", "undated"]
    assert collect_rows(spark.table(site.table_name(JOB, "staging"))) == {
        ("new", date(2026, 2, 9), Decimal("1.01"), None): 1,
        ("bad", None, None, None): 1,
    }
    assert read_logged_statuses(site) == ["SUCCESS", "SUCCESS"]


@pytest.mark.parametrize(
    ("lines", "error"),
    [
        (None, FileCountError),
        ([], ColumnCountError),
        ([ORDERS_HEADER + ",a,b"], ColumnCountError),
        ([ORDERS_HEADER + "," * MAX_FIELDS], ColumnCountError),
        ([ORDERS_HEADER + ",fee"], ColumnNameError),
        (["ORDER,Order.Day,FEE"], ColumnNameError),
    ],
)
def test_rejected_file_is_logged_and_changes_nothing(site, bucket, lines, error):
    if lines is not None:
        write_landing_file(bucket, "raw/orders/a.csv", lines)
    with pytest.raises(JobFailed) as exc_info:
        load_monthly_extract(JOB, site, mapping=ORDERS)
    assert isinstance(exc_info.value.__cause__, error)
    assert (
        site.log.read()
        .first()
        .message.startswith(f"Job failed: {exc_info.value.__cause__}\nTraceback")
    )
    assert not site.base_table(JOB, ORDERS).storage.exists()
    assert len(site.waiting(JOB)) == (lines is not None)


def test_undated_rows_are_appended_once_per_delivery_despite_retries(
    site, bucket, monkeypatch
):
    records = ["dated,2026-01-05,1", "undated,,1"]
    write_orders_file(bucket, "a", records)
    with monkeypatch.context() as patch, pytest.raises(JobFailed, match="copy refused"):
        inject_archive_failure(patch, site, "a.csv")
        load_monthly_extract(JOB, site, mapping=ORDERS)
    load_monthly_extract(JOB, site, mapping=ORDERS)
    assert collect_values(base(site)) == ["dated", "undated"]
    write_orders_file(bucket, "a", records, day=2)
    load_monthly_extract(JOB, site, mapping=ORDERS)
    assert collect_values(base(site)) == ["dated", "undated", "undated"]
    assert read_logged_statuses(site) == ["FAILED", "SUCCESS", "SUCCESS"]
    assert site.ledger.read().select("archive_key").distinct().count() == 2


def test_unrelated_table_with_staging_name_is_not_dropped(spark, site, bucket):
    spark.range(3).write.saveAsTable(site.table_name(JOB, "staging"))
    write_orders_file(bucket, "a", ["jan,2026-01-05,1"])
    with pytest.raises(JobFailed, match="rename it"):
        load_monthly_extract(JOB, site, mapping=ORDERS)
    assert spark.table(site.table_name(JOB, "staging")).count() == 3


def test_strict_mode_fails_on_unparseable_value(site, bucket):
    write_orders_file(bucket, "a", ["empty,,", "bad,2026-01-05,$5"])
    with pytest.raises(JobFailed, match=r"fee cannot be read as decimal\(18,2\): \$5"):
        load_monthly_extract(JOB, site, mapping=ORDERS, strict=True)
    assert not site.base_table(JOB, ORDERS).storage.exists()


def test_every_record_is_loaded_or_quarantined(spark, site, bucket):
    reasons_by_line = {
        "short,2026-01-01": "too few fields",
        "long,2026-01-01,1,": "too many fields",
        "undated,,1": "missing day",
        "bad,soon,free": "unreadable day,fee",
    }
    write_orders_file(bucket, "a", [*reasons_by_line, "good,2026-02-01,"])
    load_with_quarantine(JOB, site, mapping=ORDERS)
    assert collect_values(base(site)) == ["good"]
    quarantine_df = spark.table(site.table_name(JOB, "quarantine")).select(
        "object_key", "line_no", "line_text", "reason"
    )
    assert collect_rows(quarantine_df) == {
        ("raw/orders/a.csv", line_no, *record): 1
        for line_no, record in enumerate(reasons_by_line.items(), 2)
    }


def test_backfill_resumes_after_failure_and_ignores_file_name_order(
    site, bucket, monkeypatch
):
    write_orders_file(
        bucket, "z", ["z jan,2026-01-05,1", "z feb,2026-02-05,1", "z undated,,1"], day=2
    )
    write_landing_file(
        bucket, "raw/orders/refused.csv", ["other,header", "x,2026-01-05"], day=3
    )
    write_orders_file(bucket, "a", ["a feb,2026-02-06,1", "a undated,,1"], day=4)
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        inject_archive_failure(patch, site, "a.csv")
        backfill(JOB, site, mapping=ORDERS)
    write_orders_file(
        bucket, "older", ["older jan,2026-01-07,1", "older mar,2026-03-01,1"], day=1
    )
    runs = backfill(JOB, site, mapping=ORDERS)
    assert {run.file.name: run.status for run in runs} == {
        "older.csv": "SUCCESS",
        "refused.csv": "FAILED",
        "a.csv": "SUCCESS",
    }
    assert collect_values(base(site)) == [
        "a feb",
        "a undated",
        "older mar",
        "z jan",
        "z undated",
    ]
    assert [file.name for file in site.waiting(JOB)] == ["refused.csv"]


def test_strict_backlog_load_archives_only_valid_files(site, bucket):
    write_orders_file(bucket, "clean", ["clean,2026-01-05,"], day=1)
    write_orders_file(
        bucket, "dirty", ["fine,2026-01-06,1", "", "dirty,2026-01-06,x"], day=2
    )
    write_orders_file(bucket, "later", ["later,2026-02-01,1"], day=3)
    runs = load_strictly(JOB, site, mapping=ORDERS)
    assert (runs[1].error.bad_records, runs[1].error.first_bad_line) == (1, 4)
    assert collect_values(base(site)) == ["clean", "later"]
    assert [file.name for file in site.waiting(JOB)] == ["dirty.csv"]
    assert read_logged_statuses(site) == ["SUCCESS", "FAILED", "SUCCESS"]


@pytest.mark.parametrize("load", [backfill, load_strictly])
def test_hidden_file_does_not_block_backlog(site, bucket, load):
    write_orders_file(bucket, "_hidden", ["hidden,2026-01-05,1"], day=1)
    write_orders_file(bucket, "plain", ["plain,2026-02-05,1"], day=2)
    assert [run.status for run in load(JOB, site, mapping=ORDERS)] == [
        "FAILED",
        "SUCCESS",
    ]
    assert collect_values(base(site)) == ["plain"]


@pytest.mark.parametrize("load", [backfill, load_strictly])
def test_backlog_load_does_not_checkpoint_raw_lines(
    spark, site, bucket, monkeypatch, load
):
    write_orders_file(bucket, "a", ["jan,2026-01-05,1"])
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    load(JOB, site, mapping=ORDERS)
    assert (
        collect_values(base(site)) == ["jan"]
        and "line_text" not in checkpointed_columns
    )
