"""End-to-end tests for the fixed-width jobs, using real files."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from loadbay import (
    FIXED_WIDTH,
    Job,
    JobFailed,
    attempt_all,
    load_fixed_width,
    load_fixed_width_typed,
)
from loadbay.errors import FileCountError, LayoutError, ParameterError
from loadbay.operators.archive import parse_entries
from loadbay.sinks import whole_table
from tests.helpers import write_landing_file, read_logged_statuses, collect_rows

JOB = Job(
    "card-list", FIXED_WIDTH, "lake", "club", " raw/ ", "feeds/cards", "cards.csv"
)
RUN_TIME = datetime(2026, 3, 2, 6)


@pytest.fixture(autouse=True)
def layout(bucket):
    write_landing_file(
        bucket, "cards.csv", ["Start,End,Field_Name", "5,14,day", "1,4,value"]
    )


def target(site):
    return site.spark.table(site.table_name(JOB))


def test_load_replaces_table_then_archives_and_logs(spark, site, bucket):
    source_path = write_landing_file(
        bucket, "raw/card-list/2026/Cards.TXT", ["ab  2026-01-05", "", "ab  2026-01-05"]
    )
    run = load_fixed_width(JOB, site, at=RUN_TIME)
    assert target(site).columns == ["value", "day"]
    assert collect_rows(target(site)) == {("ab", "2026-01-05"): 2, ("", ""): 1}
    assert (
        run.archive_key
        == "raw_archive/card-list/card-list_2026-03-02_06-00-00_Cards.TXT"
    )
    assert spark.read.text(str(bucket / run.archive_key)).count() == 3
    assert collect_rows(
        site.ledger.read().select("table_name", "archive_key", "archived_at")
    ) == {("card-list", run.archive_key, RUN_TIME): 1}
    assert collect_rows(site.log.read().drop("modified_at")) == {
        ("glue_logs/card_list_20260302_060000.txt", "Job completed successfully"): 1
    }
    assert source_path.exists() and site.waiting(JOB) == []
    assert load_fixed_width(JOB, site, at=RUN_TIME).status == "SKIPPED"
    assert read_logged_statuses(site) == ["SUCCESS", "SKIPPED"]


def test_each_delivery_overwrites_data_and_schema(site, bucket):
    for day, (column_name, lines) in enumerate(
        [("a", ["1"]), ("b", ["2", "3"]), ("c", [])], start=1
    ):
        write_landing_file(
            bucket, "cards.csv", ["Start,End,Field_Name", f"1,1,{column_name}"]
        )
        write_landing_file(bucket, "raw/card-list/cards.txt", lines, day)
        load_fixed_width(JOB, site)
        assert target(site).columns == [column_name]
        assert collect_rows(target(site)) == {(line,): 1 for line in lines}


@pytest.mark.parametrize(
    ("names", "reason"),
    [([], "empty"), (["a.dat"], "no files"), (["a.txt", "_b.txt"], "2 files")],
)
def test_run_is_skipped_or_fails_without_exactly_one_file(site, bucket, names, reason):
    for name in names:
        write_landing_file(bucket, JOB.folder + name, "")
    assert reason in str(load_fixed_width(JOB, site).error)
    with pytest.raises(JobFailed) as exc_info:
        load_fixed_width(JOB, site, on_missing="fail")
    assert isinstance(exc_info.value.__cause__, FileCountError)
    assert read_logged_statuses(site) == ["SKIPPED", "FAILED"]
    assert not site.spark.catalog.tableExists(site.table_name(JOB))


def test_job_with_missing_parameter_does_not_start(site):
    with pytest.raises(ParameterError):
        load_fixed_width(replace(JOB, input_path=""), site)
    assert read_logged_statuses(site) == []


def test_failed_runs_leave_existing_table_readable(site, bucket, monkeypatch):
    write_landing_file(bucket, "raw/card-list/old.txt", ["old"])
    load_fixed_width(JOB, site)
    write_landing_file(bucket, "raw/card-list/new.txt", ["new", "stop"], day=2)
    original_read_text = site.landing.read_text
    failing_expr = (
        "if(line_text = 'stop', raise_error('disk full'), line_text) AS line_text"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            site.landing,
            "read_text",
            lambda file: original_read_text(file).selectExpr(failing_expr),
        )
        for _ in range(2):
            with pytest.raises(JobFailed, match="disk full"):
                load_fixed_width(JOB, site)
            assert collect_rows(target(site)) == {("old", ""): 1}
    assert [file.name for file in site.waiting(JOB)] == ["new.txt"]
    load_fixed_width(JOB, site)
    assert collect_rows(target(site)) == {("new", ""): 1, ("stop", ""): 1}
    assert read_logged_statuses(site) == ["SUCCESS", "FAILED", "FAILED", "SUCCESS"]
    assert site.ledger.read().count() == 2


def test_user_created_table_is_replaced_and_one_previous_version_is_retained(
    spark, site, bucket
):
    table_name = site.table_name(JOB)
    previous_table_name = site.table_name(JOB, "previous")
    spark.sql(
        f"CREATE TABLE {table_name} USING parquet COMMENT 'Our cards' AS SELECT * FROM range(3)"
    )
    for day, previous_row_count in enumerate([3, 1], start=1):
        write_landing_file(bucket, "raw/card-list/new.txt", [f"new{day}"], day)
        load_fixed_width(JOB, site)
        assert (
            collect_rows(target(site)) == {(f"new{day}", ""): 1}
            and spark.table(previous_table_name).count() == previous_row_count
        )
    table = spark.catalog.getTable(table_name)
    assert (table.tableType, table.description) == ("MANAGED", "Our cards")


def test_refresh_interrupted_between_renames_can_be_retried(
    spark, site, bucket, monkeypatch
):
    spark.range(3).write.saveAsTable(site.table_name(JOB))
    write_landing_file(bucket, "raw/card-list/new.txt", ["new"])
    renames = iter([whole_table._rename])
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(whole_table, "_rename", lambda *args: next(renames)(*args))
        load_fixed_width(JOB, site)
    load_fixed_width(JOB, site)
    assert (
        collect_rows(target(site)) == {("new", ""): 1}
        and spark.table(site.table_name(JOB, "previous")).count() == 3
    )


def test_unrelated_table_is_not_treated_as_previous_version(spark, site, bucket):
    spark.range(3).write.saveAsTable(site.table_name(JOB, "previous"))
    for day in (1, 2):
        write_landing_file(bucket, "raw/card-list/new.txt", ["new"], day)
        load_fixed_width(JOB, site)
    assert spark.table(site.table_name(JOB, "previous")).count() == 3


def test_retry_after_ledger_write_failure_leaves_one_archive_copy(
    site, bucket, monkeypatch
):
    write_landing_file(bucket, "raw/card-list/new.txt", ["new"])
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(site.ledger, "record", None)
        load_fixed_width(JOB, site, at=RUN_TIME)
    run = load_fixed_width(JOB, site, at=RUN_TIME.replace(hour=7))
    assert run.archive_key.endswith("_06-00-00_new.txt")
    entries_df = parse_entries(
        site.landing.archive_entries([JOB]).selectExpr("*", "'' AS content_tag")
    )
    assert collect_rows(
        entries_df.select("archive_key", "file_name", "size_bytes")
    ) == {(run.archive_key, "new.txt", 4): 1}


def test_truncated_archive_key_reservation_is_recreated(site, bucket, tmp_path):
    write_landing_file(bucket, "raw/card-list/new.txt", ["new"])
    (file,) = site.waiting(JOB)
    write_landing_file(
        tmp_path / "logs", f"archive_keys/cards/{file.delivery_id}-0", "raw_arch"
    )
    assert [
        site.ledger.reserve_archive_key("cards", file, key)
        for key in ("first", "second")
    ] == ["first", "first"]


def test_discovery_filesystem_calls_do_not_grow_with_loaded_files(site, bucket):
    class FileSystemSpy:
        def __init__(self, files):
            self.files = files

        def __getattr__(self, name):
            calls.append(name)
            return getattr(self.files, name)

    calls, call_counts = [], []
    for store in (site.landing.bucket, site.ledger.bucket):
        store._files = FileSystemSpy(store._files)
    for delivery_count in (1, 15):
        for i in range(delivery_count):
            for name in (f"{i}.txt", f"parts{i}.txt/a", f"parts{i}.txt/_SUCCESS"):
                write_landing_file(bucket, JOB.folder + name, "")
        for file in site.waiting(JOB):
            site.ledger.record(JOB.table_name, file, "key", RUN_TIME)
        calls.clear()
        assert site.waiting(JOB) == []
        call_counts.append(len(calls))
    assert call_counts[0] == call_counts[1]


def test_latin_1_fields_are_split_by_byte_offset(site, bucket):
    write_landing_file(bucket, "raw/card-list/cards.txt", "caféXY\n".encode("latin-1"))
    load_fixed_width(JOB, site, byte_encoding="iso-8859-1")
    assert collect_rows(target(site)) == {("café", "XY"): 1}


def test_typed_load_quarantines_invalid_lines_with_raw_text(spark, site, bucket):
    write_landing_file(
        bucket, "raw/card-list/cards.txt", ["a   2026-1-5", "  ", "b   soon", "c"]
    )
    load_fixed_width_typed(JOB, site, types={"day": "date"})
    assert collect_rows(target(site)) == {
        (1, "a", date(2026, 1, 5)): 1,
        (4, "c", None): 1,
    }
    quarantine_df = spark.table(site.table_name(JOB, "quarantine"))
    assert collect_rows(quarantine_df.select("line_no", "line_text", "bad_fields")) == {
        (3, "b   soon", "day"): 1
    }


def test_remaining_jobs_run_after_one_fails(site, bucket):
    jobs = [
        replace(JOB, table_name="refused", database_name=None),
        replace(JOB, table_name="failed", layout_path="missing.csv"),
        replace(JOB, table_name="skipped"),
        JOB,
    ]
    for table_name in ("refused", "failed", JOB.table_name):
        write_landing_file(bucket, f"raw/{table_name}/a.txt", ["a"])
    runs = attempt_all(load_fixed_width, jobs, site)
    assert [run.status for run in runs] == ["REFUSED", "FAILED", "SKIPPED", "SUCCESS"]
    assert isinstance(runs[1].error, LayoutError)
    assert [len(site.waiting(job)) for job in jobs] == [1, 1, 0, 0]
    assert sorted(read_logged_statuses(site)) == ["FAILED", "SKIPPED", "SUCCESS"]
