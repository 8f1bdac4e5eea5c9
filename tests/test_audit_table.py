"""Tests for the job run audit table."""

from datetime import UTC, datetime, timedelta

from loadbay import Dataset
from loadbay.jobs.audit import update_audit_table
from loadbay.operators.run_logs import parse_logs
from tests.helpers import collect_rows


def test_repeated_updates_insert_only_new_logs(spark, datasets, warehouse):
    logs_df = Dataset(spark, datasets["edge"]).table("run_logs")
    table_name = warehouse.name("audit")
    update_audit_table(logs_df.where("log_key LIKE '%a_b%'"), table_name)
    for _ in range(2):
        assert collect_rows(update_audit_table(logs_df, table_name)) == collect_rows(
            parse_logs(logs_df)
        )


def test_site_logs_are_parseable_and_not_overwritten_on_timestamp_collision(site):
    run_at = datetime.fromisoformat("2026-03-02T07:00:00+01:00")
    site.log.succeeded("a-b", run_at)
    site.log.skipped("a-b", "nothing waits", run_at)
    site.log.failed("a-b", OSError("no disk"), run_at)
    assert collect_rows(parse_logs(site.log.read()).drop("log_key")) == {
        ("a_b", datetime(2026, 3, 2, 6, 0, 0), "SUCCESS", None): 1,
        ("a_b", datetime(2026, 3, 2, 6, 0, 1), "SKIPPED", "nothing waits"): 1,
        ("a_b", datetime(2026, 3, 2, 6, 0, 2), "FAILED", "no disk"): 1,
    }
    modified_at = site.log.read().first().modified_at.replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - modified_at) < timedelta(minutes=30)
