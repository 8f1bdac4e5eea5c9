"""Test reports on a small synthetic dataset against expected results calculated by hand, independently of any SQL."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from loadbay import SALES, Dataset
from loadbay.cli.plans import available_plans
from loadbay.functions.object_keys import SUCCESS_MESSAGE
from loadbay.operators.extract_quality import find_broken_records
from loadbay.operators.fee_model import estimate_fees
from loadbay.operators.medians import compute_lower_medians
from loadbay.session import local_frame
from loadbay.sources.dataset import LINES_SCHEMA
from tests.edge_data import (
    BROKE,
    EDGE_TABLES,
    BASE_TIME,
    make_account_line,
    entry,
    job,
    log,
    member,
    record,
    make_sale,
    write_dataset,
)
from tests.helpers import collect_rows, collect_values

HEADER = ",".join(SALES.headers)
DAY = 86_400
JAN_5, JAN_9, JAN_20 = (date(2025, 1, day) for day in (5, 9, 20))
FEB_3, MAR_1 = date(2025, 2, 3), date(2025, 3, 1)

FILES = {
    1: (
        "raw/member_billing/1.txt",
        [make_account_line("a", "1"), make_account_line("b", "2")],
    ),
    2: (
        "raw/member_billing/f.txt",
        [
            make_account_line("a", "1"),
            make_account_line("a", "5"),
            make_account_line("c", "3"),
        ],
    ),
    3: (
        "raw/member_roster/r.txt",
        [member("m1", "m0"), member("m0"), member("m2", "m2", club_no="009")],
    ),
    4: ("raw/trans_backlog/4.G0875V00", [HEADER, record("2025-01-20", "m1", "10")]),
    5: (
        "raw/trans_backlog/5.G0875V00",
        ["", HEADER, *[record("2025-01-05", "m2", "1.005")] * 2, record("x", "", "$1")],
    ),
}

TABLES = {
    "load_jobs": [
        job("member_billing", "billing"),
        job("member_roster", "roster"),
        job("trans_backlog"),
    ],
    "layout_fields": EDGE_TABLES["layout_fields"],
    "landing_files": [
        (file_id, key, datetime(2025, 2, file_id), f"tag {file_id}")
        for file_id, (key, _) in FILES.items()
    ],
    "fixed_lines": [
        (file_id, *line)
        for file_id in (1, 2, 3)
        for line in enumerate(FILES[file_id][1], 1)
    ],
    "extract_lines": [
        (file_id, *line)
        for file_id in (4, 5)
        for line in enumerate(FILES[file_id][1], 1)
    ],
    "member_trans": [
        make_sale("2025-01-05", "m1", "10"),
        make_sale("2025-01-05", "m1", "10"),
        make_sale("2025-01-09", "m2", "20250131", agentid="A2", arindicator="n"),
        make_sale(
            "2025-02-03", "m1", "-4", transtype="CANCEL", officeno="02", arindicator="?"
        ),
        make_sale(None, "m3", None),
    ],
    "staged_trans": [
        make_sale("2025-01-05", "m1", "200"),
        make_sale("2025-03-01", "m4", "500", clubno="777"),
        make_sale(None, "m5", "1"),
    ],
    "run_logs": [
        log("t", 0, BROKE),
        log("t", 60, BROKE),
        log("t", 100, SUCCESS_MESSAGE),
        log("u", 500, BROKE),
    ],
    "archive_files": [
        *(
            entry("t", offset_seconds, tag)
            for offset_seconds, tag in [
                (220, "x"),
                (DAY, "y"),
                (2 * DAY, "x"),
                (5 * DAY, "z"),
            ]
        ),
        entry("member_billing", 0, "tag 1"),
    ],
}


def at(offset_seconds: int) -> datetime:
    return BASE_TIME + timedelta(seconds=offset_seconds)


# Maps each plan name to the columns to compare and the complete list of expected rows.
EXPECTED = {
    "staged_months": (
        "month row_count day_count first_date",
        [("202501", 1, 1, JAN_5), ("202503", 1, 1, MAR_1), (None, 1, 0, None)],
    ),
    "month_replace_impact": (
        "month effect rows_after fee_after",
        [
            ("202501", "replaced", 1, 200),
            ("202502", "kept", 1, -4),
            ("202503", "added", 1, 500),
            (None, "appended", 2, 1),
        ],
    ),
    "month_coverage_loss": (
        "*",
        [("202501", "004", 1, 1, JAN_9, JAN_9, 20250131, False)],
    ),
    "staged_fee_outliers": ("memberno adminfee usual_fee", [("m4", 500, 10)]),
    "staged_new_codes": ("*", [("clubno", "777", 1, MAR_1)]),
    "duplicate_transactions": ("memberno copies", [("m1", 2)]),
    "top_agents": (
        "month place agentid row_count",
        [("202501", 1, "A2", 1), ("202501", 2, "A1", 2), ("202502", 1, "A1", 1)],
    ),
    "member_latest_transaction": (
        "memberno row_count fee_total last_date transtype",
        [
            ("m1", 3, 16, FEB_3, "CANCEL"),
            ("m2", 1, 20250131, JAN_9, "NEW"),
            ("m3", 1, 0, None, "NEW"),
        ],
    ),
    "agent_office_history": (
        "agentid spell_no officeno first_date row_count",
        [
            ("A1", 1, "01", JAN_5, 2),
            ("A1", 2, "02", FEB_3, 1),
            ("A2", 1, "01", JAN_9, 1),
        ],
    ),
    "office_sales_rollup": (
        "depth month row_count new_rows members",
        [(0, None, 5, 4, 3)]
        + [(depth, "202501", 3, 3, 2) for depth in (1, 2, 3, 4)]
        + [
            (depth, *row)
            for depth in (1, 2, 3, 4)
            for row in [("202502", 1, 0, 1), (None, 1, 1, 1)]
        ],
    ),
    "campaign_product_mix": (
        "yes_rows no_rows other_rows yes_share yes_fee",
        [(3, 1, 1, 0.75, 20), *[(0, 0, 5, None, 0)] * 8],
    ),
    "base_column_profile": (
        "null_count distinct_count top_value top_count",
        [
            (0, 1, "004", 5),
            (1, 3, "2025-01-05", 2),
            (1, 3, "10.00", 2),
            (0, 3, "Y", 3),
            (0, 3, "m1", 3),
        ]
        + [
            (0, 2, "01", 4),
            (0, 2, "A1", 4),
            (0, 2, "NEW", 4),
            *[(5, 0, None, None)] * 20,
        ],
    ),
    "table_freshness": (
        "table_name succeeded failed last_status stale_seconds",
        [("t", 1, 2, "SUCCESS", 400), ("u", 0, 1, "FAILED", None)],
    ),
    "failure_streaks": (
        "*",
        [("t", at(0), at(60), 2, at(100), 100), ("u", at(500), at(500), 1, None, None)],
    ),
    "archive_ledger": (
        "table_name delivery_no repeat_of",
        [
            ("t", 1, None),
            ("t", 2, None),
            ("t", 3, entry("t", 220, "x")[0]),
            ("t", 4, None),
            ("member_billing", 1, None),
        ],
    ),
    "archive_log_reconcile": (
        "finding happened_at",
        [
            ("not_logged", at(offset_seconds))
            for offset_seconds in (0, DAY, 2 * DAY, 5 * DAY)
        ],
    ),
    "delivery_gaps": ("table_name gap_days usual_days", [("t", 3, 1)]),
    "unprocessed_files": (
        "file_id name_seen content_seen",
        [
            (1, False, True),
            (2, True, False),
            (3, False, False),
            (4, False, False),
            (5, False, False),
        ],
    ),
    "load_preflight": (
        "table_name decision",
        [
            ("member_billing", "skip"),
            ("member_roster", "load"),
            ("trans_backlog", "fail"),
        ],
    ),
    "landing_file_manifest": (
        "file_id arrival_no line_count",
        [(1, 1, 2), (2, 2, 3), (3, 1, 3), (4, 1, 2), (5, 2, 5)],
    ),
    "extract_quality_report": (
        "*",
        [
            (4, 1, 0, 0, 0, 0, 0, 0, 0, 0, JAN_20, JAN_20, 10),
            (5, 3, 1, 0, 0, 0, 1, 1, 1, 1, JAN_5, JAN_5, Decimal("2.02")),
        ],
    ),
    "snapshot_diff": (
        "*",
        [
            (2, "a", "balance", "changed", "1", "5"),
            (2, "b", None, "dropped", None, None),
            (2, "c", None, "added", None, None),
        ],
    ),
    "snapshot_history": (
        "account_no balance version_no valid_to",
        [
            ("a", "1", 1, datetime(2025, 2, 2)),
            ("a", "5", 2, None),
            ("b", "2", 1, datetime(2025, 2, 2)),
            ("c", "3", 1, None),
        ],
    ),
    "month_restatements": (
        "file_id version_no row_change went_back is_current",
        [(4, 1, None, False, False), (5, 2, 1, True, True)],
    ),
    "extract_late_rows": (
        "file_id line_no memberno days_late",
        [(5, 3, "m2", 31), (5, 4, "m2", 31)],
    ),
    "roster_trans_reconcile": (
        "member_no finding trans_rows",
        [
            ("m0", "no_transactions", 0),
            ("m2", "other_club", 1),
            ("m3", "not_in_roster", 1),
        ],
    ),
    "member_number_lineage": (
        "*",
        [("m0", "m0", 0, False), ("m1", "m0", 1, False), ("m2", None, None, True)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert collect_rows(
        available_plans()[name](spark, data_dir).select(columns.split())
    ) == Counter(expected_rows)


def test_fee_estimates_are_accurate_to_the_cent(spark, tmp_path):
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, {"member_trans": [make_sale("2024-01-05", "m", "129.99")] * 50}
        ),
    )
    assert collect_values(
        estimate_fees(dataset.table("member_trans"), JAN_5), "estimated_fee"
    ) == [129.99]


def test_lower_median_is_exact_for_clustered_values(spark):
    rows = [
        ("a", value, 1) for value in (-5, 10_001, 10_002, 10_003, 10_004, 10**9)
    ] + [("b", 1, 2), ("b", 7, 3)]
    counts_df = local_frame(spark, rows, "name string, value bigint, count bigint")
    assert collect_rows(compute_lower_medians(counts_df, ["name"], "value")) == {
        ("a", 10_002, 6): 1,
        ("b", 7, 5): 1,
    }


def test_finds_multiline_records_regardless_of_continuation_content_or_distance(spark):
    prefix, suffix = record(
        "2025-01-05", "m1", "1", **{"DO NAME": '"Main Office|'}
    ).split("|")
    lines = {
        1: HEADER,
        2: prefix,
        3: f'"{suffix}',
        4: record("2025-01-05", "sound", "1"),
    }
    lines |= {
        10: prefix,
        11: " ",
        13: f'Annex"{suffix}',
        63: prefix,
        64: "",
        10**12: f'"{suffix}',
    }
    lines |= {
        10**12 + 1: prefix,
        10**12 + 2: record("2025-01-05", "no tail", "1"),
        10**12 + 3: prefix,
    }
    lines_df = local_frame(spark, [(1, *line) for line in lines.items()], LINES_SCHEMA)
    line_ranges = [(2, 3), (10, 13), (63, 10**12)]
    assert collect_rows(find_broken_records(lines_df)) == {
        (1, start, end, 5, f"{prefix}\n{lines[end]}"): 1 for start, end in line_ranges
    }
