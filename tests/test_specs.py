"""Test job parameters, fixed-width layouts and column mappings."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay import FIXED_WIDTH, MONTHLY_EXTRACT, SALES, Job, Layout, Mapping
from loadbay.errors import (
    ColumnCountError,
    ColumnNameError,
    LayoutError,
    ParameterError,
)
from loadbay.sinks.warehouse import auxiliary_table_name, identifier


def test_job_matches_nested_and_hidden_files_by_suffix():
    roster_job = Job("roster", FIXED_WIDTH, raw_file_folder=" raw// ")
    assert all(map(roster_job.takes, ["raw/roster/a.txt", "raw/roster/x/_B.TXT"]))
    assert not any(
        map(
            roster_job.takes,
            ["raw/roster_old/a.txt", "RAW/roster/a.txt", "raw/roster/a.txt.ok"],
        )
    )
    assert not Job("sales", MONTHLY_EXTRACT).takes("raw/sales/a.g0875v00")
    assert Job("sales", MONTHLY_EXTRACT, suffix_pattern=r"\.G\d+V\d+").takes(
        "raw/sales/a.G0876V00"
    )


def test_job_validation_reports_missing_parameters():
    Job("sales", MONTHLY_EXTRACT, "lake", "club").require_complete()
    with pytest.raises(ParameterError, match="database_name, input_path, layout_path"):
        Job("roster", FIXED_WIDTH, "lake", "").require_complete()
    with pytest.raises(ParameterError, match="unknown kind"):
        Job("roster", "other").require_complete()


def test_layout_orders_by_start_then_by_file_order():
    rows = [("10", "11", "last"), (" 002 ", "9", " wide "), ("2", "3", "narrow")]
    assert Layout.from_text(rows).names == [" wide ", "narrow", "last"]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, "2", "a")],
        [("1", "EOL", "a")],
        [("0", "2", "a")],
        [("3", "2", "a")],
        [("1", "2", "")],
        [("1", "2", "a"), ("3", "4", "A")],
    ],
)
def test_invalid_layouts_are_rejected(rows):
    with pytest.raises(LayoutError):
        Layout.from_text(rows)


@settings(database=None, deadline=None)
@given(st.permutations(SALES.headers), st.sampled_from([[], ["_c28"]]))
def test_mapping_resolves_columns_regardless_of_order_and_case(headers, extra_columns):
    header = [name.title() for name in headers] + extra_columns
    assert [header[index].upper() for index in SALES.locate(header)] == SALES.headers


@pytest.mark.parametrize(
    ("header", "error"),
    [
        ([], ColumnCountError),
        (SALES.headers[1:], ColumnCountError),
        ([*SALES.headers, "a", "b"], ColumnCountError),
        (["BATCH", *SALES.headers], ColumnNameError),
        ([*SALES.headers, "job"], ColumnNameError),
    ],
)
def test_mapping_rejects_mismatched_headers(header, error):
    with pytest.raises(error):
        SALES.locate(header)


def test_mapping_is_parsed_from_json():
    columns = [
        {"header": "DAY", "name": "day", "data_type": "date"},
        {"header": "WHO", "name": "member"},
    ]
    mapping = Mapping.from_json(
        json.dumps({"columns": columns, "date_column": "day", "spare_columns": 0})
    )
    assert (mapping.names, mapping.types, list(mapping.widths)) == (
        ["day", "member"],
        {"day": "date"},
        [2],
    )


def test_table_names_never_collide():
    names = ["a_b", "a-b", "a.b", "A_b", "a_b__staging", "é"]
    assert identifier("a_b") == "a_b"
    assert (
        len({*map(identifier, names), auxiliary_table_name("a_b", "staging")})
        == len(names) + 1
    )
