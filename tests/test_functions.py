"""Tests for the date, amount, month key and CSV field column functions."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from loadbay.functions.csv_fields import MAX_FIELDS, field_count, parse_fields
from loadbay.functions.dates import month_key
from loadbay.functions.text import WHITESPACE, sanitize_name, sanitize_name_column
from loadbay.functions.values import (
    read_amount,
    read_date,
    try_cast_value,
    repair_amount,
    repair_date,
)
from tests.helpers import evaluate_expression

DATE_CASES = {
    **dict.fromkeys(
        [
            "2026-01-05",
            "2026-1-5",
            "\t2026-01-05 ",
            "2026-01-05 10:00",
            "2026-01-05T10",
        ],
        date(2026, 1, 5),
    ),
    **dict.fromkeys(["2026", "2026-01", "2026-1"], date(2026, 1, 1)),
    "2024-02-29": date(2024, 2, 29),
    **dict.fromkeys(
        [
            "20260105",
            "01/05/2026",
            "2026-02-29",
            "2026-01 10",
            "0000-01-01",
            "12026-01-01",
            "",
            None,
        ]
    ),
}
AMOUNT_CASES = {
    **{
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004999": "1.00",
        "1e3": "1000",
        ".5": "0.5",
        "7.": "7",
        " +7 ": "7",
    },
    **{"0e99": "0", "1e-999999999": "0", "9999999999999999.99": "9999999999999999.99"},
    **dict.fromkeys(
        [
            "$5.00",
            "1,234.50",
            "(5.00)",
            "9999999999999999.995",
            "1e999999999",
            "٥",
            "5d",
            ".",
            "",
            None,
        ]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_and_amount_parsing_is_independent_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate_expression(
        spark, list(DATE_CASES), read_date(F.col("text"))
    ) == list(DATE_CASES.values())
    expected_amounts = [text and Decimal(text) for text in AMOUNT_CASES.values()]
    assert (
        evaluate_expression(spark, list(AMOUNT_CASES), read_amount(F.col("text")))
        == expected_amounts
    )


def mutate_texts(texts: list[str]) -> list[str]:
    """Generate synthetic fuzz inputs by inserting, deleting or replacing up to three characters per string."""
    rng = random.Random(11)
    mutated = rng.choices(texts, k=8000)
    for _ in range(3):
        for i, text in enumerate(mutated):
            offset = rng.randint(0, len(text))
            replacement = rng.choice(["", rng.choice("0129-+.eEdT \t\0\x7f\x85\xa0٥")])
            mutated[i] = (
                text[:offset] + replacement + text[offset + rng.choice([0, 0, 1]) :]
            )
    return sorted(set(mutated))


def test_read_date_matches_python_reference_on_fuzzed_input(spark):
    def reference_parse(text: str) -> date | None:
        match = re.fullmatch(
            r"(?as)(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?", text.strip(WHITESPACE)
        )
        try:
            return match and date(*map(int, match.groups(1)))
        except ValueError:
            return None

    texts = mutate_texts(["2026-01-05", "1999-2-28 10", "2026-12", "0001"])
    actual = evaluate_expression(spark, texts, read_date(F.col("text")))
    assert [
        text
        for text, parsed_date in zip(texts, actual, strict=True)
        if parsed_date != reference_parse(text)
    ] == []


def test_read_amount_matches_python_reference_on_fuzzed_input(spark):
    def reference_parse(text: str) -> Decimal | None:
        match = re.fullmatch(
            r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(WHITESPACE)
        )
        if not match or Decimal(match[0]).copy_abs() >= Decimal("9999999999999999.995"):
            return None
        return Decimal(match[0]).quantize(Decimal("0.01"), ROUND_HALF_UP)

    texts = mutate_texts(["12.345", "-0.5", "7", "1e-2"])
    actual = evaluate_expression(spark, texts, read_amount(F.col("text")))
    assert [
        text
        for text, amount in zip(texts, actual, strict=True)
        if amount != reference_parse(text)
    ] == []


def test_other_types_fall_back_to_cast(spark):
    assert evaluate_expression(
        spark, ["12", "x"], try_cast_value(F.col("text"), "INT")
    ) == [12, None]


def test_repair_functions_require_full_match(spark):
    dates = [
        "1/31/2026",
        " 31.01.2026",
        "20260131",
        "31/1/2026",
        "1/31/26",
        "1/31/2026 10:00",
    ]
    assert (
        evaluate_expression(spark, dates, repair_date(F.col("text")))
        == [date(2026, 1, 31)] * 3 + [None] * 3
    )
    amounts = ["$1,234.505", "(5)", "5.5- ", "12,34", "$(5)", "5.", "-$5"]
    expected = [
        Decimal("1234.51"),
        Decimal(-5),
        Decimal("-5.5"),
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, amounts, repair_amount(F.col("text"))) == expected


def test_month_key_is_correct_in_time_zone_that_skipped_a_day(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    dates = ["1994-12-31", "0987-06-05", None]
    assert evaluate_expression(spark, dates, month_key(F.col("text").cast("date"))) == [
        "199412",
        "098706",
        None,
    ]


def test_sanitized_names_match_in_python_and_spark(spark):
    names = ["fleet-cards (trial)", "a_.b", "été"]
    assert evaluate_expression(spark, names, sanitize_name_column(F.col("text"))) == [
        "fleet_cards_trial_",
        "a__b",
        "_t_",
    ]
    assert [sanitize_name(name) for name in names] == [
        "fleet_cards_trial_",
        "a__b",
        "_t_",
    ]


def make_random_field(rng: random.Random, is_last: bool) -> tuple[str, str | None]:
    """Return the raw text of a random CSV field and its expected parsed value."""
    value = "".join(rng.choices('ab, \t"é😀#', k=rng.randrange(5)))
    padding = rng.choice(["", " ", "\t "])
    stripped = value.strip(WHITESPACE)
    if "," not in value and not stripped.startswith('"') and rng.random() < 0.5:
        return padding + value, stripped or None
    closing_quote = "" if is_last and rng.random() < 0.3 else '"' + padding
    return padding + '"' + value.replace('"', '\\"') + closing_quote, value or None


def test_csv_fields_round_trip(spark):
    rng = random.Random(7)
    field_counts = [rng.randint(1, 6) for _ in range(3000)]
    records = [
        [make_random_field(rng, i == count - 1) for i in range(count)]
        for count in field_counts
    ]
    lines = [",".join(raw_text for raw_text, _ in record) for record in records]
    expected = [
        tuple([*(value for _, value in record), None, None, None][:4])
        for record in records
    ]
    parsed = evaluate_expression(spark, lines, parse_fields(F.col("text"), 4))
    assert dict(zip(lines, map(tuple, parsed), strict=True)) == dict(
        zip(lines, expected, strict=True)
    )
    assert evaluate_expression(spark, lines, field_count(F.col("text"))) == field_counts


def test_parse_fields_drops_all_extra_fields_without_truncating_long_values(spark):
    commas = "," * (MAX_FIELDS + 1)
    expected = {
        "a,b" + commas: ("a", "b", None),
        ' "a,\\",b" ,c"d,e' + commas + '"': ('a,",b', 'c"d', "e"),
        f'a,"{commas}",c': ("a", commas, "c"),
        f'"{commas}","': (commas, None, None),
        "," * MAX_FIELDS: (None, None, None),
        "," * (MAX_FIELDS - 1): (None, None, None),
    }
    assert evaluate_expression(
        spark, list(expected), parse_fields(F.col("text"), 3)
    ) == list(expected.values())
