"""Tests for fixed-width parsing, using Python slicing as the reference."""

import random

import pytest

from loadbay import Field, Layout
from loadbay.errors import LayoutError
from loadbay.operators.fixed_width import parse_fixed_width
from tests.helpers import make_lines_df, collect_rows


def make_random_case(num_fields: int) -> tuple[Layout, list[str]]:
    rng = random.Random(num_fields)
    starts = [rng.randint(1, 40) for _ in range(num_fields)]
    layout = Layout(
        Field(f"f{i}", start, start + rng.randrange(8))
        for i, start in enumerate(starts)
    )
    alphabets = ["ab  \t", "ab  \t\xa0é́森😀"]
    return layout, [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(50)))
        for _ in range(400)
    ]


@pytest.mark.parametrize("fields", [1, 12, 130])
def test_parses_by_character_position(spark, fields):
    layout, lines = make_random_case(fields)
    expected = {
        (
            line_no,
            *(line[field.start - 1 : field.end].strip(" ") for field in layout.fields),
        ): 1
        for line_no, line in enumerate(lines, 1)
    }
    assert (
        collect_rows(
            parse_fixed_width(
                make_lines_df(spark, {1: lines}), layout, keep=["line_no"]
            )
        )
        == expected
    )


def test_byte_parsing_returns_null_for_split_multibyte_character(spark):
    def parse_field(line: str, field: Field) -> str | None:
        try:
            return line.encode()[field.start - 1 : field.end].decode().strip(" ")
        except UnicodeDecodeError:
            return None

    layout, lines = make_random_case(12)
    expected = {
        (line_no, *(parse_field(line, field) for field in layout.fields)): 1
        for line_no, line in enumerate(lines, 1)
    }
    assert (
        collect_rows(
            parse_fixed_width(
                make_lines_df(spark, {1: lines}),
                layout,
                ["line_no"],
                byte_encoding="UTF-8",
            )
        )
        == expected
    )


def test_field_names_do_not_affect_values(spark):
    names = ["value", "line_text", "line_bytes", "single_bytes", "a.`b`", " ${x} "]
    layout = Layout(
        Field(name, position, position) for position, name in enumerate(names, 1)
    )
    parsed_df = parse_fixed_width(make_lines_df(spark, {1: ["abcdef"]}), layout)
    assert parsed_df.columns == names
    assert tuple(parsed_df.first()) == tuple("abcdef")


def test_rejects_field_name_colliding_with_passthrough_column(spark):
    with pytest.raises(LayoutError):
        parse_fixed_width(
            make_lines_df(spark, {1: ["a"]}),
            Layout([Field("Line_No", 1, 1)]),
            keep=["line_no"],
        )
