"""Tests that compare inferred fields with known layouts withheld from the inference."""

import random

import pytest

from loadbay import FIXED_WIDTH, Dataset
from loadbay.operators.layout_inference import infer_fields
from loadbay.plans.feeds import AFFILIATES, BILLING, CLUB_SALES, ROSTER
from loadbay.plans.fixed_width import layout_inference
from tests.helpers import make_lines_df


def test_infers_fields_of_synthetic_file_despite_malformed_lines(spark):
    rng = random.Random(3)
    lines = [
        f"{rng.randrange(10**6):06d}"
        + rng.choice(["Ole", "Åsa Marie", "Bartholomew", "Ines"]).ljust(12)
        + f"2026-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"
        + f"{rng.randrange(10 ** rng.randint(1, 5)) / 100:9.2f}"
        + rng.choice("YN")
        + rng.choice(["BASIC", "PLUS", "PREMIER"]).ljust(8)
        for _ in range(600)
    ]
    malformed_lines = ["", "   ", "TRAILER 600", lines[0][:9], lines[1] + "x" * 5000]
    fields = (
        infer_fields(make_lines_df(spark, {1: lines + malformed_lines, 2: ["", " "]}))
        .orderBy("field_no")
        .collect()
    )
    assert [
        (row.file_id, row.field_start, row.field_end, row.kind) for row in fields
    ] == [
        (1, 1, 6, "number"),
        (1, 7, 18, "text"),
        (1, 19, 28, "date"),
        (1, 29, 37, "number"),
        (1, 38, 38, "flag"),
        (1, 39, 46, "text"),
        (1, 47, 5046, "text"),
    ]
    assert [row.field_no for row in fields if row.sparse] == [7]


def make_id_name_lines(count: int) -> list[str]:
    rng = random.Random(7)
    return [
        f"{rng.randrange(10**6):06d}{rng.choice(['Ole', 'Bartholomew', 'Ines']):12}"
        for _ in range(count)
    ]


def test_date_present_in_one_of_twenty_lines_is_inferred_as_single_field(spark):
    lines = make_id_name_lines(20)
    lines[3] += "2026-01-05"
    last_field = (
        infer_fields(make_lines_df(spark, {1: lines})).orderBy("field_no").collect()[-1]
    )
    assert (
        last_field.field_start,
        last_field.field_end,
        last_field.kind,
        last_field.sparse,
    ) == (19, 28, "date", False)


@pytest.mark.parametrize("after", ["", "     YN"])
def test_rarely_populated_field_is_flagged_as_sparse(spark, after):
    lines = [
        line + ("  2026-01-05" if i < 50 else "")
        for i, line in enumerate(make_id_name_lines(10_000))
    ]
    lines = [line[:6] + line[18:].ljust(12 * bool(after)) + after for line in lines]
    sparse_fields = (
        infer_fields(make_lines_df(spark, {1: lines})).where("sparse").collect()
    )
    assert [
        (row.field_start, row.field_end, row.filled_share) for row in sparse_fields
    ] == [(9, 18, 0.005)]


def test_infers_byte_offsets_for_byte_padded_file(spark):
    rng = random.Random(5)
    records = [
        (rng.choice(["Åsa Müller", "森ノ瀬", "Ole"]), rng.choice(["Nölvik", "Rye"]))
        for _ in range(300)
    ]
    byte_padded_lines = [
        (name.encode().ljust(16) + town.encode().ljust(9)).decode()
        for name, town in records
    ]
    char_padded_lines = [name.ljust(16) + town.ljust(9) for name, town in records]
    fields = infer_fields(
        make_lines_df(spark, {1: byte_padded_lines, 2: char_padded_lines})
    ).collect()
    assert sorted(
        (row.file_id, row.counts_bytes, row.field_start, row.field_end)
        for row in fields
    ) == [
        (1, True, 1, 16),
        (1, True, 17, 25),
        (2, False, 1, 16),
        (2, False, 17, 25),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_inferred_field_starts_meet_recall_and_precision_thresholds(
    spark, data_root, scale
):
    dataset = Dataset(spark, data_root / scale)
    inferred_fields = layout_inference(spark, dataset.folder).collect()
    for feed in (ROSTER, BILLING, CLUB_SALES, AFFILIATES):
        layout = dataset.landing(FIXED_WIDTH).read_layout(feed.job(dataset).layout_path)
        declared_starts = {field.start for field in layout.fields}
        rows = [
            row
            for row in inferred_fields
            if row.table_name == feed.table_name and not row.sparse
        ]
        inferred_starts = {row.field_start for row in rows}
        assert all(
            (row.declared_name is not None) == (row.field_start in declared_starts)
            for row in rows
        )
        assert len(declared_starts & inferred_starts) >= 0.7 * len(declared_starts), (
            feed.table_name,
            declared_starts - inferred_starts,
        )
        assert len(declared_starts & inferred_starts) >= 0.85 * len(inferred_starts), (
            feed.table_name,
            inferred_starts - declared_starts,
        )
