"""Tests for discovering, reading and archiving real files with FolderLanding."""

import gzip
import zlib

import pytest

from loadbay import FIXED_WIDTH, Dataset, FolderLanding, Job
from loadbay.errors import LayoutError, LoadError
from loadbay.functions.csv_fields import CSV_OPTIONS
from loadbay.plans.feeds import MEMBER_TRANS
from tests.helpers import write_landing_file, collect_rows

JOB = Job("feed [1]", FIXED_WIDTH)


@pytest.fixture
def landing(spark, bucket) -> FolderLanding:
    return FolderLanding(spark, str(bucket))


@pytest.fixture
def small_splits(configure) -> None:
    """Configure Spark to split even tiny files and allow multiple splits per task."""
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)


def test_candidates_include_nested_empty_and_hidden_files_in_arrival_order(
    landing, bucket
):
    assert landing.candidates(JOB) == []
    for name, day in {
        "z.txt": 1,
        "sub/b.TXT": 2,
        "_a.txt": 2,
        "c.csv": 1,
        "z.txt.ok": 1,
    }.items():
        write_landing_file(bucket, JOB.folder + name, "", day)
    write_landing_file(bucket, "raw/feed 1/other.txt", "")
    assert [
        file.object_key.removeprefix(JOB.folder) for file in landing.candidates(JOB)
    ] == [
        "z.txt",
        "_a.txt",
        "sub/b.TXT",
    ]


def test_read_strips_line_endings_and_bom_but_keeps_blank_lines(landing, bucket):
    write_landing_file(bucket, JOB.folder + "fé {1}*%20.txt", "﻿a \r\n\n b")
    (file,) = landing.candidates(JOB)
    assert collect_rows(landing.read_text(file)) == {("a ",): 1, ("",): 1, (" b",): 1}
    assert collect_rows(landing.read_lines([file]).drop("file_id")) == {
        (1, "a "): 1,
        (2, ""): 1,
        (3, " b"): 1,
    }


def test_hidden_file_is_rejected_instead_of_read_as_empty(landing, bucket):
    write_landing_file(bucket, JOB.folder + "_a.txt", ["content"])
    with pytest.raises(LoadError, match="would read"):
        landing.read_text(*landing.candidates(JOB))


def test_multipart_delivery_requires_success_marker(landing, bucket):
    write_landing_file(bucket, JOB.folder + "big.txt/part-0.txt", ["a"])
    assert landing.candidates(JOB) == []
    write_landing_file(bucket, JOB.folder + "big.txt/_SUCCESS", "")
    assert [file.name for file in landing.candidates(JOB)] == ["big.txt"]


def test_line_numbers_are_preserved_across_splits_parts_and_archiving(
    landing, bucket, small_splits
):
    lines = [f"line {line_no}" for line_no in range(1, 401)]
    write_landing_file(bucket, JOB.folder + "one.txt", lines)
    for part, (start, end) in enumerate([(0, 3), (3, 250), (250, 250), (250, 400)]):
        write_landing_file(bucket, f"{JOB.folder}parts.txt/{part}", lines[start:end])
    write_landing_file(bucket, JOB.folder + "parts.txt/_SUCCESS", "")
    landing.archive(landing.candidates(JOB)[1], JOB.folder + "copy.txt")
    files = landing.candidates(JOB)
    assert len(files) == 3
    expected = {
        (file.file_id, line_no, line): 1
        for file in files
        for line_no, line in enumerate(lines, 1)
    }
    assert collect_rows(landing.read_lines(files)) == expected


@pytest.mark.parametrize(
    "parts",
    [
        {"": "\ufeffa\r\n\r\nb\rc\r\n".encode() * 200},
        {"": b""},
        {"": b"caf\xe9\n" * 140 + b"open line"},
        {"": b"\xef\xbb\xbf" + b"line\n" * 400 + b"x" * 2000},
        {
            "/1": b"\xef\xbb\xbf\n",
            "/2": b"open",
            "/3.gz": gzip.compress(b"a\n"),
            "/4": b"z\n",
            "/_SUCCESS": b"",
        },
    ],
    ids=[
        "marked",
        "empty",
        "open at a split's edge",
        "open over several splits",
        "in parts",
    ],
)
def test_archive_copy_is_byte_identical(landing, bucket, small_splits, parts):
    for name, content in parts.items():
        write_landing_file(bucket, f"{JOB.folder}a.txt{name}", content)
    for _ in range(2):
        landing.archive(*landing.candidates(JOB), "archive/copy")
    source_bytes = b"".join(parts.values())
    part_paths = sorted(
        str(path) for path in (bucket / "archive").rglob("[!.]*") if path.is_file()
    )
    assert (
        b"".join((bucket / part_path).read_bytes() for part_path in part_paths)
        == source_bytes
    )
    assert (
        landing.measure(["archive/copy", f"{JOB.folder}a.txt"])
        == [(len(source_bytes), zlib.crc32(source_bytes))] * 2
    )


@pytest.mark.parametrize(
    ("line_end", "last_line"),
    [("\r", ""), ("\r\n", "x" * 70_000)],
    ids=["CR", "long open line"],
)
def test_executors_archive_file_with_no_line_feed_near_eof(
    landing, bucket, configure, monkeypatch, line_end, last_line
):
    configure("spark.sql.files.maxPartitionBytes", 10_001)
    content = "".join(f"{i:05d}{line_end}" for i in range(30_000)) + last_line
    write_landing_file(bucket, JOB.folder + "a.txt", content)
    original_read = landing.bucket.read
    driver_reads = []
    monkeypatch.setattr(
        landing.bucket,
        "read",
        lambda *args: driver_reads.append(original_read(*args)) or driver_reads[-1],
    )
    landing.archive(*landing.candidates(JOB), JOB.folder + "copy.txt")
    assert sum(map(len, driver_reads)) < len(content) / 2
    part_paths = sorted((bucket / JOB.folder / "copy.txt").rglob("part-*"))
    assert len(part_paths) > 10
    assert (
        b"".join(part_path.read_bytes() for part_path in part_paths) == content.encode()
    )
    source_file, archived_file = landing.candidates(JOB)
    assert collect_rows(landing.read_text(archived_file)) == collect_rows(
        landing.read_text(source_file)
    )


def test_gzip_parts_archived_by_executors_remain_readable(spark, landing, bucket):
    for part in range(2):
        write_landing_file(
            bucket, f"{JOB.folder}a.txt/{part}.gz", gzip.compress(b"line %d\n" % part)
        )
    write_landing_file(bucket, JOB.folder + "a.txt/_SUCCESS", "")
    (file,) = landing.candidates(JOB)
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    landing.archive(file, JOB.folder + "copy.txt")
    assert scheduler.numTotalJobs() > jobs_before
    rows_per_file = [
        collect_rows(landing.read_text(file)) for file in landing.candidates(JOB)
    ]
    assert rows_per_file == [{("line 0",): 1, ("line 1",): 1}] * 2


def test_line_numbering_fails_if_split_settings_change(landing, bucket, configure):
    write_landing_file(bucket, JOB.folder + "one.txt", ["line"] * 400)
    lines_df = landing.read_lines(landing.candidates(JOB))
    configure("spark.sql.files.maxPartitionBytes", 700)
    with pytest.raises(Exception, match="split settings changed"):
        lines_df.collect()


def test_only_first_header_is_dropped_across_parts_and_splits(
    landing, bucket, small_splits
):
    for part, lines in enumerate(
        [["", " "], [" \t"] * 500 + ["A, B ,"] * 300, ["A, B ,"] * 5]
    ):
        write_landing_file(bucket, f"{JOB.folder}parts.txt/{part}", lines)
    write_landing_file(bucket, JOB.folder + "parts.txt/_SUCCESS", "")
    records_df = landing.read_delimited(*landing.candidates(JOB))
    assert records_df.columns == ["A", "B", "_c2"]
    assert collect_rows(records_df) == {("A", "B", None): 304}


def test_gzip_file_is_parsed_in_multiple_partitions(landing, bucket, configure):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    lines = ["A,B", *(f"{i},x" for i in range(500))]
    write_landing_file(
        bucket, "raw/packed/a.csv.gz", gzip.compress("\n".join(lines).encode())
    )
    (file,) = landing.candidates(Job("packed", FIXED_WIDTH, suffix_pattern=r"\.gz"))
    text_df = landing.read_text(file)
    records_df = landing.read_delimited(file)
    assert collect_rows(text_df) == {(line,): 1 for line in lines}
    assert collect_rows(records_df) == {(str(i), "x"): 1 for i in range(500)}
    assert text_df.rdd.getNumPartitions() > 1 and records_df.rdd.getNumPartitions() > 1


def test_read_delimited_matches_spark_csv_reader_on_malformed_extract(
    spark, landing, bucket, data_root
):
    dataset = Dataset(spark, data_root / "sf0.01")
    table_landing = dataset.landing(MEMBER_TRANS.job_kind)
    (file,) = table_landing.candidates(MEMBER_TRANS.job(dataset))
    lines = [
        row.line_text
        for row in table_landing.read_lines([file]).orderBy("line_no").collect()
    ]
    write_landing_file(bucket, JOB.folder + "sales.txt", lines)
    expected_df = spark.read.options(**CSV_OPTIONS).csv(
        str(write_landing_file(bucket, "plain.csv", lines)), header=True
    )
    for records_df in (
        landing.read_delimited(*landing.candidates(JOB)),
        table_landing.read_delimited(file),
    ):
        assert records_df.columns == expected_df.columns
        assert collect_rows(records_df) == collect_rows(expected_df)


def test_layout_file_allows_whitespace_around_header_names(landing, bucket):
    write_landing_file(
        bucket,
        "layout.csv",
        ["Note.1, Field_Name,End , Start ", "x,B,8,5", ", A , 4 ,01"],
    )
    assert [
        (f.name, f.start, f.end) for f in landing.read_layout("layout.csv").fields
    ] == [(" A ", 1, 4), ("B", 5, 8)]


@pytest.mark.parametrize(
    "lines", [None, [], ["Start,End,Field_Name"], ["Start,End", "1,2"]]
)
def test_missing_empty_or_incomplete_layout_file_is_rejected(landing, bucket, lines):
    if lines is not None:
        write_landing_file(bucket, "layout.csv", lines)
    with pytest.raises(LayoutError):
        landing.read_layout("layout.csv")
