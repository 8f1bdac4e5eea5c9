"""Helpers for building test data and inspecting results."""

import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from loadbay import MappedColumn, Mapping, Site
from loadbay.operators.run_logs import parse_logs
from loadbay.session import local_frame

ORDERS = Mapping(
    columns=(
        MappedColumn("ORDER #", "id"),
        MappedColumn("Order.Day", "day", "date"),
        MappedColumn("FEE", "fee", "decimal(18,2)"),
        MappedColumn(None, "loaded_at", "timestamp_ntz"),
    ),
    date_column="day",
)
ORDERS_HEADER = "ORDER #,Order.Day,FEE"


def collect_rows(df: DataFrame) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def collect_values(df: DataFrame, column: str = "id") -> list:
    return sorted(row[column] for row in df.collect())


def evaluate_expression(
    spark: SparkSession, texts: list[str | None], expression: Column
) -> list:
    """Evaluate an expression over the ``text`` column on executors and return the results in input order."""
    df = local_frame(spark, enumerate(texts), "place int, text string").repartition(2)
    return [
        value
        for _, value in sorted(
            df.select("place", expression).collect(), key=lambda row: row[0]
        )
    ]


def make_lines_df(spark: SparkSession, files: dict[int, list[str]]) -> DataFrame:
    rows = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return local_frame(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    ).repartition(3)


def write_landing_file(
    bucket: Path, key: str, content: str | bytes | list[str], day: int = 1
) -> Path:
    """Write a landing file and set its modification time to the given day in March 2026."""
    if isinstance(content, list):
        content = "".join(f"{line}\n" for line in content)
    path = bucket / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    arrival_time = datetime(2026, 3, day, tzinfo=UTC).timestamp()
    os.utime(path, (arrival_time, arrival_time))
    return path


def read_logged_statuses(site: Site) -> list[str]:
    return [
        row.status
        for row in sorted(
            parse_logs(site.log.read()).collect(), key=lambda row: row.run_at
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
