"""Helpers for comparing a DataFrame with a DuckDB reference query over the same dataset."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.sources.dataset import SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def to_row_multiset(table: pa.Table) -> Counter:
    """Return a table's rows as a multiset, ignoring order but counting duplicates."""
    columns = [
        [tuple(v) if isinstance(v, list) else v for v in column.to_pylist()]
        for column in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def compare_in_background(
    request, spark, plans: dict, queries: dict, datasets: dict
) -> Iterator[dict]:
    """Submit the comparisons for a module's selected tests, and yield their futures keyed by ``(name, dataset)``.

    On tiny inputs, single-threaded query planning dominates the run time, so several comparisons run concurrently.
    """

    def compare(name: str, dataset: str) -> None:
        assert_matches_sql(
            plans[name](spark, datasets[dataset]), queries[name], datasets[dataset]
        )

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["dataset"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)
