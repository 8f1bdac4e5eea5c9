"""Test that streams match their plan's SQL result regardless of input order, batching, restarts and batch replays."""

import random
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loadbay import FIXED_WIDTH, Dataset
from loadbay.plans.sandbox import Sandbox
from loadbay.sinks.layered_table import LayeredTable
from loadbay.sinks.sliced_table import PartitionedTable
from loadbay.streaming import aggregates, arrivals, latest_state, runner
from tests.edge_data import EDGE_TABLES, log, write_table
from tests.helpers import collect_rows, collect_values


@dataclass
class StreamRestartHarness:
    """Feed a stream two batches, inject a failure after the second is written, then restart the stream."""

    source: Dataset
    monkeypatch: pytest.MonkeyPatch

    def __call__(
        self, table: str, start, batches: list[list[tuple]] | None = None
    ) -> None:
        shuffled_rows = random.Random(1).sample(
            EDGE_TABLES[table], len(EDGE_TABLES[table])
        )
        first_batch, second_batch = batches or (shuffled_rows[::2], shuffled_rows[1::2])
        table_dir = Path(self.source.folder) / f"{table}.parquet"
        write_table(table_dir / "first.parquet", table, first_batch)
        start(self.source.stream(table)).awaitTermination()
        write_table(table_dir / "second.parquet", table, second_batch)
        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            for module in (aggregates, arrivals, latest_state):
                patch.setattr(module, "start_stream", start_crashing_stream)
            start(self.source.stream(table)).awaitTermination()
        start(self.source.stream(table)).awaitTermination()


def start_crashing_stream(stream, handle_batch, *options):
    def handle_then_crash(batch_df, batch_id):
        handle_batch(batch_df, batch_id)
        raise OSError("power cut")

    return runner.start_stream(stream, handle_then_crash, *options)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch, configure) -> StreamRestartHarness:
    configure("spark.sql.shuffle.partitions", 2)
    return StreamRestartHarness(Dataset(spark, tmp_path), monkeypatch)


def split(table: str, predicate) -> list[list[tuple]]:
    return [
        [row for row in EDGE_TABLES[table] if predicate(row) == is_match]
        for is_match in (True, False)
    ]


def accounts_table(sandbox: Sandbox) -> LayeredTable:
    return latest_state.latest_state_table(
        sandbox.spark, sandbox.warehouse.name("accounts"), "account_no"
    )


def list_data_files(table: PartitionedTable) -> set[str]:
    return set(collect_values(table.scan().select("_metadata.file_path"), "file_path"))


def test_small_batches_preserve_existing_files_and_large_batches_trigger_compaction(
    spark, datasets
):
    table = accounts_table(Sandbox(spark, datasets["edge"], FIXED_WIDTH))

    def add_batch(batch_id: int, num_accounts: int) -> None:
        lineage_exprs = [
            f"{batch_id}L AS {name}" for name in latest_state.LINEAGE_COLUMNS
        ]
        table.add(
            spark.range(0, num_accounts, 1, 2).selectExpr(
                *lineage_exprs, "1L line_count", "id account_no"
            ),
            batch_id,
        )

    add_batch(0, 1000)
    initial_files = list_data_files(table.storage)
    for batch_id in (1, 1, 2, 1):
        add_batch(batch_id, 50)
    assert initial_files < list_data_files(table.storage) and table.storage.sizes() == {
        "0-0": 1000,
        "1-2": 50,
    }
    assert collect_rows(table.read().select("file_id", "line_count")) == {
        (0, 1): 950,
        (2, 3): 50,
    }
    add_batch(3, 500)
    assert table.storage.sizes() == {"0-3": 1000}
    assert collect_rows(table.read().select("file_id", "line_count")) == {
        (0, 1): 500,
        (3, 2): 450,
        (3, 4): 50,
    }
