"""Helpers for running streaming queries with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.text import fingerprint


def start_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from its ``checkpoint`` directory.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it processes all available data
    and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def batch_name(checkpoint: str, batch_id: int) -> str:
    """Return an identifier for a stream's micro-batch that is stable across retries."""
    return f"{fingerprint(checkpoint)}-{batch_id}"
