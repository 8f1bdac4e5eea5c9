"""Running totals and alerts. Spark's state store holds the aggregates; each micro-batch writes only its updates.

See :func:`loadbay.streaming.runner.start_stream` for ``checkpoint`` and ``interval``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.dates import epoch_seconds
from loadbay.functions.values import total
from loadbay.operators.joins import join_lookup
from loadbay.operators.run_logs import (
    find_failure_bursts,
    aggregate_failures_by_window,
    parse_logs,
)
from loadbay.session import materialize, collect_or_checkpoint
from loadbay.sinks.sliced_table import (
    PartitionedTable,
    rebalance_for_write,
    with_partition_column,
    collect_partition_names,
)
from loadbay.sinks.warehouse import auxiliary_table_name
from loadbay.streaming.runner import batch_name, start_stream


def start_daily_totals_stream(
    sales: DataFrame,
    table: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain row counts, fee totals and refund counts per day and club in ``table``, partitioned by year."""
    key_cols = ["transactiondate", "clubno"]
    totals_df = sales.groupBy(*key_cols).agg(
        F.count("*").alias("row_count"),
        total("adminfee").alias("fee_total"),
        F.count_if(F.col("adminfee") < 0).alias("refund_rows"),
    )
    year = F.coalesce(F.year("transactiondate").cast("string"), F.lit("undated"))
    table.ensure(totals_df.schema)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            with_partition_column(updates_df, year),
            key_cols,
            batch_name(checkpoint, batch_id),
        )

    return start_stream(totals_df, upsert_batch, checkpoint, interval, "update")


def start_failure_alerts_stream(
    logs_df: DataFrame,
    alerts: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
    gap_seconds: int = 3600,
    slots_per_partition: int = 720,
) -> StreamingQuery:
    """Maintain one row in ``alerts`` per burst: consecutive failures on a table less than ``gap_seconds`` apart.

    Failures are pre-aggregated by table and time slot, which avoids skew when one table fails constantly. Slots and
    alerts are partitioned by time, alerts by their end time. Each micro-batch recomputes only the bursts adjacent to
    the slots it updated, since a late-arriving log may merge them, and leaves other partitions untouched.
    ``gap_seconds`` and ``slots_per_partition`` must not change for the lifetime of the table.
    """
    slots = PartitionedTable(alerts.spark, auxiliary_table_name(alerts.name, "slots"))
    failures_df = aggregate_failures_by_window(parse_logs(logs_df), gap_seconds)
    alerts.ensure(failures_df.drop("slot").schema)
    slot = F.col("slot")
    first_slot = F.floor(epoch_seconds(F.col("first_failed_at")) / gap_seconds)
    last_slot = F.floor(epoch_seconds(F.col("last_failed_at")) / gap_seconds)

    def with_time_partition(df: DataFrame, slot_number: Column) -> DataFrame:
        return with_partition_column(df, F.floor(slot_number / slots_per_partition))

    def update_alerts(updates_df: DataFrame, batch_id: int) -> None:
        write_id = batch_name(checkpoint, batch_id)
        updates_df = materialize(updates_df)
        slots.upsert(
            with_time_partition(updates_df, slot), ["table_name", "slot"], write_id
        )
        if batch_id == 0:
            alerts.overwrite(
                rebalance_for_write(
                    with_time_partition(
                        find_failure_bursts(slots.read(), gap_seconds), last_slot
                    )
                )
            )
            return
        adjacent_df = _spans(updates_df.select("table_name", slot - 1, slot + 1))
        alerts_df = join_lookup(
            alerts.scan(
                _list_partitions_since(alerts, adjacent_df, slots_per_partition)
            ),
            adjacent_df,
            ["table_name"],
        )
        stale_df = collect_or_checkpoint(
            alerts_df.where(
                (last_slot >= F.col("since")) & (first_slot <= F.col("until"))
            )
        )
        spans_df = _spans(
            adjacent_df.union(stale_df.select("table_name", first_slot, last_slot))
        )
        slots_df = join_lookup(
            slots.read(_list_partitions_since(slots, spans_df, slots_per_partition)),
            spans_df,
            ["table_name"],
        )
        bursts_df = find_failure_bursts(
            slots_df.where(slot.between(F.col("since"), F.col("until"))), gap_seconds
        )
        recomputed_df = collect_or_checkpoint(with_time_partition(bursts_df, last_slot))
        if affected_partitions := {
            *collect_partition_names(stale_df),
            *collect_partition_names(recomputed_df),
        }:
            unchanged_df = join_lookup(
                alerts.scan(affected_partitions),
                stale_df,
                ["table_name", "first_failed_at"],
                "left_anti",
            )
            alerts.drop(
                affected_partitions.difference(
                    alerts.rewrite(unchanged_df.unionByName(recomputed_df), write_id)
                )
            )

    return start_stream(failures_df, update_alerts, checkpoint, interval, "update")


def _spans(ranges_df: DataFrame) -> DataFrame:
    """Aggregate (table name, start slot, end slot) rows into one bounding ``since``/``until`` range per table."""
    by_table = ranges_df.toDF("table_name", "since", "until").groupBy("table_name")
    return collect_or_checkpoint(
        by_table.agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )


def _list_partitions_since(
    table: PartitionedTable, spans_df: DataFrame, slots_per_partition: int
) -> list[str]:
    """List the partition containing the start of the earliest span and all later partitions."""
    min_slot = spans_df.agg(F.min("since")).first()[0]
    return [
        name
        for name in table.slices()
        if min_slot is not None and int(name) >= min_slot // slots_per_partition
    ]
