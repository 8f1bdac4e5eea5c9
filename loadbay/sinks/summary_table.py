"""Summary tables partitioned by month, so that a load refreshes only the affected months."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.sinks.sliced_table import (
    PARTITION_COLUMN,
    PartitionedTable,
    with_partition_column,
)


class SummaryTable:
    """Stores the output of ``summarize``, which must have a ``month`` column that is null for undated rows."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self.storage = PartitionedTable(spark, name)
        self.summarize = summarize

    def renew(self, df: DataFrame) -> None:
        """Recompute the summary of every month present in ``df``, which must contain all rows for those months.

        Monthly summaries are small, so file system latency dominates the write. Repartitioning by month lets the
        writes run in parallel.
        """
        summary_df = with_partition_column(
            self.summarize(df), F.coalesce("month", F.lit("undated"))
        )
        self.storage.overwrite(
            summary_df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, PARTITION_COLUMN
            )
        )

    def read(self) -> DataFrame:
        return self.storage.read()
