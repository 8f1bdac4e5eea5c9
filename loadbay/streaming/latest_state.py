"""Track the latest record for each key in a stream of fixed-width lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.text import column
from loadbay.operators.fixed_width import parse_fixed_width
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import extract_line_keys
from loadbay.sinks.layered_table import LayeredTable
from loadbay.sources.landing import LandingZone, build_arrivals_df
from loadbay.specs.job import Job
from loadbay.streaming.runner import start_stream

# Source lineage of a row. These columns also form the sort key: the line with the highest value is the latest.
LINEAGE_COLUMNS = ("modified_at", "object_key", "line_no", "file_id")
METADATA_COLUMNS = (*LINEAGE_COLUMNS, "line_count")


def latest_state_table(spark: SparkSession, name: str, key: str) -> LayeredTable:
    """Return a merge-on-read table with one row per ``key``: its latest line's fields and its total ``line_count``."""

    def merge_by_key(df: DataFrame) -> DataFrame:
        data_cols = [
            column(name) for name in df.columns if name not in METADATA_COLUMNS
        ]
        latest = F.max(F.struct(*LINEAGE_COLUMNS, *data_cols)).alias("latest")
        merged_df = df.groupBy(column(key).alias("key_value")).agg(
            latest, F.sum("line_count").alias("line_count")
        )
        return merged_df.select("latest.*", "line_count")

    return LayeredTable(spark, name, merge_by_key)


def upsert_latest(
    lines_df: DataFrame,
    job: Job,
    landing: LandingZone,
    key: str,
    table: LayeredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the lines of a job's files into a :func:`latest_state_table`.

    The table is the only state, so nothing is held in executor memory between micro-batches, and each one writes only
    its own keys. The table is tied to the ``checkpoint``, so restarting the stream from scratch requires a new table.
    """
    layout = landing.read_layout(job.layout_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = build_arrivals_df(batch_df.sparkSession, landing.candidates(job))
        latest_df = (
            extract_line_keys(join_lookup(batch_df, files_df, ["file_id"]), layout, key)
            .groupBy("key_value")
            .agg(
                F.max(F.struct(*LINEAGE_COLUMNS, "line_text")).alias("line"),
                F.count("*").alias("line_count"),
            )
            .select("line.*", "line_count")
        )
        table.add(parse_fixed_width(latest_df, layout, keep=METADATA_COLUMNS), batch_id)

    return start_stream(lines_df, upsert_batch, checkpoint, interval)
