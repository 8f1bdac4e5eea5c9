"""A folder of Parquet tables holding a complete ingestion environment: jobs, landing zone, sales, logs and archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.sources.storage import MAX_FILE_AGE
from loadbay.sources.table_landing import TableLanding
from loadbay.specs.job import FIXED_WIDTH, Job
from loadbay.specs.sales import SALES

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "load_jobs": (
        "table_name string, job_kind string, catalog_name string, database_name string, "
        "raw_file_folder string, input_path string, layout_path string"
    ),
    "landing_files": "file_id bigint, object_key string, modified_at timestamp_ntz, content_tag string",
    "layout_fields": "layout_path string, line_no bigint, start_pos string, end_pos string, field_name string",
    "fixed_lines": LINES_SCHEMA,
    "extract_lines": LINES_SCHEMA,
    "member_trans": SALES.ddl,
    "staged_trans": SALES.ddl,
    "run_logs": "log_key string, modified_at timestamp_ntz, message string",
    "archive_files": "archive_key string, size_bytes bigint, modified_at timestamp_ntz, content_tag string",
}

TABLE_CONF_PREFIX = "spark.loadbay.table."

# Micro-batch size limit, so that a stream backfilling a huge table checkpoints its progress regularly.
BATCH_BYTES = 2**40


class Dataset:
    """Reads the tables in ``SCHEMAS``, each stored at ``<folder>/<name>.parquet`` as a file or a folder of files.

    Set ``spark.loadbay.table.<name>`` to read a catalog table instead, which avoids having to copy it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if catalog_table := self.spark.conf.get(TABLE_CONF_PREFIX + name, None):
            return self.spark.read.table(catalog_table).to(
                StructType.fromDDL(SCHEMAS[name])
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read a table as a stream. The braces turn its path into a glob, which can also match a single file."""
        reader = self.spark.readStream.options(
            maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
        )
        if catalog_table := self.spark.conf.get(TABLE_CONF_PREFIX + name, None):
            return reader.table(catalog_table).to(StructType.fromDDL(SCHEMAS[name]))
        return reader.schema(SCHEMAS[name]).parquet(self.path(f"{{{name}}}"))

    def jobs(self, job_kind: str) -> list[Job]:
        """Return the configured jobs of the given kind."""
        jobs_df = self.table("load_jobs")
        return [
            Job(**row.asDict())
            for row in jobs_df.where(jobs_df.job_kind == job_kind).collect()
        ]

    def landing(self, job_kind: str) -> TableLanding:
        """Return the landing zone for jobs of the given kind."""
        if job_kind == FIXED_WIDTH:
            return TableLanding(
                self.table("landing_files"),
                self.table("fixed_lines"),
                self.table("layout_fields"),
            )
        return TableLanding(self.table("landing_files"), self.table("extract_lines"))
