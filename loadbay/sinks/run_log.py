"""Run logs: one small object per run that records its final status."""

import traceback
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import utc_time
from loadbay.functions.object_keys import (
    FAILED_PREFIX,
    LOG_FOLDER,
    SKIPPED_PREFIX,
    SUCCESS_MESSAGE,
    log_key,
)
from loadbay.sources.storage import Bucket


class RunLog:
    """Reads and writes run logs in the log folder. Write methods return the key of the new object."""

    def __init__(self, bucket: Bucket):
        self.bucket = bucket

    def run_time(self, table_name: str, timestamp: datetime | None = None) -> datetime:
        """Return the UTC time identifying a run: the first second from ``timestamp`` (or now) with no log for the table."""
        timestamp = timestamp or datetime.now(UTC)
        timestamp = (
            timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
        ).replace(tzinfo=None, microsecond=0)
        while self.bucket.exists(log_key(table_name, timestamp)):
            timestamp += timedelta(seconds=1)
        return timestamp

    def succeeded(self, table_name: str, timestamp: datetime | None = None) -> str:
        return self._write(table_name, timestamp, SUCCESS_MESSAGE)

    def skipped(
        self, table_name: str, reason: str, timestamp: datetime | None = None
    ) -> str:
        return self._write(table_name, timestamp, SKIPPED_PREFIX + reason)

    def failed(
        self, table_name: str, error: BaseException, timestamp: datetime | None = None
    ) -> str:
        return self._write(
            table_name,
            timestamp,
            "".join([FAILED_PREFIX, f"{error}\n", *traceback.format_exception(error)]),
        )

    def read(self) -> DataFrame:
        """Read the logs as ``log_key``, ``modified_at`` and ``message``, for :mod:`loadbay.operators.run_logs`."""
        paths = (
            [self.bucket.read_path(LOG_FOLDER)]
            if self.bucket.exists(LOG_FOLDER)
            else []
        )
        return self.bucket.spark.read.text(paths, wholetext=True).select(
            F.concat(F.lit(LOG_FOLDER), "_metadata.file_name").alias("log_key"),
            utc_time(F.col("_metadata.file_modification_time")).alias("modified_at"),
            F.col("value").alias("message"),
        )

    def _write(self, table_name: str, timestamp: datetime | None, message: str) -> str:
        while True:
            key = log_key(table_name, self.run_time(table_name, timestamp))
            if self.bucket.create(key, message):
                return key
