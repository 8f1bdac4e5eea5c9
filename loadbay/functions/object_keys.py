"""Log message formats and helpers to build and parse object keys for run logs and archived files."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import sanitize_name

# Monitoring depends on this log folder and these message formats.
LOG_FOLDER = "glue_logs/"
SUCCESS_MESSAGE = "Job completed successfully"
SKIPPED_PREFIX = "SKIPPED: "
FAILED_PREFIX = "Job failed: "

# In both patterns, group 1 is the table name and groups 2 to 7 are the timestamp components.
LOG_KEY_PATTERN = rf"{LOG_FOLDER}([A-Za-z0-9_]+)_(?!0000)(\d{{4}})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.txt"
ARCHIVE_KEY_PATTERN = (
    r".*?_archive/([^/]++)/\1_(?!0000)(\d{4})-(\d\d)-(\d\d)_(\d\d)-(\d\d)-(\d\d)_[^/]++"
)


def log_key(table_name: str, run_at: datetime) -> str:
    """Build the log object key for a run at the given UTC time."""
    return f"{LOG_FOLDER}{sanitize_name(table_name)}_{run_at:%Y%m%d_%H%M%S}.txt"


def archive_folder(root: str, table_name: str) -> str:
    """Return the archive folder for a table."""
    return f"{root}_archive/{table_name}/"


def archive_key(root: str, table_name: str, loaded_at: datetime, name: str) -> str:
    """Build the archive key for a file loaded at the given UTC time."""
    return f"{archive_folder(root, table_name)}{table_name}_{loaded_at:%Y-%m-%d_%H-%M-%S}_{name}"


def parse_log_key(key: Column) -> dict[str, Column]:
    """Extract ``table_name`` and ``run_at`` from a :func:`log_key`. ``run_at`` is null for non-matching keys."""
    basename = F.substring(key, len(LOG_FOLDER) + 1, F.length(key))
    return {
        "table_name": F.left(
            basename, F.length(basename) - len("_yyyyMMdd_HHmmss.txt")
        ),
        "run_at": _parse_key_timestamp(key, LOG_KEY_PATTERN),
    }


def parse_archive_key(key: Column) -> dict[str, Column]:
    """Extract ``table_name``, ``archived_at`` and ``file_name`` from an :func:`archive_key`.

    ``archived_at`` is null for non-matching keys.
    """
    table_name = F.substring_index(F.substring_index(key, "/", -2), "/", 1)
    return {
        "table_name": table_name,
        "archived_at": _parse_key_timestamp(key, ARCHIVE_KEY_PATTERN),
        "file_name": F.substr(
            file_name(key), F.length(table_name) + len("_yyyy-MM-dd_HH-mm-ss_") + 1
        ),
    }


def file_name(object_key: Column) -> Column:
    """Return the part of an object key after the last slash."""
    return F.substring_index(object_key, "/", -1)


def _parse_key_timestamp(key: Column, pattern: str) -> Column:
    """Validate a key and extract its timestamp in a single regex match.

    Invalid keys match the second alternative, which has no capture groups, so the cast returns null.
    """
    return F.regexp_replace(
        key, rf"(?s)\A(?:{pattern}\z|.*)", "$2-$3-$4 $5:$6:$7"
    ).try_cast("timestamp_ntz")
