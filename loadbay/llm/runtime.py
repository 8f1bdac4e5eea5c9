"""Helpers for operators that run NumPy and Arrow code inside Spark tasks."""

import io
import math
import os
import threading
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import column
from loadbay.session import new_scratch_folder
from loadbay.sources.storage import Bucket

NARROW_ROWS_PER_TASK = 100_000

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors via the shared scratch folder, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        scratch_folder = Bucket(spark, new_scratch_folder(spark))
        zip_name = f"{package_dir.name}-tasks.zip"
        scratch_folder.create(zip_name, zip_buffer.getvalue())
        sc.addPyFile(scratch_folder.path(zip_name))
        _shipped_app_ids.add(sc.applicationId)


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty(column_name: str) -> Column:
    """Sanitise a text column for Python: replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(column_name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and a non-null ``text``."""
    return docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def count_blocks(df: DataFrame, row_size: Column, block_size: int) -> int:
    """Return the number of blocks of about ``block_size`` needed to hold the rows, with a minimum of one."""
    return max(1, math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / block_size))


def estimate_task_count(
    spark: SparkSession, total_size: int, size_per_task: int = NARROW_ROWS_PER_TASK
) -> int:
    """Estimate the task count for a size in rows or bytes, with the default parallelism as a minimum.

    The session's shuffle partition count is sized for its largest table and would produce tiny files for a small one.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )
