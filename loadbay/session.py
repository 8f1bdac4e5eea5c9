"""Spark session helpers and the shared storage that protects intermediate results from executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_LOCAL_ROWS = 10_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Without this, the checkpoints of a long-running stream would fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs reuse the same few query plans, so keep their generated code cached across runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column makes planning a wide layout several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "loadbay", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Return a session for running loads. The library works with any other session as well."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the setting, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadbay-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/loadbay-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_or_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is usually small, such as one row per file or month.

    It is collected into a local relation if it has at most ``MAX_LOCAL_ROWS`` rows, and checkpointed otherwise.
    """
    rows = df.limit(MAX_LOCAL_ROWS + 1).collect()
    if len(rows) > MAX_LOCAL_ROWS:
        return materialize(df)
    return local_frame(df.sparkSession, rows, df.schema)


def run_in_parallel(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply ``func`` to independent items in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@dataclass
class _ConfOverride:
    value: int | str
    before: str | None
    holders: int = 0


_conf_overrides: dict[tuple, _ConfOverride] = {}
_conf_override_released = threading.Condition()


@contextmanager
def held_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Override a session setting for the duration of a block, then restore its previous value.

    Threads that request the same value run concurrently. One that requests a different value blocks until they finish.
    """
    key = spark._jsparkSession, name
    with _conf_override_released:
        _conf_override_released.wait_for(
            lambda: key not in _conf_overrides or _conf_overrides[key].value == value
        )
        override = _conf_overrides.get(key) or _ConfOverride(
            value, spark.conf.get(name, None)
        )
        spark.conf.set(name, value)
        _conf_overrides[key] = override
        override.holders += 1
    try:
        yield
    finally:
        with _conf_override_released:
            override.holders -= 1
            if not override.holders:
                del _conf_overrides[key]
                _conf_override_released.notify_all()
                if override.before is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, override.before)
