"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import uuid
from pathlib import Path

import pytest

from loadbay import FolderLanding, Site, Warehouse, build_session
from loadbay.operators.joins import BROADCAST_BYTES_KEY
from tests.edge_data import EDGE_TABLES, write_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def class_folder(tmp_path_factory) -> Path:
    """A directory on the Spark driver's classpath."""
    return tmp_path_factory.mktemp("classes")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, class_folder):
    """A Spark session with a JVM tuned for tiny jobs. Uses a DST time zone to catch time-zone-dependent results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.driver.extraClassPath": str(class_folder),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("loadbay-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory) -> dict[str, str]:
    """Paths to a generated dataset, a handwritten edge-case dataset and an empty dataset."""
    edge_dir = write_dataset(tmp_path_factory.mktemp("edge"), EDGE_TABLES)
    empty_dir = write_dataset(
        tmp_path_factory.mktemp("empty"), {name: [] for name in EDGE_TABLES}
    )
    return {
        "generated": str(data_root / "sf0.001"),
        "edge": edge_dir,
        "empty": empty_dir,
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "tables"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def bucket(tmp_path) -> Path:
    """The root directory of a file-based landing zone."""
    return tmp_path / "data"


@pytest.fixture
def site(spark, warehouse, bucket, tmp_path) -> Site:
    return Site(FolderLanding(spark, str(bucket)), warehouse, str(tmp_path / "logs"))


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcast joins so that every join uses the strategy for large inputs."""
    configure(BROADCAST_BYTES_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
