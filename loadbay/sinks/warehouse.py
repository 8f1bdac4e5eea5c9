"""Table name resolution for the session's catalogs."""

import re
import threading

from pyspark.sql import SparkSession

from loadbay.functions.text import fingerprint, sql_literal, quoted, sanitize_name
from loadbay.sinks.catalogs import SESSION_CATALOG, is_plugin_catalog
from loadbay.sources.storage import Bucket
from loadbay.specs.job import Job

PLAIN_IDENTIFIER_PATTERN = r"[a-z0-9]+(_[a-z0-9]+)*"


def identifier(name: str) -> str:
    """Return a metastore-safe identifier. A hash suffix distinguishes names that differ only in case or punctuation."""
    if re.fullmatch(PLAIN_IDENTIFIER_PATTERN, name):
        return name
    return f"{sanitize_name(name).lower().strip('_') or 'x'}__{fingerprint(name)[:8]}"


class Warehouse:
    """Resolves fully qualified table names and creates their databases on first use.

    New databases in the session catalog are stored under ``folder``, or else in the catalog's default location. With a
    database name ``prefix``, all tables stay in the session catalog, so that test runs can use the parameters of
    production jobs without touching their tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, prefix: str = ""
    ):
        self.spark = spark
        self.bucket = Bucket(spark, folder) if folder else None
        self.prefix = prefix
        self._databases: set[str] = set()
        self._lock = threading.Lock()

    def name(
        self, table: str, database: str = "default", catalog: str = SESSION_CATALOG
    ) -> str:
        """Return a table's quoted name. A catalog not configured in the session becomes part of the database name."""
        if not self.prefix and is_plugin_catalog(self.spark, catalog):
            return f"{self._database(catalog, database)}.{quoted(table)}"
        namespace_parts = (
            [database] if catalog == SESSION_CATALOG else [catalog, database]
        )
        namespace = self.prefix + "__".join(map(identifier, namespace_parts))
        location = self.bucket.path(namespace) if self.bucket else None
        return f"{self._database(SESSION_CATALOG, namespace, location)}.{quoted(identifier(table))}"

    def target(self, job: Job) -> str:
        """Return the quoted name of a job's target table."""
        return self.name(job.table_name, job.database_name, job.catalog_name)

    def _database(
        self, catalog: str, database: str, location: str | None = None
    ) -> str:
        """Create the database unless it is known to exist, and return its quoted name."""
        name = f"{quoted(catalog)}.{quoted(database)}"
        with self._lock:
            if name not in self._databases:
                location_clause = (
                    f"LOCATION {sql_literal(location)}" if location else ""
                )
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {name} {location_clause}"
                )
                self._databases.add(name)
        return name


def auxiliary_table_name(name: str, suffix: str) -> str:
    """Return the name of an auxiliary table for ``name``, such as its staging or quarantine table."""
    return f"{name[:-1]}__{suffix}`" if name.endswith("`") else f"{name}__{suffix}"
