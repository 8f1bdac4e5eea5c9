"""Catalog capability checks and table metadata lookups.

Spark's session catalog stores plain Parquet tables, which support neither row-level deletes nor atomic replacement.
A catalog plugin registered under ``spark.sql.catalog.<name>``, such as Apache Iceberg's, is assumed to be
*transactional*: it chooses the table format, and each replace, overwrite or delete is a single commit. A table format
may also extend the session catalog. Tables in that format are then transactional, while plain tables are not.
"""

import re
from itertools import dropwhile

from pyspark.sql import SparkSession

SESSION_CATALOG = "spark_catalog"

# Providers whose tables are plain directories of files.
NON_TRANSACTIONAL_PROVIDERS = (
    "avro",
    "csv",
    "hive",
    "json",
    "orc",
    "parquet",
    "text",
    "xml",
)


def is_plugin_catalog(spark: SparkSession, catalog: str) -> bool:
    """Return whether ``catalog`` is a registered catalog plugin other than the session catalog."""
    return (
        catalog != SESSION_CATALOG
        and spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None
    )


def is_persistent_catalog(spark: SparkSession, catalog: str) -> bool:
    """Return whether a catalog's tables persist across sessions. The session catalog needs a metastore for this."""
    return (
        is_plugin_catalog(spark, catalog)
        or spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )


def is_transactional(spark: SparkSession, table_name: str) -> bool:
    """Return whether a catalog plugin manages the table. A name without a catalog resolves to the current one."""
    qualifier = re.match(r"`?([^`.]*)`?\.|", table_name)[1] or ""
    catalogs = (
        ()
        if qualifier == SESSION_CATALOG
        else (qualifier, spark.catalog.currentCatalog())
    )
    return (
        any(is_plugin_catalog(spark, catalog) for catalog in catalogs)
        or get_session_table_format(spark, table_name) is not None
    )


def get_session_table_format(spark: SparkSession, table_name: str) -> str | None:
    """Return an existing table's format if it is transactional and the session catalog is extended, else ``None``."""
    has_extension = spark.conf.get(
        f"spark.sql.catalog.{SESSION_CATALOG}", None
    ) not in (None, "builtin")
    provider = (
        get_table_details(spark, table_name).get("Provider")
        if has_extension and spark.catalog.tableExists(table_name)
        else None
    )
    return (
        provider
        if provider and provider.lower() not in NON_TRANSACTIONAL_PROVIDERS
        else None
    )


def get_table_details(spark: SparkSession, table_name: str) -> dict[str, str]:
    """Return the catalog metadata of a table or view, such as its ``Provider``, ``Comment`` or ``View Text``."""
    entries = [
        (row.col_name, row.data_type)
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    ]
    return dict(
        dropwhile(lambda entry: entry[0] != "# Detailed Table Information", entries)
    )


def get_partition_columns(spark: SparkSession, table_name: str) -> list[str]:
    """Return a table's identity partition columns."""
    col_names = [
        row.col_name for row in spark.sql(f"DESCRIBE TABLE {table_name}").collect()
    ]
    return (
        col_names[col_names.index("# col_name") + 1 :]
        if "# col_name" in col_names
        else []
    )
