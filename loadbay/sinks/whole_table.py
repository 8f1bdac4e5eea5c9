"""Full table refreshes that replace both data and schema."""

import re

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import LoadError
from loadbay.functions.text import sql_literal
from loadbay.sinks.catalogs import (
    SESSION_CATALOG,
    is_transactional,
    get_session_table_format,
    get_table_details,
)
from loadbay.sinks.warehouse import auxiliary_table_name

# Table comment that marks a working table as safe for a later run to drop.
WORKING_TABLE_COMMENT = "Working table of loadbay. The next load discards it."


def rebuild_working_table(rows: DataFrame, name: str) -> DataFrame:
    """Drop a working table and its data, recreate it from ``rows`` and return the stored table.

    A Parquet table is registered before its first file is written, so the next rebuild cleans up after a killed run.
    Raises if the existing table is not a working table. Use :func:`full_refresh` for tables that have readers.
    """
    spark = rows.sparkSession
    drop_working_table(spark, name)
    if is_transactional(spark, name):
        rows.writeTo(name).tableProperty("comment", WORKING_TABLE_COMMENT).create()
    else:
        spark.catalog.createTable(
            name,
            source="parquet",
            schema=rows.schema,
            description=WORKING_TABLE_COMMENT,
        )
        rows.write.insertInto(name)
    return spark.table(name)


def full_refresh(rows: DataFrame, name: str) -> DataFrame:
    """Replace the contents of ``name`` without exposing partial data, and return the stored table.

    A transactional catalog supports this natively. Parquet tables cannot be replaced atomically, so a new ``name`` is
    created as a view over one of two tables: the inactive one is rebuilt before the view is switched to it. A run that
    fails before the switch does not affect readers, and in-flight queries can finish on the old data.

    An externally created non-transactional table stays a table. Its replacement is written first and then swapped in,
    so it is unavailable between the two renames. The old data stays in ``<name>__previous`` until the next refresh.
    """
    spark = rows.sparkSession
    if is_transactional(spark, name):
        table_format = get_session_table_format(spark, name)
        (
            rows.writeTo(name).using(table_format)
            if table_format
            else rows.writeTo(name)
        ).createOrReplace()
        return spark.table(name)
    exists = spark.catalog.tableExists(name) or _restore_previous(spark, name)
    details = get_table_details(spark, name) if exists else {}
    if exists and "View Text" not in details:
        _write_and_swap(rows, name, details.get("Comment", ""))
    else:
        inactive_table = auxiliary_table_name(
            name,
            "b" if details.get("View Text", "").rstrip("`").endswith("__a") else "a",
        )
        rebuild_working_table(rows, inactive_table)
        spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {name} AS SELECT * FROM {inactive_table}"
        )
    return spark.table(name)


def drop_working_table(spark: SparkSession, name: str) -> None:
    """Drop a working table and its data, if it exists. Raise if the table is not a working table."""
    if spark.catalog.tableExists(name):
        if not _is_working_table(spark, name):
            raise LoadError(f"{name} is not a working table of a load; rename it")
        spark.sql(f"DROP TABLE {name} PURGE")


def _is_working_table(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).description == WORKING_TABLE_COMMENT


def _write_and_swap(rows: DataFrame, name: str, comment: str) -> None:
    spark = rows.sparkSession
    next_table = auxiliary_table_name(name, "next")
    previous_table = auxiliary_table_name(name, "previous")
    rebuild_working_table(rows, next_table)
    drop_working_table(spark, previous_table)
    _set_table_comment(spark, name, WORKING_TABLE_COMMENT)
    _rename(spark, name, previous_table)
    _rename(spark, next_table, name)
    _set_table_comment(spark, name, "" if comment == WORKING_TABLE_COMMENT else comment)


def _restore_previous(spark: SparkSession, name: str) -> bool:
    """Restore the previous table if a refresh was interrupted between the renames. Return whether it was restored."""
    previous_table = auxiliary_table_name(name, "previous")
    if was_interrupted := spark.catalog.tableExists(
        previous_table
    ) and _is_working_table(spark, previous_table):
        _rename(spark, previous_table, name)
    return was_interrupted


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    without_catalog = re.sub(rf"^`?{SESSION_CATALOG}`?\.", "", new_name)
    spark.sql(f"ALTER TABLE {name} RENAME TO {without_catalog}")


def _set_table_comment(spark: SparkSession, name: str, comment: str) -> None:
    spark.sql(f"COMMENT ON TABLE {name} IS {sql_literal(comment)}")
