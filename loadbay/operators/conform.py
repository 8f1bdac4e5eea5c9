"""Conform raw string columns to the target table schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.csv_fields import field_names
from loadbay.functions.text import column, quoted
from loadbay.functions.values import is_unparseable, try_cast_value
from loadbay.specs.mapping import Mapping


def match_header(records: DataFrame, mapping: Mapping) -> DataFrame:
    """Validate a delimited file's columns, drop spare ones, and rename and reorder the rest to match the table."""
    positions = mapping.locate(records.columns)
    positional_names = field_names(len(records.columns))
    return (
        records.toDF(*positional_names)
        .selectExpr([positional_names[i] for i in positions])
        .toDF(*mapping.sourced_names)
    )


def conform(
    raw_records: DataFrame,
    mapping: Mapping,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Cast string columns to their target types and add unsourced columns as nulls. The ``keep`` columns come first.

    Unparseable values become null; with ``strict`` the first one fails the query instead.
    """
    cast_cols = {
        name: _read(name, data_type, strict)
        for name, data_type in mapping.types.items()
    }
    null_cols = {
        spec.name: F.lit(None).cast(spec.data_type)
        for spec in mapping.columns
        if spec.header is None
    }
    return raw_records.withColumns(cast_cols | null_cols).selectExpr(
        [quoted(name) for name in (*keep, *mapping.names)]
    )


def unparseable_column_names(types: dict[str, str]) -> Column:
    """Return the comma-separated names of a row's unparseable columns, or null if there are none."""
    names = [
        F.when(is_unparseable(column(name), data_type), name)
        for name, data_type in types.items()
    ]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def find_cast_failures(
    raw_records: DataFrame, types: dict[str, str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value that fails to cast, with the ``keep`` columns, ``column_name`` and ``raw_value``."""
    cast_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).alias("raw_value"),
            is_unparseable(column(name), data_type).alias("unreadable"),
        )
        for name, data_type in types.items()
    ]
    return (
        raw_records.select(*keep, F.inline(F.array(*cast_checks)))
        .where("unreadable")
        .drop("unreadable")
    )


def _read(name: str, data_type: str, strict: bool) -> Column:
    raw_value = column(name)
    cast_value = try_cast_value(raw_value, data_type)
    if not strict:
        return cast_value
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} cannot be read as {data_type}: "), raw_value)
    )
    return F.coalesce(cast_value, F.when(raw_value.isNotNull(), cast_error))
