"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_projection_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Add an optimizer barrier so that downstream steps reuse the computed values of ``cols`` (default: all columns).

    Spark inlines a projection's expressions into subsequent filters and lambdas, repeating a column's parsing for
    every reference. It does not inline across a generator. A generator over all columns also starts a new method in
    the generated code, which keeps a wide stage below the JVM's method size limit for JIT compilation.
    """
    if not cols:
        return df.select(F.inline(F.array(F.struct("*"))))
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*cols)))).select(df.columns)
