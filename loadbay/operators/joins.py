"""Many-to-one lookup joins that use broadcasting or salting to handle any data size and key skew."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from loadbay.functions.text import column
from loadbay.session import materialize

BROADCAST_BYTES_KEY = "spark.loadbay.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

KEY_BUCKETS = 4096
SKEWED_BUCKET_FACTOR = 4
FIELD_OVERHEAD_BYTES = 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key; ``how`` is inner, left, left_semi or left_anti.

    The lookup is materialized once and its size estimated. A small lookup is broadcast to avoid shuffling ``df``;
    otherwise a salted shuffle join spreads the hot keys of ``df`` across many tasks.
    """
    lookup = lookup if lookup.isLocal() else materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the ``spark.loadbay.broadcastBytes`` threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    sizes = df.select(reduce(add, map(_estimate_field_bytes, df.schema)).alias("size"))
    if not df.isLocal():
        sizes = sizes.agg(F.sum("size").alias("size"))
    return sum(row.size or 0 for row in sizes.collect()) <= threshold


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted shuffle join in which no single key sends much more than 0.1% of ``df`` to one task.

    Keys are counted in a fixed number of hash buckets. Only skewed buckets are salted, each in proportion to its
    size, so the lookup grows by about 25% at worst. The salt is derived from the input partition ID rather than a
    random value or row order, which keeps task retries deterministic.
    """
    bucket = F.pmod(F.xxhash64(*map(column, join_keys)), F.lit(KEY_BUCKETS)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(
        1, SKEWED_BUCKET_FACTOR * sum(bucket_sizes.values()) / KEY_BUCKETS
    )
    salts_per_bucket = [
        max(1, math.ceil(bucket_sizes.get(i, 0) / skew_threshold))
        for i in range(KEY_BUCKETS)
    ]
    salt_count = F.expr(f"array({', '.join(map(str, salts_per_bucket))})")[bucket]
    salted = df.withColumn("_salt", F.pmod(F.spark_partition_id(), salt_count))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def _estimate_field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        payload_bytes = F.octet_length(F.to_json(value)) * 8
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + FIELD_OVERHEAD_BYTES
