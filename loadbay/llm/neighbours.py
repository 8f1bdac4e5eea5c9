"""Approximate nearest neighbour search by Euclidean distance, using one hash-prefix forest per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.text import column
from loadbay.llm.arrays import sizes_to_offsets, concat_ranges
from loadbay.llm.prefix_forest import PrefixForest
from loadbay.llm.runtime import count_blocks, ship_package

SHARD_BYTES = 48 << 20
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    trees: int = 128,
    recall: float = 0.96,
    sample_rows: int = 128,
    shard_bytes: int = SHARD_BYTES,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score``.

    Distances are exact, in double precision. Ties go to the smaller id, and a query never matches its own id. Vectors
    are hash-partitioned by id into shards of ``shard_bytes``, and every shard processes all queries in blocks of that
    size. Each shard tunes its search budget on ``sample_rows`` of its own vectors to reach ``recall`` against brute
    force, so clustered data gets few candidates and uniform data gets many. Identical vectors are indexed once.

    Rows are dropped if their id is null, or their vector is null, empty, zero, or contains a null or non-finite
    component. Queries are only compared with vectors of the same dimension. Duplicate rows count once; rows that share
    only an id count as one item at their minimum distance. If there are fewer than ``k`` candidates, all are returned.
    Other columns are ignored, and no rows are returned if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    valid_vectors, valid_queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    row_bytes = 8 * (F.col("dimensions") + trees)
    num_shards, num_blocks = (
        count_blocks(df, row_bytes, shard_bytes)
        for df in (valid_vectors, valid_queries)
    )

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return RESULT_SCHEMA.empty_table()
        index = _Shard(shard["id"].to_numpy(), _to_matrix(shard), k)
        forest = PrefixForest(index.vectors, trees, seed)
        query_vectors = _to_matrix(query_block)
        candidates = forest.candidates(
            query_vectors, forest.budget_for(k, recall, sample_rows)
        )
        matches = [
            index.nearest(*query)
            for query in zip(query_block["id"].to_numpy(), query_vectors, candidates)
        ]
        table = pa.table(
            [np.concatenate(values) for values in zip(*matches)], schema=RESULT_SCHEMA
        )
        return (
            table.group_by(["query_id", "vec_id"])
            .aggregate([("score", "min")])
            .rename_columns(RESULT_SCHEMA.names)
        )

    group_keys = ("dimensions", "shard", "block")
    left = (
        valid_vectors.withColumn("shard", hash_to_bucket(num_shards))
        .withColumn("block", explode_buckets(num_blocks))
        .groupBy(*group_keys)
    )
    right = (
        valid_queries.withColumn("shard", explode_buckets(num_shards))
        .withColumn("block", hash_to_bucket(num_blocks))
        .groupBy(*group_keys)
    )
    matches = left.cogroup(right).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    top_k = matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
    return top_k.coalesce(
        max(
            num_shards * num_blocks,
            vectors.sparkSession.sparkContext.defaultParallelism,
        )
    )


class _Shard:
    """A shard's deduplicated vectors, each with its ids in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        vector_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
        _, first_indices, vector_indices = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        vector_indices, self._ids = np.unique(np.stack([vector_indices, ids]), axis=1)
        self.vectors, self._k = vectors[first_indices], k
        id_counts = np.bincount(vector_indices)
        self._starts = sizes_to_offsets(id_counts)[:-1]
        # Ties go to the smaller id, so only a vector's first k + 1 ids can be returned (one may be the query's own).
        self._eligible = np.minimum(id_counts, k + 1)

    def nearest(
        self, query_id: int, query_vector: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        differences = self.vectors[candidates]
        differences -= query_vector
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences)).repeat(
            self._eligible[candidates]
        )
        ids = self._ids[
            concat_ranges(self._starts[candidates], self._eligible[candidates])
        ]
        ids, distances = ids[ids != query_id], distances[ids != query_id]
        if len(ids) > self._k:
            within_kth_distance = (
                distances <= np.partition(distances, self._k - 1)[self._k - 1]
            )
            ids = ids[within_kth_distance]
            distances = distances[within_kth_distance]
        top_k = np.lexsort((ids, distances))[: self._k]
        return np.full(len(top_k), query_id), ids[top_k], distances[top_k]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = F.col("vector")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        df.select(
            column(id_column).cast("bigint").alias("id"),
            column(vector_column).alias("vector"),
        )
        .withColumn("dimensions", F.size(vector))
        .where(
            F.col("id").isNotNull()
            & (max_abs > 0)
            & (max_abs < float("inf"))
            & ~F.exists(vector, F.isnull)
        )
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
