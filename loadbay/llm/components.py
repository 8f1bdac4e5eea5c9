"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.runtime import ship_package
from loadbay.operators.joins import salted_join
from loadbay.session import materialize

BLOCK_LINKS = 1 << 20


def connected_components(
    adjacency_df: DataFrame, block_links: int = BLOCK_LINKS
) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    Input rows contain a ``node`` and an array of its ``neighbours``. As in the star algorithm of Kiveris et al., two
    steps alternate for a number of iterations logarithmic in the component size: tasks contract blocks of edges into
    stars, then each node is reassigned to the smallest root of its star's centre. Edges are contracted before the first
    shuffle to avoid shuffling every pair in a dense cluster, and the join is salted to handle skew from high-degree
    centres.
    """
    ship_package(adjacency_df.sparkSession)

    def contract_to_stars(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _contract_edges(batches, block_links),
            "node bigint, root bigint",
        )

    # The stars a task produces depend on its row order, so materialize them before any shuffle.
    edges_df = materialize(contract_to_stars(adjacency_df.select("node", "neighbours")))
    num_partitions = max(1, math.ceil(edges_df.count() / block_links))
    while True:
        sorted_edges_df = (
            edges_df.repartition("node")
            .coalesce(num_partitions)
            .sortWithinPartitions("node", "root")
        )
        stars_df = materialize(
            contract_to_stars(
                sorted_edges_df.select("node", F.array("root").alias("neighbours"))
            )
        )
        root_bounds_df = materialize(
            stars_df.select(F.explode(F.array("node", "root")).alias("node"), "root")
            .groupBy("node")
            .agg(F.min("root").alias("smallest"), F.max("root").alias("largest"))
            .coalesce(num_partitions)
        )
        if not root_bounds_df.where(F.col("smallest") != F.col("largest")).count():
            return root_bounds_df.select("node", F.col("smallest").alias("root"))
        centres_df = root_bounds_df.select(F.col("node").alias("root"), "smallest")
        edges_df = salted_join(stars_df, centres_df, ["root"]).select(
            "node", F.col("smallest").alias("root")
        )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], block_links: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        sources = np.repeat(
            batch["node"].to_numpy(), batch["neighbours"].value_lengths().to_numpy()
        )
        targets = batch["neighbours"].flatten().to_numpy()
        for start in range(0, len(sources), block_links):
            edge_buffer.append(
                np.stack(
                    [
                        sources[start : start + block_links],
                        targets[start : start + block_links],
                    ]
                )
            )
            num_buffered += edge_buffer[-1].shape[1]
            if num_buffered >= block_links:
                yield _union_find(np.hstack(edge_buffer))
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _union_find(np.hstack(edge_buffer))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run vectorized union-find: attach each edge's larger root to the smaller, then apply path compression."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    roots = nodes[parents]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
