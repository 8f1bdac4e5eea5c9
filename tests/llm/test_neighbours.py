"""Test nearest neighbour recall and distances against brute-force search."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadbay.llm import queries
from loadbay.llm.neighbours import nearest_neighbours
from loadbay.llm.prefix_forest import PrefixForest
from loadbay.session import local_frame
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        local_frame(spark, rows, "vec_id bigint, embedding array<float>")
    )


def compute_recall(rows, vectors: np.ndarray, query_ids: range) -> float:
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(
            vectors.astype(np.float64) - vectors[query_id], axis=1
        )
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*neighbours_by_query[query_id])
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / 10 / len(query_ids)


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(200, 32))[rng.integers(200, size=count)]
        + rng.normal(0, 0.1, (count, 32))
    ) + 50


def test_clustered_vectors_need_few_candidates():
    vectors = clustered(8000)
    forest = PrefixForest(vectors, trees=32, seed=0)
    candidates = list(forest.candidates(vectors[:50], forest.budget_for(10, 0.96, 64)))
    assert all(
        query_id in ids and 10 < len(ids) < 400
        for query_id, ids in enumerate(candidates)
    )


def test_larger_budget_returns_superset_of_candidates():
    vectors = np.random.default_rng(1).normal(size=(2000, 16))
    forest = PrefixForest(vectors, trees=8, seed=0)
    small_set, medium_set, full_set = (
        set(next(forest.candidates(vectors[:1] + 0.01, budget)))
        for budget in (20, 400, 10**6)
    )
    assert {0} <= small_set < medium_set < full_set == set(range(2000))


@pytest.mark.parametrize("shape", ["clustered", "of all lengths", "a third alike"])
def test_recall_holds_across_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(2)
    vectors = clustered(3000) if shape == "clustered" else rng.normal(size=(3000, 32))
    if shape == "of all lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    if shape == "a third alike":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    rows = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id < 1200"), shard_bytes=1_400_000
    ).collect()
    assert compute_recall(rows, vectors, range(1200)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [1.0, -2.0]),
        (9, [1.0, 0.0]),
        (8, [-3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    )
    rows = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, 9, 0.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 2.0),
        (1, 4, 8, 4.0),
    ]


def test_returns_no_neighbours_without_vectors_or_queries(spark):
    vectors_df = embeddings(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(vectors_df, empty_df).collect()
        == nearest_neighbours(empty_df, vectors_df).collect()
        == []
    )


def test_recall_on_corpus(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    rows = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert compute_recall(rows, vectors, range(0, len(vectors), 100)) >= 0.9
