"""Test BM25 search against a brute-force reference that scores every document for every query."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from loadbay.llm import queries
from loadbay.llm.bm25 import search_bm25
from loadbay.llm.inverted_index import build_index
from loadbay.llm.wand import ScoringStats, ShardSearcher, TopK
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def count_terms(text: str | None) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def reference_search(doc_rows, query_rows, k) -> list[tuple]:
    docs = [
        (doc_id, count_terms(text)) for doc_id, text in doc_rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.log(1 + (len(docs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    avg_doc_length = sum(terms.total() for _, terms in docs) / len(docs)
    length_norms = [
        1.2 * (0.25 + 0.75 * terms.total() / avg_doc_length) for _, terms in docs
    ]
    hits = []
    for query_id, text in set(query_rows):
        query_terms = count_terms(text).keys()
        scores = [
            (
                -math.fsum(
                    idf[t] * terms[t] * 2.2 / (terms[t] + length_norm)
                    for t in query_terms & terms.keys()
                ),
                doc_id,
            )
            for (doc_id, terms), length_norm in zip(docs, length_norms)
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        hits += [
            (query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        ]
    return hits


def assert_same_hits(actual, expected):
    assert len(actual) == len(expected)
    assert {hit[:3]: hit[3] for hit in actual} == pytest.approx(
        {hit[:3]: hit[3] for hit in expected}, rel=1e-7
    )


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes", "k"), [(10**7, 10**7, 500), (9000, 25_000, 3)]
)
def test_top_k_is_exact_for_edge_cases_regardless_of_sharding(
    spark, shard_bytes, block_bytes, k
):
    rng = random.Random(1)
    rows = [
        (i, prose(i, rng.randint(1, 90), rng.choice(["aa", "bb"]))) for i in range(300)
    ]
    rows += [*EDGE_CASE_ROWS, *((2000 - i, prose(5, 50)) for i in range(100))]
    query_rows = [
        *rows[:300:10],
        *EDGE_CASE_ROWS,
        (3000, "KALO, kalo-mi"),
        (3001, "unheard"),
    ]
    index = build_index(documents(spark, rows, partitions=3), shard_bytes)
    actual = search_bm25(
        index, documents(spark, query_rows), k, block_bytes=block_bytes
    ).collect()
    assert_same_hits(actual, reference_search(rows, query_rows, k))


def test_wand_skips_common_term_postings_and_scores_few_documents(spark):
    rows = [
        (i, "common " + "rare " * (i % 100 == 0) + "filler " * (i % 7))
        for i in range(5000)
    ]
    (shard,) = build_index(documents(spark, rows, partitions=1)).toArrow().to_batches()
    searcher = ShardSearcher(
        shard,
        ScoringStats(
            pa.array(["common", "rare"]), np.array([0.1, 4.6]), 4.0, 1.2, 0.75
        ),
    )
    searcher.search(np.array([0, 1]), top_k := TopK(3))
    assert top_k.ids.tolist() == [0, 700, 1400]
    assert searcher.postings_read <= 100 and searcher.pivots_scored < 20


def test_partition_with_many_small_documents_is_fully_indexed(spark):
    docs_df = spark.range(0, 140_000, 1, 1).selectExpr(
        "id AS doc_id", "if(id % 69999 = 0, 'b', 'a') AS text"
    )
    hits = search_bm25(build_index(docs_df), documents(spark, [(1, "b")])).collect()
    assert sorted(row.doc_id for row in hits) == [0, 69_999, 139_998]


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a"), (2, "")])],
)
def test_returns_no_hits_without_documents_queries_or_terms(spark, rows, asked):
    assert (
        search_bm25(
            build_index(documents(spark, rows)), documents(spark, asked)
        ).collect()
        == []
    )


def test_top_k_on_corpus_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    rows = list(zip(table["doc_id"], table["text"]))
    expected = reference_search(rows, [row for row in rows if row[0] % 50 == 0], 10)
    assert_same_hits(
        queries.bm25_top_documents(spark, str(data_root / "sf0.01")).collect(), expected
    )
