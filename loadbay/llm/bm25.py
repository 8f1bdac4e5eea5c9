"""Exact BM25 top-k search: run block-max WAND on each shard using corpus-wide statistics, then merge the results."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.arrays import sizes_to_offsets, run_start_mask
from loadbay.llm.inverted_index import tokenize_texts, stored
from loadbay.llm.runtime import count_blocks, select_id_and_text, ship_package
from loadbay.llm.wand import ScoringStats, ShardSearcher, TopK
from loadbay.session import materialize

QUERY_BLOCK_BYTES = 24 << 20
HIT_BYTES = 32
TASKS_PER_CORE = 2


def search_bm25(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = QUERY_BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each query's top ``k`` documents from a ``build_index`` index: ``query_id``, ``rank``, ``doc_id``, ``score``.

    A query is treated as the set of distinct terms in its text. Each term found in a document contributes
    ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``. Ranks
    start at 1 and ties go to the smaller document ID. A query that is also in the index matches itself.

    The index is never shuffled. Queries are broadcast in blocks of about ``block_bytes``. Each task searches multiple
    shards and reuses its score thresholds across them, so at most ``k`` rows per query and task are shuffled.

    Documents that share no term with a query are not returned, so a null or empty query produces no rows. Duplicate
    query rows are deduplicated, and null query IDs are preserved.
    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(index_df.sparkSession)
    num_partitions = (
        TASKS_PER_CORE * index_df.sparkSession.sparkContext.defaultParallelism
    )
    coalesced_index_df = index_df.coalesce(num_partitions)
    doc_count, term_total = index_df.agg(
        F.sum("doc_count"), F.sum("term_total")
    ).first()
    mean_length = term_total / doc_count if term_total else 1.0

    texts_df = (
        select_id_and_text(queries_df, id_column, text_column)
        .distinct()
        .coalesce(num_partitions)
    )
    terms = F.arrow_udf(_distinct_terms, "array<string>")("text")
    tokenized_df = materialize(
        texts_df.select(
            "doc_id", F.xxhash64("doc_id", "text").alias("draw"), terms.alias("terms")
        )
    )
    num_blocks = count_blocks(
        tokenized_df,
        F.octet_length(F.array_join("terms", " ")) + k * HIT_BYTES,
        block_bytes,
    )
    result_dfs = []
    for block_id in range(num_blocks):
        block = (
            tokenized_df.where(F.pmod("draw", F.lit(num_blocks)) == block_id)
            .select("doc_id", "terms")
            .toArrow()
        )
        encoded_terms = (
            pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
        )
        doc_freqs = _document_frequencies(coalesced_index_df, encoded_terms.dictionary)
        desc_freq_order = np.argsort(-doc_freqs, kind="stable")
        idf = np.log1p(((doc_count or 0) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        scoring_stats = ScoringStats(
            encoded_terms.dictionary.take(desc_freq_order),
            idf[desc_freq_order],
            mean_length,
            k1,
            b,
        )
        term_ids = np.argsort(desc_freq_order).astype(np.int32)[
            encoded_terms.indices.to_numpy()
        ]
        offsets = sizes_to_offsets(pc.list_value_length(block["terms"]).to_numpy())
        query_terms = [
            np.sort(term_ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        result_dfs.append(
            _search_query_block(
                coalesced_index_df,
                scoring_stats,
                block["doc_id"].combine_chunks(),
                query_terms,
                k,
                num_partitions,
            )
        )
    return reduce(DataFrame.union, result_dfs)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    vocabulary, term_ids, lengths = tokenize_texts(texts)
    doc_term_pairs = np.sort(np.repeat(np.arange(len(texts)), lengths) << 32 | term_ids)
    doc_term_pairs = doc_term_pairs[run_start_mask(doc_term_pairs)]
    offsets = sizes_to_offsets(
        np.bincount(doc_term_pairs >> 32, minlength=len(texts))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, vocabulary.take(doc_term_pairs.astype(np.int32))
    )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _document_frequencies(index_df: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return each term's document frequency across all shards."""
    terms_broadcast = index_df.sparkSession.sparkContext.broadcast(terms)

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(terms_broadcast.value) + 1, np.int64)
        for shard in _iter_shards(batches):
            term_ids = (
                pc.index_in(shard["terms"][0].values, terms_broadcast.value)
                .fill_null(-1)
                .to_numpy()
            )
            doc_counts[term_ids] += stored(shard, "list_sizes", "<u4")
        matched_term_ids = np.flatnonzero(doc_counts[:-1])
        yield pa.record_batch(
            {"term": matched_term_ids, "documents": doc_counts[matched_term_ids]}
        )

    partial_counts_df = index_df.select("terms", "list_sizes").mapInArrow(
        count_documents, "term bigint, documents bigint"
    )
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    terms_broadcast.destroy()
    doc_freqs = np.zeros(len(terms), np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return doc_freqs


def _search_query_block(
    index_df: DataFrame,
    scoring_stats: ScoringStats,
    query_ids: pa.Array,
    query_terms: list,
    k: int,
    num_partitions: int,
) -> DataFrame:
    queries_broadcast = index_df.sparkSession.sparkContext.broadcast(
        (scoring_stats, query_ids, query_terms)
    )
    hits_df = index_df.mapInArrow(
        lambda batches: _search_shards(batches, *queries_broadcast.value, k),
        "query_no bigint, query_id bigint, doc_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy(F.desc("score"), "doc_id")
    )
    top_k_df = hits_df.select("query_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )
    result_df = materialize(top_k_df.coalesce(num_partitions))
    queries_broadcast.unpersist()
    return result_df


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    scoring_stats: ScoringStats,
    query_ids: pa.Array,
    query_terms: list,
    k: int,
) -> Iterator[pa.RecordBatch]:
    results = [TopK(k) for _ in query_terms]
    for shard in _iter_shards(batches):
        searcher = ShardSearcher(shard, scoring_stats)
        for term_ids, top_k in zip(query_terms, results):
            searcher.search(term_ids, top_k)
        del searcher
    if results:
        query_indices = np.repeat(
            np.arange(len(results)), [len(top_k.ids) for top_k in results]
        )
        doc_ids = np.concatenate([top_k.ids for top_k in results])
        scores = np.concatenate([top_k.scores for top_k in results])
        hit_query_ids = query_ids.take(query_indices)
        yield pa.record_batch(
            {
                "query_no": query_indices,
                "query_id": hit_query_ids,
                "doc_id": doc_ids,
                "score": scores,
            }
        )
