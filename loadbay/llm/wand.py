"""Block-max WAND over one shard of an inverted index, vectorized with arrays instead of per-list cursors.

As in WAND, a query's posting lists are split into lead lists and a tail whose combined maximum scores cannot reach
the current k-th best score. Only lead lists are read, so documents that occur only in the tail are skipped. A document
becomes a pivot if its lead score plus the tail's block maxima reaches the threshold (Ding and Suel, 2011).
The tail is scored only for pivots, highest upper bound first, and the threshold rises as they are scored.

Every term score is rounded to a multiple of 2**-32. This makes sums exact in any order, so results and ties are
independent of sharding and pruning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.arrays import sizes_to_offsets
from loadbay.llm.inverted_index import stored

SCORE_UNIT = 2.0**-32
BLOCK_DOCS = 16
PIVOTS_PER_STEP = 64

# Maximum cells in the document-term score table for the most frequent terms, which gives random access to tail scores.
SKIP_TABLE_CELLS = 4 << 20

# Limit the tail to a fraction of the threshold; otherwise most documents would become pivots for long queries.
TAIL_SHARE = 0.7


@dataclass(frozen=True)
class ScoringStats:
    """Query ``terms``, most frequent first, with the corpus-wide statistics and BM25 parameters used to score them."""

    terms: pa.Array
    idf: np.ndarray
    mean_length: float
    k1: float
    b: float


class TopK:
    """The running top-k documents for one query. Ties go to the smaller id."""

    __slots__ = ("k", "ids", "scores", "threshold")

    def __init__(self, k: int):
        self.k = k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.threshold = 0.0

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if scores.max() < self.threshold:
            return
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            self.threshold = max(self.threshold, float(self.scores[-1]))


class ShardSearcher:
    """Searches one shard using precomputed scores. ``postings_read`` and ``pivots_scored`` count unpruned work."""

    def __init__(self, shard: pa.RecordBatch, stats: ScoringStats):
        self.postings_read = self.pivots_scored = 0
        self._doc_ids = stored(shard, "doc_ids", "<i8")
        self._slots = -(-len(self._doc_ids) // BLOCK_DOCS) * BLOCK_DOCS
        sizes = stored(shard, "list_sizes", "<u4")
        offsets = sizes_to_offsets(sizes)
        term_ids = (
            pc.index_in(shard["terms"][0].values, stats.terms).fill_null(-1).to_numpy()
        )
        queried_lists = np.flatnonzero(term_ids >= 0)
        self._spans = np.zeros((len(stats.terms), 2), np.int64)
        self._spans[term_ids[queried_lists]] = np.stack(
            [offsets[queried_lists], offsets[queried_lists + 1]], axis=1
        )

        docs = stored(shard, "postings", "<u2")
        frequencies = stored(shard, "frequencies", "<u4")
        relative_lengths = stored(shard, "doc_lengths", "<u4") / stats.mean_length
        weights = (stats.k1 * (1 - stats.b + stats.b * relative_lengths))[docs]
        weights += frequencies
        np.divide(frequencies, weights, out=weights)
        weights *= np.repeat(
            np.append(stats.idf, 0)[term_ids] * (stats.k1 + 1) / SCORE_UNIT, sizes
        )
        np.ceil(weights, out=weights)
        weights *= SCORE_UNIT
        self._docs = memoryview(docs)
        self._weights = memoryview(weights)

        self._common = min(len(stats.terms), SKIP_TABLE_CELLS // self._slots)
        self._skip_table = np.zeros((self._slots, self._common))
        for term_id, (start, end) in enumerate(self._spans[: self._common].tolist()):
            if end:
                self._skip_table[docs[start:end], term_id] = weights[start:end]
        blocks = self._skip_table.reshape(
            self._slots // BLOCK_DOCS, BLOCK_DOCS, self._common
        )
        self._block_max = blocks.max(axis=1).T.copy()
        self._list_max = self._block_max.max(axis=1)

    def search(self, term_ids: np.ndarray, top_k: TopK) -> None:
        """Update ``top_k`` with all qualifying documents in this shard. ``term_ids`` must be in ascending order."""
        common_terms = term_ids[: term_ids.searchsorted(self._common)]
        if not top_k.threshold:
            top_k.threshold = self._first_threshold(
                term_ids, common_terms[: len(term_ids) // 2], top_k.k
            )
        tail_terms = common_terms[
            : self._list_max[common_terms]
            .cumsum()
            .searchsorted(TAIL_SHARE * top_k.threshold)
        ]
        lead_scores = self._read(term_ids[len(tail_terms) :])
        upper_bounds = lead_scores + self._block_max[tail_terms].sum(axis=0).repeat(
            BLOCK_DOCS
        )
        pivots = np.flatnonzero(upper_bounds >= max(top_k.threshold, SCORE_UNIT))
        batch_size = PIVOTS_PER_STEP
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            top_k.offer(
                self._doc_ids[batch],
                lead_scores[batch] + self._advance(tail_terms, batch),
            )
            pivots = pivots[upper_bounds[pivots] >= top_k.threshold]
            batch_size = 4 * batch_size

    def _first_threshold(
        self, term_ids: np.ndarray, tail_terms: np.ndarray, k: int
    ) -> float:
        """Return an initial threshold: the lowest full score of the ``k`` documents ranked highest by rarer terms."""
        if k >= self._slots:
            return 0.0
        lead_scores = self._read(term_ids[len(tail_terms) :])
        candidates = np.argpartition(-lead_scores, k)[:k]
        return float(
            (lead_scores[candidates] + self._advance(tail_terms, candidates)).min()
        )

    def _read(self, lead_terms: np.ndarray) -> np.ndarray:
        spans = list(map(slice, *self._spans[lead_terms].T.tolist()))
        docs = np.frombuffer(b"".join(map(self._docs.__getitem__, spans)), "<u2")
        self.postings_read += len(docs)
        return np.bincount(
            docs,
            np.frombuffer(b"".join(map(self._weights.__getitem__, spans))),
            self._slots,
        )

    def _advance(self, tail_terms: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        self.pivots_scored += len(pivots)
        return self._skip_table.take(pivots[:, None] * self._common + tail_terms).sum(
            axis=1
        )
