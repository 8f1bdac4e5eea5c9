"""A hash-prefix forest (LSH Forest; Bawa, Condie and Ganesan, 2005) over the vectors of one shard."""

from collections.abc import Iterator

import numpy as np

from loadbay.llm.arrays import concat_ranges

TREE_BITS, HASH_BITS, ROW_BITS = 9, 32, 22
MAX_TREES = (1 << TREE_BITS) - 1
VECTORS_PER_STEP = 512
BUDGET_GROWTH = 1.2


class PrefixForest:
    """An LSH index that stores each tree as sorted hashes, so rows with a common prefix form a contiguous range.

    Each hash bit records a vector's side of a random hyperplane through the shard's centroid. All trees share one
    array, whose entries pack the tree index, hash and row index.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        if not 1 <= trees <= MAX_TREES or len(vectors) > 1 << ROW_BITS:
            raise ValueError(
                f"a forest has 1 to {MAX_TREES} trees over at most {1 << ROW_BITS} vectors"
            )
        self._vectors = vectors
        self._centre = vectors.mean(axis=0)
        self._planes = _planes(
            vectors.shape[1], trees * HASH_BITS, np.random.default_rng(seed)
        )
        self._tree_tags = np.arange(trees) << HASH_BITS + ROW_BITS
        entries = np.empty((len(vectors), trees), np.int64)
        for offset in range(0, len(vectors), VECTORS_PER_STEP):
            entries[offset : offset + VECTORS_PER_STEP] = self._strings(
                vectors[offset : offset + VECTORS_PER_STEP]
            )
        entries |= np.arange(len(vectors))[:, None]
        self._entries = entries.ravel()
        self._entries.sort()

    def candidates(self, queries: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows, using the longest prefix that matches ``budget`` entries across trees."""
        for offset in range(0, len(queries), VECTORS_PER_STEP):
            hashes = self._strings(queries[offset : offset + VECTORS_PER_STEP])
            starts, ends = self._subtrees(
                hashes, self._ascend(hashes, self._descend(hashes), budget)
            )
            for start, end in zip(starts, ends):
                is_candidate = np.zeros(len(self._vectors), bool)
                is_candidate[
                    self._entries[concat_ranges(start, end - start)]
                    & (1 << ROW_BITS) - 1
                ] = True
                yield np.flatnonzero(is_candidate)

    def budget_for(self, num_neighbours: int, recall: float, sample_size: int) -> int:
        """Return the smallest candidate budget that reaches the target ``recall`` on a sample of the shard's rows.

        The budget has a lower bound so that it never limits a query to fewer than ``num_neighbours`` other rows.
        """
        budget = len(self._tree_tags) * (num_neighbours + 1)
        if len(self._vectors) <= num_neighbours + 1:
            return budget
        sample_rows = np.unique(
            np.linspace(0, len(self._vectors) - 1, sample_size).astype(int)
        )
        hashes = self._strings(self._vectors[sample_rows])
        centred = self._vectors - self._centre
        squared_norms = np.einsum("ij,ij->i", centred, centred)
        match_depths = []
        for row, row_hashes in zip(sample_rows, hashes):
            distance_scores = squared_norms - 2 * (centred @ centred[row])
            distance_scores[row] = np.inf
            nearest = np.argpartition(distance_scores, num_neighbours)[:num_neighbours]
            match_depths.append(
                _common_prefix(self._strings(self._vectors[nearest]), row_hashes).max(
                    axis=1
                )
            )
        levels = self._descend(hashes)
        while True:
            levels = self._ascend(hashes, levels, budget)
            if np.mean(np.array(match_depths) >= levels[:, None]) >= min(recall, 1):
                return budget
            budget = int(budget * BUDGET_GROWTH) + 1

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        hashes = np.packbits((vectors - self._centre) @ self._planes > 0, axis=1).view(
            ">u4"
        )
        return hashes.astype(np.int64) << ROW_BITS | self._tree_tags

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return each query's longest prefix match length in any tree. The match is adjacent to its insertion point."""
        positions = np.searchsorted(self._entries, hashes)
        adjacent = self._entries.take([positions - 1, positions], mode="clip")
        return _common_prefix(adjacent, hashes).max(axis=(0, 2))

    def _ascend(
        self, hashes: np.ndarray, levels: np.ndarray, budget: int
    ) -> np.ndarray:
        """Shorten each query's prefix in all trees at once until it matches ``budget`` entries or reaches the root."""
        levels = levels.copy()
        pending = np.arange(len(hashes))
        while len(pending):
            starts, ends = self._subtrees(hashes[pending], levels[pending])
            pending = pending[
                ((ends - starts).sum(axis=1) < budget) & (levels[pending] > 0)
            ]
            levels[pending] -= 1
        return levels

    def _subtrees(self, hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
        suffix_bits = (HASH_BITS + ROW_BITS - levels)[:, None]
        prefixes = hashes >> suffix_bits
        return np.searchsorted(
            self._entries, [prefixes << suffix_bits, prefixes + 1 << suffix_bits]
        )


def _common_prefix(entries: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    _, differing_bits = np.frexp((entries ^ hashes) >> ROW_BITS)
    return np.maximum(HASH_BITS - differing_bits, 0).astype(np.int64)


def _planes(dimensions: int, num_planes: int, rng: np.random.Generator) -> np.ndarray:
    """Generate random hyperplane normals, orthogonal within a tree where dimensions allow, to avoid redundant bits."""
    basis_size = min(dimensions, HASH_BITS)
    bases, _ = np.linalg.qr(
        rng.normal(size=(-(-num_planes // basis_size), dimensions, basis_size))
    )
    return np.hstack(bases)[:, :num_planes]
