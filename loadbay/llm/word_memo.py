"""A bounded cache of per-word results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

MAX_CACHED_WORDS = 1_000_000


class WordCache:
    """Memoizes ``compute`` per word. Entries are stored in arrays, which use a fifth of the memory of a dict.

    When over capacity, it evicts all but the current batch and the earliest ``capacity // 2`` entries, which tend to
    include the most frequent words.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def of(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_results = self._compute(
            dict_array.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        results = pa.concat_arrays(
            [self._results, pa.array(new_results, self._results.type)]
        )
        indices = dict_array.indices[num_cached:]
        self._words, self._results = dict_array.dictionary, results
        if len(results) > self._capacity:
            keep_mask = np.arange(len(results)) < self._capacity // 2
            keep_mask[indices.to_numpy()] = True
            self._words, self._results = self._words.filter(keep_mask), results.filter(
                keep_mask
            )
        return results.take(indices)
