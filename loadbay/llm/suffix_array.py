"""Find long token sequences that repeat across pages using a suffix array."""

import numpy as np

from loadbay.llm.arrays import run_start_mask


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling. Each pass sorts only remaining ties."""
    num_tokens = len(tokens)
    order = np.arange(num_tokens)
    tied_positions = np.arange(num_tokens)
    rank = np.zeros(num_tokens + 1, np.int64)
    suffixes = np.arange(num_tokens)
    keys = tokens
    prefix_length = 1
    while len(suffixes):
        key_order = np.argsort(keys)
        order[tied_positions] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = 1 + np.maximum.accumulate(tied_positions * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        suffixes = suffixes[is_tied]
        tied_positions = tied_positions[is_tied]
        keys = (
            rank[suffixes] * (num_tokens + 1)
            + rank[np.minimum(suffixes + prefix_length, num_tokens)]
        )
        prefix_length *= 2
    return order


class RepeatedSubstrings:
    """An index of all substrings of at least ``min_run`` non-negative tokens that occur more than once.

    Suffixes with a common prefix are adjacent in the suffix array, so each repeated substring maps to an interval.
    """

    def __init__(self, tokens: np.ndarray, min_run: int):
        self._count, self._min_run = len(tokens), min_run
        order = suffix_array(tokens)
        padded = np.concatenate([tokens, -1 - np.arange(min_run)])
        matches = np.arange(1, len(tokens))
        for offset in range(min_run):
            matches = matches[
                padded[order[matches] + offset] == padded[order[matches - 1] + offset]
            ]
        matches_previous = np.zeros(len(tokens) + 1, bool)
        matches_previous[matches] = True
        in_interval = matches_previous[:-1] | matches_previous[1:]
        self._starts = order[in_interval]
        self._intervals = np.cumsum(~matches_previous[:-1][in_interval])

    def spread(self, page_ids: np.ndarray) -> np.ndarray:
        """Return, for each token, the highest distinct page count of any repeated substring that covers it.

        ``page_ids`` holds each token's page; negative ids are ignored.
        """
        start_pages = page_ids[self._starts]
        stride = int(page_ids.max(initial=0)) + 1
        pair_keys = np.sort((self._intervals * stride + start_pages)[start_pages >= 0])
        page_counts = np.bincount(
            pair_keys[run_start_mask(pair_keys)] // stride,
            minlength=len(self._starts) + 1,
        )
        counts_by_start = np.zeros(self._count, np.int32)
        counts_by_start[self._starts] = page_counts[self._intervals]
        max_counts = counts_by_start.copy()
        for offset in range(1, self._min_run):
            np.maximum(
                max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
            )
        return max_counts
