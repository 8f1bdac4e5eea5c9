"""Encode BPE merge priority as a ranking of lattice paths that Viterbi can compare in constant time.

BPE repeatedly merges the highest-scoring adjacent pair, leftmost first. It therefore prefers the path with the
earliest merges, regardless of total score. The best path to a position still extends the best path to an earlier one,
so a Viterbi pass only needs to find the final piece: the longest one whose last merge is applied.

That merge combines a left and a right part. It is applied if the text before the right part, encoded on its own, ends
with the left part at that step. The final piece of that text is then either the left part itself or a piece built
from it by later merges. Pieces are numbered so that all of these fall in one contiguous range.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

NO_RANK = -1


class MergeRule(NamedTuple):
    """Viterbi selection rule for a piece. A path's score is the ``standing`` of its last piece.

    A piece takes precedence over all shorter ones if the best path ending ``right`` characters earlier has a score
    from ``low`` to ``high``. Single characters have no shorter alternative.
    """

    standing: int
    right: int = 0
    low: int = 0
    high: int = 0


class _Merge(NamedTuple):
    """A candidate merge. At each step, the candidate that sorts lowest is applied."""

    cost: float
    start: int
    end: int
    joint: int


def merge_rules(scores: Mapping[str, float]) -> dict[str, MergeRule]:
    """Build a rule for every character in the vocabulary and every piece reachable through merges."""
    traces = {
        piece: merges
        for piece in scores
        if 0 < len(merges := _trace_merges(piece, scores)) == len(piece) - 1
    }
    children = defaultdict(list)
    for piece, merges in traces.items():
        children[piece[merges[-1].joint :]].append(
            (_completion_sort_key(merges, len(piece)), piece)
        )

    preorder: dict[str, int] = {}
    subtree_end: dict[str, int] = {}

    def index_subtree(piece: str) -> None:
        preorder[piece] = len(preorder)
        for _, child in sorted(children.get(piece, ()), reverse=True):
            index_subtree(child)
        subtree_end[piece] = len(preorder) - 1

    rules = {}
    for char in sorted(set("".join(scores))):
        index_subtree(char)
        rules[char] = MergeRule(preorder[char])
    for piece, merges in traces.items():
        left = piece[: merges[-1].joint]
        completion_key = _completion_sort_key(merges, len(left))
        later_ends = [
            subtree_end[child]
            for child_key, child in children.get(left, ())
            if child_key > completion_key
        ]
        rules[piece] = MergeRule(
            preorder[piece],
            len(piece) - len(left),
            preorder[left],
            max(later_ends, default=preorder[left]),
        )
    return rules


def _trace_merges(piece: str, scores: Mapping[str, float]) -> list[_Merge]:
    """Run BPE on a piece's characters and return the merges in the order they are applied."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while candidates := [
        _Merge(-scores[piece[start:end]], start, end, split)
        for start, split, end in zip(boundaries, boundaries[1:], boundaries[2:])
        if piece[start:end] in scores
    ]:
        merges.append(min(candidates))
        boundaries.remove(merges[-1].joint)
    return merges


def _completion_sort_key(
    merges: list[_Merge], origin: int
) -> list[tuple[float, int, int]]:
    """Return a key that sorts pieces of the same text by completion order. Positions are relative to ``origin``.

    Completion order depends on a piece's highest-cost merge, then on the highest-cost merge after that, and so on.
    """
    bottlenecks = []
    for cost, start, end, _ in reversed(merges):
        merge_key = (cost, start - origin, end - origin)
        if not bottlenecks or merge_key > bottlenecks[-1]:
            bottlenecks.append(merge_key)
    return bottlenecks[::-1]
