"""Exact Hamming search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into m parts, each with a threshold of at least -1, and the thresholds sum to ``distance - m + 1``.
Two fingerprints within ``distance`` must then be within the threshold in at least one part. Any such allocation finds
every matching pair, so each fingerprint can use the thresholds that minimise its estimated candidate count.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.runtime import ship_package, estimate_task_count
from loadbay.operators.joins import join_lookup
from loadbay.session import collect_or_checkpoint

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20
CROWDED_MARGIN = 16
HISTOGRAM_KEYS = 2048
MEMBERS_PER_SLICE = 256
FINGERPRINTS_PER_STEP = 1024


@dataclass(frozen=True)
class ProbePlan:
    """The bit positions of each part and a histogram of hot keys. All other keys are assumed to be of average size.

    A key is a fingerprint masked to the bits of one part.
    """

    parts: tuple[tuple[int, ...], ...]
    distance: int
    fingerprints: int
    crowded_keys: np.ndarray
    crowded_sizes: np.ndarray

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate count plus probe cost, indexed by part, threshold (starting at -1) and fingerprint."""
        costs = np.zeros((len(self.parts), self.distance + 2, len(fingerprints)))
        for part_cost, bits, mask in zip(costs, self.parts, _to_bitmasks(self.parts)):
            part_cost += _average_costs(len(bits), self.distance, self.fingerprints)[
                :, None
            ]
            in_part = self.crowded_keys & ~mask == 0
            distances = np.bitwise_count(
                (fingerprints & mask)[:, None] ^ self.crowded_keys[in_part]
            )
            rows, keys = np.nonzero(distances <= self.distance)
            candidate_counts = np.zeros_like(part_cost)
            np.add.at(
                candidate_counts,
                (distances[rows, keys] + 1, rows),
                self.crowded_sizes[in_part][keys],
            )
            part_cost += candidate_counts.cumsum(axis=0)
        return costs

    def probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's probe keys: all keys within its allocated threshold for each part."""
        thresholds = allocate_thresholds(self.costs(fingerprints))
        for part_thresholds, bits, mask in zip(
            thresholds, self.parts, _to_bitmasks(self.parts)
        ):
            for threshold in np.unique(part_thresholds[part_thresholds >= 0]).tolist():
                queries = fingerprints[part_thresholds == threshold]
                flips = _bit_flip_masks(bits, threshold)
                keys = ((queries & mask)[:, None] ^ flips).ravel()
                yield pa.record_batch(
                    {
                        "node": queries.repeat(len(flips)).view(np.int64),
                        "key": keys.view(np.int64),
                    }
                )


def find_hamming_neighbours(
    fingerprints: DataFrame,
    distance: int,
    num_parts: int | None = None,
    slice_members: int = MEMBERS_PER_SLICE,
) -> DataFrame:
    """Return rows of a ``node`` fingerprint and its smaller-valued ``neighbours`` within Hamming ``distance``.

    The input must be a materialised table of distinct ``fingerprint`` values. Every matching pair appears at least
    once. ``num_parts`` defaults to the cheapest value for the table's size: larger tables use fewer, wider parts to
    keep buckets small. Skewed buckets are salted into slices of about ``slice_members``, verified in separate tasks.
    """
    if not 0 <= distance < BITS or not 1 <= (num_parts or 1) <= BITS:
        raise ValueError(
            f"the distance must lie in 0..{BITS - 1} and the number of parts in 1..{BITS}"
        )
    ship_package(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    num_fingerprints, correlation = _bit_correlation(fingerprints)
    bit_groups = group_bits(
        correlation, num_parts or choose_part_count(num_fingerprints, distance)
    )
    masks = _to_bitmasks(bit_groups).view(np.int64).tolist()
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")) for mask in masks)
    )
    entries = fingerprints.select("fingerprint", F.explode(keys).alias("key"))

    avg_bucket_size = num_fingerprints / 2 ** min(map(len, bit_groups))
    skew_threshold = min(slice_members, 2 * avg_bucket_size + CROWDED_MARGIN)
    num_tasks = estimate_task_count(fingerprints.sparkSession, num_fingerprints)
    hot_buckets = collect_or_checkpoint(
        entries.groupBy("key")
        .count()
        .where(F.col("count") > skew_threshold)
        .coalesce(num_tasks)
    )
    histogram = (
        hot_buckets.orderBy(F.desc("count"), "key").limit(HISTOGRAM_KEYS).collect()
    )
    hot_keys, hot_key_counts = np.array(histogram, np.int64).reshape(-1, 2).T.copy()
    plan = ProbePlan(
        bit_groups, distance, num_fingerprints, hot_keys.view(np.uint64), hot_key_counts
    )

    def make_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(values), FINGERPRINTS_PER_STEP):
                yield from plan.probes(values[start : start + FINGERPRINTS_PER_STEP])

    num_slices = F.ceil(F.coalesce("count", F.lit(1)) / slice_members)
    buckets = (
        join_lookup(entries, hot_buckets, ["key"], "left")
        .groupBy("key", F.pmod(F.xxhash64("fingerprint"), num_slices).alias("slice"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    probes = join_lookup(
        fingerprints.mapInArrow(make_probes, "node bigint, key bigint"),
        hot_buckets,
        ["key"],
        "left",
    )
    probes = probes.select(
        "node", "key", F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice")
    )
    node = F.col("node")
    verified = F.filter(
        "members",
        lambda other: (other < node)
        & (F.bit_count(other.bitwiseXOR(node)) <= distance),
    )
    candidates = probes.join(buckets, ["key", "slice"]).coalesce(num_tasks)
    return candidates.select("node", verified.alias("neighbours")).where(
        F.size("neighbours") > 0
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by part and fingerprint.

    ``costs`` is indexed by part, threshold (starting at -1) and fingerprint. A part with threshold t uses t + 1 of
    ``distance + 1`` budget units. Dynamic programming over the parts finds the minimum cost for each budget, then
    backtracks to recover the allocation.
    """
    _, num_options, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part_cost in costs[1:]:
        totals = [
            part_cost[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_options)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    remaining = np.full(num_fingerprints, num_options - 1)
    units = []
    for choice in reversed(choices):
        units.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - units[-1]
    return np.array([remaining, *reversed(units)]) - 1


def group_bits(correlation: np.ndarray, num_parts: int) -> tuple[tuple[int, ...], ...]:
    """Group the bits into equal-width parts, greedily adding the bit most correlated with each part.

    This concentrates the skew in a few parts, which can then be given low thresholds.
    """
    abs_correlation = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for part_index in range(num_parts):
        width = len(unassigned) // (num_parts - part_index)
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(sorted(group)))
    return tuple(groups)


def choose_part_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of parts that minimises the estimated cost for an average fingerprint."""

    def estimate_cost(num_parts: int) -> float:
        part_costs = _average_costs(BITS // num_parts, distance, num_fingerprints)
        return part_costs[
            allocate_thresholds(np.tile(part_costs[:, None], (num_parts, 1, 1))) + 1
        ].sum()

    return min(range(1, distance + 2), key=estimate_cost)


def _average_costs(width: int, distance: int, num_fingerprints: int) -> np.ndarray:
    probe_counts = np.cumsum(
        [0.0, *(math.comb(width, num_flips) for num_flips in range(distance + 1))]
    )
    return probe_counts * (PROBE_COST + num_fingerprints / 2**width)


@cache
def _bit_flip_masks(bits: tuple[int, ...], threshold: int) -> np.ndarray:
    return _to_bitmasks(
        subset for size in range(threshold + 1) for subset in combinations(bits, size)
    )


def _to_bitmasks(bit_sets: Iterable[tuple[int, ...]]) -> np.ndarray:
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the bit correlation matrix. An extra, always-set bit provides the totals."""

    def count_bit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), BITS + 1))
            bits[:, :BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            )
            cooccurrence += bits.T @ bits
        cells = np.flatnonzero(cooccurrence)
        yield pa.record_batch({"cell": cells, "count": cooccurrence.ravel()[cells]})

    counts = (
        fingerprints.mapInArrow(count_bit_pairs, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
    )
    cooccurrence = np.zeros((BITS + 1, BITS + 1))
    for cell, count in counts.collect():
        cooccurrence.flat[cell] = count
    total = cooccurrence[BITS, BITS]
    joint_probs = cooccurrence[:BITS, :BITS] / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    is_constant = covariance.diagonal() == 0
    return int(total), np.divide(
        covariance,
        std_products,
        out=np.outer(is_constant, is_constant) * 1.0,
        where=std_products > 0,
    )
