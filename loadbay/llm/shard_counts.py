"""Per-host aggregations for hosts too large to fit in a single task.

Shards exchange messages: rows with a ``host``, a destination ``shard`` index and a serialized ``content`` payload.
Keys are hashes. Each key is assigned to one bucket, which aggregates the shards' values for it and sends responses.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import run_start_mask
from loadbay.session import materialize

MESSAGE_SCHEMA = "host string, shard bigint, content binary"
SHARDS_PER_BUCKET = 4
# Even with two million hashes in a bucket, fewer than 1% of them collide on their short key.
SHORT_KEY_SPACE = 1 << 28

Messages = Iterator[tuple[int, object]]


def pack(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value))


def unpack(content: pa.Scalar) -> object:
    return pickle.loads(zstandard.decompress(content.as_py()))


def cogroup_messages(
    handler: Callable[..., Messages],
    num_partitions: int,
    first: DataFrame,
    *others: DataFrame,
) -> DataFrame:
    """Cogroup messages by host and shard, and return the messages emitted by ``handler``.

    ``handler`` is called once per group present in ``first``, with one list of payloads from each DataFrame.
    """

    def process_group(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return _serialize_messages("", iter([]))
        tables = [
            left,
            *(right.filter(pc.field("inbox") == index) for index in range(num_others)),
        ]
        return _serialize_messages(
            left["host"][0].as_py(),
            handler(*(list(map(unpack, table["content"])) for table in tables)),
        )

    num_others = len(others)
    groups = first.groupBy("host", "shard")
    if not others:
        return groups.applyInArrow(
            lambda left: process_group(left, left), MESSAGE_SCHEMA
        ).coalesce(num_partitions)
    other_messages = reduce(
        DataFrame.union,
        (df.withColumn("inbox", F.lit(index)) for index, df in enumerate(others)),
    )
    other_messages = other_messages.toDF(
        "to_host", "to_shard", "content", "inbox"
    ).groupBy("to_host", "to_shard")
    return (
        groups.cogroup(other_messages)
        .applyInArrow(process_group, MESSAGE_SCHEMA)
        .coalesce(num_partitions)
    )


def flat_map_messages(
    handler: Callable[..., Messages], messages: DataFrame
) -> DataFrame:
    """Apply ``handler`` to each message and return the messages it emits, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, content in zip(batch["host"].to_pylist(), batch["content"]):
                yield from _serialize_messages(
                    host, handler(unpack(content))
                ).to_batches()

    return messages.mapInArrow(process_batches, MESSAGE_SCHEMA)


def settle(messages: DataFrame) -> DataFrame:
    """Materialize messages and clean up their shuffle files, which would otherwise remain until garbage collection."""
    materialized = materialize(messages)
    plan = messages._jdf.queryExecution().executedPlan()
    cleaner = messages.sparkSession._jsc.sc().cleaner()
    if plan.nodeName() == "AdaptiveSparkPlan" and cleaner.isDefined():
        for shuffle_id in list(plan.context().shuffleIds().keySet()):
            cleaner.get().doCleanupShuffle(shuffle_id, True)
    return materialized


def assign_buckets(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return ((hashes >> 32) % -(-num_shards // SHARDS_PER_BUCKET)).astype(
        np.min_scalar_type(num_shards)
    )


def scatter_by_hash(
    sender: int | None, num_shards: int, hashes: np.ndarray, *columns: np.ndarray
) -> Messages:
    """Partition the rows of ``columns`` into buckets by hash. No response is sent if ``sender`` is ``None``."""
    buckets = assign_buckets(hashes, num_shards)
    order = np.argsort(buckets, kind="stable")
    for rows in np.split(order, np.flatnonzero(run_start_mask(buckets[order])))[1:]:
        yield int(buckets[rows[0]]), (
            sender,
            num_shards,
            *(values[rows] for values in columns),
        )


def scatter_key_sets(sender: int, num_shards: int, hashes: np.ndarray) -> Messages:
    """Send each bucket the short keys of its hashes. Collisions may cause a few keys to be reported as shared."""
    for bucket, (*_, keys) in scatter_by_hash(
        sender, num_shards, hashes, short_keys(hashes)
    ):
        yield bucket, (sender, _gaps(keys))


def short_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes % SHORT_KEY_SPACE).astype(np.uint32)


def keys_of(gaps: np.ndarray) -> np.ndarray:
    """Decode a delta-encoded key set sent by :func:`scatter_key_sets` or :func:`answer_shared`."""
    return gaps.cumsum(dtype=np.uint32)


def is_in_any_set(keys: np.ndarray, key_sets: list[np.ndarray]) -> np.ndarray:
    return pc.is_in(
        pa.array(keys), pa.array(np.concatenate([keys[:0], *key_sets]))
    ).to_numpy(zero_copy_only=False)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by the per-key sums of each column."""
    distinct_keys, group_ids = np.unique(keys, return_inverse=True)
    return distinct_keys, *(
        np.bincount(group_ids, values).astype(np.int64) for values in columns
    )


def find_first_two_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's first row, and of its first row with a different owner, if any."""
    _, first_rows, group_ids = np.unique(keys, return_index=True, return_inverse=True)
    other_owner_rows = np.flatnonzero(owners != owners[first_rows][group_ids])
    return (
        first_rows,
        other_owner_rows[np.unique(keys[other_owner_rows], return_index=True)[1]],
    )


def distinct_pairs(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, owners))
    distinct_rows = np.sort(
        order[run_start_mask(keys[order]) | run_start_mask(owners[order])]
    )
    return keys[distinct_rows], owners[distinct_rows]


def fingerprints(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Sum the hashes of each zero-based group into a fingerprint that is independent of order and partitioning."""
    sums = np.zeros(group_ids.max(initial=-1) + 1, np.uint64)
    np.add.at(sums, group_ids, hashes)
    return sums


def answer_shared(messages: list[tuple]) -> Messages:
    """Respond to each sender with the keys in its set that also occur in another sender's set."""
    senders, key_sets = zip(*((sender, keys_of(gaps)) for sender, gaps in messages))
    keys = np.concatenate(key_sets)
    owners = np.array(senders, np.uint32).repeat(list(map(len, key_sets)))
    is_shared = is_in_any_set(keys, [keys[find_first_two_owners(keys, owners)[1]]])
    for sender, requested_keys in zip(senders, key_sets):
        yield sender, _gaps(requested_keys[is_shared[: len(requested_keys)]])
        is_shared = is_shared[len(requested_keys) :]


def answer_owners(messages: list[tuple]) -> Messages:
    """Respond to each sender, in request order, with a fingerprint of each key's owners, or 0 for a single owner.

    Each input key comes with a fingerprint of the sender's local owners and a flag for whether there are several.
    """
    keys, owners, has_multiple_owners = _concat_message_columns(messages)
    is_shared = is_in_any_set(
        keys, [keys[has_multiple_owners], keys[find_first_two_owners(keys, owners)[1]]]
    )
    group_ids = np.unique(keys, return_inverse=True)[1]
    responses = np.where(is_shared, fingerprints(group_ids, owners)[group_ids] | 1, 0)
    for sender, num_shards, requested_keys, *_ in messages:
        yield sender, (
            int(assign_buckets(requested_keys[0], num_shards)),
            responses[: len(requested_keys)],
        )
        responses = responses[len(requested_keys) :]


def answer_sums(messages: list[tuple]) -> Messages:
    """Sum the value columns by key and respond to each sender with the totals for its keys."""
    keys, *sums = sum_by_key(*_concat_message_columns(messages))
    for sender, _, requested_keys, *_ in messages:
        if sender is not None:
            rows = np.searchsorted(keys, requested_keys)
            yield sender, (requested_keys, *(values[rows] for values in sums))


def answer_largest(messages: list[tuple]) -> Messages:
    """Send every shard the bucket's largest sum and its key.

    The sum is negated so that the minimum response across buckets identifies the host's largest sum.
    """
    keys, sums = sum_by_key(*_concat_message_columns(messages))
    response = -int(sums.max()), int(keys[sums.argmax()])
    return ((shard, response) for shard in range(messages[0][1]))


def count_owners(messages: list[tuple]) -> Messages:
    """Count distinct owners per key and scatter the partial counts by key.

    The input must be partitioned by owner so that the partial counts can be summed.
    """
    keys, counts = np.unique(
        distinct_pairs(*_concat_message_columns(messages))[0], return_counts=True
    )
    return scatter_by_hash(None, messages[0][1], keys, keys, counts)


def lookup_sums(keys: np.ndarray, responses: list[tuple]) -> list[np.ndarray]:
    """Look up the sums for ``keys`` in the responses from :func:`answer_sums`."""
    response_keys, *sums = map(np.concatenate, zip(*responses))
    order = np.argsort(response_keys)
    rows = order[np.searchsorted(response_keys[order], keys)]
    return [values[rows] for values in sums]


def lookup_owners(buckets: np.ndarray, responses: list[tuple]) -> np.ndarray:
    """Return the fingerprints from :func:`answer_owners` in the original key order, given each key's bucket."""
    owners = np.zeros(len(buckets), np.uint64)
    owners[np.argsort(buckets, kind="stable")] = np.concatenate(
        [owners[:0], *(values for _, values in sorted(responses))]
    )
    return owners


def _gaps(keys: np.ndarray) -> np.ndarray:
    """Sort and delta-encode the keys, since deltas compress well and raw keys do not."""
    return np.diff(np.sort(keys), prepend=np.uint32(0))


def _serialize_messages(host: str, messages: Messages) -> pa.Table:
    packed = [(shard, pack(value)) for shard, value in messages]
    shards = pa.array([m[0] for m in packed], pa.int64())
    contents = pa.array([m[1] for m in packed], pa.binary())
    return pa.table(
        {
            "host": pa.array([host] * len(packed), pa.string()),
            "shard": shards,
            "content": contents,
        }
    )


def _concat_message_columns(messages: list[tuple]) -> list[np.ndarray]:
    return [
        np.concatenate(parts) for parts in zip(*(message[2:] for message in messages))
    ]
