"""Batched shuffles for large numbers of small records, such as one hash per word of the corpus.

One row per record would cost more than the text itself. Instead, the records sent from a block of
documents (``origin``) to a key shard (``target``), or back, are batched into a message: a single
row of arrays. Each block pre-aggregates its records by key before the shuffle, so even a hot key
reaches its shard only once per block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    Ragged,
    to_byte_arrays,
    factorize,
    lengths_to_offsets,
    run_offsets,
)

# Most counts fit in one byte. The maximum byte value is a sentinel for a count stored in ``large``.
_COUNTS = "struct<small: binary, large: array<long>>"
_LARGE = 255


def message_schema(**fields: str) -> str:
    """Return the DDL schema for messages whose records have the given fields and types."""
    array_columns = [f"{name} array<{data_type}>" for name, data_type in fields.items()]
    return ", ".join(["target long", "origin long", *array_columns])


def pack_messages(
    origin: int, targets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Table:
    """Batch records into one message per target, preserving their order within each message."""
    arrays = {name: pa.array(values) for name, values in fields.items()}
    if (targets[1:] < targets[:-1]).any():
        order = pc.sort_indices(targets)
        targets = targets[order.to_numpy()]
        arrays = {name: values.take(order) for name, values in arrays.items()}
    offsets = run_offsets(targets).astype(np.int32)
    return pa.table(
        {
            "target": targets[offsets[:-1]].astype(np.int64),
            "origin": np.full(len(offsets) - 1, origin, np.int64),
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in arrays.items()
            },
        }
    )


def unpack_field(messages: pa.Table, field: str) -> np.ndarray:
    return pc.list_flatten(messages[field]).to_numpy()


def record_origins(messages: pa.Table, field: str) -> np.ndarray:
    """Return the ``origin`` of each record in ``field``."""
    return np.repeat(
        messages["origin"].to_numpy(), pc.list_value_length(messages[field]).to_numpy()
    )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each 64-bit hash to one of ``num_shards`` equal ranges."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.int64)


def request_schema(*weights: str) -> str:
    return ", ".join(
        [message_schema(keys="long"), *[f"{name} {_COUNTS}" for name in weights]]
    )


def build_count_requests(
    block: int, keys: np.ndarray, num_shards: int, **weights: np.ndarray
) -> pa.Table:
    """Build request messages with a block's sorted distinct ``keys`` and their summed weights."""
    order = np.argsort(keys)
    keys = keys[order]
    group_offsets = run_offsets(keys)
    distinct_keys = keys[group_offsets[:-1]]
    requests = pack_messages(
        block,
        assign_shards(distinct_keys, num_shards),
        keys=distinct_keys.view(np.int64),
    )
    for name, weight in weights.items():
        sums = Ragged(weight[order], group_offsets).reduce()
        requests = requests.append_column(name, _encode_counts(sums, requests))
    return requests


def sum_over_blocks(requests: DataFrame) -> DataFrame:
    """Respond to each request from :func:`build_count_requests` with its keys' totals over all blocks.

    Summing ``new_keys`` over all responses gives the number of distinct keys with nonzero weight.
    """
    weights = [
        name for name in requests.columns if name not in ("target", "origin", "keys")
    ]

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        keys = factorize(unpack_field(messages, "keys"))
        totals = {
            name: np.bincount(keys, _decode_counts(messages[name])) for name in weights
        }
        new_keys = np.zeros(len(messages), np.int64)
        new_keys[0] = np.count_nonzero(sum(totals.values()))
        header = {
            "target": messages["origin"],
            "origin": messages["target"],
            "new_keys": new_keys,
        }
        return pa.table(
            header
            | {name: _encode_counts(totals[name][keys], messages) for name in weights}
        )

    columns = [
        message_schema(),
        "new_keys long",
        *[f"{name} {_COUNTS}" for name in weights],
    ]
    return requests.groupBy("target").applyInArrow(aggregate_shard, ", ".join(columns))


def read_count_responses(
    keys: np.ndarray, responses: pa.Table, *weights: str
) -> np.ndarray:
    """Return the global total for each of a block's requested ``keys``, summed over ``weights``.

    Responses omit the keys, so their counts are matched to the requests by position.
    """
    _, key_indices = np.unique(keys, return_inverse=True)
    responses = responses.sort_by("origin")
    return sum(_decode_counts(responses[name]) for name in weights)[key_indices]


def _encode_counts(counts: np.ndarray, messages: pa.Table) -> pa.Array:
    """Encode one count per message key as a column of single-byte counts and overflow values."""
    offsets = lengths_to_offsets(pc.list_value_length(messages["keys"]).to_numpy())
    small = Ragged(np.minimum(counts, _LARGE).astype(np.uint8), offsets)
    large_indices = np.flatnonzero(small.values == _LARGE)
    large_offsets = np.searchsorted(large_indices, offsets).astype(np.int32)
    large = pa.ListArray.from_arrays(
        large_offsets, counts[large_indices].astype(np.int64)
    )
    return pa.StructArray.from_arrays([small.to_binary(), large], ["small", "large"])


def _decode_counts(column: pa.ChunkedArray) -> np.ndarray:
    small, large = column.flatten()
    counts = to_byte_arrays(small).values.astype(np.int64)
    counts[counts == _LARGE] = pc.list_flatten(large).to_numpy()
    return counts
