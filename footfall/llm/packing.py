"""Pack tokens into sequences that each contain the sources in their target proportions.

Each source has a queue of documents ordered by a hash of id and text, and deficit round-robin over
the queues fills the sequences in order. Each queue is range-partitioned by that hash in proportion
to its size, so a large source is spread over many tasks. The resulting sequences do not depend on
how the queues or the input are partitioned.
"""

from collections.abc import Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    floor,
    isnotnull,
    lit,
    rpad,
    sort_array,
    struct,
)

from footfall.llm.arrays import Ragged, to_byte_arrays
from footfall.llm.documents import (
    Columns,
    doc_id,
    hash_fraction,
    map_text_batches,
    read_documents,
    get_shuffle_partitions,
    stored,
)
from footfall.llm.round_robin import DeficitRoundRobin
from footfall.llm.tokenizer import Tokenizer

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# By default, this many of the largest sources get a dedicated queue and the rest share one.
MAX_QUEUES = 256

_STRETCH_TOKENS = 2 << 20
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "source string, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    weights: Mapping[str | None, float] | None = None,
    length: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
    max_queues: int | None = MAX_QUEUES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the tokens into pieces of sequences.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and
    is placed at ``offset`` in ``sequence_id``. ``token_ids`` stores them as little-endian 32-bit
    integers. Every sequence except the last is full.

    ``weights`` are the target proportions by ``source``; the key None covers null and unlisted
    sources. No tokens are dropped, so the mixture changes when a source is exhausted. The default
    targets are each source's share of all tokens, which hold through the last sequence.

    Without ``weights``, the ``max_queues`` largest sources each get a dedicated queue. The other
    sources share one queue with null: all their tokens are packed, but only their combined share
    is maintained in each sequence. None gives every source its own queue; scheduling time and
    memory are quadratic in the number of queues.

    A null or empty text produces only the EOS token, and a long text spans multiple sequences.
    Every row is packed, including null ids and duplicates; texts that share an id are shuffled
    like any others. Empty input returns no pieces.
    """
    if max_queues is not None and max_queues < 0:
        raise ValueError("max_queues must not be negative")
    storage_dtype = np.dtype(
        "<u2" if max(tokenizer.size - 1, eos_id) < 1 << 16 else "<u4"
    )

    def encode(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        ids_with_eos = np.insert(
            ids.values.astype(storage_dtype), ids.offsets[1:], eos_id
        )
        ids = Ragged(ids_with_eos, ids.offsets + np.arange(len(ids.offsets)))
        return {"doc_tokens": ids.lengths, "ids": ids.to_binary()}

    rank = hash_fraction(doc_id(), "text").alias("rank")
    texts = docs.select(doc_id(), col("source").cast("string"), rank, "text")
    encoded = stored(map_text_batches(texts, encode, "doc_tokens long, ids binary"))
    queue_sizes = _compute_queue_sizes(encoded, weights, max_queues)
    if not any(queue_sizes.values()):
        return docs.sparkSession.createDataFrame([], _PIECE_SCHEMA)
    target_weights = [(weights or queue_sizes).get(source, 0) for source in queue_sizes]
    schedule = DeficitRoundRobin(list(queue_sizes.values()), target_weights, length)

    def split_partition(rows: pa.Table, partition_info: pa.Table) -> pa.Table:
        (partition,) = partition_info.to_pylist()
        return _pieces(
            rows, storage_dtype, schedule, partition["queue"], partition["first"]
        )

    keys = ["queue", "stretch"]
    partitioned = _assign_range_partitions(encoded, queue_sizes)
    running_total = F.sum("tokens").over(Window.partitionBy("queue").orderBy("stretch"))
    partition_sizes = partitioned.groupBy(*keys).agg(
        F.sum("doc_tokens").alias("tokens")
    )
    offsets = stored(partition_sizes.withColumn("first", running_total - col("tokens")))
    return (
        partitioned.groupBy(*keys)
        .cogroup(offsets.groupBy(*keys))
        .applyInArrow(split_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Return one row per sequence with its padded ``token_ids`` and its pieces' document ids and lengths."""
    piece = struct("offset", "doc_id", "length", "token_ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        rpad(
            concatenated_ids, lit(4 * length), lit(pad_id.to_bytes(4, "little"))
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each piece's integrity."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def _compute_queue_sizes(
    encoded: DataFrame, weights: Mapping | None, max_queues: int | None
) -> dict[str | None, int]:
    """Return each queue's token count by source, in round-robin order with the shared queue first."""
    token_count = F.sum("doc_tokens").alias("tokens")
    is_eligible = col("source").isin(list(weights)) if weights else isnotnull("source")
    source_sizes = encoded.where(is_eligible).groupBy("source").agg(token_count)
    ranked = source_sizes.orderBy(desc("tokens"), "source")
    dedicated_sizes = dict(
        ranked.collect() if weights or max_queues is None else ranked.take(max_queues)
    )
    return {
        None: (encoded.agg(token_count).first()[0] or 0)
        - sum(dedicated_sizes.values()),
        **dedicated_sizes,
    }


def _assign_range_partitions(
    encoded: DataFrame, queue_sizes: Mapping[str | None, int]
) -> DataFrame:
    tokens_per_task = sum(queue_sizes.values()) / get_shuffle_partitions(
        encoded.sparkSession
    )
    partition_counts = [
        ceil(size / min(tokens_per_task, _STRETCH_TOKENS))
        for size in queue_sizes.values()
    ]
    dedicated_sources = array(*map(lit, list(queue_sizes)[1:])).cast("array<string>")
    queue = coalesce(array_position(dedicated_sources, col("source")), lit(0))
    queued = encoded.withColumn("queue", queue)
    return queued.withColumn(
        "stretch", floor(col("rank") * lit(partition_counts)[col("queue")])
    )


def _pieces(
    rows: pa.Table,
    storage_dtype: np.dtype,
    schedule: DeficitRoundRobin,
    queue: int,
    queue_offset: int,
) -> pa.Table:
    """Split the range partition starting at token ``queue_offset`` at document and round-robin turn boundaries."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("rank", "doc_id", "source", "ids")]
    )
    data = to_byte_arrays(rows["ids"])
    ids = Ragged(
        data.values.view(storage_dtype).astype("<u4"),
        data.offsets // storage_dtype.itemsize,
    )
    sequence_ids, turn_starts, turn_offsets = schedule.turns(
        queue, queue_offset, queue_offset + len(ids.values)
    )
    turn_starts -= queue_offset

    boundaries = np.union1d(ids.offsets, turn_starts[1:])
    starts = boundaries[:-1]
    doc_indices = ids.row_at(starts)
    turn_indices = np.searchsorted(turn_starts, starts, "right") - 1
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(doc_indices),
            "start": starts - ids.offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": rows["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids[turn_indices],
            "offset": turn_offsets[turn_indices] + starts - turn_starts[turn_indices],
            "source": rows["source"].take(doc_indices),
            "token_ids": Ragged(ids.values, boundaries).to_binary(),
        }
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences that match the corpus's source mix, and return each piece's position."""
    pieces = pack_documents(
        read_documents(spark, data_dir), Tokenizer.from_file(TOKENIZER_FILE)
    )
    return with_checksums(pieces).drop("token_ids")
