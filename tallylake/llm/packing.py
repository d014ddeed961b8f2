"""Pack documents into fixed-length training sequences, splitting only those that are too long.

The algorithm is bounded-space best fit (Csirik and Johnson, "Bounded Space On-Line Bin Packing:
Best Is Better than First", 2001). The number of open sequences is capped. Each piece goes into the
sequence with the tightest fit; if none fits, the fullest is closed to make room for a new one.
Pieces are assigned as they arrive, so a task's only state is its open sequences.

Pieces are hash-partitioned into shards and processed in a fixed order: in groups (waves) sized to
fit the open sequences, longest first within each. The result does not depend on input partitioning
or task retries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallylake.llm import arrays
from tallylake.llm.frames import count_partitions, repartition_groups
from tallylake.llm.shipping import prepare_tasks, read_file
from tallylake.llm.word_encoder import WordEncoder
from tallylake.llm.words import Batches, WordCache, WordBatch, split_batches

SEQUENCE_LENGTH = 2048
END_ID = 0
MAX_OPEN_SEQUENCES = 4096
WAVES_PER_SHARD = 4
TEXT_BYTES_PER_SHARD = 128 << 20
CACHE_BYTES = 32 << 20
# Approximate working memory needed to process a text slice, as a multiple of its size.
_WORKING_FACTOR = 16
_SHARD_SHIFT = 36


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``length`` tokens.

    Only a text's last piece can be shorter. Returns ``doc_id``, ``piece``, ``start``, ``length``
    and ``ids`` (packed little-endian uint32). ``tokenizer_file`` is a ``tokenizers`` JSON file. The
    tokenizer must discard whitespace, since each distinct word is encoded only once. Each worker
    caches ``cache_bytes`` of words and needs about as much again in working memory; a smaller
    cache only affects speed.

    A null or empty text yields only the end id. Duplicate rows and rows with a null id are
    processed like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    encoder = WordEncoder(read_file(spark, tokenizer_file))
    cache = spark.sparkContext.broadcast(WordCache(encoder, cache_bytes))
    slice_bytes = cache_bytes // _WORKING_FACTOR
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _split_batches(
            split_batches(batches, slice_bytes), cache, length, end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def estimate_num_shards(
    docs: DataFrame, open_sequences: int = MAX_OPEN_SEQUENCES
) -> int:
    """Estimate the shard count that limits each wave to ``open_sequences`` short pieces."""
    num_rows, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    shards_by_rows = count_partitions(num_rows, open_sequences * WAVES_PER_SHARD)
    return max(shards_by_rows, count_partitions(total_bytes or 0, TEXT_BYTES_PER_SHARD))


def pack(
    pieces: DataFrame,
    shards: int,
    length: int = SEQUENCE_LENGTH,
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` in the output of ``tokenize_and_split``.

    Other columns are passed through, so drop ``ids`` first if only the layout is needed. Pieces of
    equal length are ordered by id, and duplicate pieces are each assigned their own position.
    """
    prepare_tasks(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    assignment_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    wave_id = pmod(xxhash64("doc_id", "piece"), lit(shards * WAVES_PER_SHARD))
    # Until the pieces are packed, sequence_id holds the shard id and offset holds the wave id.
    sharded = pieces.withColumns({"sequence_id": wave_id % shards, "offset": wave_id})
    return (
        repartition_groups(sharded, shards, "sequence_id")
        .sortWithinPartitions(
            "sequence_id", "offset", desc("length"), "doc_id", "piece"
        )
        .mapInArrow(
            partial(_pack_batches, capacity=length, most_open=open_sequences),
            StructType([*pieces.schema, *assignment_fields]),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack`` output to one row per sequence: ``doc_ids``, ``lengths`` and ``ids``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


class OpenBins:
    """Track up to ``most_open`` bins. A bitmask has bit ``f`` set if a bin has ``f`` free slots."""

    def __init__(self, capacity: int, most_open: int, first_bin_id: int = 0) -> None:
        self._capacity = capacity
        self._vacancies = most_open
        self._next_bin = first_bin_id
        self._free_spaces = 0
        self._bins: dict[int, list[int]] = {}

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and the item's offset."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"A piece of {size} tokens fits no sequence of {self._capacity}"
            )
        if candidate_mask := self._free_spaces >> size:
            free = size + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free)
        else:
            if size < self._capacity and not self._vacancies:
                self._take(_lowest_set_bit(self._free_spaces))
            free, bin_id = self._capacity, self._next_bin
            self._next_bin += 1
        if free > size:
            self._bins.setdefault(free - size, []).append(bin_id)
            self._free_spaces |= 1 << (free - size)
            self._vacancies -= 1
        return bin_id, self._capacity - free

    def _take(self, free: int) -> int:
        bins = self._bins[free]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free
        self._vacancies += 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_batches(
    batches: Batches, cache: Broadcast, length: int, end_id: int
) -> Batches:
    for batch in batches:
        words = WordBatch(batch["text"])
        ids, bounds = cache.value.ids(words.strings(), words.bounds)
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // length)
        doc_indices = arrays.sizes_to_segment_ids(piece_counts)
        piece_indices = arrays.ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * length, length)
        packed_ids = arrays.to_binary_array(
            ids.view(np.uint8), ids.itemsize * arrays.sizes_to_offsets(lengths)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * length,
                "length": lengths,
                "ids": packed_ids.cast(pa.binary()),
            }
        )


def _pack_batches(batches: Batches, capacity: int, most_open: int) -> Batches:
    current_shard, bins = None, None
    # Rows include their token ids and can be large, so emit small batches.
    for batch in (
        input_batch[n : n + 512]
        for input_batch in batches
        for n in range(0, len(input_batch), 512)
    ):
        assignments = []
        for shard, size in zip(
            batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                bins = OpenBins(capacity, most_open, shard << _SHARD_SHIFT)
            assignments.append(bins.place(size))
        assignment_columns = [
            pa.array(column)
            for column in np.array(assignments, np.int64).reshape(-1, 2).T
        ]
        yield pa.record_batch(
            [*batch.columns[:-2], *assignment_columns], batch.schema.names
        )
