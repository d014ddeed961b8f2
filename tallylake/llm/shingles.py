"""Word shingle sets, and a cheap exact filter to prune sets that cannot be similar to any other."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, struct, when

from tallylake.llm import arrays
from tallylake.llm.frames import count_partitions, row_key, repartition_groups
from tallylake.llm.shipping import prepare_tasks
from tallylake.llm.words import Batches, WordBatch, split_batches

MIN_HASHES = 4
TOKENS_PER_BUCKET = 1_000_000
_SLICE_BYTES = 4 << 20
_MOST_HOLDERS = np.iinfo(np.int16).max
# Sentinel set index for a token that occurs in more than one set of a batch.
_SEVERAL = -1


class _ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes (tokens) of each text, in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> _ShingleSets:
        tokens, sizes = WordBatch(texts, lower_case=True).windows(width)
        offsets = arrays.sizes_to_offsets(sizes)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            tokens[start:stop].sort()
        is_first = arrays.mark_run_starts(tokens)
        is_first[offsets[:-1][sizes > 0]] = True
        return cls(
            tokens[is_first],
            arrays.sizes_to_offsets(
                sizes - arrays.count_per_segment(~is_first, offsets)
            ),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return the sum of each set's tokens, modulo 2^64."""
        return np.diff(arrays.sizes_to_offsets(self.tokens.view(np.int64))[self.bounds])

    def min_hashes(self) -> np.ndarray:
        """Return a MinHash signature of ``MIN_HASHES`` values for each set."""
        hashes_by_seed = (
            arrays.mix64(self.tokens + np.uint64(seed)) for seed in range(MIN_HASHES)
        )
        minima = [
            np.minimum.reduceat(hashes, self.bounds[:-1]) for hashes in hashes_by_seed
        ]
        return np.column_stack(minima).view(np.int64)


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's key (``row``), shingle set fingerprint (``set``) and set ``size``."""
    prepare_tasks(docs.sparkSession)
    texts = docs.select(row_key().alias("row"), "text")
    schema = texts.select(
        "row", *[lit(0).cast("long").alias(x) for x in ("set", "size")]
    ).schema

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _SLICE_BYTES):
            sets = _ShingleSets.of(batch["text"], width)
            yield pa.record_batch(
                [batch["row"], sets.fingerprints(), sets.sizes], schema.names
            )

    return texts.mapInArrow(fingerprint_batches, schema)


def token_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``set``, ``tokens`` and ``min_hashes`` per text. Every text must contain a word."""

    def tokenize(batches: Batches) -> Batches:
        for batch in split_batches(batches, _SLICE_BYTES):
            sets = _ShingleSets.of(batch["text"], width)
            signature_offsets = np.arange(len(batch) + 1) * MIN_HASHES
            yield pa.record_batch(
                {
                    "set": sets.fingerprints(),
                    "tokens": arrays.to_list_array(
                        sets.tokens.view(np.int64), sets.bounds
                    ),
                    "min_hashes": arrays.to_list_array(
                        sets.min_hashes().ravel(), signature_offsets
                    ),
                }
            )

    schema = "set long, tokens array<long>, min_hashes array<long>"
    return docs.select("text").mapInArrow(tokenize, schema)


def count_unshared_tokens(
    docs: DataFrame,
    width: int,
    share: float,
    tokens: int,
    per_bucket: int = TOKENS_PER_BUCKET,
) -> DataFrame:
    """Return each ``set`` with ``private``, a lower bound on the number of tokens unique to it.

    As in prefix filtering, only tokens in the lowest ``share`` of the hash range need checking.
    Skipping the rest, and truncating hashes to 32 bits within a bucket, can only undercount, which
    adds work downstream but never misses a pair. ``tokens`` is the corpus's total token count.

    Tokens are deduplicated within each batch, so frequent tokens do not cause bucket skew. A token
    is unique to a set if its ``senders`` count is at most the number of batches containing the set.

    A set's tokens spread over more buckets as the corpus grows. To keep the shuffle small, tokens
    refer to their set by a 16-bit index within the batch, and buckets only report shared tokens.
    """
    buckets = count_partitions(int(tokens * share), per_bucket)
    cell_schema = "batch long, cells long, sets array<long>, sent array<long>, holders array<short>"
    cells = docs.select(
        monotonically_increasing_id().alias("place"), "text"
    ).mapInArrow(
        partial(_partition_tokens, width=width, share=share, buckets=buckets),
        f"bucket long, {cell_schema}, tokens array<int>",
    )
    shared_counts = _group_by_bucket(cells, buckets).applyInArrow(
        _count_shared_tokens, f"{cell_schema}, senders array<int>"
    )
    by_batch = repartition_groups(shared_counts, buckets, "batch").groupBy("batch")
    set_counts = by_batch.applyInArrow(
        _merge_bucket_counts, "set long, senders long, tokens long"
    )
    rarest = F.min(struct("senders", "tokens"))
    n_unshared = when(rarest["senders"] == count("*"), rarest["tokens"]).otherwise(0)
    return set_counts.groupBy("set").agg(n_unshared.alias("private"))


def _group_by_bucket(cells: DataFrame, buckets: int) -> GroupedData:
    return repartition_groups(cells, buckets, "bucket").groupBy("bucket")


def _limit_batch_size(batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        for start in range(0, len(batch), _MOST_HOLDERS):
            yield batch.slice(start, _MOST_HOLDERS)


def _partition_tokens(
    batches: Batches, width: int, share: float, buckets: int
) -> Batches:
    """Yield one row (cell) per batch and bucket, with its tokens and set indices (``holders``).

    One cell per batch also lists the set fingerprints (``sets``) and the number of tokens emitted
    for each (``sent``).
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in _limit_batch_size(batches):
        sets = _ShingleSets.of(batch["text"], width)
        set_fingerprints, first_rows = np.unique(sets.fingerprints(), return_index=True)
        row_to_set = np.full(len(batch), -1, np.int16)
        row_to_set[first_rows] = np.arange(len(set_fingerprints))
        is_selected = (sets.tokens <= max_hash) & np.repeat(row_to_set >= 0, sets.sizes)
        tokens = sets.tokens[is_selected]
        set_indices = np.repeat(
            row_to_set, arrays.count_per_segment(is_selected, sets.bounds)
        )
        if not len(tokens):
            continue

        sorted_tokens = np.sort(tokens)
        duplicates = sorted_tokens[~arrays.mark_run_starts(sorted_tokens)]
        shared = duplicates[arrays.mark_run_starts(duplicates)]
        is_unique = ~pc.is_in(pa.array(tokens), pa.array(shared)).to_numpy(
            zero_copy_only=False
        )
        n_emitted = np.bincount(set_indices[is_unique], minlength=len(set_fingerprints))
        tokens = np.concatenate([tokens[is_unique], shared])
        set_indices = np.concatenate(
            [set_indices[is_unique], np.full(len(shared), _SEVERAL, np.int16)]
        )

        batch_id = hash((batch["place"][0].as_py(), int(set_fingerprints.sum())))
        order, bucket_ids, offsets = arrays.hash_partition(tokens, buckets)
        metadata_offsets = arrays.sizes_to_offsets(
            len(set_fingerprints)
            * (bucket_ids == bucket_ids[batch_id % len(bucket_ids)])
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "batch": np.full(len(bucket_ids), batch_id),
                "cells": np.full(len(bucket_ids), len(bucket_ids)),
                "sets": arrays.to_list_array(set_fingerprints, metadata_offsets),
                "sent": arrays.to_list_array(n_emitted, metadata_offsets),
                "holders": arrays.to_list_array(set_indices[order], offsets),
                "tokens": arrays.to_list_array(tokens.astype(np.int32)[order], offsets),
            }
        )


def _count_shared_tokens(cells: pa.Table) -> pa.Table:
    """Reduce a bucket's cells to the set index and frequency (``senders``) of each shared token."""
    set_indices, offsets = arrays.from_list_array(cells["holders"])
    token_codes = arrays.factorize(arrays.from_list_array(cells["tokens"])[0])[1]
    freqs = np.bincount(token_codes).astype(np.int32)
    is_shared = (freqs[token_codes] > 1) & (set_indices != _SEVERAL)
    # A token shared by several sets in one batch is emitted once but must count more than once.
    freqs[token_codes[set_indices == _SEVERAL]] += 1
    offsets = arrays.sizes_to_offsets(arrays.count_per_segment(is_shared, offsets))
    return (
        cells.select(["batch", "cells", "sets", "sent"])
        .append_column("holders", arrays.to_list_array(set_indices[is_shared], offsets))
        .append_column(
            "senders", arrays.to_list_array(freqs[token_codes[is_shared]], offsets)
        )
    )


def _merge_bucket_counts(answers: pa.Table) -> pa.Table:
    """Return the minimum token frequency of each set in a batch, and how many tokens have it."""
    sets, n_emitted, set_indices, freqs = (
        arrays.from_list_array(answers[name])[0]
        for name in ("sets", "sent", "holders", "senders")
    )
    # A retried task may batch its rows differently. Partial batches are unreliable, so return zeros.
    if len(answers) != answers["cells"][0].as_py():
        return pa.table(
            {"set": sets, "senders": 0 * n_emitted, "tokens": 0 * n_emitted}
        )
    n_unshared = n_emitted - np.bincount(set_indices, minlength=len(sets))
    min_freqs = np.where(n_unshared > 0, 1, np.iinfo(freqs.dtype).max).astype(
        freqs.dtype
    )
    np.minimum.at(min_freqs, set_indices, freqs)
    n_rarest = n_unshared + np.bincount(
        set_indices[freqs == min_freqs[set_indices]], minlength=len(sets)
    )
    return pa.table(
        {"set": sets, "senders": min_freqs.astype(np.int64), "tokens": n_rarest}
    )
