"""Score documents by how much better a target language model predicts them than a background one.

This is the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010). One bigram model is trained on the target documents and one on all documents.
Both use the same vocabulary and smoothing, and the background counts are scaled to the target's
token count, so neither model is favoured just for having more training data::

    P(w | v) = (count(v, w) + prior * P(w)) / (count(v) + prior)
    P(w)     = (count(w) + 1) / (tokens + vocabulary size)

Scoring is leave-one-out: a document's own counts are subtracted from both models. Otherwise every
target document would score well merely because it is in the training data.

Neither the vocabulary nor the count tables are capped. The corpus is stored as chunks of token ids.
Each chunk's bigram counts are pre-aggregated, shuffled to hash buckets and summed, and the totals
are joined back to the chunk. A hot bigram therefore costs only one entry per chunk. Entries are
packed into one row per chunk and bucket. Only the most frequent words are broadcast; rare words get
their ids and totals through a similar shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallylake.llm import arrays
from tallylake.llm.frames import (
    broadcast_if_small,
    count_partitions,
    repartition_groups,
)
from tallylake.llm.shipping import prepare_tasks
from tallylake.llm.words import Batches, WordBatch, split_batches
from tallylake.sources.workspace import keep

MIN_WORD_COUNT = 2
BROADCAST_WORDS = 1 << 17
PRIOR = 1000.0
CHUNK_BYTES = 3 << 20
TOKENS_PER_BUCKET = 1_000_000
# Special token ids precede the word ids.
_END, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_MODELS = ("in_target", "in_all")
_MAX_PENDING_COUNTS = 1 << 19


class _Vocabulary(NamedTuple):
    """Hashes of the most frequent words in id order, with per-model counts for each id.

    ``size`` is the full vocabulary size, and ``mass`` is each model's total token count.
    """

    words: np.ndarray
    counts: np.ndarray
    size: int
    mass: np.ndarray

    @property
    def first_rare(self) -> int:
        """The first chunk-local id. Ids from here on index the chunk's own list of rare words."""
        return self.counts.shape[1]


def score_documents(
    docs: DataFrame,
    target_ids: DataFrame,
    least_count: int = MIN_WORD_COUNT,
    prior: float = PRIOR,
    broadcast_words: int = BROADCAST_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
    tokens_per_bucket: int = TOKENS_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token. The score is their difference; lower means more similar to the
    documents whose ``doc_id`` is in ``target_ids``. Tokens are the words with A-Z lowercased, plus
    an end token. The vocabulary contains every word that occurs at least ``least_count`` times in
    the corpus; all others map to the unknown token. The last three arguments only tune performance.

    A text without words has 0 tokens and null losses. If there is no target text, both models are
    uniform. Duplicate rows are each counted and scored, and a null id never matches the target.
    Other columns are ignored.
    """
    prepare_tasks(docs.sparkSession)
    doc_id = col("doc_id").cast("long")
    target_flags = keep(
        target_ids.select(doc_id, lit(True).alias("target")).distinct(), "target-ids"
    )
    texts = docs.select(doc_id, "text").join(
        broadcast_if_small(target_flags), "doc_id", "left"
    )
    texts = texts.fillna(False, "target")

    vocabulary = _build_vocabulary(texts, least_count, broadcast_words, chunk_bytes)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    chunks, num_chunks = _build_token_chunks(
        texts, vocabulary_bc, least_count, chunk_bytes, tokens_per_bucket
    )
    buckets = count_partitions(int(vocabulary.mass[1]), tokens_per_bucket)
    entries = chunks.mapInArrow(
        partial(_count_bigrams, first_rare=vocabulary.first_rare, buckets=buckets),
        "bucket long, chunk long, gaps binary, in_target binary, in_all binary",
    )
    totals = (
        repartition_groups(entries, buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _aggregate_bigrams,
            "bucket long, chunk long, in_target binary, in_all binary",
        )
    )
    totals = repartition_groups(totals, num_chunks, "chunk").groupBy("chunk")

    def score_chunk(chunk_table: pa.Table, bigram_totals: pa.Table) -> pa.Table:
        return _score_chunk(
            chunk_table, bigram_totals, vocabulary_bc.value, buckets, prior
        )

    losses = (
        chunks.groupBy("chunk")
        .cogroup(totals)
        .applyInArrow(
            score_chunk,
            "doc_id long, n_tokens long, target_loss double, background_loss double",
        )
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _build_vocabulary(
    texts: DataFrame, least_count: int, broadcast_words: int, chunk_bytes: int
) -> _Vocabulary:
    sum_exprs = [F.sum(name).alias(name) for name in _MODELS]
    counts = texts.mapInArrow(
        partial(_count_words, chunk_bytes=chunk_bytes),
        "word long, in_target long, in_all long",
    )
    counts = keep(counts.groupBy("word").agg(*sum_exprs), "word-counts")
    token_type = when(isnull("word"), _END).when(col("in_all") < least_count, _UNKNOWN)
    token_type = token_type.otherwise(_FIRST_WORD)
    ranked_words = counts.filter(token_type == _FIRST_WORD).orderBy(
        desc("in_all"), "word"
    )
    top_words = ranked_words.limit(broadcast_words).toArrow()
    distinct_counts = np.zeros(3, np.int64)
    token_counts = np.zeros((len(_MODELS), 3), np.int64)
    for type_id, num_distinct, *totals in (
        counts.groupBy(token_type).agg(count("*"), *sum_exprs).collect()
    ):
        distinct_counts[type_id], token_counts[:, type_id] = num_distinct, totals
    counts_by_id = np.hstack(
        [
            token_counts[:, :_FIRST_WORD],
            [top_words[name].to_numpy() for name in _MODELS],
        ]
    )
    size = _FIRST_WORD + int(distinct_counts[_FIRST_WORD])
    return _Vocabulary(
        top_words["word"].to_numpy(), counts_by_id, size, token_counts.sum(axis=1)
    )


def _build_token_chunks(
    texts: DataFrame,
    vocabulary_bc: Broadcast,
    least_count: int,
    chunk_bytes: int,
    tokens_per_bucket: int,
) -> tuple[DataFrame, int]:
    """Return the token chunks joined with their rare-word ids and totals, and the chunk count."""
    vocabulary = vocabulary_bc.value
    remaining_tokens = vocabulary.mass[1] - vocabulary.counts[1, _FIRST_WORD:].sum()
    buckets = count_partitions(int(remaining_tokens), tokens_per_bucket)
    first_rare = vocabulary.first_rare
    chunks = texts.mapInArrow(
        partial(
            _encode_chunks,
            vocabulary=vocabulary_bc,
            chunk_bytes=chunk_bytes,
            buckets=buckets,
        ),
        "doc_ids array<long>, targets array<boolean>, tokens array<binary>, words array<long>",
    )
    chunks = keep(
        chunks.withColumn("chunk", monotonically_increasing_id()), "token-chunks"
    )
    entries = chunks.mapInArrow(
        partial(_count_rare_words, first_rare=first_rare, buckets=buckets),
        "bucket long, chunk long, words array<long>, in_target binary, in_all binary",
    )
    by_bucket = repartition_groups(entries, buckets, "bucket").groupBy("bucket")
    totals = by_bucket.applyInArrow(
        lambda group: _aggregate_rare_words(group, first_rare, buckets, least_count),
        "bucket long, chunk long, ids binary, in_target binary, in_all binary",
    )
    num_chunks = max(1, chunks.count())
    fields = ("ids", *_MODELS)
    chunks = repartition_groups(chunks.drop("words"), num_chunks, "chunk")
    totals = repartition_groups(totals, num_chunks, "chunk")
    sorted_totals = sort_array(collect_list(struct("bucket", *fields)))
    rare_words = totals.groupBy("chunk").agg(
        *[sorted_totals[name].alias(name) for name in fields]
    )
    joined = chunks.join(rare_words.hint("merge"), "chunk", "left")
    return (
        joined.withColumns({name: coalesce(name, array()) for name in fields}),
        num_chunks,
    )


def _count_words(batches: Batches, chunk_bytes: int) -> Batches:
    """Pre-aggregate counts by word hash in bounded memory. A null hash denotes the end token."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = grouped.aggregate([("in_target", "sum"), ("in_all", "sum")])
        return sums.rename_columns(
            {"in_target_sum": "in_target", "in_all_sum": "in_all"}
        )

    pending: list[pa.Table] = []
    for batch in split_batches(batches, chunk_bytes):
        words = WordBatch(batch["text"], lower_case=True)
        is_target = batch["target"].to_numpy(zero_copy_only=False)
        has_words = words.counts > 0
        hashes, codes = arrays.factorize(words.hashes().view(np.int64))
        in_target = np.bincount(
            codes[np.repeat(is_target, words.counts)], minlength=len(hashes)
        )
        counts = {
            "word": pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())]),
            "in_target": np.append(in_target, (has_words & is_target).sum()),
            "in_all": np.append(np.bincount(codes), has_words.sum()),
        }
        pending.append(pa.table(counts))
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield from merge_counts(pending).to_batches()
            pending = []
    if pending:
        yield from merge_counts(pending).to_batches()


class _BucketedKeys(NamedTuple):
    """A chunk's distinct keys, sorted within buckets, and each occurrence's index in ``keys``."""

    keys: np.ndarray
    places: np.ndarray
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, buckets: int) -> _BucketedKeys:
        keys, key_indices = np.unique(values, return_inverse=True)
        order, bucket_ids, bounds = arrays.hash_partition(keys, buckets)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return cls(keys[order], inverse_order[key_indices], bucket_ids, bounds)

    def entries(
        self, chunk_id: pa.Scalar, is_target: np.ndarray, **key_columns: pa.Array
    ) -> pa.RecordBatch:
        """Return one row per bucket with the packed ``key_columns`` and the chunk's key counts."""
        columns = {
            "bucket": self.buckets,
            "chunk": pa.repeat(chunk_id, len(self.buckets)),
        } | key_columns
        for name, key_indices in zip(_MODELS, (self.places[is_target], self.places)):
            counts = np.bincount(key_indices, minlength=len(self.keys))
            columns[name] = arrays.to_varints(counts, self.bounds)
        return pa.record_batch(columns)


def _encode_chunks(
    batches: Batches, vocabulary: Broadcast, chunk_bytes: int, buckets: int
) -> Batches:
    frequent_hashes = pa.array(vocabulary.value.words, pa.int64())
    for batch in split_batches(batches, chunk_bytes):
        words = WordBatch(batch["text"], lower_case=True)
        hashes = words.hashes().view(np.int64)
        indices = (
            pc.index_in(pa.array(hashes), frequent_hashes).fill_null(-1).to_numpy()
        )
        ids = indices + _FIRST_WORD
        rare_words = _BucketedKeys.of(hashes[indices < 0], buckets)
        ids[indices < 0] = vocabulary.value.first_rare + rare_words.places
        has_words = words.counts > 0
        ids = np.insert(ids, words.bounds[1:][has_words], _END)
        columns = {
            "doc_ids": batch["doc_id"],
            "targets": batch["target"],
            "tokens": arrays.to_varints(
                ids, arrays.sizes_to_offsets(words.counts + has_words)
            ),
            "words": rare_words.keys,
        }
        yield pa.record_batch(
            {
                name: arrays.to_list_array(x, np.array([0, len(x)]))
                for name, x in columns.items()
            }
        )


def _iter_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray]]:
    """Yield each chunk, its chunk-local token ids and a mask of the tokens in target documents."""
    for batch in batches:
        for chunk in batch.to_struct_array():
            local_ids, bounds = arrays.from_varints(chunk["tokens"].values)
            is_target = chunk["targets"].values.to_numpy(zero_copy_only=False)
            yield chunk, local_ids, np.repeat(is_target, np.diff(bounds))


def _build_token_lookup(
    chunk: pa.StructScalar, column: str, frequent_values: np.ndarray
) -> np.ndarray:
    """Build a lookup by chunk-local id: ``frequent_values``, then the chunk's rare-word values."""
    return np.concatenate(
        [frequent_values, arrays.from_varints(chunk[column].values)[0]]
    )


def _to_global_word_ids(
    chunk: pa.StructScalar, local_ids: np.ndarray, first_rare: int
) -> np.ndarray:
    """Map chunk-local token ids to global ids."""
    return _build_token_lookup(chunk, "ids", np.arange(first_rare))[local_ids]


def _encode_bigrams(tokens: np.ndarray) -> np.ndarray:
    """Encode each (previous, current) token pair as one compact integer using Szudzik's pairing.

    The result is unique for ids below three billion. Beyond that it overflows and acts as a hash.
    """
    # Each document follows the previous one's end token; the first wraps around to the last one's.
    prev = np.roll(tokens, 1)
    paired = np.where(prev < tokens, tokens * tokens + prev, prev * (prev + 1) + tokens)
    return paired & np.iinfo(np.int64).max


def _count_rare_words(batches: Batches, first_rare: int, buckets: int) -> Batches:
    for chunk, local_ids, is_target in _iter_chunks(batches):
        is_rare = local_ids >= first_rare
        hashes = chunk["words"].values.to_numpy()
        rare_words = _BucketedKeys(
            hashes,
            local_ids[is_rare] - first_rare,
            *arrays.hash_partition(hashes, buckets)[1:],
        )
        words = arrays.to_list_array(hashes, rare_words.bounds)
        yield rare_words.entries(chunk["chunk"], is_target[is_rare], words=words)


def _count_bigrams(batches: Batches, first_rare: int, buckets: int) -> Batches:
    for chunk, local_ids, is_target in _iter_chunks(batches):
        bigrams = _BucketedKeys.of(
            _encode_bigrams(_to_global_word_ids(chunk, local_ids, first_rare)), buckets
        )
        deltas = np.diff(bigrams.keys, prepend=0)
        bucket_starts = bigrams.bounds[:-1]
        deltas[bucket_starts] = bigrams.keys[bucket_starts]
        packed = arrays.to_varints(deltas, bigrams.bounds)
        yield bigrams.entries(chunk["chunk"], is_target, gaps=packed)


def _sum_counts_by_code(entries: pa.Table, codes: np.ndarray) -> dict[str, np.ndarray]:
    """Sum each model's counts by code within a bucket and return the total for every entry."""
    return {
        name: np.bincount(codes, arrays.from_varints(entries[name])[0]).astype(
            np.int64
        )[codes]
        for name in _MODELS
    }


def _build_bucket_results(
    entries: pa.Table, columns: dict[str, np.ndarray], bounds: np.ndarray
) -> pa.Table:
    packed = {
        name: arrays.to_varints(values, bounds) for name, values in columns.items()
    }
    return pa.table({"bucket": entries["bucket"], "chunk": entries["chunk"]} | packed)


def _aggregate_rare_words(
    entries: pa.Table, first_rare: int, buckets: int, least_count: int
) -> pa.Table:
    """Compute a bucket's word ids and totals. Ids follow hash order to be stable across retries."""
    hashes, bounds = arrays.from_list_array(entries["words"])
    _, codes = np.unique(hashes, return_inverse=True)
    totals = _sum_counts_by_code(entries, codes)
    ids = first_rare + codes * buckets + entries["bucket"][0].as_py()
    ids[totals["in_all"] < least_count] = _UNKNOWN
    return _build_bucket_results(entries, {"ids": ids} | totals, bounds)


def _aggregate_bigrams(entries: pa.Table) -> pa.Table:
    """Replace the per-chunk bigram counts in one bucket with corpus-wide totals."""
    deltas, bounds = arrays.from_varints(entries["gaps"])
    prefix_sums = arrays.sizes_to_offsets(deltas)
    _, codes = arrays.factorize(
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    )
    return _build_bucket_results(entries, _sum_counts_by_code(entries, codes), bounds)


def _count_within_document(doc_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each value within its own document."""
    _, codes = arrays.factorize(doc_indices * (values.max(initial=0) + 1) + values)
    return np.bincount(codes)[codes]


def _score_chunk(
    chunk_table: pa.Table,
    bigram_totals: pa.Table,
    vocabulary: _Vocabulary,
    buckets: int,
    prior: float,
) -> pa.Table:
    chunk = chunk_table.to_struct_array()[0]
    local_ids, bounds = arrays.from_varints(chunk["tokens"].values)
    global_ids = _to_global_word_ids(chunk, local_ids, vocabulary.first_rare)
    local_ids[global_ids == _UNKNOWN] = _UNKNOWN
    doc_lengths = np.diff(bounds)
    doc_indices = arrays.sizes_to_segment_ids(doc_lengths)
    bigram_indices = _BucketedKeys.of(_encode_bigrams(global_ids), buckets).places
    doc_bigram_counts = _count_within_document(doc_indices, bigram_indices)
    doc_word_counts = _count_within_document(doc_indices, local_ids)
    bigram_totals = bigram_totals.sort_by("bucket")

    def compute_mean_loss(
        model_index: int, column: str, in_model: np.ndarray, doc_weights: np.ndarray
    ) -> pa.Array:
        """Return each document's loss from weighted counts, excluding its own if ``in_model``."""
        token_in_model = in_model[doc_indices]
        token_weights = doc_weights[doc_indices]
        totals, _ = arrays.from_varints(bigram_totals[column])
        bigram_counts = token_weights * (
            totals[bigram_indices] - token_in_model * doc_bigram_counts
        )
        word_totals = _build_token_lookup(chunk, column, vocabulary.counts[model_index])
        word_counts = token_weights * (
            word_totals[local_ids] - token_in_model * doc_word_counts
        )
        total_tokens = doc_weights * (
            vocabulary.mass[model_index] - in_model * doc_lengths
        )
        unigram_probs = (word_counts + 1) / (total_tokens + vocabulary.size)[
            doc_indices
        ]
        context_counts = np.roll(word_counts, 1)
        context_counts[bounds[:-1][doc_lengths > 0]] = word_counts[
            bounds[1:][doc_lengths > 0] - 1
        ]
        bigram_probs = (bigram_counts + prior * unigram_probs) / (
            context_counts + prior
        )
        total_bits = np.bincount(doc_indices, -np.log2(bigram_probs), len(doc_lengths))
        return pa.array(total_bits / np.maximum(doc_lengths, 1), mask=doc_lengths == 0)

    is_target = chunk["targets"].values.to_numpy(zero_copy_only=False)
    target_tokens, corpus_tokens = vocabulary.mass
    all_docs_mask = np.ones(len(doc_lengths), bool)
    background_weights = (target_tokens - is_target * doc_lengths) / np.maximum(
        corpus_tokens - doc_lengths, 1
    )
    return pa.table(
        {
            "doc_id": chunk["doc_ids"].values,
            "n_tokens": doc_lengths,
            "target_loss": compute_mean_loss(
                0, "in_target", is_target, all_docs_mask.astype(float)
            ),
            "background_loss": compute_mean_loss(
                1, "in_all", all_docs_mask, background_weights
            ),
        }
    )
