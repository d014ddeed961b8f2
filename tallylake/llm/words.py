"""Vectorized word splitting and hashing for batches of texts.

Words are delimited by ASCII whitespace. Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm import arrays

Batches = Iterator[pa.RecordBatch]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split batches to at most ``max_bytes`` of text each. An oversized row gets its own batch."""
    for batch in batches:
        offsets = arrays.sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop
            # Arrow's memory pool would otherwise retain its peak allocation across slices.
            pa.default_memory_pool().release_unused()


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content_hash = arrays.mix64(
            uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return arrays.mix64(content_hash + remaining.view(np.uint64))

    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_idx] - 1) // 8
    range_idx = np.repeat(long_idx, num_tail_blocks)
    block_offsets = 8 * arrays.ranges(1, num_tail_blocks)
    tail_hashes = hash_blocks(
        starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
    )
    hashes[long_idx] += np.add.reduceat(
        tail_hashes, arrays.sizes_to_offsets(num_tail_blocks)[:-1]
    )
    return hashes


class WordBatch:
    """A batch of texts split into words.

    ``data`` holds the newline-terminated texts, and ``bounds`` holds their cumulative word counts.
    """

    def __init__(self, texts: pa.Array, lower_case: bool = False) -> None:
        texts = texts.cast(pa.string()).fill_null("")
        texts = pc.binary_join_element_wise(texts, "", "\n")
        self.data, self.text_bounds = arrays.from_binary_array(
            pc.ascii_lower(texts) if lower_case else texts
        )
        self.in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.lengths = word_boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.LargeBinaryArray:
        word_bytes = np.compress(self.in_word, self.data)
        return arrays.to_binary_array(word_bytes, arrays.sizes_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        return _hashes(self.data, self.starts, self.lengths)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every n-gram of ``width`` words, and the n-gram count per text.

        A shorter text yields a single n-gram of all its words. A text with no words yields none.
        """
        hashes = np.concatenate([self.hashes(), np.zeros(width, np.uint64)])
        num_words = len(self.starts)
        short_idx = np.flatnonzero((self.counts > 0) & (self.counts < width))
        ngram_hashes = np.zeros(num_words, np.uint64)
        short_hashes = np.zeros(len(short_idx), np.uint64)
        for step in range(width):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += hashes[step : step + num_words]
            short_hashes = np.where(
                step < self.counts[short_idx],
                ngram_hashes[self.bounds[short_idx]],
                short_hashes,
            )
        ngram_hashes[self.bounds[short_idx]] = short_hashes
        ngram_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return (
            arrays.mix64(ngram_hashes[arrays.ranges(self.bounds[:-1], ngram_counts)]),
            ngram_counts,
        )


class WordCache:
    """Caches token IDs so that each distinct word is passed to ``encode`` only once.

    When broadcast, the cache lives as long as the Python worker, so later tasks reuse it. It uses
    flat arrays, a third the size of a dict, and is cleared once it exceeds ``capacity`` bytes.
    Words are looked up by hash and then compared, so a collision only causes re-encoding.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 32 << 20
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._clear()

    def _clear(self) -> None:
        # Unknown hashes map to slot 0, an empty-string sentinel that never matches a real word.
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(1, np.int32)

    def ids(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, and ``word_offsets`` converted to token offsets."""
        dict_encoded = words.dictionary_encode()
        slots = self._places_of(dict_encoded.dictionary)
        token_ids = self._ids.take(slots).take(dict_encoded.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)

    def _places_of(self, unique_words: pa.Array) -> np.ndarray:
        cache_arrays = self._words, self._ids, self._hashes, self._places
        if sum(array.nbytes for array in cache_arrays) > self._capacity:
            self._clear()
        data, offsets = arrays.from_binary_array(unique_words)
        hashes = _hashes(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        slots = np.empty(len(hashes), np.int32)
        slots[order] = self._places[arrays.find_sorted(self._hashes, hashes[order])]
        is_new = pc.not_equal(self._words.take(slots), unique_words).to_numpy(
            zero_copy_only=False
        )
        if is_new.any():
            new_words = unique_words.filter(is_new)
            new_idx = order[is_new[order]]
            slots[is_new] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new_words.cast(pa.string()))]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            insert_idx = np.searchsorted(self._hashes, hashes[new_idx])
            self._hashes = np.insert(self._hashes, insert_idx, hashes[new_idx])
            self._places = np.insert(self._places, insert_idx, slots[new_idx])
        return slots
