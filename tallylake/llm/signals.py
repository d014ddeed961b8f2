"""Per-document text statistics used as input signals for the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tallylake.llm import arrays
from tallylake.llm.shipping import prepare_tasks
from tallylake.llm.words import Batches, WordBatch, split_batches

REPEAT_WINDOW = 3
_SLICE_BYTES = 1 << 20
# The character class counted by each signal.
_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
    "n_exclamations": "!?",
}
COUNTS = (
    "n_words",
    "word_chars",
    *_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            index
            for index, chars in enumerate(_CHARACTERS.values())
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)


def compute_signals(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``COUNTS`` columns, computed over each full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a trigram that occurs more than once in the text.

    All counts are 0 for null and empty texts. All rows and other columns are preserved, except
    that existing count columns are overwritten.
    """
    prepare_tasks(docs.sparkSession)
    docs = docs.drop(*COUNTS)
    # Python tasks do not support every column name, so rename pass-through columns by position.
    renamed = docs.toDF(
        *[c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    )
    fields = [
        *renamed.drop("text").schema,
        *[StructField(name, LongType()) for name in COUNTS],
    ]
    signals = renamed.mapInArrow(_compute_batch_signals, StructType(fields))
    return signals.toDF(*docs.drop("text").columns, *COUNTS)


def _compute_batch_signals(batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        words = WordBatch(batch["text"])
        counts = _count_characters(words) | _count_lines(words)
        counts |= {
            "n_words": words.counts,
            "n_repeat_words": _count_repeated_words(words),
        }
        passthrough = batch.drop_columns("text")
        columns = [
            *passthrough.columns,
            *[pa.array(counts[name], pa.int64()) for name in COUNTS],
        ]
        yield pa.record_batch(columns, [*passthrough.schema.names, *COUNTS])


def _count_characters(words: WordBatch) -> dict[str, np.ndarray]:
    classes = np.frombuffer(words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    counts = {
        name: arrays.count_per_segment(classes == index, words.text_bounds)
        for index, name in enumerate(_CHARACTERS)
    }
    word_bytes = np.diff(arrays.sizes_to_offsets(words.lengths)[words.bounds])
    continuation_bytes = arrays.count_per_segment(
        words.data & 0xC0 == 0x80, words.text_bounds
    )
    return counts | {"word_chars": word_bytes - continuation_bytes}


def _count_lines(words: WordBatch) -> dict[str, np.ndarray]:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    codes = (
        arrays.to_binary_array(words.data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    text_ids = arrays.sizes_to_segment_ids(
        np.diff(np.searchsorted(line_offsets, words.text_bounds))
    )[has_word]
    distinct_line_text_ids = np.unique(text_ids * len(codes) + codes[has_word]) // len(
        codes
    )
    n_lines = np.bincount(text_ids, minlength=len(words.counts))
    n_distinct = np.bincount(distinct_line_text_ids, minlength=len(words.counts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    ngram_hashes, sizes = words.windows(REPEAT_WINDOW)
    ngram_hashes += arrays.sizes_to_segment_ids(sizes).view(np.uint64)
    sorted_hashes = np.sort(ngram_hashes)
    repeated = sorted_hashes[~arrays.mark_run_starts(sorted_hashes)]
    is_repeated = pc.is_in(pa.array(ngram_hashes), pa.array(repeated)).to_numpy(
        zero_copy_only=False
    )
    repeat_starts = arrays.ranges(words.bounds[:-1], sizes)[is_repeated]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return arrays.count_per_segment(is_covered, words.bounds)
