from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import arrays
from tallylake.llm.words import WordCache, WordBatch, split_batches
from tests.llm.support import split_words

TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\x00é🙂", max_size=40), min_size=1, max_size=6
)
LISTS = st.lists(st.lists(st.integers(-5, 20)), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


def split_by_bounds(values, bounds):
    return [list(values[start:stop]) for start, stop in zip(bounds, bounds[1:])]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 20_000))))
def test_varints_round_trip(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    encoded = arrays.to_varints(
        values, arrays.sizes_to_offsets(np.array([*map(len, sequences)], int))
    )
    assert split_by_bounds(*arrays.from_varints(encoded)) == sequences
    assert split_by_bounds(*arrays.from_varints(encoded[1:])) == sequences[1:]


@hypothesis_settings
@given(LISTS, LISTS, st.sampled_from([1, 30, 1000]))
def test_overlaps_count_distinct_common_values(left_lists, right_lists, max_cells):
    lists = [pa.array(side, pa.list_(pa.int64())) for side in (left_lists, right_lists)]
    with mock.patch.object(arrays, "_MATRIX_CELLS", max_cells):
        actual = arrays.count_pairwise_overlaps(*lists).tolist()
    assert actual == [
        [len(set(left) & set(right)) for right in right_lists] for left in left_lists
    ]


@hypothesis_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = WordBatch(pa.array(texts, pa.string()))
    actual = [word.decode() for word in words.strings().to_pylist()]
    assert split_by_bounds(actual, words.bounds) == [*map(split_words, texts)]


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_window_hashes_match_iff_words_match(texts, width):
    expected = [
        tuple(words[start : start + width])
        for words in (split_words(text, lower_case=True) for text in texts)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes, window_counts = WordBatch(
        pa.array(texts, pa.string()), lower_case=True
    ).windows(width)
    assert len(hashes) == window_counts.sum() == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    words = [
        "x" * 999 + "a",
        "x" * 999 + "b",
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    assert len(set(WordBatch(pa.array(words)).hashes())) == 4


def test_split_batches_preserves_rows_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "", "d"]})
    assert [len(chunk) for chunk in split_batches([batch], 4)] == [3, 1, 2]


def test_cache_encodes_each_word_once_until_full():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words.to_pylist())
        return pa.array(
            [[len(word)] * len(word) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    cache = WordCache(encode, capacity=100)
    for text, ids in [
        ("a bb a", [1, 2, 2, 1]),
        ("bb ccc", [2, 2, 3, 3, 3]),
        ("a", [1]),
    ]:
        words = WordBatch(pa.array([text]))
        assert split_by_bounds(*cache.ids(words.strings(), words.bounds)) == [ids]
    assert encoded_words == ["a", "bb", "ccc", "a"]
