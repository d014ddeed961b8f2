import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallylake.llm import packing, queries
from tallylake.llm.shipping import tokenizer_path
from tallylake.llm.word_encoder import WordEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sample,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(queries.WORD_TOKENIZER)


def expected_pieces(tokenizer_file, docs, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def check_sequence_lengths(rows):
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def test_open_bins_match_brute_force_best_fit():
    rng = random.Random(12)
    bins = packing.OpenBins(capacity=50, most_open=4)
    free_space = {}
    used_bin_ids = set()
    for size in (rng.randint(1, 50) for _ in range(5000)):
        bin_id, offset = bins.place(size)
        if candidates := [
            remaining for remaining in free_space.values() if remaining >= size
        ]:
            assert free_space[bin_id] == min(candidates) == 50 - offset
        else:
            assert offset == 0 and bin_id not in used_bin_ids
            if len(free_space) == 4 and size < 50:
                del free_space[min(reversed(free_space), key=free_space.get)]
        used_bin_ids.add(bin_id)
        if remaining := free_space.pop(bin_id, 50) - size:
            free_space[bin_id] = remaining
    with pytest.raises(ValueError, match="51 tokens"):
        bins.place(51)


def test_packed_pieces_match_full_text_tokenization(spark, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>ΟΔΟΣ 'll x",
        "a " * 63,
        "a " * 64,
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 2), None, None]
    pieces_df = packing.tokenize_and_split(
        with_colliding_columns(make_corpus(spark, texts, ids)), tokenizer_file, 64
    )
    packed = packing.pack(pieces_df, shards=3, length=64, open_sequences=4).collect()
    assert to_multiset(row[:5] for row in packed) == to_multiset(
        expected_pieces(tokenizer_file, zip(ids, texts), 64)
    )
    assert max(check_sequence_lengths(packed)) == 64


def test_fast_path_matches_reference_tokenizer_for_all_character_pairs(tokenizer_file):
    chars = [
        chr(code_point) for code_point in range(0x140) if split_words(chr(code_point))
    ]
    words = [f"{first}{second}S" for first in chars for second in chars]
    reference = Tokenizer.from_file(tokenizer_file)
    actual = WordEncoder(Path(tokenizer_file).read_bytes())(pa.array(words)).to_pylist()
    assert actual == [
        reference.encode(word, add_special_tokens=False).ids for word in words
    ]


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="word by word"):
        packing.tokenize_and_split(
            make_corpus(spark, []), tokenizer_path("byte_bpe_50k.json")
        )


def test_empty_table(spark, tokenizer_file):
    docs = make_corpus(spark, [])
    pieces_df = packing.tokenize_and_split(docs, tokenizer_file)
    assert packing.pack(pieces_df, packing.estimate_num_shards(docs)).isEmpty()


def test_query_padding_is_under_one_percent(spark, data_dir, tokenizer_file):
    rows = queries.build_packing_layout(spark, f"{data_dir}/sf0.01").collect()
    docs = [(doc["doc_id"], doc["text"]) for doc in sample(data_dir, "documents")]
    expected = expected_pieces(tokenizer_file, docs, 2048)
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    )
    sequence_lengths = check_sequence_lengths(rows)
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
