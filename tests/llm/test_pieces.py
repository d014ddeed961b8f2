import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallylake.llm import pieces, queries, transducer
from tallylake.llm.piece_model import PieceModel
from tallylake.llm.shipping import tokenizer_path
from tallylake.llm.words import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sample,
    with_colliding_columns,
)

# Protobuf fields appended to a model file override its settings, so no retraining is needed.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_CHARACTERS = b"\x12\x02\x18\x04"
DUMMY_PREFIX = b"\x1a\x02\x18\x01"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACE_SPEC = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.PIECE_MODEL)


def load_models(model_file, overrides):
    model_proto = Path(model_file).read_bytes() + overrides
    return PieceModel.parse(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def encode_texts(model, texts):
    encoder = transducer.Transducer(model)
    segments = encoder.segments(encoder.normalize(pa.array(texts)))
    token_ids, offsets = WordCache(encoder.encode).ids(*segments)
    return [token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def generate_adversarial_texts(model):
    """Generate concatenated pieces, whose merges compete at each boundary, and repeated-character runs."""
    rng = random.Random(6)
    vocabulary = [piece.text.replace("▁", " ") for piece in model.pieces]
    texts = ["".join(rng.choices(vocabulary, k=8)) for _ in range(4000)]
    texts += ["".join(rng.choices(" ▁a=-\r\n\U0001fae0", k=20)) for _ in range(1000)]
    texts += [char * count + "x" for char in " =-*a." for count in range(70)]
    return texts + ["=" * 5000, *EDGE_CASE_TEXTS[1:]]


@pytest.mark.parametrize(
    "settings", [b"", NO_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACE_SPEC]
)
def test_shortest_path_bpe_encoding_and_decoding_match_sentencepiece(
    model_file, settings
):
    model, reference = load_models(model_file, settings)
    texts = generate_adversarial_texts(model)
    encoded = reference.encode(texts)
    assert encode_texts(model, texts) == encoded

    rng = random.Random(7)
    space_id = reference.piece_to_id("▁")
    byte_and_word_ids = range(3, 400)
    encoded += [rng.choices(byte_and_word_ids, k=6) for _ in range(2000)]
    encoded += [rng.choices([0, 1, 2, space_id, 259, 272], k=4) for _ in range(300)]
    decoded = pieces.PieceDecoder(model).spell(pa.array(encoded, pa.list_(pa.int32())))
    assert decoded.to_pylist() == reference.decode(encoded)


@pytest.mark.parametrize(
    "rules, spaces",
    [("nmt_nfkc_cf", REMOVE_EXTRA_WHITESPACE_SPEC), ("nfkc", DUMMY_PREFIX)],
)
def test_character_map_normalization_matches_sentencepiece(model_file, rules, spaces):
    normalizer_proto = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    model, reference = load_models(model_file, normalizer_proto + spaces)
    rng = random.Random(14)
    chars = "aeAß \t\n\x01\xa0\u0301\u0323\u0308\u1100\u1161\u11a8\u200bﬁ½ｶﾞ①\ufdfa🙂"
    texts = ["".join(rng.choices(chars, k=rng.randrange(12))) for _ in range(5000)]
    assert model.character_map and encode_texts(model, texts) == reference.encode(texts)


def test_encoding_is_correct_across_window_boundaries(model_file, monkeypatch):
    monkeypatch.setattr(transducer, "_WINDOW_CHARACTERS", 23)
    monkeypatch.setattr(transducer, "_WINDOW_ARCS", 40)
    model, reference = load_models(model_file, b"")
    texts = [*generate_adversarial_texts(model)[:5400:20], " " * 300, "=" * 300]
    assert encode_texts(model, texts) == reference.encode(texts)


def test_shortest_path_unigram_encoding_matches_sentencepiece(model_file):
    model, reference = load_models(model_file, AS_UNIGRAM + NO_DUMMY_PREFIX)
    # Remove spaces: they score -1e9 in this vocabulary, so SentencePiece's float32 sums lose precision.
    texts = [
        text.replace(" ", "").replace("▁", "")
        for text in generate_adversarial_texts(model)
        if len(text) < 200
    ]
    assert encode_texts(model, texts) == reference.encode(texts)


def test_rejects_unsupported_model_type(model_file):
    with pytest.raises(ValueError, match="unigram or BPE"):
        load_models(model_file, AS_CHARACTERS)


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, model_file):
    docs = make_corpus(
        spark,
        [*EDGE_CASE_TEXTS, "twice", "twice"],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    decoded_df = pieces.decode(
        pieces.encode(with_colliding_columns(docs), model_file), model_file
    )
    assert decoded_df.collect() == docs.select("doc_id", "text").collect()
    verified_df = pieces.encode(
        make_corpus(spark, [None, "", "a▁b"]), model_file, verify=True
    )
    assert [row.round_trip for row in verified_df.collect()] == [None, True, False]
    assert pieces.decode(
        pieces.encode(make_corpus(spark, []), model_file), model_file
    ).isEmpty()


def test_out_of_vocabulary_ids_decode_as_unknown(spark, model_file):
    encoded_df = spark.createDataFrame(
        [(1, [272, None, -1, 32000])], "doc_id long, ids array<int>"
    )
    assert pieces.decode(encoded_df, model_file).first().text == "the" + " ⁇ " * 3


def test_query_token_ids_match_sentencepiece(spark, data_dir, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    rows = queries.encode_sentencepiece(spark, f"{data_dir}/sf0.01").collect()
    expected = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in sample(data_dir, "documents")
    }
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
