"""Encode individual words as token IDs using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from itertools import chain

import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The standard normalizers for a lowercase, byte-level vocabulary, as serialized in the JSON file.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRINTABLE_LATIN_1 = [*map(chr, range(0x21, 0x7F)), *map(chr, range(0xA1, 0x100))]


class WordEncoder:
    """Encodes words to the same token IDs as ``tokenizers``, with a fast path for Latin-1.

    The library spends most of its time tracking offsets during preprocessing. With the standard
    config, a Latin-1 word only needs lowercasing and splitting on the configured pattern, so its
    pre-tokens are passed directly to the model. All other words go through the full pipeline.
    """

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        text_ids, *ids_per_word = map(
            self._whole_way, ["one  two\nsix.", "one", "two", "six."]
        )
        if text_ids != list(chain(*ids_per_word)):
            raise ValueError("The tokenizer does not encode a text word by word")
        config = json.loads(content)
        self._split = _get_split_pattern(config)
        added_prefixes = {token["content"][0] for token in config["added_tokens"]}
        self._plain = {
            char
            for char in _PRINTABLE_LATIN_1
            if not added_prefixes & {char, char.lower()}
        }
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = [
            byte_level.pre_tokenize_str(chr(code))[0][0] for code in range(0x100)
        ]

    def __call__(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        supports_fast_path = self._plain.issuperset

        def encode_word(word: str) -> list[int]:
            if not (self._split and supports_fast_path(word)):
                return self._whole_way(word)
            pre_tokens = self._split.findall(word.lower())
            if not word.isascii():
                pre_tokens = [
                    pre_token.translate(self._as_bytes) for pre_token in pre_tokens
                ]
            return [
                token.id for pre_token in pre_tokens for token in tokenize(pre_token)
            ]

        return pa.array(
            map(encode_word, words.to_pylist()), pa.list_(pa.int32()), size=len(words)
        )

    def _whole_way(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _get_split_pattern(config: dict) -> regex.Pattern | None:
    """Return the pre-tokenizer's split regex, or None if the preprocessing is non-standard."""
    match config["normalizer"], (config["pre_tokenizer"] or {}).get("pretokenizers"):
        case {"normalizers": normalizers}, [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            normalizers == _LOWERCASE_NORMALIZERS
        ):
            return regex.compile(pattern)
    return None
