"""Encode text to SentencePiece ids and decode ids back to text.

The model is compiled once into a weighted transducer (see ``transducer``) and broadcast; its size
depends only on the vocabulary. Each partition is processed independently, without a shuffle.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.llm import arrays
from tallylake.llm.piece_model import SPACE_MARK, PieceModel, PieceType
from tallylake.llm.shipping import prepare_tasks, read_file
from tallylake.llm.transducer import Transducer
from tallylake.llm.words import Batches, WordCache, split_batches

_SLICE_BYTES = 4 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without BOS or EOS tokens.

    With ``verify``, the ids are also decoded and ``round_trip`` indicates whether the result equals
    the input. It does unless the model collapses spaces or the text contains the space marker
    U+2581.

    A null text yields nulls, and an empty text yields no ids. All rows are returned, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    model = PieceModel.parse(read_file(spark, model_file))
    transducer = Transducer(model)
    tokenizer_bc = spark.sparkContext.broadcast(
        (
            transducer,
            WordCache(transducer.encode),
            PieceDecoder(model) if verify else None,
        )
    )
    schema = "doc_id long, ids array<int>" + (", round_trip boolean" if verify else "")
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(partial(_encode_batches, tools=tokenizer_bc), schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    A null ``ids`` array yields a null text. Control pieces produce no output. A null or
    out-of-range id decodes as the unknown piece, and each invalid UTF-8 byte as U+FFFD.
    """
    spark = encoded.sparkSession
    prepare_tasks(spark)
    model = PieceModel.parse(read_file(spark, model_file))
    decode_fn = partial(
        _decode_batches, surfaces=spark.sparkContext.broadcast(PieceDecoder(model))
    )
    ids = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return ids.mapInArrow(decode_fn, "doc_id long, text string")


class PieceDecoder:
    """Single-state inverse of the transducer that maps each piece id to its bytes."""

    def __init__(self, model: PieceModel) -> None:
        def to_surface_bytes(text: str, piece_type: PieceType) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes([int(text[1:-1], 16)])
            special_surfaces = {
                PieceType.CONTROL: "",
                PieceType.UNKNOWN: model.unknown_surface,
            }
            return special_surfaces.get(
                piece_type, text.replace(SPACE_MARK, " ")
            ).encode()

        surfaces = [to_surface_bytes(piece.text, piece.type) for piece in model.pieces]
        has_space_prefix = [piece.text.startswith(SPACE_MARK) for piece in model.pieces]
        strip_prefix = model.adds_dummy_prefix or model.squeezes_spaces
        # At the start of a text, strip the leading space that the normaliser may have added.
        leading_surfaces = [
            text[strip_prefix and has_prefix :]
            for text, has_prefix in zip(surfaces, has_space_prefix)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self._ends_opening = np.array(
            [*map(bool, leading_surfaces if model.squeezes_spaces else surfaces)]
        )
        self._unknown = [piece.type for piece in model.pieces].index(PieceType.UNKNOWN)

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        ids, bounds = arrays.from_list_array(id_lists)
        vocab_size = len(self._ends_opening)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown).astype(
            np.int32, copy=False
        )
        positions, ends = bounds[:-1], bounds[1:]
        while (in_bounds := positions < ends).any():
            positions = positions[in_bounds]
            ends = ends[in_bounds]
            still_leading = ~self._ends_opening[ids[positions]]
            ids[positions] += vocab_size
            positions = positions[still_leading] + 1
            ends = ends[still_leading]
        data, offsets = arrays.from_binary_array(self._surfaces.take(ids))
        decoded = pc.if_else(
            id_lists.is_valid(), arrays.to_binary_array(data, offsets[bounds]), None
        )
        try:
            return decoded.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text and _decode_utf8_lossy(text) for text in decoded.to_pylist()],
                pa.string(),
            )


def _decode_utf8_lossy(data: bytes) -> str:
    return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _encode_batches(batches: Batches, tools: Broadcast) -> Batches:
    transducer, cache, decoder = tools.value
    for batch in split_batches(batches, _SLICE_BYTES):
        texts = batch["text"]
        ids, bounds = cache.ids(*transducer.segments(transducer.normalize(texts)))
        id_lists = pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), ids, mask=texts.is_null()
        )
        verify_columns = (
            {"round_trip": pc.equal(decoder.spell(id_lists), texts)} if decoder else {}
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": id_lists} | verify_columns
        )


def _decode_batches(batches: Batches, surfaces: Broadcast) -> Batches:
    for batch in batches:
        texts = surfaces.value.spell(batch["ids"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})
