"""Exact top-k search by inner product, on a bit-sliced index of quantised vectors.

The index holds, for each block of rows, one bitmap per bit of each attribute. A query's scores are
built as a bit-sliced sum: full adders of AND, OR and XOR work on 64 rows per machine word. The best
rows are then read off from the most significant slice downward (Rinfret, O'Neil and O'Neil,
"Bit-Sliced Index Arithmetic", 2001). The rows left on the boundary after the last slice have equal
scores, and their ids decide.

Queries are cut into blocks as well, and each pair of blocks is one unit of work that returns k rows
per query. Neither side is broadcast or collected, and both are dealt by id, so a vector that is
repeated very often makes no hot spot.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tallylake.llm import arrays
from tallylake.llm.frames import parts_for, spread_over_tasks
from tallylake.llm.shipping import prepare_tasks
from tallylake.sources.workspace import keep

SCALE = 256
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
# Queries are taken so many at a time that one slice of their sums has about this many words.
_WORDS_AT_ONCE = 1024
# Two vectors with squared lengths below this have an inner product that fits 64 bits.
_MOST_SQUARED_LENGTH = 9.2e18


@dataclass(frozen=True)
class SliceIndex:
    """A stored table with a row for each block, numbered from 0 to below ``size``."""

    blocks: DataFrame
    size: int


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, in which each component x of ``embedding`` is floor(scale * x).

    Rows take no part if their id or vector is null, if a component is null or not finite, or if the
    vector is so long that scores could overflow 64 bits. A repeated id counts once, with its least
    vector. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared = aggregate(
        "vector", lit(0.0), lambda total, x: total + F.pow(F.abs(x) + 1, 2)
    )
    return (
        embeddings.select(col("vec_id").cast("long"), scaled.alias("vector"))
        .filter(col("vec_id").isNotNull() & (squared < _MOST_SQUARED_LENGTH))
        .groupBy("vec_id")
        .agg(F.min(transform("vector", lambda x: floor(x))).alias("vector"))
    )


def build_index(vectors: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> SliceIndex:
    """Slice the output of ``quantize``. Shorter vectors are filled up with zeros."""
    schema = "block long, ids array<long>, lows array<long>, slices binary"
    dealt, size = _in_blocks(vectors, rows_per_block)
    return SliceIndex(
        keep(dealt.applyInArrow(_slice_block, schema), "bit-slices"), size
    )


def search(
    index: SliceIndex,
    queries: DataFrame,
    k: int = 5,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best rows.

    ``queries`` are output of ``quantize``. The row with a query's own id is no candidate. Equal
    scores go to the smaller id, and a query with fewer than ``k`` candidates gets them all.
    """
    dealt, size = _in_blocks(queries, queries_per_block)
    schema = "query_block long, query_ids array<long>, weights binary"

    def every(blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(blocks - 1)))

    cell = ["block", "query_block"]
    batches = dealt.applyInArrow(_query_block, schema).withColumn(
        "block", every(index.size)
    )
    blocks = index.blocks.withColumn("query_block", every(size))
    batches, blocks = (
        spread_over_tasks(side, index.size * size, *cell) for side in (batches, blocks)
    )
    best = blocks.join(batches.hint("merge"), cell).mapInArrow(
        partial(_search_cells, k=k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _in_blocks(vectors: DataFrame, rows_per_block: int) -> tuple[GroupedData, int]:
    prepare_tasks(vectors.sparkSession)
    size = parts_for(vectors.count(), rows_per_block)
    block = pmod(xxhash64("vec_id"), lit(size)).alias("block")
    dealt = spread_over_tasks(vectors.select(block, "vec_id", "vector"), size, "block")
    return dealt.groupBy("block"), size


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids in ascending order, and their vectors filled up to one length."""
    rows = rows.sort_by("vec_id")
    values, bounds = arrays.list_values(rows["vector"])
    sizes = np.diff(bounds)
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[arrays.owners(sizes), arrays.ranges(0, sizes)] = values
    return rows["vec_id"].to_numpy(), matrix


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _slice_block(rows: pa.Table) -> pa.Table:
    """Slices of each attribute's distance from its least value, which is never negative."""
    ids, matrix = _matrix(rows)
    lows = matrix.min(axis=0)
    raised = (matrix - lows).T
    bits = max(1, int(raised.max()).bit_length())
    slices = np.stack([_bitmaps(raised >> bit & 1 == 1) for bit in range(bits)])
    columns = {"ids": [ids], "lows": [lows], "slices": [slices.tobytes()]}
    return pa.table({"block": rows["block"][:1]} | columns)


def _query_block(rows: pa.Table) -> pa.Table:
    ids, matrix = _matrix(rows)
    columns = {"query_ids": [ids], "weights": [matrix.astype("<i8").tobytes()]}
    return pa.table({"query_block": rows["block"][:1]} | columns)


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in batch.to_struct_array():
            ids, lows, query_ids = (
                cell[name].values.to_numpy() for name in ("ids", "lows", "query_ids")
            )
            words = parts_for(len(ids), 64)
            slices = np.frombuffer(cell["slices"].as_buffer(), "<u8").reshape(
                -1, len(lows), words
            )
            given = np.frombuffer(cell["weights"].as_buffer(), "<i8").reshape(
                len(query_ids), -1
            )
            weights = np.pad(given, [(0, 0), (0, len(lows))])[:, : len(lows)]
            # A negative weight adds the attribute's complement, and so a constant too much.
            terms = np.concatenate(
                [slices, ~slices, np.zeros_like(slices[:, :1])], axis=1
            )
            constants = weights @ lows + np.minimum(weights, 0).sum(axis=1) * (
                2 ** len(slices) - 1
            )
            found = []
            at_once = parts_for(_WORDS_AT_ONCE, words)
            for first in range(0, len(query_ids), at_once):
                some = slice(first, first + at_once)
                sums = weighted_sums(terms, weights[some])
                query, row = top_rows(sums, _bitmaps(query_ids[some, None] != ids), k)
                scores = _values_at(sums, query, row) + constants[some][query]
                found.append((query_ids[some][query], ids[row], scores))
            columns = [np.concatenate(parts) for parts in zip(*found)]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def weighted_sums(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The slices of each query's sum, as ``[bit, query, word]``, least significant first.

    ``terms`` is ``[bit, attribute, word]``: the attributes, their complements and one of zeros.
    Bit j of a weight puts slice s of its attribute into column j + s, as in long multiplication.
    """
    attributes = weights.shape[1]
    sizes = np.abs(weights)
    signed = np.arange(attributes) + attributes * (weights < 0)
    picks = []
    for bit in range(int(sizes.max()).bit_length()):
        is_set = sizes >> bit & 1 == 1
        picked = np.sort(np.where(is_set, signed, 2 * attributes), axis=1)
        picks.append(picked[:, : is_set.sum(axis=1).max()].T)
    wanted = defaultdict(list)
    for bit, picked in enumerate(picks):
        for place, slices in enumerate(terms, bit):
            wanted[place].append((slices, picked))

    zero = np.zeros((1, len(weights), terms.shape[2]), np.uint64)
    sums, carries = [], [zero]
    while carries or wanted:
        products = [slices[picked] for slices, picked in wanted.pop(len(sums), [])]
        column = np.concatenate([*products, *carries])
        carries = []
        while len(column) > 1:
            if len(column) == 2:
                column = np.concatenate([column, zero])
            column = _add_triples(column, carries)
        sums.append(column[0].copy() if len(column) else zero[0])
    return np.stack(sums)


def _add_triples(column: np.ndarray, carries: list[np.ndarray]) -> np.ndarray:
    """Full adders turn three bitmaps into one, in place, and a carry for the next column."""
    third = len(column) // 3
    a = column[:third]
    b = column[-2 * third : -third]
    c = column[-third:]
    carry = a & b
    a ^= b
    carry |= np.bitwise_and(a, c, out=b)
    a ^= c
    carries.append(carry)
    return column[: -2 * third]


def top_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The query and row of the ``k`` greatest sums of each query; equal sums go to earlier rows."""
    certain, boundary = np.zeros_like(candidates), candidates
    for bits in sums[::-1]:
        leading = certain | boundary & bits
        too_many = np.bitwise_count(leading).sum(axis=1, keepdims=True) > k
        certain = np.where(too_many, certain, leading)
        boundary = boundary & np.where(too_many, bits, ~bits)
    certain, boundary = (
        np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
        for bitmaps in (certain, boundary)
    )
    vacancies = k - certain.sum(axis=1, keepdims=True)
    return np.nonzero(certain | boundary & (boundary.cumsum(axis=1) <= vacancies))


def _values_at(sums: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sums read out of their slices, modulo 2^64, which is exact for any score that fits."""
    bits = sums[:64, query, row // 64] >> (row % 64).astype(np.uint64) & np.uint64(1)
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )
