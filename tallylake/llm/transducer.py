"""SentencePiece encoding as a weighted finite-state transducer from characters to piece IDs.

The model is compiled into four components:

- the normalizer, which applies the character map, adds the dummy prefix and collapses spaces;
- the lexicon, a trie that maps a piece's characters to its ID;
- the byte fallback, which adds an arc for any character that is not itself in the vocabulary;
- for BPE, a merge filter whose state is the previous piece. The arc to the next piece has weight 0
  if BPE would not merge across their boundary, and infinite weight otherwise.

Composing them with an input gives a lattice, and the encoding is its shortest path in the tropical
semiring (min, +). A unigram piece's weight is its negative log probability. BPE has no additive
scores, but a sequence of pieces is a valid BPE encoding if and only if every adjacent pair is
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so the filter leaves exactly
one path with finite weight.

Every step is vectorized across inputs. The lattice is built one window at a time, which keeps
memory usage low even for a very long text with no spaces.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm import arrays
from tallylake.llm.character_map import CharacterMap
from tallylake.llm.piece_model import SPACE_MARK, PieceModel, PieceType

# Extra cost of an unknown character, relative to the least likely piece in a unigram model.
_UNKNOWN_PENALTY = 10.0
_CODE_POINTS = 0x110000
_WINDOW_CHARACTERS = 1 << 16
_WINDOW_ARCS = 150_000


class _SparseIntMap(NamedTuple):
    """A sparse integer-to-integer map with vectorized lookups and a default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: dict[int, int], default: int) -> _SparseIntMap:
        keys = sorted(entries)
        return cls(
            np.array(keys, np.int64),
            np.array([*map(entries.get, keys), default], np.int64),
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = arrays.factorize(keys)
        return self.values[arrays.find_sorted(self.keys, unique_keys)][inverse]


class _Arcs(NamedTuple):
    """Lattice arcs between input positions, sorted by ``start``, with the piece ID each emits."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def take(self, indexer: np.ndarray) -> _Arcs:
        return _Arcs(*(column[indexer] for column in self))


class _MergeFilter:
    """Checks which pieces can be adjacent in a BPE encoding.

    Stores each piece's merge history: the first symbol, the last symbol and the next merge score at
    every step. A pair is allowed unless, when both histories are replayed together, a merge across
    their boundary would take priority at some step.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray) -> None:
        self._symbols = len(scores) + 1
        self._scores = np.append(scores, -np.inf)
        sentinel_id = len(scores)
        shape = (self._symbols, max(map(len, ids), default=1))
        self._first, self._last = np.full((2, *shape), sentinel_id, np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self.unreachable: list[int] = []
        scores_by_text = {text: float(scores[piece]) for text, piece in ids.items()}
        merges = {}
        for text, piece in ids.items():
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    merges[ids[text[:split]] * self._symbols + ids[text[split:]]] = (
                        piece
                    )
            self._record_growth(text, ids, scores_by_text)
        self._merges = _SparseIntMap.of(merges, sentinel_id)

    def _record_growth(
        self, text: str, ids: dict[str, int], scores_by_text: dict[str, float]
    ) -> None:
        if not ids.keys() >= set(text):
            raise ValueError(f"The piece {text!r} has a character that is no piece")
        piece, symbols = ids[text], list(text)
        for step in range(len(text)):
            self._first[piece, step], self._last[piece, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merge_scores = [
                scores_by_text.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = self._next_score[piece, step] = max(
                merge_scores, default=-np.inf
            )
            if best_score == -np.inf:
                break
            idx = merge_scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        if len(symbols) > 1:
            self.unreachable.append(piece)

    def allows(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        pairs, inverse = arrays.factorize(before * self._symbols + after)
        allowed = np.ones(len(pairs), bool)
        active_pairs = np.arange(len(pairs))
        left, right = (
            piece * self._first.shape[1] for piece in np.divmod(pairs, self._symbols)
        )
        first = self._first.ravel()
        last = self._last.ravel()
        next_score = self._next_score.ravel()
        while len(active_pairs):
            boundary_key = last[left].astype(np.int64) * self._symbols + first[right]
            boundary_score = self._scores[self._merges.get(boundary_key)]
            left_score = next_score[left]
            right_score = next_score[right]
            # Break score ties in favor of the leftmost merge.
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[active_pairs[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return allowed[inverse]


class Transducer:
    """A compiled SentencePiece model. Uses a plain space in place of the model's space marker."""

    def __init__(self, model: PieceModel) -> None:
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._adds_dummy_prefix = model.adds_dummy_prefix
        self._squeezes_spaces = model.squeezes_spaces
        ids, self._byte_ids = {}, np.zeros(256, np.int32)
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == PieceType.NORMAL:
                ids[piece.text.replace(SPACE_MARK, " ")] = piece_id
            elif piece.type == PieceType.BYTE:
                self._byte_ids[int(piece.text[1:-1], 16)] = piece_id
        self._spans_words = any(" " in text.lstrip(" ") for text in ids)
        self._fallback = len(model.pieces)
        self._compile_lexicon(ids)

        scores = np.array([piece.score for piece in model.pieces])
        self._filter = _MergeFilter(ids, scores) if model.is_bpe else None
        if self._filter:
            self._weights = np.ones(len(scores) + 1)
            self._weights[self._filter.unreachable] = np.inf
        else:
            self._weights = np.append(
                -scores, _UNKNOWN_PENALTY - scores[list(ids.values())].min()
            )

    def _compile_lexicon(self, ids: dict[str, int]) -> None:
        transitions: dict[int, int] = {}
        final_states = {}
        for text, piece in ids.items():
            state = 0
            for char in text:
                state = transitions.setdefault(
                    state * _CODE_POINTS + ord(char), len(transitions) + 1
                )
            final_states[state] = piece
        self._moves = _SparseIntMap.of(transitions, -1)
        # The last entry is reserved for the dead state (-1).
        self._outputs = np.full(len(transitions) + 2, -1)
        self._outputs[list(final_states)] = list(final_states.values())

    def normalize(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        is_empty = pc.equal(texts, "")
        if self._character_map:
            texts = self._character_map.rewrite(texts)
        if self._squeezes_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self._adds_dummy_prefix:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(is_empty, texts, prefixed)
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.utf8_rtrim(texts, " ") if self._squeezes_spaces else texts

    def segments(self, normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each run of spaces and return the segments and per-text offsets.

        Texts are left unsplit if any piece in the vocabulary spans a word boundary.
        """
        data, offsets = arrays.from_binary_array(normalized)
        is_split = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_space = data == ord(" ")
            is_split[1:-1] = is_space[1:] > is_space[:-1]
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        return arrays.to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, offsets
        )

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the shortest-path IDs for each segment, which must be normalized and non-empty."""
        data, _ = arrays.from_binary_array(segments)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = arrays.sizes_to_offsets(pc.utf8_length(segments).to_numpy())
        return self._output(self._shortest_path(code_points, offsets), data, offsets)

    def _compose(
        self, code_points: np.ndarray, offsets: np.ndarray, first: int
    ) -> _Arcs:
        """Build a window's arcs by walking the trie from every position, one character per pass."""
        start = np.arange(first, min(first + _WINDOW_CHARACTERS, len(code_points)))
        segment_end = offsets[np.searchsorted(offsets, start, "right")]
        state = np.zeros_like(start)
        matches, depth = [], 0
        while len(start):
            state = self._moves.get(state * _CODE_POINTS + code_points[start + depth])
            piece = self._outputs[state]
            depth += 1
            if depth == 1:
                piece[piece < 0] = self._fallback
            accepted = np.flatnonzero(piece >= 0)
            matches.append((start[accepted], start[accepted] + depth, piece[accepted]))
            active = np.flatnonzero(
                (state >= 0) & (start + depth < segment_end[start - first])
            )
            start, state = start[active], state[active]
        arcs = _Arcs(*map(np.concatenate, zip(*matches)))
        order = np.argsort(arcs.start, kind="stable")
        last_start = arcs.start[order[:_WINDOW_ARCS][-1]]
        return arcs.take(order[: np.count_nonzero(arcs.start <= last_start)])

    def _shortest_path(self, code_points: np.ndarray, offsets: np.ndarray) -> _Arcs:
        """Find the best incoming arc at each position, then backtrack from all cut points at once.

        A cut point is a position that no arc spans, so every path goes through it.
        """
        positions = np.arange(len(code_points) + 1)
        best = _Arcs(np.zeros_like(positions), positions, np.zeros_like(positions))
        is_cut_point = positions == 0
        arcs = best.take(positions[:0])
        distance = np.zeros(0)
        first = 0
        while first < len(code_points):
            arcs = _Arcs(
                *map(
                    np.concatenate,
                    zip(arcs, self._compose(code_points, offsets, first)),
                )
            )
            stop = arcs.start[-1] + 1
            window = positions[first + 1 : stop + 1]
            max_end = np.maximum.accumulate(arcs.end)[
                np.searchsorted(arcs.start, window) - 1
            ]
            is_cut_point[window] = max_end == window
            distance = self._distances(arcs, distance, is_cut_point, first, stop)

            # Break distance ties in favor of the path whose last piece starts earliest.
            candidates = np.flatnonzero((arcs.end <= stop) & np.isfinite(distance))
            candidates = candidates[
                np.lexsort((distance[candidates], arcs.end[candidates]))
            ]
            chosen = arcs.take(candidates[arrays.mark_run_starts(arcs.end[candidates])])
            best.start[chosen.end], best.piece[chosen.end] = chosen.start, chosen.piece
            arcs, distance, first = (
                arcs.take(arcs.end >= stop),
                distance[arcs.end >= stop],
                stop,
            )

        on_path = is_cut_point.copy()
        current = np.flatnonzero(is_cut_point)
        while len(current):
            current = best.start[current]
            current = current[~is_cut_point[current]]
            on_path[current] = True
        return best.take(np.flatnonzero(on_path)[1:])

    def _distances(
        self,
        arcs: _Arcs,
        prev_distance: np.ndarray,
        is_cut_point: np.ndarray,
        first: int,
        stop: int,
    ) -> np.ndarray:
        """Run Viterbi with arcs as states, since the merge filter depends on the previous piece.

        Distances are measured from the last cut point. ``prev_distance`` covers the arcs carried
        over from the previous window. Spans between cut points are independent, so each pass
        advances all of them.
        """
        window = np.arange(first, stop + 1)
        arc_offsets = np.searchsorted(arcs.start, window)
        last_cut_point = np.maximum.accumulate(
            np.where(is_cut_point[window], window, first)
        )
        interior = np.flatnonzero((arcs.end < stop) & ~is_cut_point[arcs.end])
        depth = arcs.end[interior] - last_cut_point[arcs.end[interior] - first]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        interior, depth = interior[order], depth[order]

        fan_out = np.diff(arc_offsets)[arcs.end[interior] - first]
        prev_idx = np.repeat(interior, fan_out)
        depth = np.repeat(depth, fan_out)
        next_idx = arrays.ranges(arc_offsets[arcs.end[interior] - first], fan_out)
        if self._filter:
            allowed = np.flatnonzero(
                self._filter.allows(arcs.piece[prev_idx], arcs.piece[next_idx])
            )
            prev_idx = prev_idx[allowed]
            next_idx = next_idx[allowed]
            depth = depth[allowed]

        weight = self._weights[arcs.piece]
        distance = np.where(is_cut_point[arcs.start], weight, np.inf)
        distance[: len(prev_distance)] = prev_distance
        pass_starts = np.flatnonzero(arrays.mark_run_starts(depth))[1:]
        for sources, targets in zip(
            np.split(prev_idx, pass_starts), np.split(next_idx, pass_starts)
        ):
            np.minimum.at(distance, targets, distance[sources] + weight[targets])
        return distance

    def _output(
        self, path: _Arcs, data: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the path's IDs per segment, expanding fallback arcs to one ID per UTF-8 byte."""
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_fallback = path.piece == self._fallback
        sizes = np.where(
            is_fallback, byte_offsets[path.end] - byte_offsets[path.start], 1
        )
        ids = np.repeat(path.piece, sizes).astype(np.int32)
        fallback_indices = arrays.ranges(
            byte_offsets[path.start[is_fallback]], sizes[is_fallback]
        )
        ids[ids == self._fallback] = self._byte_ids[data[fallback_indices]]
        return arrays.to_list_array(
            ids, arrays.sizes_to_offsets(sizes)[np.searchsorted(path.start, offsets)]
        )
