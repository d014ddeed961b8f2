"""Apply SentencePiece normalisation rules, such as NFKC, as a finite automaton.

A model stores the rules as a double-array trie over UTF-8 bytes, whose final states point to the
replacements. Text is rewritten from left to right, always using the longest matching rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallylake.llm import arrays


class CharacterMap:
    def __init__(self, content: bytes) -> None:
        trie_bytes = int.from_bytes(content[:4], "little")
        units = np.frombuffer(content, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._label = units & (1 << 31 | 0xFF)
        self._is_final = units >> 8 & 1 == 1
        self._offset = units >> 10 << (units >> 9 & 1) * 8
        self._value = units & (1 << 31) - 1
        self._replacements = np.frombuffer(content, np.uint8, offset=4 + trie_bytes)
        self._ends = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.from_binary_array(texts)
        start, end, replacement_pos = self._longest_matches(data, offsets)
        if not len(start):
            return texts
        sizes = np.ones(len(data), np.int32)
        sizes[arrays.ranges(start, end - start)] = 0
        sizes[start] = (
            self._ends[np.searchsorted(self._ends, replacement_pos)] - replacement_pos
        )
        rewritten = np.repeat(data, sizes)
        new_offsets = arrays.sizes_to_offsets(sizes)
        replacement_bytes = self._replacements[
            arrays.ranges(replacement_pos, sizes[start])
        ]
        rewritten[arrays.ranges(new_offsets[start], sizes[start])] = replacement_bytes
        return arrays.to_binary_array(rewritten, new_offsets[offsets]).cast(pa.string())

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return rows of start, end and replacement positions for the leftmost-longest matches."""
        first_bytes = np.arange(256)
        root = self._offset[0]
        start = np.flatnonzero((self._label[root ^ first_bytes] == first_bytes)[data])
        limit = offsets[np.searchsorted(offsets, start, "right")]
        matches = np.stack([start, start, start])
        active = np.arange(len(start))
        state = np.full(len(start), root)
        depth = 0
        while len(active):
            byte = data[start[active] + depth]
            has_transition = self._label[state ^ byte] == byte
            active = active[has_transition]
            unit = (state ^ byte)[has_transition]
            depth = depth + 1
            state = unit ^ self._offset[unit]
            final = self._is_final[unit]
            matches[1:, active[final]] = (
                start[active[final]] + depth,
                self._value[state[final]],
            )
            in_bounds = start[active] + depth < limit[active]
            active = active[in_bounds]
            state = state[in_bounds]

        matches = matches[:, matches[1] > start]
        is_selected = np.ones(matches.shape[1], bool)
        last_end = 0
        # Overlapping matches are rare, so resolve them sequentially.
        for i in (
            np.flatnonzero(matches[0, 1:] < np.maximum.accumulate(matches[1, :-1])) + 1
        ):
            if is_selected[i - 1]:
                last_end = matches[1, i - 1]
            is_selected[i] = matches[0, i] >= last_end
        return matches[:, is_selected]
