"""SentencePiece text normalization that tracks the source offset of every output byte."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁".encode()


class CharacterMap:
    """A model's precompiled normalization rules: the byte size of a double-array trie, the trie, and replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self.replacements = compiled[4 + trie_size :]
        # Unpack the bit fields of each trie unit. A unit with the top bit set stores a value and matches no byte.
        self.labels = units & 0x800000FF
        self.values = units & 0x7FFFFFFF
        self.ends_rule = units & 0x100 > 0
        self.offsets = (units >> 10) << np.where(units & 0x200, 8, 0)

    def rewrite(
        self, text: bytes, source_offsets: np.ndarray
    ) -> tuple[bytes, np.ndarray, int]:
        """Apply the longest matching rule at each character, from left to right.

        Return the rewritten text, its source offsets, and the offset of the first deletion (the input length if there
        is none). Every byte of a replacement maps to the start of its match.
        """
        text_parts = []
        offset_parts = []
        cursor = 0
        first_deletion = len(text)
        for start, length, value in self._longest_matches(
            np.frombuffer(text, np.uint8)
        ):
            if start >= cursor:
                replacement = self.replacements[
                    value : self.replacements.index(0, value)
                ]
                text_parts += [text[cursor:start], replacement]
                offset_parts += [
                    source_offsets[cursor:start],
                    source_offsets[start].repeat(len(replacement)),
                ]
                cursor = start + length
                first_deletion = (
                    first_deletion if replacement else min(first_deletion, start)
                )
        return (
            b"".join([*text_parts, text[cursor:]]),
            np.concatenate([*offset_parts, source_offsets[cursor:]]),
            first_deletion,
        )

    def _longest_matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Find the longest match at each character by traversing the trie from all of them at once, a byte per step."""
        lengths, values = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self.offsets[0])
        depth = 0
        while starts.size:
            byte = data.take(starts + depth, mode="clip")
            children = nodes ^ byte
            is_active = (starts + depth < len(data)) & (self.labels[children] == byte)
            starts = starts[is_active]
            children = children[is_active]
            depth = depth + 1
            nodes = children ^ self.offsets[children]
            is_terminal = self.ends_rule[children]
            lengths[starts[is_terminal]], values[starts[is_terminal]] = (
                depth,
                self.values[nodes[is_terminal]],
            )
        match_starts = np.flatnonzero(lengths)
        return zip(
            match_starts.tolist(),
            lengths[match_starts].tolist(),
            values[match_starts].tolist(),
        )


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's optional character map and its whitespace settings."""

    character_map: CharacterMap | None
    add_leading_space: bool
    squeeze_spaces: bool
    mark_spaces: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalize valid UTF-8. Also return the byte offset in ``text`` of each output byte and of the end."""
        source_offsets = np.arange(len(text) + 1, dtype=np.int32)
        if not text.isascii():
            source_offsets[:-1][np.frombuffer(text, np.uint8) & 0xC0 == 0x80] = 0
            source_offsets = np.maximum.accumulate(source_offsets)
        is_empty, first_deletion = not text, len(text)
        if self.character_map:
            text, source_offsets, first_deletion = self.character_map.rewrite(
                text, source_offsets
            )
        if self.squeeze_spaces:
            data = np.frombuffer(text, np.uint8)
            keep_mask = (data != ord(" ")) | (
                np.append(ord(" "), data)[:-1] != ord(" ")
            )
            text = data[keep_mask].tobytes()
            source_offsets = source_offsets[np.append(keep_mask, True)]
        if self.add_leading_space and not is_empty:
            text = b" " + text
            source_offsets = np.concatenate(
                [np.minimum(source_offsets[:1], first_deletion), source_offsets]
            )
        space = SPACE_MARK if self.mark_spaces else b" "
        widths = np.where(
            np.frombuffer(text + b"\0", np.uint8) == ord(" "), len(space), 1
        )
        text = text.replace(b" ", space)
        source_offsets = source_offsets.repeat(widths)
        end = len(text)
        while self.squeeze_spaces and text.endswith(space, 0, end):
            end -= len(space)
        return text[:end], source_offsets[: end + 1]
