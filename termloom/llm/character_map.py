"""The character map of a SentencePiece normalizer: replacement rules for characters and short sequences.

The tokenizers library can load these maps, but doesn't use longest-match lookup. It drops accents
and doesn't recompose decomposed syllables, so the rules are parsed and applied here.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator

# Bit flags of a double-array trie unit: holds a value, terminates a rule, has its offset scaled by 256.
IS_VALUE = 1 << 31
ENDS_RULE = 1 << 8
SCALED = 1 << 9


class CharacterMap:
    """Normalizes text from left to right, applying the longest matching rule at each position."""

    def __init__(self, charsmap: bytes) -> None:
        self.rules = dict(_parse_rules(charsmap))
        self._longest = max(map(len, self.rules), default=1)
        self._single = {
            ord(key): replacement
            for key, replacement in self.rules.items()
            if len(key) == 1
        }
        # Multi-character rules can only match within a run of one character followed by continuation characters.
        continuation_chars = re.escape(
            "".join({char for key in self.rules for char in key[1:]})
        )
        self._runs = (
            re.compile(f"(.[{continuation_chars}]+)", re.DOTALL)
            if continuation_chars
            else None
        )

    def apply(self, text: str) -> str:
        parts = self._runs.split(text) if self._runs else [text]
        parts[::2] = [part.translate(self._single) for part in parts[::2]]
        parts[1::2] = ["".join(self._rewritten(run)) for run in parts[1::2]]
        return "".join(parts)

    def _rewritten(self, run: str) -> Iterator[str]:
        pos = 0
        while pos < len(run):
            prefixes = (
                run[pos : pos + length] for length in range(self._longest, 1, -1)
            )
            key = next(
                (prefix for prefix in prefixes if prefix in self.rules), run[pos]
            )
            yield self.rules.get(key, key)
            pos += len(key)


def _parse_rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Parse a precompiled map, stored as the trie size, a trie over UTF-8 bytes, and null-terminated replacements."""
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
    replacements = charsmap[4 + trie_size :]
    # A child's index is its parent's base XOR the transition byte, which the child stores as its label.
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if not unit & IS_VALUE and (label := unit & 0xFF):
            children[index ^ label].append((index, bytes([label])))
    stack = [(0, b"")]
    while stack:
        index, prefix = stack.pop()
        unit = units[index]
        base = index ^ (unit >> 10) * (256 if unit & SCALED else 1)
        if unit & ENDS_RULE:
            start = units[base] & ~IS_VALUE
            yield prefix.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [(child, prefix + label) for child, label in children[base]]
