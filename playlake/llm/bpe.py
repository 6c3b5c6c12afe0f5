"""Count a word's BPE tokens incrementally, byte by byte, using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning the pair is the encoding of its own text. So exactly one token ending at a given position is
compatible with the last token of the preceding prefix, and the token count at that position is the
prefix's count plus one (van Antwerpen and Neubeck, "So Many Tokens, So Little Time", 2024). A
prefix that ends mid-word is encoded as a whole word, so the recurrence is evaluated twice per
byte: once assuming the word continues, and once assuming it ends.
"""

from __future__ import annotations

import math
from itertools import batched
from typing import Any

# Candidate start positions for a word's last token, stored as flattened triples: the symbols since
# that position, the previous token, and the token count at that position relative to the word's
# count if it ended now.
type Places = tuple
NEW_WORD: Places = ("", None, 0)


class Vocabulary:
    """The tokens reachable from a list of BPE merges, with incremental token counting.

    ``end_of_word_suffix`` marks a word's last token, if the vocabulary uses such a suffix.
    """

    def __init__(self, merges: list[list[str]], end_of_word_suffix: str = "") -> None:
        self._symbols = _byte_symbols()
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self._origins: dict[str, tuple[int, str, str]] = {
            symbol + end: (-1, "", "")
            for symbol in self._symbols
            for end in ("", end_of_word_suffix)
        }
        for (left, right), rank in self._ranks.items():
            if (
                left in self._origins
                and right in self._origins
                and self._fit(left, right, rank)
            ):
                self._origins[left + right] = (rank, left, right)
        # Map each token prefix to three optional values: the prefix itself if a longer token starts
        # with it, the matching mid-word token, and the matching end-of-word token.
        self._beginnings: dict[str, list[str | None]] = {}
        for token in self._origins:
            text = token.removesuffix(end_of_word_suffix)
            for stop in range(1, len(text) + 1):
                entry = self._beginnings.setdefault(text[:stop], [None, None, None])
                if stop < len(text):
                    entry[0] = entry[0] or text[:stop]
            if text == token:
                entry[1] = token
            if text + end_of_word_suffix == token:
                entry[2] = token

    def extend(self, state: Places, text: str) -> tuple[Places, int]:
        """Append ``text`` to a word and return its new state and the change in token count."""
        delta = 0
        for byte in text.encode():
            state, step_delta = self._step(state, self._symbols[byte])
            delta += step_delta
        return state, delta

    def _step(self, state: Places, symbol: str) -> tuple[Places, int]:
        next_state: list[Any] = []
        for prefix, prev_token, count in batched(state, 3):
            next_prefix, mid_token, end_token = self._beginnings.get(
                prefix + symbol, (None, None, None)
            )
            if next_prefix:
                next_state += (next_prefix, prev_token, count)
            if mid_token and (prev_token is None or self._fit(prev_token, mid_token)):
                new_candidate = ("", mid_token, count + 1)
            if end_token and (prev_token is None or self._fit(prev_token, end_token)):
                delta = count + 1
        next_state += new_candidate
        next_state[2::3] = [count - delta for count in next_state[2::3]]
        return tuple(next_state), delta

    def _fit(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes their merges in reverse order to visit every pair that was ever adjacent across the
        boundary, along with the rank until which it stayed adjacent. Merges of equal rank are
        applied left to right.
        """
        while (rank := self._ranks.get((left, right))) is None or rank >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def _byte_symbols() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    byte_chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in byte_chars
    ]
