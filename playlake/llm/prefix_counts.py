"""Exact BPE token counts for every prefix of a text.

The only state the recurrence in ``bpe`` needs is the few positions where an incomplete token may
have started. These states recur across words, so each transition is computed once and cached, and
lookups are vectorized across all words in a block.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from playlake.llm.bpe import NEW_WORD, Places

# Clear the transition cache when it exceeds this size, to bound worker memory.
MAX_STEPS = 600_000

# Characters per block. Scanning is vectorized across words while at least _MIN_LANES remain.
BLOCK_CHARACTERS = 2**18
_MIN_LANES = 16

_CODE_BITS = 21
_CACHE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

LETTER, DIGIT, SIGN, SPACE = range(4)


class Context(NamedTuple):
    """Tokenizer state: the last word's ``kind`` and ``places``, and any ``pending`` characters.

    These trailing characters count as ``provisional`` tokens, since later input may move them to
    another word.
    """

    kind: int = SPACE
    places: Places = NEW_WORD
    pending: str = ""
    provisional: int = 0


class PrefixCounter(ABC):
    """Base class for prefix token counters. Subclasses define a tokenizer family's word splitting.

    Contexts get sequential ids as they are first seen. A transition's key packs a context id (high
    bits) with a code point, and its value packs the next context id with a one-byte count delta.
    """

    def __init__(self) -> None:
        self._forget()

    def tables(self, texts: list[str]) -> list[bytes]:
        """Return each text's token count deltas, encoded as one signed byte per code point."""
        return [deltas.tobytes() for deltas in self._changes(texts)]

    @abstractmethod
    def _lanes(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: code points that can change the count, and those needing prior state."""

    @abstractmethod
    def _after(self, context: Context, character: str) -> tuple[Context, int]:
        """Consume one character and return the next context and the token count delta."""

    def _changes(self, texts: list[str]) -> list[np.ndarray]:
        """Compute each text's count deltas, assuming no character modifies earlier characters."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([0, *map(len, texts)])
        affects_count, is_continuation = self._lanes(codes)
        is_continuation[offsets[offsets < len(codes)]] = False
        deltas = np.zeros(len(codes), dtype=np.int8)
        context = Context()
        for start in range(0, len(codes), BLOCK_CHARACTERS):
            block = slice(start, start + BLOCK_CHARACTERS)
            deltas[block], context = self._walk(
                codes[block], affects_count[block], is_continuation[block], context
            )
        return [deltas[start:stop] for start, stop in pairwise(offsets)]

    def _walk(
        self,
        codes: np.ndarray,
        affects_count: np.ndarray,
        is_continuation: np.ndarray,
        context: Context,
    ) -> tuple[np.ndarray, Context]:
        """Scan a block of code points from ``context`` and return its deltas and final context."""
        if len(self._steps) > MAX_STEPS:
            self._forget()
        initial = self._number(context) << 8 if is_continuation[0] else 0
        is_continuation = np.concatenate([[False], is_continuation[1:], [False]])
        positions = np.flatnonzero(affects_count & ~is_continuation[:-1])
        transitions = np.zeros(len(codes), dtype=np.int64)
        current = np.where(positions == 0, initial, 0)
        while len(positions) >= _MIN_LANES:
            transitions[positions] = current = self._look_up(
                current >> 8 << _CODE_BITS | codes[positions]
            )
            active_lanes = np.flatnonzero(is_continuation[positions + 1])
            positions = positions[active_lanes] + 1
            current = current[active_lanes]
        for position, transition in zip(
            positions.tolist(), current.tolist(), strict=True
        ):
            stop = position + 1 + is_continuation[position + 1 :].argmin()
            transitions[position:stop] = [
                transition := self._step(transition >> 8 << _CODE_BITS | code)
                for code in codes[position:stop].tolist()
            ]
        return transitions.astype(np.int8), self._contexts[transitions[-1] >> 8]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions in a direct-mapped cache, overwriting slots on a miss."""
        slots = ((keys.view(np.uint64) * _HASH_MULTIPLIER) >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        cached_keys, transitions = self._cache.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        transitions[misses] = list(map(self._step, keys[misses].tolist()))
        self._cache[slots[misses]] = np.column_stack(
            [keys[misses], transitions[misses]]
        )
        return transitions

    def _step(self, key: int) -> int:
        transition = self._steps.get(key)
        if transition is None:
            context_id, code = divmod(key, 1 << _CODE_BITS)
            context, delta = self._after(self._contexts[context_id], chr(code))
            transition = self._steps[key] = self._number(context) << 8 | delta & 0xFF
        return transition

    def _number(self, context: Context) -> int:
        context_id = self._numbers.setdefault(context, len(self._contexts))
        if context_id == len(self._contexts):
            self._contexts.append(context)
        return context_id

    def _forget(self) -> None:
        self._contexts, self._numbers = [Context()], {Context(): 0}
        self._steps: dict[int, int] = {}
        self._cache = np.full((2**_CACHE_BITS, 2), -1)


def counts_from_deltas(deltas: bytes) -> np.ndarray:
    """Return the token count of every prefix, from the empty prefix to the full text."""
    return np.cumulative_sum(
        np.frombuffer(deltas, np.int8), dtype=np.int64, include_initial=True
    )
