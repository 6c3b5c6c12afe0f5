"""How two families of byte-level BPE tokenizers cut a growing text into words.

Tokenizers are described in the format of the ``tokenizers`` library. That library itself normalizes
and classifies characters here, so both agree on all of Unicode.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import islice, pairwise
from os.path import commonprefix
from typing import Any

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from playlake.llm.bpe import NEW_WORD, Vocabulary
from playlake.llm.prefix_counts import (
    DIGIT,
    LETTER,
    SIGN,
    SPACE,
    Context,
    PrefixCounter,
)

WORD_END = "</w>"

# Tokenizers with an end-of-word suffix split text into contractions, runs of letters, single
# digits, and runs of other symbols. Whitespace is dropped.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# With an end-of-word suffix, no token, contraction or composed character spans a space or newline.
_CHUNK = re.compile(r"[^ \n]+")

# Lookup table of possible whitespace, ending one code point past the last whitespace character.
_MAY_BE_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])

type Settings = dict[str, Any]


class _WordCounter(PrefixCounter):
    """Base counter for tokenizers whose words are contractions or runs of one character class."""

    _single_digits: bool

    def __init__(self, settings: Settings) -> None:
        super().__init__()
        model = settings["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._vocabulary = Vocabulary(merges, model.get("end_of_word_suffix") or "")
        self._specials = [token["content"] for token in settings["added_tokens"]]
        self._words = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", True
        ).pre_tokenize_str
        self._kinds: dict[str, int] = {}

    def _advance(self, context: Context, character: str) -> tuple[Context, int]:
        """Return the next context and token count delta for a non-whitespace character.

        A partial contraction is counted as a symbol and a letter until it is complete.
        """
        kind = self._kind(character)
        prefix = context.pending + character
        if prefix in CONTRACTIONS:
            return (
                Context(),
                self._vocabulary.extend(NEW_WORD, prefix)[1] - context.provisional,
            )
        same_word = kind == context.kind and not (kind == DIGIT and self._single_digits)
        bpe_state = context.places if same_word else NEW_WORD
        bpe_state, delta = self._vocabulary.extend(bpe_state, character)
        if character == "'" and not same_word:
            return Context(kind, bpe_state, character, delta), delta
        if context.pending and any(
            contraction.startswith(prefix) for contraction in CONTRACTIONS
        ):
            return Context(kind, bpe_state, prefix, context.provisional + delta), delta
        return Context(kind, bpe_state), delta

    def _kind(self, character: str) -> int:
        if character not in self._kinds:
            joins_letter, joins_sign = (
                len(self._words(start + character)) == 1 for start in "a!"
            )
            if joins_letter:
                self._kinds[character] = SPACE if joins_sign else LETTER
            else:
                self._kinds[character] = SIGN if joins_sign else DIGIT
        return self._kinds[character]


class WordEndCounter(_WordCounter):
    """Counter for tokenizers that apply NFC, lowercase, drop whitespace and mark word ends."""

    _single_digits = True

    def __init__(self, settings: Settings) -> None:
        super().__init__(settings)
        self._composed = normalizers.NFC().normalize_str
        self._lowered = normalizers.Lowercase().normalize_str

    def _lanes(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        in_chunk = (code_points != ord(" ")) & (code_points != ord("\n"))
        return in_chunk, in_chunk & np.roll(in_chunk, 1)

    def _after(self, context: Context, character: str) -> tuple[Context, int]:
        total_delta = 0
        for lower_char in self._lowered(character):
            is_space = self._kind(lower_char) == SPACE
            context, delta = (
                (Context(), 0) if is_space else self._advance(context, lower_char)
            )
            total_delta += delta
        return context, total_delta

    def _changes(self, texts: list[str]) -> list[np.ndarray]:
        tables = super()._changes(texts)
        for text, table in zip(texts, tables, strict=True):
            for chunk in _CHUNK.finditer(text) if self._is_irregular(text) else ():
                if self._is_irregular(chunk[0]):
                    table[chunk.start() : chunk.end()] = self._irregular_changes(
                        chunk[0]
                    )
        return tables

    def _is_irregular(self, text: str) -> bool:
        has_special_token = any(
            special_token in text for special_token in self._specials
        )
        return has_special_token or not unicodedata.is_normalized("NFC", text)

    def _irregular_changes(self, chunk: str) -> np.ndarray:
        """Compute token count deltas for a chunk in which a character can affect earlier ones.

        NFC can compose or reorder a combining mark within its cluster, so the cluster is rescanned
        from the first changed position. A special token collapses to one token once it is complete.
        """
        counts, cluster = [0], ""
        history = [(Context(), 0)]
        for stop, character in enumerate(chunk, start=1):
            if not self._continues(cluster, character):
                cluster, history = "", history[-1:]
            previous_cluster = cluster
            cluster = self._composed(cluster + character)
            common_length = len(commonprefix([previous_cluster, cluster]))
            del history[common_length + 1 :]
            for cluster_char in cluster[common_length:]:
                context, delta = self._after(history[-1][0], cluster_char)
                history.append((context, history[-1][1] + delta))
            for special_token in self._specials:
                if chunk.endswith(special_token, 0, stop):
                    cluster = ""
                    history = [(Context(), counts[-len(special_token)] + 1)]
            counts.append(history[-1][1])
        return np.diff(counts)

    def _continues(self, cluster: str, character: str) -> bool:
        if not cluster or character.isascii():
            return False
        if unicodedata.combining(unicodedata.normalize("NFD", character)[0]):
            return True
        normalized_separately = self._composed(cluster) + self._composed(character)
        return self._composed(cluster + character) != normalized_separately


class LeadingSpaceCounter(_WordCounter):
    """Counter for tokenizers that skip normalization and attach a leading space to its word."""

    _single_digits = False

    def __init__(self, settings: Settings) -> None:
        super().__init__(settings)
        self._special = re.compile("|".join(map(re.escape, self._specials)) or "(?!)")

    def _lanes(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after_space = np.roll(_MAY_BE_SPACE.take(code_points, mode="clip"), 1)
        in_word = (code_points != ord(" ")) & (code_points != ord("\n"))
        return np.ones(len(code_points), dtype=bool), in_word | after_space

    def _after(self, context: Context, character: str) -> tuple[Context, int]:
        """Return the next context and token count delta for a character.

        A whitespace run is one word, but its last character is split off when other text follows.
        """
        if self._kind(character) == SPACE:
            bpe_state = context.places if context.kind == SPACE else NEW_WORD
            bpe_state, delta = self._vocabulary.extend(bpe_state, character)
            return Context(SPACE, bpe_state, character, delta), delta
        adjustment = 0
        if context.kind == SPACE and context.pending:
            bpe_state, space_delta = self._vocabulary.extend(NEW_WORD, context.pending)
            adjustment = space_delta - context.provisional
            is_leading_space = context.pending == " "
            context = (
                Context(self._kind(character), bpe_state)
                if is_leading_space
                else Context()
            )
        context, delta = self._advance(context, character)
        return context, adjustment + delta

    def _changes(self, texts: list[str]) -> list[np.ndarray]:
        """Compute deltas, counting each complete special token as one and resetting after it."""
        special_spans = [
            [match.span() for match in self._special.finditer(text)] for text in texts
        ]
        segments = [
            text[start:stop]
            for text, spans in zip(texts, special_spans, strict=True)
            for start, stop in pairwise([0, *(end for _, end in spans), len(text)])
        ]
        segment_deltas = iter(super()._changes(segments))
        tables = []
        for spans in special_spans:
            table = np.concatenate(list(islice(segment_deltas, len(spans) + 1)))
            for start, end in spans:
                table[end - 1] = 1 - table[start : end - 1].sum()
            tables.append(table)
        return tables


def select_counter_class(
    settings: Settings,
) -> type[WordEndCounter | LeadingSpaceCounter]:
    """Return the counter class that is exact for a tokenizer; raise ``ValueError`` if none is."""
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    stages = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    stage_types = [stage.get("type") for stage in stages]
    options = ("lstrip", "rstrip", "single_word", "normalized")
    is_standard_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
        )
        and not any(stage.get("add_prefix_space") for stage in stages)
        and not any(
            token[option] for token in settings["added_tokens"] for option in options
        )
    )
    if (
        is_standard_bpe
        and model.get("end_of_word_suffix") == WORD_END
        and (settings["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and stage_types == ["Split", "ByteLevel"]
        and stages[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not stages[1]["use_regex"]
    ):
        return WordEndCounter
    if (
        is_standard_bpe
        and not (model.get("end_of_word_suffix") or settings["normalizer"])
        and stage_types == ["ByteLevel"]
        and stages[0].get("use_regex", True)
    ):
        return LeadingSpaceCounter
    raise ValueError(
        "Prefix counts need a byte-level BPE with word ends or with leading spaces."
    )
