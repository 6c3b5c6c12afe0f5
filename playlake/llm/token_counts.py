"""Document token counts and prefix queries that do not require re-tokenizing."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import make_batch_udf, make_scalar_udf
from playlake.llm.prefix_counts import counts_from_deltas
from playlake.llm.tables import text_or_empty
from playlake.llm.tokenizer_families import select_counter_class

TOKENIZER_FILE = "word_bpe_49k.json"


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_table`` for each row's ``text``.

    The prefix table delta-encodes the exact token count of every prefix, using one signed byte per
    code point. Once it is stored, ``prefix_tokens`` and ``longest_prefix`` do not need the text.

    The tokenizer must be a byte-level BPE supported by ``tokenizer_families``. It defaults to
    ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.

    No special tokens are added, and any already in the text count as one token each. Null text is
    treated as empty, with zero tokens and an empty table. Long texts are not truncated, duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = path.read_text(encoding="utf-8")
    counter_class = select_counter_class(json.loads(tokenizer_json))
    # Workers reuse broadcast values across tasks, which preserves the counter's cached transitions.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"description": tokenizer_json}
    )

    def count_batch_tokens(texts: list[str]) -> list[tuple[int, bytes]]:
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = counter_class(
                json.loads(broadcast.value["description"])
            )
        tables = broadcast.value["counter"].tables(texts)
        return [(int(np.frombuffer(table, np.int8).sum()), table) for table in tables]

    count_udf = make_batch_udf(
        count_batch_tokens, "struct<n_tokens: long, prefix_table: binary>"
    )
    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        count_udf(text_or_empty()).alias("counted"),
    ).select("doc_id", "n_bytes", "counted.*")


def prefix_tokens(prefix_table: Column | str, prefix_length: Column) -> Column:
    """Count the tokens in the first ``prefix_length`` code points of a text.

    Counts the whole text if it is shorter. Returns null if either input is null.
    """

    def get_token_count(table: bytes | None, length: int | None) -> int | None:
        if table is None or length is None:
            return None
        return int(counts_from_deltas(table[: max(length, 0)])[-1])

    return make_scalar_udf(get_token_count, "long")(prefix_table, prefix_length)


def longest_prefix(prefix_table: Column | str, budget: Column) -> Column:
    """Return the code point length of the longest prefix within ``budget`` tokens, or null if none.

    Token counts are not monotonic in prefix length, so every prefix is checked.
    """

    def find_prefix_length(table: bytes | None, max_tokens: int | None) -> int | None:
        if table is None or max_tokens is None or max_tokens < 0:
            return None
        return int(np.flatnonzero(counts_from_deltas(table) <= max_tokens)[-1])

    return make_scalar_udf(find_prefix_length, "long")(prefix_table, budget)
