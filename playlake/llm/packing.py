"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. Pieces are placed longest first,
each into the open sequence with the tightest fit. If none has room, a sequence is opened at the
length with the lowest cost per token. Finally, each shrinks to the cheapest length that holds it.

Pieces are hash-partitioned into groups of a few thousand, which are packed independently. Every
group has the same length distribution and leaves at most a few sequences partially filled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.steps import look_up, materialize, materialize_with_metrics
from playlake.llm.tables import content_hash, word_count

# Sequence cost in tokens, by length: a fixed overhead, a linear term and a quadratic attention
# term. Attention costs as much as the rest at six times the model width, assumed to be 4,096.
COSTS = {
    length: 64 + length + length**2 / (6 * 4096)
    for length in (512, 1024, 2048, 4096, 8192)
}

GROUP_PIECES = 4096

_PLACEMENT_SCHEMA = "copy long, token_start long, n_tokens long, sequence_id long, capacity long, position long"


class Packing(NamedTuple):
    """The sequence index and position of each piece, and the final capacity of each sequence."""

    sequences: list[int]
    positions: list[int]
    capacities: list[int]


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = COSTS,
    tokens: Column | None = None,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Assign every token of every row to exactly one sequence, using the lengths in ``costs``.

    ``tokens`` is a row's size and defaults to the word count of ``text``. Returns one row per piece
    with its ``doc_id``, ``token_start`` and ``n_tokens``, and its assigned ``sequence_id``,
    ``capacity`` and ``position``. Rows with the same id and size are all packed and are numbered
    by ``copy``.

    Rows without tokens (null or empty texts, null or negative sizes) produce no pieces. Null ids
    are packed normally. Ties are broken by id, so the result does not depend on partitioning.
    Oversized rows are split at the maximum sequence length, other columns are ignored, and empty
    input gives empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and all must be positive."
        )
    max_length = max(costs)
    size = word_count() if tokens is None else tokens.cast("long")
    # Drop empty rows after materializing; filtering here would compute the word count twice.
    sizes, metrics = materialize_with_metrics(
        docs.groupBy("doc_id", size.alias("size")).agg(F.count("*").alias("copies")),
        "document-sizes",
        pieces=F.expr(f"sum(copies * ceil(greatest(size, 0) / {max_length}))"),
    )
    n_groups = max(math.ceil((metrics["pieces"] or 0) / group_pieces), 1)
    # Split duplicate rows into small batches so they spread across groups without causing skew.
    batch_size = max(group_pieces // 64, 1)
    batches = (
        sizes.where("size > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, size - 1, {max_length}L)) AS token_start"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {batch_size}L)) AS first_copy"
        )
        .withColumn("hash", F.xxhash64("doc_id", "size", "token_start", "first_copy"))
        .withColumn("group", F.pmod("hash", n_groups))
    )
    pieces = batches.repartition("group").selectExpr(
        "group",
        "doc_id",
        f"explode(sequence(first_copy, least(first_copy + {batch_size}, copies) - 1)) AS copy",
        "token_start",
        f"least(size - token_start, {max_length}) AS n_tokens",
    )
    return pieces.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, dict(costs)),
        f"doc_id {sizes.schema['doc_id'].dataType.simpleString()}, {_PLACEMENT_SCHEMA}",
    )


def build_training_sequences(
    docs: DataFrame,
    tokens: Column | str,
    pad_token: int | str,
    costs: Mapping[int, float] = COSTS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pack each row's ``tokens`` array into padded training sequences.

    Each output row has a ``sequence_id``, a ``capacity``, ``tokens`` right-padded to that capacity
    with ``pad_token``, and its ``pieces`` in order. Each piece's ``position``, ``doc_id``,
    ``token_start`` and ``n_tokens`` give the boundaries for attention masking.

    Null tokens are dropped, and null or empty arrays are skipped. Duplicate rows and rows with
    duplicate or null ids are all packed. Oversized rows are split before the shuffle, other columns
    are ignored, and empty input gives empty output.
    """
    compacted = docs.select("doc_id", F.array_compact(tokens).alias("tokens"))
    with_size = compacted.withColumn("size", F.array_size("tokens"))
    # Key rows by content hash to distinguish those that share an id.
    content_key = content_hash("size", "doc_id", "tokens").cast("string")
    keyed_docs = materialize(with_size.withColumn("name", content_key), "tokens")
    packed = pack_documents(
        keyed_docs.selectExpr("name AS doc_id", "size"),
        costs,
        F.col("size"),
        group_pieces,
    )
    piece_key = content_hash("name", "token_start").alias("piece")
    max_length = max(costs)
    placements = packed.withColumnRenamed("doc_id", "name").withColumn(
        "piece", piece_key
    )
    piece_tokens = (
        keyed_docs.where("size > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, size - 1, {max_length}L)) AS token_start"
        )
        .select(
            piece_key,
            "doc_id",
            F.expr(f"slice(tokens, token_start + 1, {max_length}) AS tokens"),
        )
        .distinct()
    )
    piece = F.struct("position", "doc_id", "token_start", "n_tokens", "tokens")
    pad_length = (F.col("capacity") - F.col("filled")).cast("int")
    pad = F.lit(pad_token).cast(keyed_docs.schema["tokens"].dataType.elementType)
    return (
        look_up(materialize(placements, "places"), piece_tokens, "piece")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(F.collect_list(piece)).alias("parts"),
            F.sum("n_tokens").alias("filled"),
        )
        .select(
            "sequence_id",
            "capacity",
            F.concat(F.flatten("parts.tokens"), F.array_repeat(pad, pad_length)).alias(
                "tokens"
            ),
            F.transform("parts", lambda part: part.dropFields("tokens")).alias(
                "pieces"
            ),
        )
    )


def find_min_cost_packing(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack descending ``sizes`` once per minimum sequence length and return the cheapest packing.

    The length that is cheapest when full can be expensive when pieces fit it poorly, such as pieces
    just over half that length. Trying larger minimums accounts for this trade-off.
    """
    packings = (pack_best_fit(sizes, costs, min_length) for min_length in sorted(costs))
    return min(packings, key=lambda packing: sum(map(costs.get, packing.capacities)))


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], shortest: int = 0
) -> Packing:
    """Pack ``sizes`` in order by best fit, then shrink each sequence to its cheapest length.

    New sequences are opened with a length of at least ``shortest``.
    """

    def choose_length(required: int, n_tokens: float) -> int:
        candidates = (length for length in costs if length >= required)
        return min(
            candidates,
            key=lambda length: (costs[length] / min(length, n_tokens), length),
        )

    sequence_ids, positions, token_counts = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            free_space = choose_length(max(size, shortest), remaining)
            sequence_id = len(token_counts)
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        positions.append(token_counts[sequence_id])
        token_counts[sequence_id] += size
        remaining -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    return Packing(
        sequence_ids, positions, [choose_length(count, count) for count in token_counts]
    )


def _pack_group(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "copy", "token_start")]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    packing = find_min_cost_packing(pieces["n_tokens"].to_pylist(), costs)
    sequence_ids = np.array(packing.sequences)
    return (
        pieces.drop_columns("group")
        .append_column(
            "sequence_id", pa.array(pieces["group"][0].as_py() << 32 | sequence_ids)
        )
        .append_column("capacity", pa.array(np.array(packing.capacities)[sequence_ids]))
        .append_column("position", pa.array(packing.positions))
    )
