"""Substring deduplication using a compacted de Bruijn graph of the corpus.

Each window of ``k`` words is an edge from the node for its first ``k - 1`` words to the node for
its last ``k - 1``. A node is a junction unless all its occurrences share one incoming and one
outgoing edge. The graph does not branch between junctions, so every occurrence of a window lies on
the same nonbranching path, and a window repeats if and only if its path does. The graph stores only
hashes; a path is a duplicate when the words at two of its source positions have the same SHA-256.

Most windows are unique and can be filtered out before building the graph. Identical windows have
the same minimizer (the minimum hash of their shorter n-grams), and adjacent windows usually share
one. Counting minimizers takes a twelfth of the rows and prunes unique spans with no false negatives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.batches import (
    merge_spans,
    mix64,
    iter_slices,
    make_scalar_udf,
    values,
)
from playlake.llm.steps import look_up, materialize
from playlake.llm.tables import document_key, utf8

WINDOW_WORDS = 35

_CLEANED_SCHEMA = (
    "struct<n_words: long, n_removed: long, removed: array<array<int>>, text: binary>"
)


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Reads ``doc_id`` and ``text``. For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the
    ``removed`` spans as pairs of word offsets (end exclusive), and ``text`` with the remaining
    words joined by single spaces. All occurrences are removed, including repeats within a document
    and across duplicate rows. Null text has no words, and text shorter than a window keeps all its
    words. Long texts are not truncated, null ids are treated like any other id, other columns are
    ignored, and empty input produces empty output.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    texts = docs.select(document_key(), utf8().alias("text"))
    occurrences = materialize(
        _find_candidate_spans(texts, window_words), "stretch-places"
    )
    # Deduplicate documents and passages so each enters the graph once, with its occurrence count.
    distinct = occurrences.groupBy("digest").agg(
        F.count("*").alias("copies"), F.any_value("words").alias("words")
    )
    candidates = materialize(
        distinct.withColumn("stretch", F.monotonically_increasing_id()), "stretches"
    )

    paths = materialize(find_nonbranching_paths(candidates, window_words), "paths")
    repeated = (
        paths.groupBy("path").agg(F.sum("copies").alias("copies")).where("copies > 1")
    )
    spans = (
        look_up(paths, materialize(repeated.select("path"), "repeated-paths"), "path")
        .groupBy("digest")
        .agg(F.collect_list(F.array("start", "stop")).alias("spans"))
    )
    document_spans = F.expr(
        "transform(spans, span -> array(start + span[0], start + span[1]))"
    )
    removals = (
        look_up(
            occurrences.drop("words"), materialize(spans, "repeated-spans"), "digest"
        )
        .groupBy("key")
        .agg(F.flatten(F.collect_set(document_spans)).alias("spans"))
    )
    cleaned = make_scalar_udf(_remove_spans, _CLEANED_SCHEMA)("text", "spans")
    return (
        texts.join(removals, "key", "left")
        .select("key.doc_id", cleaned.alias("cleaned"))
        .select("doc_id", "cleaned.*")
        .withColumn("text", F.col("text").cast("string"))
    )


def find_nonbranching_paths(candidates: DataFrame, window_words: int) -> DataFrame:
    """Compact the graph by splitting candidate spans, identified by ``stretch``, at junctions.

    Returns one row per path occurrence: the candidate's ``digest`` and ``copies``, the ``start``
    and ``stop`` word offsets within it, and ``path``, the SHA-256 of the words in that range.
    """
    nodes = candidates.select("stretch", "words").mapInArrow(
        partial(_nodes, window_words=window_words),
        "node long, edges long, stretch long, position int",
    )
    branching = nodes.groupBy("node").agg(
        (F.min("edges") < F.max("edges")).alias("branches")
    )
    # Both sides of the join are reshuffled, which lets AQE split a hot node's skewed partition.
    junctions = materialize(branching.where("branches").select("node"), "junctions")
    cuts = (
        nodes.join(junctions, "node", "left_semi")
        .groupBy("stretch")
        .agg(F.collect_list("position").alias("cuts"))
    )
    split_paths_udf = make_scalar_udf(
        partial(_split_into_paths, window_words=window_words),
        "array<struct<start: int, stop: int, path: binary>>",
    )
    return (
        candidates.join(cuts, "stretch", "left")
        .select("digest", "copies", split_paths_udf("words", "cuts").alias("paths"))
        .select("digest", "copies", F.inline("paths"))
    )


def _find_candidate_spans(texts: DataFrame, window_words: int) -> DataFrame:
    """Return ``words`` and ``start`` for each maximal run of windows with repeated minimizers."""
    runs = texts.mapInArrow(
        partial(_minimizer_runs, window_words=window_words),
        f"key {texts.schema['key'].dataType.simpleString()}, "
        "minimizer long, seen int, start int, stop int",
    )
    candidate_runs = (
        runs.withColumn("seen", F.sum("seen").over(Window.partitionBy("minimizer")))
        .where("seen > 1")
        .groupBy("key")
        .agg(F.collect_set(F.array("start", "stop")).alias("runs"))
    )
    extract_spans_udf = make_scalar_udf(
        partial(_extract_candidate_spans, window_words=window_words),
        "array<struct<start: int, digest: binary, words: binary>>",
    )
    return (
        texts.join(candidate_runs, "key")
        .select("key", extract_spans_udf("text", "runs").alias("stretches"))
        .select("key", F.inline("stretches"))
    )


def _minimizer_runs(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows sharing a minimizer, with its batch-local count as ``seen``.

    Only a minimizer's first run in each batch needs to be matched against other batches. Later runs
    are already known to repeat, so their keys are salted to keep common passages from causing skew.
    """
    for batch in batches:
        runs_by_text = [
            _minimizers(text.split(), window_words) for text in values(batch["text"])
        ]
        minimizers, counts, starts, stops = map(
            np.concatenate, zip(*runs_by_text, strict=True)
        )
        _, first_indices, inverse_indices, run_counts = np.unique_all(minimizers)
        shuffle_keys = mix64(minimizers + np.arange(len(minimizers), dtype=np.uint64))
        shuffle_keys[first_indices] = minimizers[first_indices]
        row_indices = np.repeat(
            np.arange(len(batch)), [len(runs[0]) for runs in runs_by_text]
        )
        table = pa.table(
            {
                "key": batch["key"].take(row_indices),
                "minimizer": shuffle_keys.view(np.int64),
                "seen": np.maximum(counts, run_counts[inverse_indices]).astype(
                    np.int32
                ),
                "start": starts.astype(np.int32),
                "stop": stops.astype(np.int32),
            }
        )
        yield from table.to_batches(max_chunksize=2**16)


def _minimizers(words: list[bytes], window_words: int) -> tuple[np.ndarray, ...]:
    """Return each run's minimizer, its count in the text, and its start and stop window indices."""
    if len(words) < window_words:
        return np.empty(0, np.uint64), *np.empty((3, 0), np.intp)
    ngram_size = window_words // 3 + 1
    min_hashes = ngram_hashes = _ngram_hashes(_word_hashes(words), ngram_size)
    for step in _doubling_steps(window_words - ngram_size + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    boundaries = np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
    starts = np.append(0, boundaries)
    stops = np.append(boundaries, len(min_hashes))
    minimizers = min_hashes[starts]
    ordered = np.sort(ngram_hashes)
    counts = ordered.searchsorted(minimizers, "right") - ordered.searchsorted(
        minimizers, "left"
    )
    return minimizers, counts, starts, stops


def _extract_candidate_spans(
    text: bytes, runs: list[list[int]], window_words: int
) -> list[tuple]:
    words, candidates = text.split(), []
    for start, stop in merge_spans(runs):
        span_text = b" ".join(words[start : stop + window_words - 1])
        candidates.append((start, hashlib.sha256(span_text).digest(), span_text))
    return candidates


def _nodes(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node occurrence, with a hash of its incoming and outgoing ``edges``."""
    chunks = (
        chunk
        for batch in batches
        for chunk in iter_slices(batch["stretch"], batch["words"])
    )
    for span_ids, span_texts in chunks:
        nodes, edges = [], []
        for span_text in span_texts:
            word_hashes = _word_hashes(span_text.split())
            nodes.append(_ngram_hashes(word_hashes, window_words - 1))
            # For a given node, the adjacent word identifies an edge; zero marks a missing edge.
            padded = np.pad(word_hashes, 1)
            edges.append(mix64(padded[:-window_words]) + padded[window_words:])
        sizes = list(map(len, nodes))
        table = pa.table(
            {
                "node": np.concatenate(nodes).view(np.int64),
                "edges": np.concatenate(edges).view(np.int64),
                "stretch": np.repeat(span_ids, sizes),
                "position": np.concatenate(
                    [np.arange(size, dtype=np.int32) for size in sizes]
                ),
            }
        )
        yield from table.to_batches(max_chunksize=2**16)


def _split_into_paths(
    stretch: bytes, cuts: list[int] | None, window_words: int
) -> list[tuple]:
    words, overlap = stretch.split(), window_words - 1
    boundaries = sorted({0, *(cuts or ()), len(words) - overlap})
    spans = ((start, last + overlap) for start, last in pairwise(boundaries))
    return [
        (*span, hashlib.sha256(b" ".join(words[slice(*span)])).digest())
        for span in spans
    ]


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    words = text.split()
    removed = merge_spans(spans or ())
    remaining_words, position = [], 0
    for start, stop in removed:
        remaining_words += words[position:start]
        position = stop
    remaining_words += words[position:]
    return (
        len(words),
        len(words) - len(remaining_words),
        removed,
        b" ".join(remaining_words),
    )


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words by combining the hashes of shorter n-grams."""
    for step in _doubling_steps(length):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return hashes


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to ``length``, at most doubling each time."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        covered += step
        yield step
