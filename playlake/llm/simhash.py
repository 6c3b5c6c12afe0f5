"""SimHash fingerprinting, near-duplicate grouping and deduplication of documents."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.batches import shingles, make_scalar_udf
from playlake.llm.components import connected_components
from playlake.llm.hamming import find_hamming_edges
from playlake.llm.steps import look_up, materialize
from playlake.llm.tables import document_key, to_keyed_rows, utf8

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the text's shingle hashes."""
    word_shingles = shingles(text.lower().split(), shingle_words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_shingles, repeat(SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for rows of ``doc_id`` and ``text``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Only A-Z are lowercased. Null texts and texts
    with no words have fingerprint 0 and are linked normally. Rows with a null id are linked too,
    but ``component_id`` is null only if every id in the component is null. Fingerprints are
    deduplicated before the search. Tied bit votes resolve to 0, texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "code AS fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``simhash_groups`` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by row hashes.
    """
    canonical_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .where("key = first")
        .select("key")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        to_keyed_rows(docs)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where("repeat = 1")
        .join(canonical_keys.distinct(), "key")
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, fingerprint ``code`` and its group's canonical key ``first``."""
    simhash_udf = make_scalar_udf(partial(simhash, shingle_words=shingle_words), "long")
    fingerprints = materialize(
        docs.select(document_key(), simhash_udf(utf8()).alias("code")), "fingerprints"
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
    nodes = materialize(
        fingerprints.groupBy("code").agg(F.min(sort_key).alias("rank")), "codes"
    )

    roots = connected_components(find_hamming_edges(nodes.select("code"), max_distance))
    linked = materialize(
        nodes.join(roots.withColumnRenamed("node", "code"), "code"), "linked"
    )
    canonical_by_root = materialize(
        linked.groupBy("root").agg(F.min("rank").alias("leader")), "leaders"
    )
    canonical_by_node = look_up(
        linked.select("code", "root"), canonical_by_root, "root"
    )
    canonical_keys = nodes.join(canonical_by_node, "code", "left").select(
        "code", F.coalesce("leader", "rank")["key"].alias("first")
    )
    return look_up(fingerprints, materialize(canonical_keys, "groups"), "code")
