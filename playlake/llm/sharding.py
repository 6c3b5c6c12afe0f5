"""Shard a corpus using extendible hashing.

A shard holds the documents that share a hash prefix. All documents start in one bucket, and any
bucket over the byte limit is split on the next bit until all fit. A directory maps each hash prefix
to its bucket's depth. As the corpus grows, shards only ever split in two, so documents never move
between existing shards.

Splitting uses only hashes and sizes. Each pass resolves several levels at once, and only rows in
buckets that are still oversized carry over to the next pass.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.steps import materialize, materialize_with_metrics
from playlake.llm.tables import text_or_empty
from playlake.operators.skew import with_join_hint

SHARD_BYTES = 64 * 2**20

# Per-document overhead for the id, added to the text size.
RECORD_BYTES = 8

_HASH_BITS = 63
_LEVELS_PER_PASS = 8
_PAGE_SLOTS = 256

# Flag added to the depth of an oversized bucket that cannot be split because it has only one hash.
_OVERFLOW_SHARDS = 64


class Directory(NamedTuple):
    """Maps each slot (a ``depth``-bit hash prefix) to a byte: bucket depth plus an overflow flag.

    Each row is a ``page`` with the ``entries`` of 256 slots. At the default shard size, a directory
    for 100 TB is about 10 MB and is broadcast, so lookups do not shuffle the texts.
    """

    depth: int
    pages: DataFrame
    overflows: bool


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each row's ``shard``, the shard's ``depth`` and the row's size ``n_bytes``.

    Existing columns with those names are replaced. The hash covers both ``doc_id`` and ``text``, so
    duplicate texts are distributed like other rows. A shard's name is ``b`` followed by its hash
    prefix in binary. A row with null text counts as ``RECORD_BYTES``.

    Duplicate rows share a hash and cannot be split. If they exceed the limit, they spill into
    overflow shards with suffixed names. A single oversized document gets its own shard, the only
    case where a shard exceeds the limit. Null ids are hashed normally, and empty input gives no
    shards.
    """
    if max_bytes < 1:
        raise ValueError("The byte limit must be positive.")
    hashed = docs.select(
        F.struct("*").alias("row"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("hash"),
        (F.octet_length(text_or_empty()).cast("long") + RECORD_BYTES).alias("n_bytes"),
    )
    directories = build_directories(hashed.select("hash", "n_bytes"), max_bytes)
    assigned = hashed.withColumn("entry", F.lit(None))
    for directory in directories:
        assigned = (
            assigned.withColumns(_page_and_offset(_hash_prefix(directory.depth)))
            .join(directory.pages, "page", "left")
            .selectExpr(*hashed.columns, "coalesce(entry, entries[place]) AS entry")
        )
    shard_name = F.expr(f"'b' || left(lpad(bin(hash), {_HASH_BITS}, '0'), depth)")
    assigned = assigned.withColumn(
        "depth", F.col("entry") % _OVERFLOW_SHARDS
    ).withColumn("shard", shard_name)
    if any(directory.overflows for directory in directories):
        fits = F.col("entry") < _OVERFLOW_SHARDS
        assigned = assigned.where(fits).unionByName(
            _assign_overflow_shards(assigned.where(~fits), max_bytes)
        )

    row = F.col("row")
    for field in ("shard", "depth", "n_bytes"):
        row = row.withField(field, F.col(field))
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per ``shard`` to a new directory and return the rows read back.

    Each partition covers an equal hash range, which balances shards across tasks. Hash partitioning
    by shard name would leave some tasks idle and give others several shards, so it is used only for
    overflow shards.
    """
    spark = docs.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    leading_bits = "bigint(conv(rpad(substr(shard, 2), 31, '0'), 2, 10))"
    partition_id = f"if(contains(shard, '-'), hash(shard), int(shiftright({leading_bits} * {n_partitions}, 31)))"
    partitioned = docs.repartitionById(
        n_partitions, F.expr(partition_id)
    ).sortWithinPartitions("shard", "doc_id")
    partitioned.write.parquet(path, mode="errorifexists", partitionBy="shard")
    return spark.read.schema(docs.schema).parquet(path)


def build_directories(sizes: DataFrame, max_bytes: int) -> list[Directory]:
    """Build directories from rows of ``hash`` and ``n_bytes``; each hash is in exactly one."""
    pending, pending_metrics = materialize_with_metrics(
        sizes, "unsharded", bytes=F.sum("n_bytes")
    )
    # Go two levels deeper than an even split requires, so very few buckets need a second pass.
    min_depth = 0
    depth = ((pending_metrics["bytes"] or 0) // max_bytes).bit_length() + 2
    directories = []
    while True:
        slots, slot_metrics = materialize_with_metrics(
            _resolve_slot_buckets(pending, min_depth, depth, max_bytes),
            "slots",
            settled=F.sum("documents"),
            overflows=F.bool_or(F.col("bucket.bytes") > max_bytes),
        )
        directories.append(
            Directory(
                depth,
                _build_directory_pages(slots, max_bytes),
                bool(slot_metrics["overflows"]),
            )
        )
        if (slot_metrics["settled"] or 0) == pending_metrics["rows"]:
            return directories
        resolved_slots = with_join_hint(slots.select("slot"), slot_metrics["rows"])
        unresolved = pending.join(
            resolved_slots, _hash_prefix(depth) == F.col("slot"), "left_anti"
        )
        pending, pending_metrics = materialize_with_metrics(unresolved, "unsharded")
        min_depth = depth + 1
        depth = min(depth + _LEVELS_PER_PASS, _HASH_BITS)


def _resolve_slot_buckets(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Find each slot's shallowest enclosing bucket that fits or has a single hash, if any."""
    slot_prefixes = (
        sizes.groupBy(_hash_prefix(depth).alias("slot"))
        .agg(
            F.count("*").alias("documents"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("hash").alias("least"),
            F.max("hash").alias("greatest"),
        )
        .selectExpr("*", f"explode(sequence({min_depth}, {depth})) AS depth")
        .selectExpr("*", f"shiftright(slot, {depth} - depth) AS prefix")
    )
    eligible_buckets = (
        slot_prefixes.groupBy("depth", "prefix")
        .agg(
            F.sum("n_bytes").alias("bytes"),
            (F.min("least") == F.max("greatest")).alias("alone"),
        )
        .where((F.col("bytes") <= max_bytes) | F.col("alone"))
    )
    return (
        slot_prefixes.join(
            materialize(eligible_buckets, "buckets"), ["depth", "prefix"]
        )
        .groupBy("slot", "documents")
        .agg(F.min(F.struct("depth", "bytes")).alias("bucket"))
    )


def _build_directory_pages(slots: DataFrame, max_bytes: int) -> DataFrame:
    entry = F.expr(
        f"tinyint(bucket.depth + if(bucket.bytes > {max_bytes}, {_OVERFLOW_SHARDS}, 0))"
    )
    entries = (
        f"transform(sequence(0, {_PAGE_SLOTS - 1}), place -> known[place]) AS entries"
    )
    pages, metrics = materialize_with_metrics(
        slots.withColumns(_page_and_offset(F.col("slot")))
        .groupBy("page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", entry))).alias("known")
        )
        .selectExpr("page", entries),
        "directory",
    )
    return with_join_hint(pages, metrics["rows"])


def _page_and_offset(slot: Column) -> dict[str, Column]:
    return {
        "page": slot - slot % _PAGE_SLOTS,
        "place": (slot % _PAGE_SLOTS).cast("int"),
    }


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Number overflow shards per input partition to avoid sending all duplicates to one task."""
    df = materialize(df.withColumn("reader", F.spark_partition_id()), "overflow")
    row_index = (
        F.row_number().over(Window.partitionBy("hash", "reader").orderBy("hash")) - 1
    )
    shard_index = F.floor(
        row_index / F.greatest(F.floor(max_bytes / F.col("n_bytes")), F.lit(1))
    )
    return df.withColumn(
        "shard", F.concat_ws("-", "shard", "reader", shard_index)
    ).drop("reader")


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth)
