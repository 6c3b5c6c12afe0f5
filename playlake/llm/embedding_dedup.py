"""Near-duplicate vector detection using random projections and sorted sliding windows.

Each pass sorts all vectors by a key made of the signs of their random projections. Similar vectors
share a long key prefix and so sort near each other. Each vector is compared with a bounded window
of its successors, and the verified edges from all passes are merged (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002).

Windows can connect a component of any size, but cover only some of each vector's neighbors.
Neighbors are therefore counted afterwards, exactly and within each component, without materializing
the pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.frames import union_all
from playlake.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from playlake.llm.steps import look_up, materialize, materialize_with_metrics
from playlake.llm.tables import content_hash

log = logging.getLogger(__name__)

MIN_COSINE = 0.98
WINDOW = 256
MISS_RATE = 1e-4

# Every pass shuffles the vectors once; this many passes share one shuffle and its disk space.
PASSES_PER_ROUND = 3

# Approximate maximum block size when counting neighbors within a large component.
BLOCK_VECTORS = 2048

_KEY_BITS = 63
_CHUNK_ROWS = 256


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    window: int = WINDOW,
    passes: int | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster rows with equal ``label`` and ``embedding`` similarity of at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (number of direct neighbors), ``component_id`` (the
    smallest ``vec_id`` in its component) and ``kept`` (whether that id is its own). If ``passes``
    is None, passes continue until the estimated miss rate is about one edge in ten thousand.

    A row has no neighbors if its label is null or its vector is null, empty, zero or contains a
    null or non-finite value; vectors of different dimensions never match. Duplicate rows match each
    other. A row with a null id can match, but never supplies the component id and is not kept.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_cosine <= 1 or window < 1:
        raise ValueError(
            "The cosine must be above 0 and at most 1, and the window positive."
        )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashed = vectors.select(
        "vec_id",
        F.when(is_valid, content_hash("label", "embedding")).alias("content"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
        F.col("embedding").alias("vector"),
    )
    deduped = (
        hashed.where("content IS NOT NULL")
        .groupBy("content", "space", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    nodes = materialize(
        deduped.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    components = find_similarity_components(nodes, min_cosine, window, passes)
    members = materialize(nodes.join(components, "node"), "grouped-vectors")
    neighbor_counts = _count_neighbors(members, min_cosine, block_vectors)
    results = nodes.join(neighbor_counts, "node", "left").select(
        "content",
        (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
        F.coalesce("group_id", "first_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    vector_ids = materialize(hashed.select("vec_id", "content"), "vector-ids")
    return look_up(
        vector_ids, materialize(results, "vector-groups"), "content", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def find_similarity_components(
    nodes: DataFrame, min_cosine: float, window: int, passes: int | None
) -> DataFrame:
    """Return the ``root`` of each connected ``node``, using a fixed or adaptive number of passes.

    Vectors concentrated in a few directions push true neighbors out of the window, so the required
    pass count has no closed form. If ``passes`` is None, the count doubles until the second half
    adds few new edges. If the first half misses a fraction p of the edges, both miss about p**2.
    """

    def run_passes(
        pass_ids: range, *known_edges: DataFrame
    ) -> tuple[DataFrame, dict[str, int]]:
        rounds = batched(pass_ids, PASSES_PER_ROUND)
        new_edges = [
            find_window_edges(nodes, ids, min_cosine, window) for ids in rounds
        ]
        roots = connected_components(union_all([*known_edges, *new_edges]))
        return materialize_with_metrics(
            roots, "vector-roots", unions=F.expr("count_if(node <> root)")
        )

    if passes is not None:
        return run_passes(range(passes))[0]
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0]
    n_passes = math.ceil(
        estimate_num_passes(max_space_size or 0, min_cosine, window) / 2
    )
    components, before = run_passes(range(n_passes))
    while True:
        components, after = run_passes(range(n_passes, 2 * n_passes), components)
        # Compare against the component count, so one huge component's edges cannot mask misses.
        n_added = after["unions"] - before["unions"]
        n_components = after["rows"] - after["unions"]
        n_passes, before = 2 * n_passes, after
        log.info(
            "%d passes found %d groups; their later half added %d links",
            n_passes,
            n_components,
            n_added,
        )
        if n_added <= math.sqrt(MISS_RATE) * n_components:
            return components


def estimate_num_passes(n_vectors: int, min_cosine: float, window: int) -> int:
    """Estimate the passes needed to reach ``MISS_RATE`` for pairs at the similarity threshold.

    Assumes uniformly distributed vectors. A pair shares a window if it agrees on a key prefix that
    matches at most half a window of other vectors. Each bit agrees with probability
    ``1 - angle / pi``.
    """
    prefix_bits = math.log2(max(2 * n_vectors / window, 2))
    pass_recall = (1 - math.acos(min_cosine) / math.pi) ** prefix_bits
    return (
        1
        if pass_recall == 1
        else math.ceil(math.log(MISS_RATE) / math.log1p(-pass_recall))
    )


def find_window_edges(
    nodes: DataFrame, passes: tuple[int, ...], min_cosine: float, window: int
) -> DataFrame:
    """Return spanning edges for the pairs verified in the given passes.

    Rows are range-partitioned with the content hash as tie-breaker, so a hot key is split across
    tasks. Each task also emits its first and last window, which are regrouped by partition boundary
    (``seam``) to compare rows from adjacent partitions.
    """
    keyed = nodes.select("space", "node", F.col("content.low").alias("tie"), "vector")
    vector_type = keyed.schema["vector"].dataType.simpleString()
    sort_cols = ["space", "key", "tie"]
    scanned = (
        keyed.mapInArrow(
            partial(_add_sort_keys, passes=passes),
            f"space long, node long, tie long, vector {vector_type}, key long",
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("space", "node", "vector")
        .mapInArrow(
            partial(_scan_sorted_partition, min_cosine=min_cosine, window=window),
            f"space long, node long, vector {vector_type}, seam long, root long",
        )
    )
    scanned = materialize(scanned, "window-links")
    # There is one boundary per task. Hash partitioning would idle some tasks and overload others.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundary_edges = (
        scanned.where("seam IS NOT NULL")
        .withColumn("seam", F.col("seam").cast("int"))
        .repartitionById(n_partitions, "seam")
        .groupBy("seam", "space")
        .applyInArrow(
            lambda rows: _compare_within_windows(rows, min_cosine, 2 * window),
            EDGE_SCHEMA,
        )
    )
    return (
        scanned.where("root IS NOT NULL")
        .select("node", "root")
        .unionByName(boundary_edges)
    )


def _add_sort_keys(
    batches: Iterator[pa.RecordBatch], passes: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield each row once per pass, with a pass-specific sort ``key`` and ``space``."""
    bit_weights = 1 << np.arange(_KEY_BITS)
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            unit_vectors = _normalize_vectors(rows["vector"])
            for pass_id in passes:
                directions = np.random.default_rng(pass_id).standard_normal(
                    (dim, _KEY_BITS)
                )
                keys = (unit_vectors @ directions > 0) @ bit_weights
                spaces = pa.array(rows["space"].to_numpy() ^ pass_id)
                yield rows.set_column(0, "space", spaces).append_column(
                    "key", pa.array(keys)
                )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], min_cosine: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Slide the window over a sorted partition, yielding edges and then the boundary rows."""
    head = tail = None
    for batch in batches:
        if tail is None:
            head = tail = batch.schema.empty_table()
        rows = pa.Table.from_batches([batch])
        head = pa.concat_tables([head, rows])[:window]
        rows = pa.concat_tables([tail, rows])
        tail = rows[-window:]
        yield from _pad_to_schema(
            _compare_within_windows(rows, min_cosine, window), batch.schema
        )
    if tail is not None:
        partition_id = TaskContext.get().partitionId()
        for boundary, rows, row_index in (
            (partition_id, head, 0),
            (partition_id + 1, tail, -1),
        ):
            rows = rows.filter(
                rows["space"].to_numpy() == rows["space"][row_index].as_py()
            )
            yield from _pad_to_schema(
                rows.append_column("seam", pa.repeat(boundary, len(rows))), tail.schema
            )


def _pad_to_schema(rows: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Align edges or boundary rows to their shared schema, filling missing columns with nulls."""
    types = dict(
        zip(schema.names, schema.types, strict=True), seam=pa.int64(), root=pa.int64()
    )
    columns = {
        name: rows[name] if name in rows.column_names else pa.nulls(len(rows), type_)
        for name, type_ in types.items()
    }
    return pa.table(columns).to_batches()


def _compare_within_windows(rows: pa.Table, min_cosine: float, window: int) -> pa.Table:
    """Match each row against the next ``window`` rows in its space and return spanning edges."""
    union_find = UnionFind(rows["node"].to_numpy())
    spaces = rows["space"].to_numpy()
    vectors = rows["vector"].combine_chunks()
    space_starts = np.flatnonzero(spaces[1:] != spaces[:-1]) + 1
    for start, stop in pairwise([0, *space_starts, len(rows)]):
        unit_vectors = _normalize_vectors(vectors[start:stop])
        for offset in range(0, len(unit_vectors), _CHUNK_ROWS):
            candidates = unit_vectors[offset : offset + _CHUNK_ROWS + window]
            left, right = np.nonzero(
                candidates[:_CHUNK_ROWS] @ candidates.T >= min_cosine
            )
            in_window = (left < right) & (right <= left + window)
            union_find.link(
                start + offset + left[in_window], start + offset + right[in_window]
            )
    return pa.Table.from_batches([union_find.links()])


def _count_neighbors(
    members: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Return each member's ``group_id`` and the total row count of its neighbors as ``partners``.

    Members within half the threshold angle of their component's centroid form its core, and are all
    neighbors by the triangle inequality. Only the remaining members (the rim) need comparing, with
    each other and with the core, in tiles of two blocks.
    """

    def count_blocks(is_member: Column) -> Column:
        # Cost is quadratic in component size, so even medium components are split across tasks.
        size = F.count_if(is_member)
        return F.ceil(
            F.greatest(size / block_vectors, F.least(F.sqrt(size) / 4, F.lit(8)))
        )

    flagged = materialize(_add_core_flag(members, min_cosine), "cores")
    layouts = flagged.groupBy("root").agg(
        F.min("first_id").alias("group_id"),
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_rows"),
        count_blocks(F.col("in_core")).alias("core_blocks"),
        count_blocks(~F.col("in_core")).alias("rim_blocks"),
    )
    # Within a component, rim blocks are numbered first, followed by core blocks.
    block = "if(in_core, rim_blocks, 0) + pmod(content.low, if(in_core, core_blocks, rim_blocks))"
    n_tiles = "if(in_core, rim_blocks, rim_blocks + core_blocks)"
    with_layout = look_up(flagged, materialize(layouts, "group-layouts"), "root")
    neighbor_counts = (
        with_layout.where("rim_blocks > 0")
        .selectExpr(
            "*", f"{block} AS block", f"explode(sequence(0, {n_tiles} - 1)) AS other"
        )
        .selectExpr(
            *("root", "node", "vector", "copies", "block"),
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .groupBy("root", "low", "high")
        .applyInArrow(
            lambda tile: _count_tile_neighbors(tile, min_cosine),
            "node long, partners long",
        )
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )
    return with_layout.join(neighbor_counts, "node", "left").selectExpr(
        "node",
        "group_id",
        "zeroifnull(partners) + if(in_core, core_rows - copies, 0) AS partners",
    )


def _add_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``in_core``. Any centre is valid, so rounding in the centroid cannot affect the counts."""
    normalized = members.withColumn(
        "unit", _normalize_column(F.col("vector").cast("array<double>"))
    )
    centroids = (
        normalized.select("root", F.posexplode("unit"))
        .groupBy("root", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("root")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias(
                "total"
            )
        )
        .select("root", _normalize_column(F.col("total")).alias("centre"))
    )
    products = F.zip_with("unit", "centre", lambda left, right: left * right)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    # The margin prevents rounding errors from accepting a pair that direct comparison would reject.
    in_core = cosine >= math.cos(math.acos(min_cosine) / 2) + 1e-9
    return look_up(normalized, materialize(centroids, "centres"), "root").select(
        *members.columns, F.coalesce(in_core, F.lit(False)).alias("in_core")
    )


def _count_tile_neighbors(tile: pa.Table, min_cosine: float) -> pa.Table:
    """For each vector in a tile, count the matching rows in the tile's other block."""
    vectors = _normalize_vectors(tile["vector"].combine_chunks())
    copies = tile["copies"].to_numpy()
    blocks, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    neighbor_counts = np.zeros(len(tile), dtype=np.int64)
    low_indices = np.flatnonzero(blocks == low)
    high_indices = np.flatnonzero(blocks == high)
    for chunk in np.array_split(low_indices, 1 + len(low_indices) // _CHUNK_ROWS):
        is_match = vectors[chunk] @ vectors[high_indices].T >= min_cosine
        if low[0] == high[0]:
            is_match &= chunk[:, None] < high_indices
        neighbor_counts[chunk] += is_match @ copies[high_indices]
        neighbor_counts[high_indices] += copies[chunk] @ is_match
    return pa.table({"node": tile["node"], "partners": neighbor_counts})


def _normalize_column(vector: Column) -> Column:
    """L2-normalize a vector column, using ``hypot`` to avoid overflow in the norm."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda norm, value: F.hypot(norm, value),
        lambda norm: F.transform(vector, lambda value: F.try_divide(value, norm)),
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to L2-normalized float64 rows, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
