"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

1. Points adjacent on a Z-order curve are close in space, so a point's candidates along the curve
   give a search radius that is guaranteed to contain its nearest neighbours.
2. Each point then probes the few grid cells within that radius, on a grid sized to the radius.

Each point is compared with a few hundred candidates, regardless of dataset size. Step 1 only
affects the candidate count, not the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import alias_columns
from playlake.operators.skew import group_rows, join_with_salting, get_partition_count
from playlake.sources import storage

# Distances that are equal when rounded to this many decimal places are ties.
DISTANCE_DECIMAL_PLACES = 9

# The Z-order curve's range in standard deviations on each side of zero, and the number of
# candidates beyond k to take on each side of a point along the curve.
_Z_ORDER_RANGE = 8
_EXTRA_CANDIDATES = 16

_SALT_BUCKETS = 4096


def find_nearest_neighbours(
    points: DataFrame, features: Sequence[str], group_col: str, member_col: str, k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in other groups, or all if there are fewer.

    Points are keyed by ``group_col`` and ``member_col``, and features should be standardized.
    Output rows have ``neighbor_no``, the neighbour's key columns prefixed with ``other_``, and the
    Euclidean ``feature_distance``. Ties are broken by ascending key. ``points`` is scanned
    multiple times.
    """
    key_cols = [group_col, member_col]
    points = points.select(*key_cols, *features)
    probes = storage.checkpoint(
        _explode_overlapping_cells(
            _with_search_radius(points, features, group_col, k), features
        )
    )
    candidates = storage.checkpoint(
        _limit_coincident_points(points, features, group_col, k + 1)
    )
    other = F.col("other")
    distance = F.col("feature_distance")
    other_keys = {f"other_{name}": other[name] for name in key_cols}
    distance_window = Window.partitionBy(*key_cols).orderBy(
        F.round(distance, DISTANCE_DECIMAL_PLACES), *other_keys
    )
    return (
        _join_cell_candidates(probes, candidates, features)
        .withColumns({**other_keys, "feature_distance": _distance(other, features)})
        .where((other[group_col] != F.col(group_col)) & (distance <= F.col("radius")))
        .withColumn("neighbor_no", F.row_number().over(distance_window))
        .where(F.col("neighbor_no") <= k)
        .select(*key_cols, "neighbor_no", *other_keys, distance)
    )


def _limit_coincident_points(
    points: DataFrame, features: Sequence[str], group_col: str, max_groups: int
) -> DataFrame:
    """Keep the first ``max_groups`` groups at identical coordinates; the rest cannot be neighbours.

    Groups are ranked within salt buckets first, so no task sorts all the points at one location.
    """
    for salt in (F.pmod(F.xxhash64(group_col), _SALT_BUCKETS), F.lit(0)):
        rank = F.dense_rank().over(
            Window.partitionBy(*features, salt).orderBy(group_col)
        )
        points = (
            points.withColumn("place", rank)
            .where(F.col("place") <= max_groups)
            .drop("place")
        )
    return points


def _join_cell_candidates(
    probes: DataFrame, points: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Join each probe to every point in its grid cell, as the ``other`` struct.

    Coarse cells hold a large share of all points, but only a few outliers probe them. Probes at the
    coarsest levels are broadcast, up to the row limit, to avoid shuffling the points. Finer levels
    use a shuffle join, salting the cells that are skewed on either side.
    """
    coarse_levels = []
    fine_levels = []
    cumulative_rows = 0
    for level, level_rows in sorted(
        probes.groupBy("level").count().collect(), reverse=True
    ):
        cumulative_rows += level_rows
        (
            coarse_levels
            if cumulative_rows <= group_rows(points.sparkSession)
            else fine_levels
        ).append(level)
    cell_cols = {
        f"cell_{name}": F.floor(F.col(name) / _cell_size()) for name in features
    }
    join_keys = ["level", *cell_cols]

    def index_points(levels: list[int]) -> DataFrame:
        points_by_level = points.withColumn(
            "level", F.explode(F.lit(levels).cast("array<int>"))
        )
        return points_by_level.select(
            "level", *alias_columns(cell_cols), F.struct(*points.columns).alias("other")
        )

    coarse_pairs = F.broadcast(probes.where(F.col("level").isin(coarse_levels))).join(
        index_points(coarse_levels), join_keys
    )
    if not fine_levels:
        return coarse_pairs
    fine_pairs = join_with_salting(
        probes.where(F.col("level").isin(fine_levels)),
        index_points(fine_levels),
        join_keys,
    )
    return coarse_pairs.unionByName(fine_pairs)


def _distance(other: Column, features: Sequence[str]) -> Column:
    deltas = [F.col(name) - other[name] for name in features]
    return F.sqrt(sum(delta * delta for delta in deltas))


def _cell_size() -> Column:
    return F.pow(F.lit(2), "level")


def _with_search_radius(
    points: DataFrame, features: Sequence[str], group_col: str, k: int
) -> DataFrame:
    """Add a ``radius`` covering the ``k`` nearest points in other groups and its grid ``level``."""
    range_sum = sum(F.max(name) - F.min(name) for name in features)
    point_count, max_radius = points.agg(F.count("*"), F.zeroifnull(range_sum)).first()
    half_width = k + _EXTRA_CANDIDATES
    curve_window = (
        Window.partitionBy("stretch")
        .orderBy("curve")
        .rowsBetween(-half_width, half_width)
    )
    candidates = F.filter(
        "companions", lambda other: other[group_col] != F.col(group_col)
    )
    distances = F.sort_array(
        F.transform(candidates, lambda other: _distance(other, features))
    )
    radius = (
        F.coalesce(F.get(distances, k - 1), F.lit(max_radius))
        + 2 * 10**-DISTANCE_DECIMAL_PLACES
    )
    return (
        points.withColumn("curve", _z_order(features))
        .repartitionByRange(
            get_partition_count(points.sparkSession, point_count), "curve", group_col
        )
        .withColumn("stretch", F.spark_partition_id())
        .withColumn(
            "companions",
            F.collect_list(F.struct(group_col, *features)).over(curve_window),
        )
        .select(*points.columns, radius.alias("radius"))
        .withColumn("level", F.ceil(F.log2("radius")).cast("int"))
    )


def _z_order(features: Sequence[str]) -> Column:
    """Compute a point's Z-order (Morton) code by interleaving the bits of its features."""
    bits_per_axis = 48 // len(features)
    bit_spacing = len(features) - 1
    quantized_axes = ", ".join(
        f"bigint(greatest(0, least(1, {name} / {2 * _Z_ORDER_RANGE} + 0.5)) * {2**bits_per_axis - 1})"
        for name in features
    )
    spread_bits = " + ".join(
        f"shiftleft(axis & {1 << n}, {n * bit_spacing})" for n in range(bits_per_axis)
    )
    return F.expr(
        f"aggregate(array({quantized_axes}), 0L, (code, axis) -> code * 2 + {spread_bits})"
    )


def _explode_overlapping_cells(probes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each probe into one row per grid cell at its level that overlaps its radius."""
    cell_size = _cell_size()
    radius = F.col("radius")
    deltas = []
    for name in features:
        centre, cell = F.col(name), F.col(f"cell_{name}")
        cell_range = F.sequence(
            F.floor((centre - radius) / cell_size),
            F.floor((centre + radius) / cell_size),
        )
        probes = probes.withColumn(f"cell_{name}", F.explode(cell_range))
        deltas.append(
            F.greatest(
                cell * cell_size - centre, centre - (cell + 1) * cell_size, F.lit(0)
            )
        )
    return probes.where(sum(delta * delta for delta in deltas) <= radius * radius)
