"""Skew-aware lead, lag and running totals over ordered groups.

A window sorts a whole group in one task. That works for a drive or a team's season, but not for
a skewed key such as a placeholder game id or a name shared by all visiting teams. Non-skewed
groups use a regular window, while skewed groups are range-partitioned into blocks, windowed in
parallel and then corrected at the block boundaries. Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlake.functions.columns import alias_columns
from playlake.operators.skew import SkewedKeys, find_crowded
from playlake.sources.lake import materialize_temp_table

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ordered groups. ``split`` holds the rows of skewed groups, with a ``_block`` id."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    split: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_keys: Sequence[str],
        sort_keys: Sequence[str],
        skewed_keys: SkewedKeys | None,
    ) -> OrderedGroups:
        """Group rows by non-null key columns and sort each group in ascending order.

        ``skewed_keys`` may use a coarser key that is cheaper to count, such as game instead of
        drive. If that key is skewed, the rows are materialized and recounted by the full group key.
        """
        if skewed_keys is not None and skewed_keys.key != list(group_keys):
            df = materialize_temp_table(df, "sequences")
            skewed_keys = find_crowded(df, group_keys)
        if skewed_keys is None:
            return cls(tuple(group_keys), tuple(sort_keys), df, None)
        skewed_df = (
            df.join(skewed_keys.values, skewed_keys.key, "left_semi")
            .repartitionByRange(skewed_keys.blocks, *group_keys, *sort_keys)
            .withColumn("_block", F.spark_partition_id())
        )
        non_skewed_df = df.join(skewed_keys.values, skewed_keys.key, "left_anti")
        # Range boundaries are sampled, so materialize the blocks to keep them stable downstream.
        return cls(
            tuple(group_keys),
            tuple(sort_keys),
            non_skewed_df,
            materialize_temp_table(skewed_df, "blocks"),
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.split is None:
            return self.ordinary
        return self.ordinary.unionByName(self.split.drop("_block"))

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows. Subsequent lead and lag offsets apply to the remaining rows only."""
        return self._apply(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def neighbours(self, value: Column | str, **offsets: int) -> OrderedGroups:
        """Add a column per named offset with the lead (positive) or lag (negative) of ``value``."""

        def apply_window(df: DataFrame) -> DataFrame:
            window = self._window()
            return df.withColumns(
                {
                    name: _lead_or_lag(value, offset, window)
                    for name, offset in offsets.items()
                }
            )

        def apply_blockwise(df: DataFrame) -> DataFrame:
            # The few boundary rows of all blocks share a second window, in which offsets across
            # a block boundary are the same as in the full group.
            block_window = self._window("_block")
            boundary_window = self._window(
                F.when(~F.col("_at_border"), F.col("_block"))
            )
            max_offset = max(map(abs, offsets.values()))
            lag, lead = (
                _lead_or_lag("_block", offset, block_window)
                for offset in (-max_offset, max_offset)
            )
            # Wrap the value in an array to distinguish a null value from a missing row.
            wrapped = F.array(value)
            in_block_columns = {
                name: _lead_or_lag(wrapped, offset, block_window)
                for name, offset in offsets.items()
            }
            corrected_columns = {
                name: F.coalesce(name, _lead_or_lag(wrapped, offset, boundary_window))[
                    0
                ]
                for name, offset in offsets.items()
            }
            return (
                df.withColumns(
                    {**in_block_columns, "_at_border": lag.isNull() | lead.isNull()}
                )
                .withColumns(corrected_columns)
                .drop("_at_border")
            )

        return self._apply(apply_window, apply_blockwise)

    def running(self, **columns: Column) -> OrderedGroups:
        """Add the running sum of each named non-null expression, including the current row."""
        return self._sums(columns, up_to=Window.currentRow)

    def totals(self, **columns: Column) -> OrderedGroups:
        """Add the group total of each named non-null expression."""
        return self._sums(columns, up_to=Window.unboundedFollowing)

    def _sums(self, columns: Mapping[str, Column], up_to: int) -> OrderedGroups:
        sums = {name: F.sum(column) for name, column in columns.items()}

        def apply_window(df: DataFrame, *extra_keys: str) -> DataFrame:
            window = self._window(*extra_keys).rowsBetween(
                Window.unboundedPreceding, up_to
            )
            return df.withColumns(
                {name: total.over(window) for name, total in sums.items()}
            )

        def apply_blockwise(df: DataFrame) -> DataFrame:
            # Apply the same frame to the per-block sums to get the other blocks' contribution.
            block_keys = [*self.group, "_block"]
            cross_block_window = (
                Window.partitionBy(*self.group)
                .orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, up_to)
            )
            offsets = {
                f"_{name}": F.sum(name).over(cross_block_window) - F.col(name)
                for name in sums
            }
            offsets_df = (
                df.groupBy(*block_keys)
                .agg(*alias_columns(sums))
                .select(*block_keys, *alias_columns(offsets))
            )
            return (
                apply_window(df, "_block")
                .join(offsets_df, block_keys)
                .withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums})
                .drop(*offsets)
            )

        return self._apply(apply_window, apply_blockwise)

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.group, *extra_keys).orderBy(*self.order)

    def _apply(
        self, transform_non_skewed: _Transform, transform_skewed: _Transform
    ) -> OrderedGroups:
        return replace(
            self,
            ordinary=transform_non_skewed(self.ordinary),
            split=None if self.split is None else transform_skewed(self.split),
        )


def _lead_or_lag(value: Column | str, offset: int, window: WindowSpec) -> Column:
    return (F.lead(value, offset) if offset > 0 else F.lag(value, -offset)).over(window)
