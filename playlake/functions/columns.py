"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression with its key, for use in ``select`` or ``agg``."""
    return [
        (
            F.expr(f"{column} AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return alias_columns({name: f"sum({name})" for name in names})


def all_not_null(*names: str) -> Column:
    """True if all the columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows matching a condition, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def clip(value: str, low: float, high: float) -> Column:
    """Clip a column or SQL expression to a range, preserving nulls."""
    return F.expr(f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))")


def time_bucket(timestamp_col: str, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp_col) / seconds)


def rollup_level(*level_names: str) -> Column:
    """Label each ``rollup`` row with its grouping level. Pass names from finest to coarsest."""
    return F.lit(list(level_names))[F.bit_count(F.grouping_id())]
