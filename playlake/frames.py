"""General-purpose DataFrame helpers shared across layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.schemas import to_ddl


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so scanning it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer recognizes as empty."""
    return create_small_df(spark, [], columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Supports inner, left, semi and anti."""
    aliases = {name: f"_other_{name}" for name in keys}
    conditions = [F.equal_null(name, alias) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Filter to rows whose columns equal the given values. Filters set to None are ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(F.col(column) == value)
    return df
