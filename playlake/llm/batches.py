"""Executor-side helpers for processing Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python objects use several times the memory of Arrow buffers, so convert a few rows at a time.
SLICE_ROWS = 256
SLICE_BYTES = 8 * 2**20


def iter_slices(*columns: pa.Array) -> Iterator[list[list[Any]]]:
    """Yield small slices of the columns as Python lists, using fewer rows when rows are large."""
    start = 0
    while start < len(columns[0]):
        n_rows = SLICE_ROWS
        while (
            n_rows > 1
            and sum(col.slice(start, n_rows).nbytes for col in columns) > SLICE_BYTES
        ):
            n_rows //= 2
        yield [col.slice(start, n_rows).to_pylist() for col in columns]
        start += n_rows


def values(column: pa.Array) -> Iterator[Any]:
    """Yield the values of a column as Python objects."""
    for (chunk,) in iter_slices(column):
        yield from chunk


def make_batch_udf(
    func: Callable[..., Sequence[Any]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which takes one list per column and returns a list."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for column_slices in iter_slices(*columns):
                yield pa.array(func(*column_slices), arrow_type)

    # Marked nondeterministic only to stop the optimizer duplicating the UDF in filters on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def make_scalar_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create a row-wise Arrow UDF, for logic vectorized within a text rather than across texts."""
    return make_batch_udf(lambda *columns: list(map(func, *columns)), return_type)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> 31)


def shingles(words: list[bytes], n: int) -> Iterator[bytes]:
    """Return an iterator over space-joined word n-grams.

    Input shorter than ``n`` words produces a single shingle; empty input produces none.
    """
    shifted = (words[start:] for start in range(min(n, len(words))))
    return map(b" ".join, zip(*shifted, strict=False))


def merge_spans(spans: Sequence[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged
