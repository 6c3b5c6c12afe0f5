"""Ratios and means with exact, half-away-from-zero rounding.

``round(avg(x), 3)`` depends on floating-point summation order, so a mean on a rounding tie is
nondeterministic across runs. These expressions use integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Return the rounded quotient of two integer columns, or null on division by zero."""
    return F.expr(_rounded_quotient(numerator, denominator, places))


def rounded_mean(column: str, places: int) -> Column:
    """Aggregate to the rounded mean of a double column's non-null values, taken to 12 decimals.

    Each value is split into an integer part, millionths and a remainder in trillionths. These
    integer sums are exact in any order for trillions of rows, and are much cheaper than decimal
    sums. Falls back to a floating-point mean only when the total's magnitude reaches 10 ** 15,
    where doubles have no decimal places of precision left.
    """
    fraction = f"({column} - rint({column})) * 1e6"
    integer_sum = f"floor(sum(rint({column})))"
    millionths_sum = f"sum(floor({fraction}))"
    remainder_sum = f"sum(floor(({fraction} - floor({fraction})) * 1e6 + 0.5D))"
    total = (
        f"({integer_sum} * 1000000BD + {millionths_sum}) * 1000000BD + {remainder_sum}"
    )
    exact_mean = _rounded_quotient(total, f"count({column}) * 1000000000000BD", places)
    return F.expr(
        f"if(abs(sum({column})) < 1e15, {exact_mean}, sum({column}) / count({column}))"
    )


def _rounded_quotient(numerator: str, denominator: str, places: int) -> str:
    """Build SQL that truncates a quotient to ``places + 1`` decimals, then rounds to ``places``."""
    scale = 10 ** (places + 1)
    truncated = (
        f"(CAST({numerator} AS DECIMAL(28, 0)) * {scale}) div nullif({denominator}, 0)"
    )
    return f"round({truncated}, -1) / {scale}D"
