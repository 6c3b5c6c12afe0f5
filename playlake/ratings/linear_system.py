"""Distributed solver for sparse linear systems whose size scales with the number of teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import sum_columns
from playlake.ratings.graph import Edges
from playlake.sources import storage

TOLERANCE = 1e-9
MAX_ITERATIONS = 1000

_VECTORS = ("diagonal", "value", "residual", "direction", "direction_image")


def solve(
    equations: DataFrame,
    off_diagonal: DataFrame,
    dominance: float,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Solve for each ``node``'s ``value`` to within ``tolerance`` of the exact solution.

    ``equations`` holds each node's ``diagonal`` entry and ``right_side``. ``off_diagonal`` holds
    the remaining entries as ``source``, ``target`` and ``weight``, in both directions. The matrix
    must be diagonally dominant: each diagonal entry must exceed the sum of its row's absolute
    weights by at least ``dominance``. The error is then bounded by the largest residual divided by
    that margin.

    Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner. The Chronopoulos
    and Gear (1989) variant computes all inner products together, in one pass per iteration.
    """
    state = equations.select(
        "node",
        F.col("diagonal").cast("double"),
        F.col("right_side").cast("double").alias("residual"),
    ).withColumns(dict.fromkeys(("value", "direction", "direction_image"), F.lit(0.0)))
    preconditioned_residual = F.col("residual") / F.col("diagonal")
    agg_exprs = {
        "size": F.sum(F.col("residual") * preconditioned_residual),
        "curvature": F.sum(F.col("image") * preconditioned_residual),
        "largest_residual": F.zeroifnull(F.max(F.abs("residual"))),
    }
    alpha, prev_sq_norm = 1.0, float("inf")
    with Edges(off_diagonal) as edges:
        for _ in range(MAX_ITERATIONS):
            state, metrics = storage.checkpoint_with_aggregates(
                _with_matrix_vector_product(state, edges), **agg_exprs
            )
            if metrics["largest_residual"] <= tolerance * dominance:
                return state.select("node", "value")
            beta = metrics["size"] / prev_sq_norm
            alpha = metrics["size"] / (
                metrics["curvature"] - beta * metrics["size"] / alpha
            )
            state, prev_sq_norm = _advance(state, beta, alpha), metrics["size"]
    raise ArithmeticError(
        f"No solution within {tolerance} after {MAX_ITERATIONS} iterations."
    )


def _with_matrix_vector_product(state: DataFrame, edges: Edges) -> DataFrame:
    """Add the ``image`` column, the product of the matrix and the preconditioned residual."""
    diagonal_terms = state.withColumn("image", F.col("residual"))
    off_diagonal_terms = edges.leaving(state).selectExpr(
        "target AS node", "weight * residual / diagonal AS image"
    )
    terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
    return edges.compact(terms).groupBy("node").agg(*sum_columns(*_VECTORS, "image"))


def _advance(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction, solution and residual for one conjugate gradient iteration.

    ``beta`` weights the previous search direction, and ``alpha`` is the step size.
    """
    direction = f"(residual / diagonal + {beta}D * direction)"
    direction_matvec = f"(image + {beta}D * direction_image)"
    return state.selectExpr(
        "node",
        "diagonal",
        f"residual - {alpha}D * {direction_matvec} AS residual",
        f"value + {alpha}D * {direction} AS value",
        f"{direction} AS direction",
        f"{direction_matvec} AS direction_image",
    )
