"""Expressions over ``array<double>`` columns of known width.

They are written out per coordinate because Spark compiles such arithmetic, while it interprets
lambdas over arrays.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, expr, sqrt, try_divide, when


def _balanced_sum_sql(terms: Iterable[str]) -> str:
    """Build a SQL sum as a balanced binary tree, which keeps the expression shallow at any dimension."""
    terms = list(terms)
    if len(terms) < 2:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"


def _double_array(elements: Iterable[str]) -> Column:
    return expr(f"CAST(array({', '.join(elements)}) AS array<double>)")


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two vectors."""
    return expr(_balanced_sum_sql(f"{left}[{i}] * {right}[{i}]" for i in range(dim)))


def norm(vector: str, dim: int) -> Column:
    """Return the L2 norm of a vector."""
    return sqrt(dot(vector, vector, dim))


def cosine(left: str, right: str, dim: int) -> Column:
    """Return the cosine similarity of two vectors, or null if either is zero."""
    return try_divide(dot(left, right, dim), norm(left, dim) * norm(right, dim))


def euclidean(left: str, right: str, dim: int) -> Column:
    """Return the Euclidean distance between two vectors."""
    diffs = (f"({left}[{i}] - {right}[{i}])" for i in range(dim))
    return sqrt(expr(_balanced_sum_sql(f"{diff} * {diff}" for diff in diffs)))


def zeros(dim: int) -> Column:
    """Return the zero vector."""
    return _double_array(["0D"] * dim)


def is_nonzero(vector: str) -> Column:
    """Return whether a vector has any nonzero element."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def truncate_or_zero(vector: str, dim: int, min_norm: float) -> Column:
    """Return the first ``dim`` elements, or zeros if their norm is below ``min_norm``."""
    return when(norm(vector, dim) < min_norm, zeros(dim)).otherwise(
        F.slice(vector, 1, dim)
    )


def divide_by_scalar(vector: str, divisor: str, dim: int) -> Column:
    """Divide a vector by a scalar column."""
    return _double_array(f"{vector}[{i}] / {divisor}" for i in range(dim))


def scale_elementwise(vector: str, factors: Iterable[float]) -> Column:
    """Multiply a vector elementwise by constant factors."""
    return _double_array(
        f"{vector}[{i}] * {float(factor)!r}D" for i, factor in enumerate(factors)
    )


def weighted_sum(vector: str, weight: str, dim: int) -> Column:
    """Aggregate the sum of ``weight * vector``, with a map-side combine per element."""
    return _double_array(f"sum({weight} * {vector}[{i}])" for i in range(dim))
