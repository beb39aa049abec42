"""Expressions for vectors stored as numeric arrays."""

import json
from collections.abc import Sequence

# Compare scores at nine decimal places so that floating-point summation order does not affect ranking.
SCORE_SCALE = 1e9


def ranking_key(score: str) -> str:
    """Scale and round a similarity, distance or weight into a sort key."""
    return f"rint(({score}) * {SCORE_SCALE}D)"


def matrix_literal(matrix: Sequence[Sequence[float]]) -> str:
    """Encode a small matrix as a constant array of vectors."""
    return f"from_json('{json.dumps([list(map(float, row)) for row in matrix])}', 'array<array<double>>')"


def all_finite(vector: str) -> str:
    """Check that an array is non-empty and contains no null, NaN or infinite values."""
    # array_contains returns null instead of false when there is no match and the array contains a null.
    return f"""coalesce(NOT array_contains({vector}, float('NaN'))
        AND array_max({vector}) < float('Infinity') AND array_min({vector}) > float('-Infinity'), false)"""


def is_valid_vector(vector: str, width: int) -> str:
    """Check whether an array consists of exactly ``width`` finite numbers."""
    return f"(array_size({vector}) <=> {width} AND {all_finite(vector)})"


def is_nonzero(vector: str) -> str:
    """Check whether a vector has at least one nonzero component."""
    return f"exists({vector}, x -> x != 0)"


def squared_length(vector: str) -> str:
    """Compute the squared L2 norm in double precision."""
    return f"aggregate({vector}, 0D, (total, x) -> total + double(x) * double(x))"


def length(vector: str) -> str:
    """Compute the L2 norm in double precision."""
    return f"sqrt({squared_length(vector)})"


def unit(vector: str) -> str:
    """Scale a vector to unit L2 norm. A zero vector stays zero."""
    scaled = f"transform({vector}, x -> if(total = 0, 0D, x / sqrt(total)))"
    return f"aggregate({vector}, 0D, (total, x) -> total + double(x) * double(x), total -> {scaled})"


def subtract_vectors(left: str, right: str) -> str:
    """Compute ``left - right`` element-wise in double precision."""
    return f"zip_with({left}, {right}, (a, b) -> double(a) - b)"


def dot(left: str, right: str) -> str:
    """Compute the dot product in double precision."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, x) -> total + x)"


def abs_sum(vector: str) -> str:
    """Compute the L1 norm (the sum of absolute values)."""
    return f"aggregate({vector}, 0D, (total, x) -> total + abs(x))"


def weighted_sum(vector: str, weight: str, width: int) -> str:
    """Sum weighted vectors across rows. Like any ``sum``, this supports map-side partial aggregation."""
    return f"array({', '.join(f'sum(double({vector}[{dim}]) * {weight})' for dim in range(width))})"
