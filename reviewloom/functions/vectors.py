"""Vector arithmetic for array columns and MLlib sparse vectors."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    flatten,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sqrt,
    transform,
    unwrap_udt,
    zip_with,
)

# A full pairwise matrix grows quadratically, so limit the number of items.
MAX_MATRIX_SIDE = 200


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    """Compute the dot product of two arrays in double precision."""
    return _array_sum(zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")))


def cosine(a: Column, b: Column) -> Column:
    """Compute the cosine similarity of two arrays, clamped to [-1, 1]. Neither may be a zero vector."""
    return greatest(lit(-1.0), least(lit(1.0), dot(a, b) / sqrt(dot(a, a) * dot(b, b))))


def is_finite_nonzero(vector: Column) -> Column:
    """Check whether all array values are finite and at least one is nonzero."""
    return dot(vector, vector).between(math.ulp(0), sys.float_info.max)


def sparse_indices(vector: Column | str) -> Column:
    return unwrap_udt(vector)["indices"]


def sparse_values(vector: Column | str) -> Column:
    return unwrap_udt(vector)["values"]


def sparse_dot(a: Column, b: Column) -> Column:
    """Compute the dot product of two sparse vectors."""
    a_map, b_map = (
        map_from_arrays(sparse_indices(vector), sparse_values(vector))
        for vector in (a, b)
    )
    return _array_sum(
        map_values(
            map_zip_with(a_map, b_map, lambda _, x, y: coalesce(x * y, lit(0.0)))
        )
    )


def pairwise_matrix_cells(
    items: Column, cell_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``cell_fn(a, b)`` to every ordered pair of items in a small array, e.g. for a heatmap."""
    return flatten(
        transform(items, lambda a: transform(items, lambda b: cell_fn(a, b)))
    )
