"""Vector arithmetic as column expressions on ``array<double>``.

Higher-order functions (``zip_with``, ``aggregate``) run in the JVM with no Python round trip;
ML vectors are converted with ``vector_to_array`` / ``array_to_vector`` at the edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def set_slots(features: Column, is_array: bool) -> tuple[Column, Column]:
    """The slots of a vector that aren't 0, as ``(positions, values)``: what a mostly empty vector is stored as.

    ``features`` is an ML vector, or an ``array<double>`` if ``is_array``.
    """
    if is_array:
        stored, positions = features, F.transform(features, lambda x, i: i)
    else:
        raw = F.unwrap_udt(features)
        stored = raw["values"]
        positions = F.coalesce(raw["indices"], F.transform(stored, lambda x, i: i))
    return F.filter(positions, lambda p, i: F.get(stored, i) != 0), F.filter(stored, lambda x: x != 0)


def vector_add(a: str | Column, b: str | Column) -> Column:
    """Element-wise ``a + b``."""
    return F.zip_with(_c(a), _c(b), lambda x, y: x + y)


def scaled_diff(a: str | Column, b: str | Column, u: str | Column) -> Column:
    """``u * (b - a)`` element-wise, with one scalar ``u`` per row."""
    uu = _c(u)
    return F.zip_with(_c(a), _c(b), lambda x, y: uu * (y - x))


def interpolate(a: str | Column, b: str | Column, u: str | Column) -> Column:
    """The point ``a + u * (b - a)`` on the segment from ``a`` to ``b``."""
    uu = _c(u)
    return F.zip_with(_c(a), _c(b), lambda x, y: x + uu * (y - x))


def squared_distance(a: str | Column, b: str | Column) -> Column:
    diffs = F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def euclidean_distance(a: str | Column, b: str | Column) -> Column:
    return F.sqrt(squared_distance(a, b))
