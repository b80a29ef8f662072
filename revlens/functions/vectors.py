"""Vector arithmetic on ``array`` columns with higher-order functions.

Vectors are arrays of float or double. A null element counts as 0 and a shorter vector is
treated as padded with zeros, so arrays of different lengths combine element by element.

A long vector with few elements other than 0 can be written as an array of ``(i, x)`` instead,
its elements by position from 0 (a sparse vector).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double_vector(v) -> Column:
    """Cast to ``array<double>`` with nulls read as 0."""
    return F.transform(_col(v), lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))


def dot(a, b) -> Column:
    """Sum of element products; missing elements of the shorter vector count as 0."""
    products = F.zip_with(_col(a), _col(b),
                          lambda x, y: F.coalesce(x.cast("double"), F.lit(0.0))
                          * F.coalesce(y.cast("double"), F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(v) -> Column:
    return F.sqrt(F.aggregate(_col(v), F.lit(0.0),
                              lambda acc, x: acc + F.pow(F.coalesce(x.cast("double"), F.lit(0.0)), 2)))


def scale_by(v, factor: Column) -> Column:
    """Multiply every element of ``v`` by ``factor``.

    The factor enters as an argument (repeated to the vector's length) rather than inside the
    lambda, so it is evaluated once per row and not once per element.
    """
    vec = _col(v)
    return F.zip_with(vec, F.array_repeat(factor, F.size(vec)),
                      lambda x, f: F.coalesce(x.cast("double"), F.lit(0.0)) * f)


def unit(v) -> Column:
    """``v / |v|`` in double, or null for a zero vector."""
    n = norm(v)
    return F.when(n > 0, scale_by(v, F.lit(1.0) / n))


def clamp_distance(d: Column) -> Column:
    return F.least(F.greatest(d, F.lit(0.0)), F.lit(2.0))


# ---------------------------------------------------------------- sparse vectors

SPARSE = "array<struct<i:int,x:double>>"


def sparse_unit(elements) -> Column:
    """A sparse vector scaled to length 1, or null for a zero vector."""
    length = F.sqrt(F.aggregate(_col(elements), F.lit(0.0), lambda total, e: total + e["x"] * e["x"]))
    scaled = F.zip_with(_col(elements), F.array_repeat(length, F.size(_col(elements))),
                        lambda e, n: F.struct(e["i"].alias("i"), (e["x"] / n).alias("x")))
    return F.when(length > 0, scaled.cast(SPARSE))


def sparse_dot(elements, dense) -> Column:
    """Dot product of a sparse vector and a dense one that covers its positions."""
    return F.aggregate(_col(elements), F.lit(0.0), lambda total, e: total + e["x"] * F.element_at(_col(dense), e["i"] + 1))


def densified(elements, dim: int) -> Column:
    """``array<double>`` of length ``dim`` from elements in order of position."""
    cells = _col(elements)
    ends = F.concat(cells, F.array(F.struct(F.lit(dim).alias("i"), F.lit(0.0).alias("x"))).cast(SPARSE))
    before = F.array_prepend(F.transform(cells, lambda e: e["i"]), F.lit(-1))
    parts = F.zip_with(ends, before, lambda e, last: F.concat(F.array_repeat(F.lit(0.0), e["i"] - last - 1), F.array(e["x"])))
    return F.slice(F.flatten(parts), 1, dim)
