"""Expressions over topic mixtures (arrays of k probabilities)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dominant_topic(mixture: Column | str) -> Column:
    """0-based position of the largest entry, the lowest position winning ties.

    An all-zero mixture gives 0.
    """
    m = _col(mixture)
    return (F.array_position(m, F.array_max(m)) - 1).cast("int")


def holds_terms(features: Column | str) -> Column:
    """True when a sparse term vector has entries, terms of weight 0 included."""
    return F.coalesce(F.size(F.unwrap_udt(_col(features))["indices"]) > 0, F.lit(False))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity of two equal-length numeric arrays; 0 when either is all zero."""
    x, y = _col(a), _col(b)
    dot = F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    nx = F.sqrt(F.aggregate(x, F.lit(0.0), lambda s, v: s + v * v))
    ny = F.sqrt(F.aggregate(y, F.lit(0.0), lambda s, v: s + v * v))
    return F.coalesce(F.try_divide(dot, nx * ny), F.lit(0.0))
