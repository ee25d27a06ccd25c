"""Column expressions over word arrays that the native operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def grams(codes: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` codes, in order; none if there are fewer codes.

    Runs of doubled length are joined from two shorter ones, so the work for a code grows
    with the logarithm of ``n``.
    """
    def joined(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, F.lit(shift + 1), F.size(right)), lambda a, b: F.xxhash64(a, b))

    def build(one: Column, runs: Column, length: int) -> Column:
        if length == n:
            return F.slice(runs, F.lit(1), F.greatest(F.size(one) - (n - 1), F.lit(0)))
        if 2 * length <= n:
            return let(joined(runs, runs, length), lambda r: build(one, r, 2 * length))
        return let(joined(runs, runs, n - length), lambda r: build(one, r, n))

    return let(codes, lambda one: build(one, one, 1))


def least_overlap(x: Column, y: Column, least: float) -> Column:
    """Common tokens that sets of sizes x and y need for a Jaccard similarity of ``least``."""
    return F.ceil(F.round((x + y) * F.lit(least / (1 + least)), 6))


def prefix_size(size: Column, least: float) -> Column:
    """How many first tokens, in a common order, must hold one of any set that is similar enough."""
    return (size - F.ceil(F.round(size * F.lit(least), 6)) + 1).cast("int")


def can_match(size: Column, at: Column, size2: Column, at2: Column, least: float) -> Column:
    """Whether sets can be similar enough if ``at`` and ``at2`` are where their first common token stands."""
    return ((F.least(size, size2) >= F.greatest(size, size2) * F.lit(least))
            & (F.least(size - at, size2 - at2) >= least_overlap(size, size2, least)))
