"""Expressions over pixel arrays (positions are 1-based unless a name says otherwise)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def select_ranges(pixels: Column | str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Concatenate inclusive 1-based (from, to) ranges of an array; missing positions are skipped."""
    c = _c(pixels)
    parts = [F.slice(c, int(lo), int(hi) - int(lo) + 1) for lo, hi in ranges]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def all_present(pixels: Column | str, length: int) -> Column:
    """True when the array is non-null, has exactly ``length`` elements and no null element."""
    c = _c(pixels)
    return (c.isNotNull() & (F.size(c) == F.lit(length))
            & F.forall(c, lambda x: x.isNotNull())).alias("all_present")


def standardize_array(values: Column | str, means: Column | str, sds: Column | str) -> Column:
    """Element-wise z-score against per-position mean and sd arrays (0-based alignment).

    A zero sd gives 0.0 (a constant feature carries no signal); a null element, a
    position without statistics or a null sd gives null.
    """
    v, m, s = _c(values), _c(means), _c(sds)

    def z(x, i):
        mi = F.get(m, i)
        si = F.get(s, i)
        return (F.when(x.isNull() | si.isNull() | mi.isNull(), F.lit(None).cast("double"))
                .when(si == 0, F.lit(0.0))
                .otherwise((x - mi) / si))

    return F.transform(v, z)


def weighted_sum(values: Column | str, weights: Column | str, intercept: Column | float = 0.0,
                 length: int | None = None) -> Column:
    """intercept + sum_i weights[i] * values[i].

    Positions whose weight is zero or absent never contribute, so a dead pixel there
    does not spoil the score; a null at a weighted position makes the score null, and
    so does an array shorter than ``length``.
    """
    v, w = _c(values), _c(weights)
    b = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    terms = F.zip_with(v, w, lambda x, wi: F.when(F.coalesce(wi, F.lit(0.0)) == 0, F.lit(0.0))
                       .otherwise(x * wi))
    total = F.aggregate(terms, b.cast("double"), lambda acc, t: acc + t)
    if length is not None:
        total = F.when(v.isNull() | (F.size(v) < F.lit(length)), F.lit(None).cast("double")).otherwise(total)
    return total
