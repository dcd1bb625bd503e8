"""Scalar math: sigmoid and the clipped binary log loss term."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sigmoid(x: Column | str) -> Column:
    """1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(x)))


def clip_prob(p: Column | str, eps: float) -> Column:
    """Clip to [eps, 1 - eps]; a null probability stays null (least/greatest alone would skip it)."""
    c = _c(p)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c.cast("double"), F.lit(eps)), F.lit(1.0 - eps)))


def log_loss_term(y: Column | str, p: Column | str, eps: float = 1e-15) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with p clipped; null when y or p is null."""
    yc = _c(y).cast("double")
    pc = clip_prob(p, eps)
    return -(yc * F.ln(pc) + (F.lit(1.0) - yc) * F.ln(F.lit(1.0) - pc))
