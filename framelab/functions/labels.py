"""Label, model-name and threshold expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The typed door state that means "open"; every other non-null state is class 1.
OPEN_STATE = "abierta"


def encode_label(estado: Column | str = "estado", negative_value: str = OPEN_STATE) -> Column:
    """0 for the exact open state, 1 for any other non-null state, null for null.

    The comparison is exact: case and surrounding spaces count, so 'Abierta' is 1.
    """
    c = F.col(estado) if isinstance(estado, str) else estado
    return (F.when(c.isNull(), F.lit(None))
            .when(c == F.lit(negative_value), F.lit(0))
            .otherwise(F.lit(1))).cast("int")


def model_key(model: Column | str = "model") -> Column:
    """Model name with surrounding white space removed and case folded ('NET_14 ' -> 'net_14')."""
    c = F.col(model) if isinstance(model, str) else model
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def normalize_model_name(name: str) -> str:
    """The same normalization for a model name given as a parameter."""
    return name.strip().lower()


def threshold_class(prob: Column | str = "prob", threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, 0 otherwise, null for null."""
    c = F.col(prob) if isinstance(prob, str) else prob
    return (c > F.lit(float(threshold))).cast("int")
