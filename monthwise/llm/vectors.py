"""Shared helpers for embedding operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_vector() -> Column:
    """Return `embedding` as an array of doubles, or null if any element is null, NaN or infinite."""
    vector = F.col("embedding").cast("array<double>")
    return F.when(
        F.forall(vector, lambda component: F.abs(component) < float("inf")), vector
    )
