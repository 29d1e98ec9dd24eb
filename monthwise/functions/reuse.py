"""Caching for column expressions that are expensive to build."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def reused(factory: Callable[..., T]) -> Callable[..., T]:
    """Cache the results of a column expression factory per SparkContext.

    Each step of building an expression is a round trip to the JVM, which adds up to seconds for a wide model.
    Expressions are immutable, so any number of plans can share them.
    """
    cached = lru_cache(lambda _context, *args: factory(*args))

    @wraps(factory)
    def wrapper(*args: Hashable) -> T:
        return cached(SparkContext.getOrCreate(), *args)

    return wrapper
