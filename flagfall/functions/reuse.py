"""Memoization for functions that build column expressions."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def reusable(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize ``build``, keyed by the active Spark context and the call arguments.

    Every column operation is a call into the JVM. The conversion rules make a few thousand such
    calls, which would otherwise add a second to every load and every streaming micro-batch.
    """
    cached_build = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
