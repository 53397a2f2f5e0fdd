"""Memoisation of column expressions.

Every operator in an expression requires several JVM calls, so this library's wide projections take longer
to build than a small batch takes to run. Expressions are immutable and not bound to a DataFrame, so they
can be built once and reused across queries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Cache the expressions returned by `build` per SparkContext. Arguments must be hashable."""
    cached_build = lru_cache(lambda context, *args, **kwargs: build(*args, **kwargs))

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
