"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pointscope.queries import (
    centers,
    clusters,
    grid,
    jobs,
    kcenter,
    models,
    nearest,
    outliers,
    points,
    streams,
)

MODULES = (
    points,
    grid,
    outliers,
    nearest,
    centers,
    kcenter,
    clusters,
    models,
    jobs,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions by name, in module order and then definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
