"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierhouse.jobs import (
    control,
    gold,
    operations,
    previews,
    quality,
    rental,
    silver,
    sources,
    streams,
    tables,
)

MODULES = (
    sources,
    control,
    silver,
    gold,
    tables,
    previews,
    streams,
    quality,
    operations,
    rental,
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
