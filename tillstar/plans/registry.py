"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import (
    estimates,
    integrity,
    markets,
    models,
    products,
    streams,
    updates,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    updates,
    integrity,
    markets,
    products,
    streams,
    estimates,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
