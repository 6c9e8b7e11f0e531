"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.plans import (
    customers,
    dashboard,
    landing,
    models,
    referrals,
    reports,
    sales,
    streams,
)

PLAN_MODULES = (
    landing,
    sales,
    reports,
    dashboard,
    customers,
    models,
    referrals,
    streams,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in the plan modules, keyed by name."""
    return dict(
        item for module in PLAN_MODULES for item in get_public_functions(module).items()
    )


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
