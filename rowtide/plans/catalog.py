"""Discover plans and look them up by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import rowtide.plans

Plan = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = {"catalog", "common", "common_sql"}


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in a plan module, keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(rowtide.plans.__path__):
        if module_info.name not in _HELPER_MODULES:
            module = importlib.import_module(f"rowtide.plans.{module_info.name}")
            for name, plan in inspect.getmembers(module, inspect.isfunction):
                if plan.__module__ == module.__name__ and not name.startswith("_"):
                    plans[name] = plan
    return dict(sorted(plans.items()))


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
