"""Job discovery. A job is a public function whose first parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "cleaning",
    "customers",
    "incremental",
    "inventory",
    "learning",
    "plans",
    "quality",
    "recommend",
    "reports",
    "revenue",
    "sources",
    "streaming",
)


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``module``, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, ordered by their defining module."""
    jobs = {}
    for package in (
        importlib.import_module(f"tillwise.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(get_module_jobs(importlib.import_module(module_info.name)))
    return jobs
