"""Job discovery by function signature."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from wattlake import plans, streaming

Job = Callable[..., DataFrame]


def discover_input_jobs() -> dict[str, Job]:
    """Find jobs that read the input tables: public functions taking ``(spark, data_dir)``."""
    return discover_jobs(_import_job_modules(), "data_dir")


def discover_lake_jobs() -> dict[str, Job]:
    """Find jobs that run on an output directory: public functions taking ``(spark, lake_dir)``."""
    return discover_jobs(_import_job_modules(), "lake_dir")


def discover_jobs(modules: Iterable[ModuleType], dir_param: str) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name.

    A job is a public function that takes ``spark`` followed by the parameter named by ``dir_param``.
    """
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", dir_param]
    }


def _import_job_modules() -> list[ModuleType]:
    return [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
