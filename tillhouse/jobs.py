"""Discovery of the jobs that run on a directory of retail data extracts."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "plans",
    "quality",
    "catalog",
    "customers",
    "sales",
    "models",
    "streaming",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    packages = [import_module(f"{__package__}.{name}") for name in JOB_PACKAGES]
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
