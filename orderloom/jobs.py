"""Discover report and dry-run jobs by name, for the CLI and downstream tools."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "audit edi flatfile models network plans quality reports streaming warehouse".split()


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = importlib.import_module(f"orderloom.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


@cache
def jobs() -> dict[str, Job]:
    """Return all public ``(spark, location)`` jobs by name. None modifies data at the location."""
    jobs_by_name = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            takes_location = list(signature.parameters)[:2] == ["spark", "location"]
            if (
                takes_location
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                jobs_by_name[name] = function
    return jobs_by_name
