"""Registry of built-in jobs.

A job is a function ``run_<name>(spark, data_dir)`` in one of the claims packages. It reads tables
from a data directory and returns a DataFrame, using a scratch warehouse for any writes.
A ``<name>.sql`` file next to its module holds the equivalent DuckDB reference query.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PREFIX = "run_"
_PACKAGES = ("maintenance", "models", "plans", "streaming", "warehouse")


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = importlib.import_module(f"claimstar.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(_PREFIX) and function.__module__ == module.__name__:
                jobs[name.removeprefix(_PREFIX)] = function
    return dict(sorted(jobs.items()))


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference SQL over the data directory's tables, or None if it has none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / f"{job.__name__.removeprefix(_PREFIX)}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
