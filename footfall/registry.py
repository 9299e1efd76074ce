"""Registry of the library's queries and reports, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PREFIX = "query_"
_PACKAGES = ("figures", "marts", "models", "plans", "quality", "reports", "streaming")


def all_queries() -> dict[str, Query]:
    """Discover all ``query_<name>(spark, data_dir)`` functions, keyed by ``<name>``."""
    queries = {}
    for package in (importlib.import_module(f"footfall.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.startswith(_QUERY_PREFIX):
                    queries[name.removeprefix(_QUERY_PREFIX)] = member
    return queries


def all_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries' ``<name>(events, ...)`` functions that need only the curated events."""
    reports = {}
    for name, query in all_queries().items():
        if report := getattr(inspect.getmodule(query), name, None):
            first_param, *other_params = inspect.signature(report).parameters
            if first_param == "events" and "store" not in other_params:
                reports[name] = report
    return reports
