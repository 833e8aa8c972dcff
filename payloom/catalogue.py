"""Registry of the built-in named queries and their equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from payloom.plans.adhoc import queries as adhoc
from payloom.plans.analysis import queries as analysis
from payloom.plans.changes import queries as changes
from payloom.plans.loading import queries as loading
from payloom.plans.models import queries as models
from payloom.plans.quality import queries as quality
from payloom.plans.reports import queries as reports
from payloom.streaming import queries as streaming

_QUERY_MODULES = (
    reports,
    loading,
    quality,
    changes,
    adhoc,
    analysis,
    models,
    streaming,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules by name. Each takes ``(spark, data_dir)`` and options."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions by name, excluding imported ones."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql() -> dict[str, str]:
    """Map query names to DuckDB SQL that produces the same rows from a data directory's inputs."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for module in _QUERY_MODULES
        for file in resources.files(module.__package__).iterdir()
        if file.name.endswith(".sql")
    }
