"""Registry of named queries: functions that take a Spark session and a snapshot directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import queries as analytics
from shoptrail.audits import queries as audits
from shoptrail.models import queries as models
from shoptrail.plans import queries as jobs
from shoptrail.steps import queries as steps

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return every named query in the library."""
    return discover_queries(jobs, audits, analytics, models, steps)
