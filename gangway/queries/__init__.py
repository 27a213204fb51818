"""Built-in queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write files accept an ``output`` folder, which defaults to a new folder under the cluster's shared folder.
The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as an independent reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "ingest",
    "profiling",
    "cleaning",
    "encoding",
    "analysis",
    "training",
    "evaluation",
    "ensembles",
)


def available() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
