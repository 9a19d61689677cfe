"""Registry of built-in queries by name. Each takes a SparkSession and a folder of input tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from grandstand.analytics import queries as analytics
from grandstand.learning import queries as learning
from grandstand.models import queries as models
from grandstand.plans import queries as plans
from grandstand.quality import queries as quality
from grandstand.sources import queries as sources
from grandstand.streaming import queries as streaming


def _get_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Reports also accept a stored warehouse's `Star` in place of the folder.
REPORTS = _get_public_functions(analytics, learning)
QUERIES = _get_public_functions(plans, streaming, sources, models, quality) | REPORTS
