"""Registry of the built-in queries from all packages."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from foliomark.models import queries as models
from foliomark.operators import queries as operators
from foliomark.plans import queries as plans
from foliomark.quality import queries as quality
from foliomark.sources import queries as sources
from foliomark.streaming import queries as streaming


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries by name. Each takes a session, an input directory and, if needed, ``settings``."""
    return {
        name: function
        for module in (plans, sources, operators, quality, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
