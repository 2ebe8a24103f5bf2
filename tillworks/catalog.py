"""Registry for looking up queries by name across all packages."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.listings import queries as listings
from tillworks.models import queries as models
from tillworks.plans import queries as plans
from tillworks.quality import queries as quality
from tillworks.reports import queries as reports
from tillworks.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules by name. Each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in (listings, quality, reports, plans, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
