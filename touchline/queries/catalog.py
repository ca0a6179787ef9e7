"""Query registry for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.queries import (
    evaluation,
    features,
    forecasts,
    ingestion,
    quality,
    reports,
    sentiment,
    warehouse,
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query packages, keyed by name."""
    packages = (
        ingestion,
        warehouse,
        sentiment,
        features,
        forecasts,
        evaluation,
        reports,
        quality,
    )
    return {
        name: function
        for package in packages
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }
