"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlens.plans import (
    features,
    forecasts,
    ingest,
    job,
    measures,
    models,
    payments,
    portfolio,
    profiles,
    quality,
    refresh,
    scores,
    streams,
)

QUERY_MODULES = (
    job,
    ingest,
    profiles,
    quality,
    features,
    measures,
    payments,
    portfolio,
    scores,
    models,
    forecasts,
    refresh,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``QUERY_MODULES`` that take ``spark`` and ``data_dir`` first, in source order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
