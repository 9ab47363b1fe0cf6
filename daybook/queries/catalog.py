"""Catalog of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.queries import ingest, reports, streams, titles


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (ingest, reports, titles, streams)
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
