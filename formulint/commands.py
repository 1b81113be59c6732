"""Registry of the queries and jobs that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from formulint.plans import (
    extraction,
    ingredients,
    modelling,
    overview,
    publishing,
    quality,
    ratings,
    reporting,
    requests,
)
from formulint.streaming import catalog_changes, feed_products, predictions

_MODULES = (
    extraction,
    publishing,
    reporting,
    requests,
    overview,
    ratings,
    modelling,
    ingredients,
    quality,
    catalog_changes,
    feed_products,
    predictions,
)


def _is_command(function: Callable) -> bool:
    """Return whether a function is public, takes ``spark, data_dir`` and returns a DataFrame."""
    signature = inspect.signature(function, eval_str=True)
    has_command_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_command_params and signature.return_annotation is DataFrame


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and _is_command(function)
}

# Ad hoc queries with user-supplied arguments. Each returns a single JSON document.
INTERACTIVE_PROMPTS: dict[str, Callable[..., str]] = {
    "search": requests.ask_search,
    "lookup": requests.ask_lookup,
}
