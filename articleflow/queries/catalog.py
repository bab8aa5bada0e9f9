"""Registry of all named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from articleflow.queries import (
    answering,
    classification,
    collection,
    dashboards,
    indexing,
    search,
    streams,
    text,
    topic,
)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]


QUERIES = get_public_functions(
    collection,
    topic,
    text,
    classification,
    indexing,
    search,
    answering,
    dashboards,
    streams,
)
