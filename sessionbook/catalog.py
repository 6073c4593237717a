"""The named queries: the public functions of each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "register",
    "feeds",
    "quality",
    "reports",
    "analytics",
    "models",
    "streaming",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every query by name. Each takes a session and a folder, and then optional settings."""
    modules = [import_module(f"sessionbook.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
