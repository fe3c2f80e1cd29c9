"""Report discovery. A report is a function with the signature `(spark, lake, **parameters)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cinelake import assistant, films, grading, lake, learning, traces


def find_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose positional parameters are `spark` and `lake`, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (films, lake, grading, traces, learning, assistant)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if _positional_parameters(function) == ["spark", "lake"]
    }


def _positional_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]
