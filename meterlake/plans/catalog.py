"""Catalog of named queries, for callers that select one at runtime."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake import plans
from meterlake.jobs import silver
from meterlake.plans import inputs
from meterlake.sources import files

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Discover the public functions in this package that take ``(spark, data_dir)``, excluding input readers."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if module is not inputs
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def run_on_lake(
    spark: SparkSession, name: str, root: str, **options: object
) -> DataFrame:
    """Run a named query on a lake's stored trips, zones and codes, passing only the ``options`` it accepts."""
    files.require_complete(spark, f"{root}/silver/{silver.TRIPS}")
    query = named_queries()[name]
    parameters = inspect.signature(query).parameters
    return query(
        spark,
        root,
        **{option: value for option, value in options.items() if option in parameters},
    )


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
