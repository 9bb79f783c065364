"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabgrove.queries import (
    csv_files,
    encoding,
    features,
    feeds,
    forests,
    imputation,
    matching,
    model_logs,
    profiles,
    recipes,
)

_MODULES = (
    csv_files,
    matching,
    profiles,
    imputation,
    features,
    encoding,
    recipes,
    model_logs,
    forests,
    feeds,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public `(spark, tables_dir) -> DataFrame` function in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if _is_query(member)
    }


def _is_query(member: object) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__name__.startswith("_")
        or inspect.getmodule(member) not in _MODULES
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "tables_dir"]
        and signature.return_annotation is DataFrame
    )
