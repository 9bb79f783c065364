"""Helpers for referencing columns whose names come from data and may contain dots, spaces or backticks."""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabgrove.errors import MissingColumnsError


def quote_identifier(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=4096)
def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    return [column(name) for name in names]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if `df` lacks any of the named columns. Does not trigger a Spark job."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in dict.fromkeys(names) if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(missing_cols, df.columns)


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add suffixes to make names unique. Spark is case-insensitive, so `x_a` after `x_A` becomes `x_a~2`."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}~{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
