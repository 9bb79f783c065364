"""String expressions. Matching is exact and case-sensitive, and whitespace is not trimmed."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    instr,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    try_element_at,
    when,
)


def split_token(text: Column, separator: str, index: int) -> Column:
    """Split `text` on a literal separator and return the token at zero-based `index`, or null if out of range."""
    if index > 1:
        return get(split(text, re.escape(separator), index + 2), index)
    # `split` recompiles its regex for every row, so use substring searches for the first two tokens.
    remainder = (
        substr(text, nullif(instr(text, separator), lit(0)) + len(separator))
        if index
        else text
    )
    return substring_index(remainder, separator, 1)


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters."""
    return regexp_replace(text, r"\p{Punct}", "")


def initial_or_default(text: Column, default: str) -> Column:
    """Return the first character, or `default` if `text` is null or empty."""
    return when(text != "", substring(text, 1, 1)).otherwise(default)


def recode(value: Column, groups: Mapping[str, Sequence[str]]) -> Column:
    """Map each listed value to its group label, leaving other values unchanged."""
    label_by_value = {
        member: label for label, members in groups.items() for member in members
    }
    label_map = map_from_arrays(
        lit(list(label_by_value)), lit(list(label_by_value.values()))
    )
    return (
        coalesce(try_element_at(label_map, value), value) if label_by_value else value
    )


def equality_flag(value: Column, expected: object) -> Column:
    """Return 1 if `value` equals `expected`, else 0, using null-safe equality."""
    return value.eqNullSafe(expected).cast("int")
