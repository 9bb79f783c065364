"""Normalize missing-value markers to SQL null so that Spark aggregates skip them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DoubleType, FloatType, StringType

from tabgrove.functions.columns import column, quote_identifier

# Strings that commonly represent missing values in CSV files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)


def null_if_in(value: Column, markers: tuple) -> Column:
    """Replace `value` with null where it equals one of the markers."""
    return when(~value.isin(*markers), value) if markers else value


def present(df: DataFrame, col_name: str, *markers: object) -> Column:
    """Return the named column of `df` with NaN and the given markers replaced by null."""
    if isinstance(df.schema[col_name].dataType, (DoubleType, FloatType)):
        return null_if_in(
            expr("IF(isnan({0}), NULL, {0})".format(quote_identifier(col_name))),
            markers,
        )
    return null_if_in(column(col_name), markers)


def normalize_nulls(df: DataFrame, missing_text: tuple[str, ...] = ()) -> DataFrame:
    """Replace NaN in floating-point columns and `missing_text` values in string columns with null."""
    replacements = {}
    for field in df.schema:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            replacements[field.name] = present(df, field.name)
        elif isinstance(field.dataType, StringType) and missing_text:
            replacements[field.name] = present(df, field.name, *missing_text)
    return df.withColumns(replacements)
