"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    translate,
)

from tabgrove.functions.columns import columns

# Words are delimited by ASCII whitespace: spaces, tabs, line breaks and form feeds.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return struct(*columns(df.columns)).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In an array function, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def literal_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from literal config records. Unlike `createDataFrame`, this needs no Python on executors."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(records)), f"array<struct<{schema}>>"))
    )
