"""Line-level parsing and validation of raw CSV, with a status for every line.

Spark's CSV reader can drop or null a malformed line, but cannot report why it is malformed, and it accepts numbers
such as `1e3` or `7d`. These functions take a batch or streaming DataFrame with a `line_text` column and use built-in
expressions. Well-formed lines go through Spark's parser, and a slower fallback parser is used to diagnose the rest.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_insert,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    from_csv,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from tabgrove.functions.columns import require_columns
from tabgrove.functions.missing import NULL_MARKERS, null_if_in
from tabgrove.functions.numeric import first_match
from tabgrove.operators.lookup import Lookup, join_lookups
from tabgrove.operators.relational import SPLIT, TRAIN, with_column_once
from tabgrove.sources.tables import CSV_HEADERS, ID, LABEL, TEST_SCHEMA, TRAIN_SCHEMA

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"
_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line has an odd number of double quotes."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))).bitwiseAND(
        1
    ) == 1


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, replacing null markers with null."""

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(
            field.startswith('"') & _matches_fully(field, _QUOTED_FIELD), unquoted
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return transform(
        transform(raw_fields, unquote), lambda field: null_if_in(field, NULL_MARKERS)
    )


def _number_pattern(data_type: DataType) -> str:
    return _DECIMAL if isinstance(data_type, DoubleType) else _INTEGER


def _is_well_formed(line: Column, schema: StructType) -> Column:
    """Check whether a line has exactly the schema's fields, valid quoting and numbers in plain decimal notation."""
    patterns = []
    for field in schema:
        numeric_pattern = "|".join(
            [_number_pattern(field.dataType), *map(re.escape, NULL_MARKERS)]
        )
        is_string = isinstance(field.dataType, StringType)
        patterns.append(
            f'(?:{_QUOTED_FIELD}|[^,"]*+)'
            if is_string
            else f'(?:{numeric_pattern}|"(?:{numeric_pattern})")'
        )
    return _matches_fully(line, ",".join(patterns))


def _with_raw_fields(lines_df: DataFrame) -> DataFrame:
    """Add each passenger field as a string column (null if missing), plus `_regular` and `_field_count`.

    Nearly all lines are well-formed and use Spark's fast CSV parser. The rest fall back to `split_fields`.
    """
    line = col("line_text")
    is_regular = col("_regular")
    is_train = col(SPLIT) == TRAIN
    matches_schema = when(is_train, _is_well_formed(line, TRAIN_SCHEMA)).otherwise(
        _is_well_formed(line, TEST_SCHEMA)
    )

    def parse_line(schema: StructType) -> Column:
        return from_csv(
            line, ", ".join(f"{name} string" for name in schema.names), {"escape": '"'}
        )

    # Spark's parser treats these two characters specially, so lines containing them use the fallback.
    flagged_df = lines_df.withColumn(
        "_regular", matches_schema & ~line.contains("\0") & ~line.contains("￿")
    )
    parser_exprs = {
        "_train": when(is_regular & is_train, parse_line(TRAIN_SCHEMA)),
        "_test": when(is_regular & ~is_train, parse_line(TEST_SCHEMA)),
        "_other": when(~is_regular, split_fields(line)),
    }
    with_null_label = array_insert("_other", TRAIN_SCHEMA.names.index(LABEL) + 1, None)
    field_exprs = {
        "_field_count": coalesce(array_size("_other"), lit(len(TRAIN_SCHEMA)))
    }
    for position, name in enumerate(TRAIN_SCHEMA.names):
        test_field = f"_test.{name}" if name in TEST_SCHEMA.names else "NULL"
        field_exprs[name] = expr(
            f"coalesce(_train.{name}, {test_field}, get(_other, {position}))"
        )
    # Use a separate projection per step to keep the generated methods small enough to compile.
    return (
        flagged_df.withColumns(parser_exprs)
        .withColumn("_other", when(is_train, col("_other")).otherwise(with_null_label))
        .withColumns(field_exprs)
        .drop(*parser_exprs)
        .withColumns(
            {name: null_if_in(col(name), NULL_MARKERS) for name in TRAIN_SCHEMA.names}
        )
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add typed passenger columns, a `status` and a rejection `reason` to each (split, line_text) row.

    Empty lines and headers are skipped. Only lines in the train split have a label. Numbers must fit their type and
    consist of digits, with an optional minus sign and, for doubles, an optional fractional part.
    """
    require_columns(lines_df, [SPLIT, "line_text"])
    line = col("line_text")
    reject_rules = [
        (has_unclosed_quote(line), "open_quote"),
        (col("_field_count") != len(TRAIN_SCHEMA), "field_count"),
    ]
    is_skipped = (line == "") | line.startswith(f"{CSV_HEADERS[ID]},")
    return _cast_and_validate(
        _with_raw_fields(lines_df), reject_rules, is_skipped
    ).drop("_field_count")


def detect_file_layouts(lines_df: DataFrame, order_by: Column) -> Lookup:
    """Detect the column layout per split and file from its `header`, the first non-empty line by `order_by`.

    `positions` holds the 1-based field position of each passenger column, or 0 if absent. Duplicate column names
    resolve to the first occurrence. `missing_columns` lists the required columns absent from the header.
    """
    require_columns(lines_df, [SPLIT, "file_name", "line_text"])
    headers_df = lines_df.groupBy(SPLIT, "file_name").agg(
        min_by("line_text", when(col("line_text") != "", order_by)).alias("header"),
        count("*").alias("line_count"),
    )
    header_names = col("headings")
    required = _required_headers(CSV_HEADERS)

    def find_position(name: Column) -> Column:
        return when(
            array_contains(required, name),
            array_position(header_names, name).cast("int"),
        ).otherwise(0)

    layouts_df = headers_df.withColumn(
        "headings", split_fields(col("header"))
    ).withColumns(
        {
            "positions": transform(lit(list(CSV_HEADERS.values())), find_position),
            "field_count": size(header_names),
            "missing_columns": array_except(required, coalesce(header_names, array())),
        }
    )
    return Lookup.of_groups(
        layouts_df.drop("headings"), [SPLIT, "file_name"], "line_count"
    )


def classify_lines_by_header(lines_df: DataFrame, layouts: Lookup) -> DataFrame:
    """Classify lines like `classify_lines`, using the field positions from `detect_file_layouts`.

    Columns absent from the header are null. Empty lines and header lines, including repeated ones, are skipped.
    Each line must have the same number of fields as its header.
    """
    line, header = col("line_text"), col("header")
    parsed_df = join_lookups(lines_df, layouts).withColumns(
        {"_fields": split_fields(line), "_regular": lit(False)}
    )
    field_exprs = {
        name: expr(f"get(_fields, positions[{index}] - 1)")
        for index, name in enumerate(CSV_HEADERS)
    }
    reject_rules = [
        (has_unclosed_quote(header), "bad_header"),
        (has_unclosed_quote(line), "open_quote"),
        (size("_fields") != col("field_count"), "field_count"),
    ]
    return _cast_and_validate(
        parsed_df.withColumns(field_exprs),
        reject_rules,
        (line == "") | (line == header),
    ).drop("_fields", *layouts.values)


def _cast_and_validate(
    raw_df: DataFrame, reject_rules: Sequence[tuple[Column, str]], is_skipped: Column
) -> DataFrame:
    """Cast the string fields and add `status` and `reason`. `reject_rules` take precedence over the other checks."""
    numeric_casts = {}
    for field in TRAIN_SCHEMA:
        if not isinstance(field.dataType, StringType):
            raw_value = col(field.name)
            has_valid_format = col("_regular") | _matches_fully(
                raw_value, _number_pattern(field.dataType)
            )
            numeric_casts[field.name] = when(
                has_valid_format, raw_value.try_cast(field.dataType)
            )
    non_null_count = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in numeric_casts)
    )
    finite_count = expr(
        " + ".join(
            f"IF(abs(double({name})) < double('inf'), 1, 0)" for name in numeric_casts
        )
    )
    typed_df = raw_df.withColumns({"_given": non_null_count, **numeric_casts})

    reason = first_match(
        [
            *reject_rules,
            (finite_count < col("_given"), "bad_number"),
            (isnull(ID), "no_id"),
            (
                (col(SPLIT) == TRAIN) & ~coalesce(col(LABEL).isin(0, 1), lit(False)),
                "bad_label",
            ),
        ]
    )
    status = (
        when(is_skipped, SKIPPED).when(isnull("reason"), ACCEPTED).otherwise(REJECTED)
    )
    validated_df = typed_df.withColumn("reason", reason).drop("_regular", "_given")
    return with_column_once(validated_df, "status", status)


def select_accepted_records(
    classified_df: DataFrame, keep: Sequence[str] = (SPLIT,)
) -> DataFrame:
    """Return the rows accepted by `classify_lines`, with the `keep` columns followed by the passenger columns."""
    return classified_df.filter(col("status") == ACCEPTED).select(
        *keep, *TRAIN_SCHEMA.names
    )


def rejected_lines(classified_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the rows rejected by `classify_lines`, with the `keep` columns, the reason and the raw line."""
    return classified_df.filter(col("status") == REJECTED).select(
        *keep, "reason", "line_text"
    )


def is_mismatched_header() -> Column:
    """Check whether a `classify_lines` row is a header that differs from the expected header for its split."""
    expected_header = array_join(_required_headers(CSV_HEADERS), ",")
    return (
        (col("status") == SKIPPED)
        & (col("line_text") != "")
        & (col("line_text") != expected_header)
    )


def _required_headers(headers: Mapping[str, str]) -> Column:
    test_headers = [header for name, header in headers.items() if name != LABEL]
    return when(col(SPLIT) == TRAIN, lit(list(headers.values()))).otherwise(
        lit(test_headers)
    )


def _extract_file_headers(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    first_line = min_by("line_text", struct("line_no", "line_id"))
    return lines_df.groupBy(*file_keys).agg(
        first_line.alias("header"), count("*").alias("line_count")
    )


def check_headers(
    lines_df: DataFrame, headers: Mapping[str, str] = CSV_HEADERS
) -> DataFrame:
    """Report required columns missing from the first line, per split and file. Only train files need the label."""
    missing_columns = array_except(_required_headers(headers), split("header", ","))
    return _extract_file_headers(lines_df, [SPLIT, "file_name"]).select(
        SPLIT,
        "file_name",
        (size(missing_columns) == 0).alias("is_valid"),
        array_join(missing_columns, ",").alias("missing_columns"),
        "line_count",
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and column.

    Integer columns with missing values are inferred as double. Lines that do not match the header layout are ignored.
    """
    header_lookup = Lookup.of_unique(
        _extract_file_headers(lines_df, ["file_name"]).drop("line_count"), ["file_name"]
    )
    line = col("line_text")
    header_names = split("header", ",")
    value = col("value")

    candidates_df = join_lookups(
        lines_df.select("file_name", "line_id", "line_text"), header_lookup
    ).filter((line != "") & (line != col("header")) & ~has_unclosed_quote(line))
    counts_df = (
        with_column_once(candidates_df, "fields", split_fields(line))
        .filter(size("fields") == size(header_names))
        .select("file_name", posexplode("fields").alias("column_no", "value"))
        .groupBy("file_name", "column_no")
        .agg(
            count("*").alias("data_lines"),
            count(value).alias("values"),
            count(
                when(_matches_fully(value, _INTEGER), value.try_cast("bigint"))
            ).alias("integers"),
            count_if(_matches_fully(value, _DECIMAL)).alias("numbers"),
        )
    )
    inferred_type = (
        when(col("integers") == col("data_lines"), "bigint")
        .when(col("numbers") == col("values"), "double")
        .otherwise("string")
    )
    return (
        header_lookup.table.select(
            "file_name", posexplode(header_names).alias("column_no", "column_name")
        )
        .join(counts_df, ["file_name", "column_no"], "left")
        .select(
            "file_name",
            "column_no",
            "column_name",
            inferred_type.alias("inferred_type"),
            coalesce("data_lines", lit(0)).alias("data_lines"),
            coalesce(col("data_lines") - col("values"), lit(0)).alias("missing_count"),
        )
    )
