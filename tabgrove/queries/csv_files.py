"""Queries that read, validate and write CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StringType, StructField, StructType

from tabgrove.operators.relational import SPLIT, TEST, TRAIN, tagged_union
from tabgrove.plans import staged
from tabgrove.plans.cleaning import CLEAN_SCHEMA
from tabgrove.queries import shared_sql as sql
from tabgrove.sources import csv_lines
from tabgrove.sources.csv_tables import read_csv, write_csv, write_split_csv
from tabgrove.sources.scratch import create_scratch_folder
from tabgrove.sources.tables import (
    CSV_HEADERS,
    ID,
    TRAIN_SCHEMA,
    read_passengers,
    read_table,
    read_train,
)

_FIELDS = f"""list_transform(
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda raw: CASE WHEN regexp_full_match(raw, '"(?:[^"]|"")*"') THEN replace(raw[2:-2], '""', '"') ELSE raw END
    ),
    lambda field: CASE WHEN field NOT IN {sql.NULL_TOKENS} THEN field END
)"""
_OPEN_QUOTE = """(length(line_text) - length(replace(line_text, '"', ''))) % 2 = 1"""
_INTEGER = "'-?[0-9]+'"
_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"


def _parse_number_sql(position: int, sql_type: str) -> str:
    pattern = _DECIMAL if sql_type == "DOUBLE" else _INTEGER
    cast_expr = f"try_cast(cells[{position}] AS {sql_type})"
    return f"CASE WHEN regexp_full_match(cells[{position}], {pattern}) AND isfinite({cast_expr}) THEN {cast_expr} END"


_TYPED = f"""typed AS (
    SELECT *, {_parse_number_sql(1, "BIGINT")} AS passenger_id, {_parse_number_sql(2, "INT")} AS survived, {_parse_number_sql(3, "INT")} AS pclass,
        cells[4] AS full_name, cells[5] AS sex, {_parse_number_sql(6, "DOUBLE")} AS age, {_parse_number_sql(7, "INT")} AS sibsp,
        {_parse_number_sql(8, "INT")} AS parch, cells[9] AS ticket, {_parse_number_sql(10, "DOUBLE")} AS fare, cells[11] AS cabin,
        cells[12] AS embarked
    FROM cut
)"""

_BAD_VALUES = """WHEN list_count(list_select(cells, [1, 2, 3, 6, 7, 8, 10]))
                > list_count([passenger_id, survived, pclass, age, sibsp, parch, fare]) THEN 'bad_number'
            WHEN passenger_id IS NULL THEN 'no_id'
            WHEN split = 'train' AND coalesce(survived NOT IN (0, 1), true) THEN 'bad_label'"""

CLASSIFIED_LINES = f"""
cut AS (
    SELECT *, {_FIELDS} AS fields,
        CASE WHEN split = 'train' THEN fields ELSE fields[:1] || [NULL] || fields[2:] END AS cells
    FROM manifest_lines
),
{_TYPED},
classified AS (
    SELECT * EXCLUDE (fields, cells),
        CASE WHEN {_OPEN_QUOTE} THEN 'open_quote'
            WHEN len(cells) <> 12 THEN 'field_count'
            {_BAD_VALUES} END AS reason,
        CASE WHEN line_text = '' OR starts_with(line_text, 'PassengerId,') THEN 'skipped'
            WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status
    FROM typed
),
accepted AS (
    SELECT * EXCLUDE (file_name, line_no, line_text, reason, status) FROM classified WHERE status = 'accepted'
)"""


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw CSV lines and return the valid ones as typed passenger records."""
    classified_df = csv_lines.classify_lines(
        read_table(spark, tables_dir, "manifest_lines")
    )
    return csv_lines.select_accepted_records(classified_df, keep=["line_id", SPLIT])


CSV_SCAN_SQL = f"WITH {CLASSIFIED_LINES} SELECT * FROM accepted"


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their source location and rejection reason, and return them."""
    classified_df = csv_lines.classify_lines(
        read_table(spark, tables_dir, "manifest_lines")
    )
    rejected_df = csv_lines.rejected_lines(
        classified_df, keep=["line_id", "file_name", "line_no"]
    )
    path = f"{create_scratch_folder(spark, 'raw-lines')}/quarantine"
    rejected_df.write.parquet(path)
    return spark.read.schema(rejected_df.schema).parquet(path)


CSV_QUARANTINE_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT line_id, file_name, line_no, reason, line_text FROM classified WHERE status = 'rejected'
"""


def csv_load_by_heading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw files, mapping columns by header name regardless of column order or count."""
    lines_df = read_table(spark, tables_dir, "manifest_lines")
    indexed_df = lines_df.select(
        "line_id",
        SPLIT,
        "file_name",
        struct("line_no", "line_id").alias("place"),
        "line_text",
    )
    return staged.ingest_lines_by_header(
        indexed_df, create_scratch_folder(spark, "data")
    )


CSV_LOAD_BY_HEADING_SQL = f"""
WITH lines AS (SELECT *, {_FIELDS} AS fields, {_OPEN_QUOTE} AS is_open FROM manifest_lines WHERE line_text <> ''),
headed AS (
    SELECT *, first(struct_pack(line_text, fields, is_open))
        OVER (PARTITION BY split, file_name ORDER BY line_no, line_id) AS header
    FROM lines
),
cut AS (
    SELECT *, list_transform(
        {list(CSV_HEADERS.values())},
        lambda name: CASE WHEN name <> 'Survived' OR split = 'train' THEN fields[list_position(header.fields, name)] END
    ) AS cells
    FROM headed
    WHERE line_text <> header.line_text AND NOT is_open AND NOT header.is_open AND len(fields) = len(header.fields)
),
{_TYPED}
SELECT line_id, split, file_name, {", ".join(TRAIN_SCHEMA.names)} FROM typed WHERE CASE {_BAD_VALUES} END IS NULL
"""


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the column types of each raw file to detect mismatches with the declared schema."""
    return csv_lines.infer_types(read_table(spark, tables_dir, "manifest_lines"))


CSV_TYPE_INFERENCE_SQL = f"""
WITH headers AS (
    SELECT file_name, first(line_text ORDER BY line_no, line_id) AS header, string_split(header, ',') AS headings
    FROM manifest_lines GROUP BY file_name
),
cells AS (
    SELECT file_name, unnest(range(len(fields))) AS column_no, unnest(fields) AS cell
    FROM (SELECT *, {_FIELDS} AS fields FROM manifest_lines JOIN headers USING (file_name))
    WHERE line_text NOT IN ('', header) AND NOT {_OPEN_QUOTE} AND len(fields) = len(headings)
),
headings AS (SELECT file_name, unnest(range(len(headings))) AS column_no, unnest(headings) AS column_name FROM headers)
SELECT file_name, column_no::INT AS column_no, column_name,
    CASE WHEN count(cells.column_no) = 0 THEN 'string'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, {_INTEGER})) = count(*) THEN 'bigint'
        WHEN count(*) FILTER (NOT regexp_full_match(cell, {_DECIMAL})) = 0 THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cells.column_no) AS data_lines, count(cells.column_no) - count(cell) AS missing_count
FROM headings LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, headings.column_no, column_name
"""


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each raw file's header and report any missing required columns."""
    return csv_lines.check_headers(read_table(spark, tables_dir, "manifest_lines"))


HEADER_CHECK_SQL = """
WITH headers AS (
    SELECT split, file_name, string_split(first(line_text ORDER BY line_no, line_id), ',') AS headings,
        count(*) AS line_count
    FROM manifest_lines GROUP BY split, file_name
),
checked AS (
    SELECT *, list_filter(
        string_split('PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked', ','),
        lambda needed: NOT list_contains(headings, needed) AND (needed <> 'Survived' OR split = 'train')
    ) AS lacking
    FROM headers
)
SELECT split, file_name, len(lacking) = 0 AS is_valid, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
    line_count
FROM checked
"""


def keyed_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the train table as CSV and read it back with schema inference, keyed by passenger ID."""
    path = f"{create_scratch_folder(spark, 'export')}/train"
    write_csv(read_train(spark, tables_dir), path)
    return read_csv(spark, path, keys=[ID])


KEYED_CSV_SCAN_SQL = f"""
WITH {sql.PASSENGERS}
SELECT * REPLACE ({sql.nullify_text_columns(sql.NULL_TOKENS)}, survived::BIGINT AS survived, pclass::BIGINT AS pclass,
    sibsp::BIGINT AS sibsp, parch::BIGINT AS parch)
FROM train
"""


def split_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both passenger tables as combined and per-split CSV, and read the combined output back."""
    export_dir = create_scratch_folder(spark, "export")
    write_split_csv(
        read_passengers(spark, tables_dir),
        f"{export_dir}/all",
        {s: f"{export_dir}/{s}" for s in (TRAIN, TEST)},
    )
    schema = StructType([StructField(SPLIT, StringType()), *TRAIN_SCHEMA])
    return read_csv(spark, f"{export_dir}/all", schema, keys=[SPLIT, ID])


SPLIT_CSV_ROUND_TRIP_SQL = f"""
WITH {sql.PASSENGERS} SELECT * REPLACE ({sql.nullify_text_columns(sql.NULL_TOKENS)}) FROM passengers
"""


def split_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job on the typed tables and return the union of its train and test outputs."""
    data_dir = create_scratch_folder(spark, "data")
    staged.run_cleaning(spark, data_dir, tables_dir)
    schema = StructType([field for field in CLEAN_SCHEMA if field.name != SPLIT])
    outputs = {TRAIN: staged.TRAIN_CLEAN, TEST: staged.TEST_CLEAN}
    return tagged_union(
        {
            split: read_csv(spark, f"{data_dir}/{name}", schema, missing_words=("",))
            for split, name in outputs.items()
        }
    )


SPLIT_CSV_SINK_SQL = f"WITH {sql.CLEANED} SELECT * FROM cleaned"


def prepare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job on the archived raw files, and read its combined output back."""
    data_dir = create_scratch_folder(spark, "data")
    staged.write_cleaned(
        staged.ingest_lines(read_table(spark, tables_dir, "manifest_lines"), data_dir),
        data_dir,
    )
    return staged.read_cleaned(spark, data_dir)


PREPARE_JOB_SQL = (
    f"WITH {CLASSIFIED_LINES}, {sql.cleaned('accepted')} SELECT * FROM cleaned"
)
