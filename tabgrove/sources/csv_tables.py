"""Read and write tables as folders of CSV files that round-trip losslessly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tabgrove.functions.columns import column, require_columns
from tabgrove.functions.missing import NULL_MARKERS, normalize_nulls
from tabgrove.operators.relational import SPLIT, move_keys_first, rows_of_split
from tabgrove.session import map_concurrently
from tabgrove.sources import files
from tabgrove.sources.tables import CSV_HEADERS, ID, LABEL

# RFC 4180: quotes are doubled rather than escaped with a backslash, and whitespace is part of the field.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap file size by both record count and total field count.
# This many numeric fields take up to 100 MB.
RECORDS_PER_FILE = 1_000_000
FIELDS_PER_FILE = 4_000_000

# Spark packs files into partitions by compressed size (up to 32 files by default), regardless of their uncompressed
# size. With this many numeric fields each, 32 files decompress to at most 800 MB.
FIELDS_PER_COMPRESSED_FILE = 1_000_000

# Spark's default name for a first column with an empty header.
_BLANK_FIRST_HEADING = "_c0"


def write_csv(
    rows: DataFrame,
    path: str,
    headings: Sequence[str] | None = None,
    compression: str | None = None,
) -> None:
    """Write a folder of CSV files with headers, moving any existing output to a backup folder first.

    `compression` is a Spark codec name, such as `gzip`. Readers detect the codec from the file extension.
    """
    output_df = rows.toDF(*headings) if headings else rows
    max_fields = FIELDS_PER_COMPRESSED_FILE if compression else FIELDS_PER_FILE
    max_records = max(1, min(RECORDS_PER_FILE, max_fields // len(output_df.columns)))
    writer = output_df.write.options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=max_records
    )
    writer.csv(
        files.prepare_output_path(rows.sparkSession, path), compression=compression
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    keys: Sequence[str] = (),
    missing_words: tuple[str, ...] = NULL_MARKERS,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or folder with headers.

    Columns in `schema` are matched by name. Without a schema, types are inferred from all values, which takes an
    extra pass. `keys` are required and moved to the front; an unnamed first column is named after the first key.
    Mismatched headers across files fail the job. If no field spans multiple lines, set `line_breaks=False` so that
    large files can be split across tasks.
    """
    first, *rest = read_csv_text(spark, path).columns
    first_header, first_name = (
        ("", keys[0] if keys else first)
        if first == _BLANK_FIRST_HEADING
        else (first, first)
    )
    raw_schema = StructType(
        [StructField(header, StringType()) for header in (first_header, *rest)]
    )
    raw_df = (
        _build_csv_reader(spark)
        .schema(raw_schema)
        .options(enforceSchema=False, multiLine=line_breaks)
        .csv(path)
    )
    normalized_df = normalize_nulls(raw_df.toDF(first_name, *rest), missing_words)
    schema = schema or _infer_schema(normalized_df)
    require_columns(normalized_df, [*keys, *schema.names])
    return move_keys_first(
        normalized_df.select(
            [column(field.name).cast(field.dataType) for field in schema]
        ),
        keys,
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with all columns as strings. Column names that differ only by case are suffixed with their index."""
    return _build_csv_reader(spark).csv(path)


def _build_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")


def _infer_schema(text: DataFrame) -> StructType:
    def infer_type_rank(name: str) -> Column:
        value = column(name)
        is_integer = (
            value.rlike(r"\A\s*[-+]?[0-9]+\s*\z") & value.try_cast("bigint").isNotNull()
        )
        is_number = value.try_cast("double").isNotNull() & ~value.rlike(
            r"[0-9.][dDfF]\s*\z"
        )
        return F.max(
            when(value.isNull(), None)
            .when(is_integer, 0)
            .when(is_number, 1)
            .otherwise(2)
        )

    ranks = text.agg(*map(infer_type_rank, text.columns)).first()
    type_by_rank = {0: LongType(), 1: DoubleType()}
    return StructType(
        [
            StructField(name, type_by_rank.get(rank, StringType()))
            for name, rank in zip(text.columns, ranks)
        ]
    )


def write_split_csv(
    rows: DataFrame, combined_path: str, split_paths: Mapping[str, str], key: str = ID
) -> None:
    """Write a combined output with split and key first, plus one output per split without the split column."""
    reordered_df = move_keys_first(rows, [SPLIT, key])
    outputs = [(reordered_df, combined_path)]
    outputs += [
        (rows_of_split(reordered_df, split).drop(SPLIT), path)
        for split, path in split_paths.items()
    ]
    map_concurrently(rows.sparkSession, lambda output: write_csv(*output), outputs)


def write_submission(
    predictions_df: DataFrame, path: str, prediction_col: str = LABEL
) -> None:
    """Write each passenger's 0/1 prediction using the raw CSV header names, dropping null predictions."""
    submission_df = predictions_df.filter(column(prediction_col).isNotNull()).select(
        ID, column(prediction_col)
    )
    write_csv(submission_df, path, headings=[CSV_HEADERS[ID], CSV_HEADERS[LABEL]])
