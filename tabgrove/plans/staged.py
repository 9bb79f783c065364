"""Cleaning and feature jobs that exchange data through CSV folders in a data directory.

raw/train, raw/test      CSV files in a folder, or single files named train.csv and test.csv
tables/                  the raw files parsed by header, their quarantine, and their missing columns
interim/                 all_clean, train_clean, test_clean and each split's quarantine of rejected lines
processed/               X_train, X_test and y_train
"""

import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from tabgrove.functions.columns import column
from tabgrove.operators.relational import (
    SPLIT,
    TEST,
    TRAIN,
    content_digest,
    rows_of_split,
    split_features_label,
    union_splits,
    tagged_union,
)
from tabgrove.plans.cleaning import CLEAN_SCHEMA, clean_passengers
from tabgrove.plans.combined_recipe import FeatureMatrix, combined_matrix
from tabgrove.session import (
    WIDE_ROW_DEFAULTS,
    get_broadcast_threshold,
    map_concurrently,
    run_concurrently,
    temporary_settings,
)
from tabgrove.sources import csv_lines, files, tables
from tabgrove.sources.csv_records import read_records
from tabgrove.sources.csv_tables import (
    read_csv,
    read_csv_text,
    write_csv,
    write_split_csv,
)
from tabgrove.sources.journal import Journal
from tabgrove.sources.scratch import materialize_as_parquet
from tabgrove.sources.tables import ID, LABEL, TRAIN_SCHEMA

logger = logging.getLogger(__name__)

ALL_CLEAN = "interim/all_clean"
TRAIN_CLEAN = "interim/train_clean"
TEST_CLEAN = "interim/test_clean"
X_TRAIN = "processed/X_train"
X_TEST = "processed/X_test"
Y_TRAIN = "processed/y_train"
QUARANTINE = "interim/quarantine"
TABLES = "tables"

STAGE_OUTPUTS = {
    "clean": (ALL_CLEAN, TRAIN_CLEAN, TEST_CLEAN),
    "features": (X_TRAIN, X_TEST, Y_TRAIN),
}

# Compress the matrices when their total field count exceeds this limit (about 200 MB of text).
MAX_PLAIN_FIELDS = 10_000_000


def resolve_data_dir(spark: SparkSession, data_dir: str | None) -> str:
    """Return `data_dir`, falling back to the `DATA_DIR` environment variable. The directory must exist."""
    resolved_dir = data_dir or os.environ.get("DATA_DIR")
    if not resolved_dir:
        raise ValueError("Give a data directory, or set DATA_DIR")
    if not files.is_folder(spark, resolved_dir):
        raise FileNotFoundError(f"The data directory {resolved_dir} does not exist")
    return resolved_dir.rstrip("/")


def _resolve_raw_path(spark: SparkSession, data_dir: str, split: str) -> str:
    for path in (f"{data_dir}/raw/{split}", f"{data_dir}/raw/{split}.csv"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"Found neither raw/{split} nor raw/{split}.csv in {data_dir}"
    )


def raw_lines(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = (TRAIN, TEST)
) -> DataFrame:
    """Read the records in the splits' raw files as (split, file_name, place, line_text) rows."""
    dfs = map_concurrently(
        spark,
        lambda split: read_records(spark, _resolve_raw_path(spark, data_dir, split)),
        splits,
    )
    return tagged_union(dict(zip(splits, dfs)))


def read_raw(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = (TRAIN, TEST)
) -> DataFrame:
    """Parse the splits' raw files into one typed passenger DataFrame, quarantining rejected lines per split."""
    return ingest_lines(raw_lines(spark, data_dir, splits), data_dir, splits)


def ingest_lines(
    lines_df: DataFrame, data_dir: str, splits: Sequence[str] = (TRAIN, TEST)
) -> DataFrame:
    """Parse (split, file_name, line_text) rows as in `read_raw`. Any split other than train is handled like test."""
    classified_df = csv_lines.classify_lines(
        lines_df.select(SPLIT, "file_name", "line_text")
    )
    is_rejected = col("status") == csv_lines.REJECTED
    reject_cols = {
        name: when(is_rejected, col(name)) for name in ("file_name", "line_text")
    }
    parsed_df = materialize_as_parquet(
        classified_df.withColumns(
            {"is_foreign": csv_lines.is_mismatched_header(), **reject_cols}
        )
    )
    total, rejected, bad_headers = parsed_df.agg(
        count("*"), *map(count_if, (is_rejected, "is_foreign"))
    ).first()
    logger.info("Read %s raw lines, of which %s go to %s", total, rejected, QUARANTINE)
    if bad_headers:
        logger.warning(
            "%s raw headers differ from the declared columns; load such files by heading",
            bad_headers,
        )

    def write_quarantine(split: str) -> None:
        split_df = parsed_df.filter((col(SPLIT) == TRAIN) == (split == TRAIN))
        write_csv(
            csv_lines.rejected_lines(split_df, keep=[SPLIT, "file_name"]),
            f"{data_dir}/{QUARANTINE}/{split}",
        )

    map_concurrently(lines_df.sparkSession, write_quarantine, splits)
    return csv_lines.select_accepted_records(parsed_df)


def ingest_lines_by_header(lines_df: DataFrame, data_dir: str) -> DataFrame:
    """Parse (split, file_name, place, line_text) rows using each file's header, and return the typed passengers.

    Writes to `TABLES` in the data directory: the Parquet tables `passengers_train` and `passengers_test` (all splits
    other than train), and the CSV outputs `quarantine` and `missing_columns` (per file).
    """
    tables_dir = f"{data_dir}/{TABLES}"
    layouts = csv_lines.detect_file_layouts(lines_df, col("place"))
    lineage_cols = [
        name for name in lines_df.columns if name not in ("place", "line_text")
    ]
    classified_df = csv_lines.classify_lines_by_header(lines_df.drop("place"), layouts)
    rejected_text = when(col("status") == csv_lines.REJECTED, col("line_text"))
    parsed_df = materialize_as_parquet(
        classified_df.withColumn("line_text", rejected_text)
    )
    passengers_df = csv_lines.select_accepted_records(parsed_df, keep=lineage_cols)
    is_train = col(SPLIT) == TRAIN
    train_df, test_df = (
        passengers_df.filter(cond).select(TRAIN_SCHEMA.names)
        for cond in (is_train, ~is_train)
    )
    missing_cols_df = layouts.table.select(
        SPLIT, "file_name", explode("missing_columns").alias("missing_column")
    )

    def write_table(df: DataFrame, name: str) -> None:
        df.write.parquet(
            files.prepare_output_path(
                df.sparkSession, tables.table_path(tables_dir, name)
            )
        )

    run_concurrently(
        lines_df.sparkSession,
        lambda: write_table(train_df, "passengers_train"),
        lambda: write_table(test_df.drop(LABEL), "passengers_test"),
        lambda: write_csv(
            csv_lines.rejected_lines(parsed_df, keep=lineage_cols),
            f"{tables_dir}/quarantine",
        ),
        lambda: write_csv(missing_cols_df, f"{tables_dir}/missing_columns"),
    )
    return passengers_df


def read_input(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    splits: Sequence[str] = (TRAIN, TEST),
) -> DataFrame:
    """Read the splits' passengers from the typed Parquet tables in `tables_dir` if given, else from the raw files."""
    return (
        tables.read_passengers(spark, tables_dir, splits)
        if tables_dir
        else read_raw(spark, data_dir, splits)
    )


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaning job's output. Only empty fields are treated as null, so strings such as `NA` are preserved."""
    return read_csv(
        spark,
        f"{data_dir}/{ALL_CLEAN}",
        CLEAN_SCHEMA,
        keys=[SPLIT, ID],
        missing_words=("",),
    )


def run_cleaning(
    spark: SparkSession, data_dir: str | None = None, tables_dir: str | None = None
) -> None:
    """Clean the raw files, or the typed Parquet tables in `tables_dir`, and write the interim outputs."""
    data_dir = resolve_data_dir(spark, data_dir)
    write_cleaned(read_input(spark, data_dir, tables_dir), data_dir)


def write_cleaned(passengers_df: DataFrame, data_dir: str) -> None:
    """Clean all splits together and write the interim outputs. Extra splits go to the combined output."""
    split_paths = {TRAIN: f"{data_dir}/{TRAIN_CLEAN}", TEST: f"{data_dir}/{TEST_CLEAN}"}
    write_split_csv(
        materialize_as_parquet(clean_passengers(passengers_df)),
        f"{data_dir}/{ALL_CLEAN}",
        split_paths,
    )


def run_features(spark: SparkSession, data_dir: str | None = None) -> FeatureMatrix:
    """Build and write the standardized train and test matrices and the labels from the cleaned passengers."""
    data_dir = resolve_data_dir(spark, data_dir)
    matrix = combined_matrix(read_cleaned(spark, data_dir))
    write_matrices(matrix, data_dir)
    return matrix


def write_matrices(matrix: FeatureMatrix, data_dir: str) -> None:
    """Write the processed outputs: each split's ID and features under their exact names, and the training labels.

    More rows mean more rare categories, each adding a near-constant column, so CSV size grows faster than the row
    count. Large matrices are therefore gzipped, as the repeated values compress well.
    """
    train_df, labels_df = split_features_label(
        rows_of_split(matrix.rows, TRAIN), ID, LABEL
    )
    header = [ID, *matrix.model.feature_names]
    compression = (
        "gzip" if matrix.rows.count() * len(header) > MAX_PLAIN_FIELDS else None
    )
    outputs = [
        (
            matrix.model.expand(df, keep=[ID], as_text=True),
            f"{data_dir}/{name}",
            header,
            compression,
        )
        for name, df in (
            (X_TRAIN, train_df),
            (X_TEST, rows_of_split(matrix.rows, TEST)),
        )
    ]
    outputs.append((labels_df, f"{data_dir}/{Y_TRAIN}", None))
    spark = matrix.rows.sparkSession
    with temporary_settings(spark, {}, defaults=WIDE_ROW_DEFAULTS):
        map_concurrently(spark, lambda output: write_csv(*output), outputs)


def read_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature job's output as a union of both splits, with labels joined to the training rows."""

    def read_output(output: str, numeric_type: str) -> DataFrame:
        raw_df = read_csv_text(spark, f"{data_dir}/{output}")
        return raw_df.select(
            [
                column(name).cast("bigint" if name == ID else numeric_type)
                for name in raw_df.columns
            ]
        )

    # Without a join hint, Spark goes by file size, underestimates a gzipped matrix and broadcasts all of it.
    can_broadcast_labels = files.size_bytes(
        spark, f"{data_dir}/{Y_TRAIN}"
    ) <= get_broadcast_threshold(spark)
    labels_df = read_output(Y_TRAIN, "int").hint(
        "broadcast" if can_broadcast_labels else "merge"
    )
    return union_splits(
        labels_df.join(read_output(X_TRAIN, "double"), ID),
        read_output(X_TEST, "double"),
    )


def run_stages(
    spark: SparkSession,
    data_dir: str | None = None,
    stages: Sequence[str] = tuple(STAGE_OUTPUTS),
    tables_dir: str | None = None,
    force: bool = False,
) -> list[str]:
    """Run the `clean` stage, the `features` stage or both, and return the names of those that were not skipped.

    A stage is marked finished only after all its outputs are written, along with digests of its input and output files.
    It is skipped while those files are unchanged, so partial, modified or stale outputs are always rebuilt.
    """
    if unknown_stages := set(stages) - set(STAGE_OUTPUTS):
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown_stages))}")
    root = resolve_data_dir(spark, data_dir)
    executed = []
    if "clean" in stages:
        inputs = [
            (
                tables.table_path(tables_dir, f"passengers_{split}")
                if tables_dir
                else _resolve_raw_path(spark, root, split)
            )
            for split in (TRAIN, TEST)
        ]
        executed += _run_stage_if_stale(
            spark,
            root,
            "clean",
            inputs,
            lambda: run_cleaning(spark, root, tables_dir),
            force,
        )
    if "features" in stages:
        last_clean_run = _journal(spark, root, "clean").latest()
        if last_clean_run and not last_clean_run["finished"]:
            raise RuntimeError(
                f"The cleaning stage in {root} was stopped before it finished; run it again first"
            )
        inputs = [f"{root}/{ALL_CLEAN}"]
        executed += _run_stage_if_stale(
            spark, root, "features", inputs, lambda: run_features(spark, root), force
        )
    return executed


def _journal(spark: SparkSession, data_dir: str, stage: str) -> Journal:
    return Journal(spark, f"{data_dir}/_stages/{stage}")


def _run_stage_if_stale(
    spark: SparkSession,
    data_dir: str,
    stage: str,
    inputs: Sequence[str],
    job: Callable[[], object],
    force: bool,
) -> list[str]:
    journal = _journal(spark, data_dir, stage)
    outputs = [f"{data_dir}/{output}" for output in STAGE_OUTPUTS[stage]]
    input_digest = _fingerprint_files(spark, inputs)
    last_run = journal.latest()
    if not force and last_run and last_run["finished"]:
        if (last_run["inputs"], last_run["outputs"]) == (
            input_digest,
            _fingerprint_files(spark, outputs),
        ):
            logger.info("Stage %s is already finished", stage)
            return []
    journal.append(finished=False)
    job()
    journal.append(
        finished=True, inputs=input_digest, outputs=_fingerprint_files(spark, outputs)
    )
    return [stage]


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Hash the names, sizes and modification times of data files under `paths`; return None if any path is missing."""
    if not all(files.exists(spark, path) for path in paths):
        return None
    return content_digest(
        spark.read.format("binaryFile").load(list(paths)).drop("content")
    )


def audit_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back each output and count its rows, distinct IDs, columns and, if it is labelled, positive labels."""

    def summarize_output(output: str) -> DataFrame:
        df = read_csv_text(spark, f"{data_dir}/{output}")
        positive_count = (
            count_if(col(LABEL) == "1")
            if LABEL in df.columns
            else lit(None).cast("bigint")
        )
        return df.agg(
            count("*").alias("row_count"),
            count_distinct(ID).alias("distinct_ids"),
            lit(len(df.columns)).alias("column_count"),
            positive_count.alias("positives"),
        )

    outputs = [
        output for stage_outputs in STAGE_OUTPUTS.values() for output in stage_outputs
    ]
    return tagged_union(
        dict(zip(outputs, map_concurrently(spark, summarize_output, outputs))),
        tag="output_name",
    )
