"""Python reference implementations and helpers for comparing the library's results against them."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

NAN = float("nan")


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, rounding floats in the sort key to ignore floating-point noise."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def _sort_key(row: Sequence) -> list:
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else sorted(expected, key=_sort_key)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `tables_dir`."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute AUC as the fraction of positive-negative pairs where the positive scores higher; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1).mean() / 2
    )


def read_csv_folder(csv_dir: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read a directory of CSV files with Python's `csv` module and return the shared header and the records."""
    headers, records = set(), []
    for path in Path(csv_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    assert len(headers) == 1
    return list(headers.pop()), records


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
