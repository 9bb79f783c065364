"""Split raw CSV files into records, handling multiline quoted fields and truncated lines.

Spark's `multiLine` option reads each file in a single task, and one unclosed quote consumes the lines after it. This
reader keeps files splittable. Lines are merged only if one leaves a quoted field open and the next unescaped quote
validly closes it. Each task merges lines within its file split, then the few boundary lines are merged per file.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from tabgrove.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote still open after this many lines is treated as unclosed, so its line is rejected.
MAX_FIELD_LINES = 1000

# Patterns for lines that are entirely inside a quoted field, leave a field open, or close a field.
_QUOTED_CONTENT = r'(?:[^"]|"")*'
_ENDS_IN_OPEN_FIELD = rf'(?:(?:"{_QUOTED_CONTENT}"|[^,"]*),)*"{_QUOTED_CONTENT}$'
_INSIDE = rf"^{_QUOTED_CONTENT}$"
_OPENS = rf"^{_ENDS_IN_OPEN_FIELD}"
_CLOSES = rf'^{_QUOTED_CONTENT}"(?:,|\r?$)'
_CLOSES_AND_OPENS = rf'^{_QUOTED_CONTENT}",{_ENDS_IN_OPEN_FIELD}'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a text file, or of all files in a folder, as (file_name, place, line_text).

    `place` is the sort key for records within a file.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        *(
            col(f"_metadata.{name}")
            for name in ("file_path", "file_name", "file_block_start")
        ),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        lit(False).alias("at_edge"),
    )
    merged_df = materialize(lines_df.mapInArrow(_merge_within_splits, lines_df.schema))
    boundary_df = (
        merged_df.filter("at_edge")
        .groupBy("file_path")
        .applyInArrow(_merge_across_splits, lines_df.schema)
    )
    return boundary_df.union(merged_df.filter("NOT at_edge")).select(
        "file_name",
        struct("file_block_start", "line").alias("place"),
        regexp_replace("text", r"\r\z", "").alias("line_text"),
    )


def _match_lines(lines: pa.Table, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines["text"].cast(pa.binary()), pattern).to_numpy()


def _find_closing_lines(lines: pa.Table) -> np.ndarray:
    """For each line, return the index of the line that would close a field left open before it.

    The index is -1 if there is no such line, or `len(lines)` if more input is needed to decide.
    """
    quote_indices = np.flatnonzero(~_match_lines(lines, _INSIDE))
    line_indices = np.arange(len(lines))
    next_quote_indices = np.append(quote_indices, len(lines))[
        np.searchsorted(quote_indices, line_indices)
    ]
    closes_field = np.append(_match_lines(lines, _CLOSES), True)[next_quote_indices]
    return np.where(
        closes_field & (next_quote_indices - line_indices < MAX_FIELD_LINES),
        next_quote_indices,
        -1,
    )


def _merge_multiline_records(lines: pa.Table, closing_indices: np.ndarray) -> pa.Table:
    candidate_indices = np.flatnonzero(
        (closing_indices[1:] >= 0) & (closing_indices[1:] < len(lines))
    )
    opens, reopens = (
        _match_lines(lines.take(candidate_indices), pattern)
        for pattern in (_OPENS, _CLOSES_AND_OPENS)
    )
    starts_record = np.ones(len(lines), bool)
    for index, opens_field, reopens_field in zip(candidate_indices, opens, reopens):
        if opens_field if starts_record[index] else reopens_field:
            starts_record[index + 1 : closing_indices[index + 1] + 1] = False
    offsets = pa.array(np.append(np.flatnonzero(starts_record), len(lines)), pa.int32())
    record_texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines["text"].combine_chunks()), "\n"
    )
    return _replace_column(lines.filter(starts_record), "text", record_texts)


def _replace_column(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return table.set_column(table.column_names.index(name), table.field(name), values)


def _iter_file_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Table]]:
    for batch in batches:
        split_keys = batch["file_path"], batch["file_block_start"]
        key_changed = pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in split_keys))
        for start, stop in pairwise(
            [0, *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist(), len(batch)]
        ):
            yield tuple(key[start].as_py() for key in split_keys), pa.table(
                batch[start:stop]
            )


def _merge_within_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def mark_as_boundary(lines: pa.Table) -> list[pa.RecordBatch]:
        return _replace_column(
            lines, "at_edge", pa.repeat(True, len(lines))
        ).to_batches()

    for _, chunks in groupby(_iter_file_splits(batches), key=lambda pair: pair[0]):
        pending = []
        for _, chunk in chunks:
            lines = pa.concat_tables([*pending, chunk])
            closing_indices = _find_closing_lines(lines)
            known_record_starts = np.flatnonzero(closing_indices < 0)
            first, last = (
                known_record_starts[[0, -1]] if len(known_record_starts) else (0, 0)
            )
            yield from mark_as_boundary(lines[:first])
            yield from _merge_multiline_records(
                lines[first:last], closing_indices[first:last] - first
            ).to_batches()
            pending = [lines[last:]]
        yield from mark_as_boundary(*pending)


def _merge_across_splits(ends: pa.Table) -> pa.Table:
    """Merge the lines at a file's split boundaries into records.

    Each contiguous run of these lines ends just before a known record start, so gaps between runs are safe.
    """
    sorted_lines = ends.sort_by(
        [("file_block_start", "ascending"), ("line", "ascending")]
    )
    return _merge_multiline_records(sorted_lines, _find_closing_lines(sorted_lines))
