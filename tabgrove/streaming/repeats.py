"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. Every key is retained in state, so rows may arrive in any order."""
    return _deduplicate_within_batches(stream_df, list(keys)).dropDuplicates(list(keys))


def _deduplicate_within_batches(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch to reduce shuffle skew.

    Streaming `dropDuplicates` does no map-side aggregation, so every duplicate of a row would be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
