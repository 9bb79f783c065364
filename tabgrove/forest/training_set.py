"""Labelled training data, with duplicate rows aggregated into counts."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    raise_error,
    when,
    xxhash64,
)

from tabgrove.forest.kernels import LOT_ROWS
from tabgrove.forest.layout import NO_FOLD
from tabgrove.forest.space import CODES, FeatureSpace, task_count
from tabgrove.functions.columns import column, require_columns
from tabgrove.operators.ordered import with_rank
from tabgrove.operators.relational import digest_agg, coalesce_partitions
from tabgrove.sources.scratch import materialize_measured

_GROUP_KEYS = (CODES, "label", "fold")

# Traversing the trees for one group costs about as much as out-of-bag scoring for this many additional rows in it.
_GROUP_COST_IN_ROWS = 8


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data. `lots` has one (codes, label, fold, lot, rows) record per group of duplicate rows.

    `lot` is the group's hash ID. Large groups are split into smaller ones and distributed across tasks to avoid skew.
    `digest` is a fingerprint for checking whether stored results were computed from the same groups.
    """

    space: FeatureSpace
    lots: DataFrame
    lot_count: int
    partitions: int
    digest: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        space: FeatureSpace,
        label_col: str,
        fold_col: str | None = None,
    ) -> Self:
        """Build a training set by encoding and counting the labelled rows in a single pass over `df`."""
        counts_df = (
            _encode_rows(df, space, label_col, fold_col)
            .groupBy(*_GROUP_KEYS)
            .agg(count("*").alias("copies"))
        )
        distinct_df, (distinct_rows, total_rows) = materialize_measured(
            counts_df, count("*"), F.sum("copies")
        )
        if not distinct_rows:
            raise ValueError("A forest needs at least one labelled row")
        groups_df = distinct_df.withColumn(
            "first_copy", expr(f"explode(sequence(0L, copies - 1, {LOT_ROWS}L))")
        ).select(
            *_GROUP_KEYS,
            _group_id(col("first_copy")),
            expr(f"least(copies - first_copy, {LOT_ROWS}) AS rows"),
        )
        num_tasks = task_count(
            df.sparkSession, max(distinct_rows, total_rows // _GROUP_COST_IN_ROWS)
        )
        partitioned_df = groups_df.repartition(num_tasks, "lot")
        materialized_df, (group_count, digest) = materialize_measured(
            partitioned_df, count("*"), digest_agg(["lot", "rows"])
        )
        return cls(space, materialized_df, group_count, num_tasks, digest)

    def usable_features(self, min_leaf_rows: int) -> np.ndarray:
        """Return the indices of features that can leave enough rows in both children, falling back to feature 0.

        Sampling the others, such as thousands of singleton categories, would leave most nodes without a valid split.
        """
        binning, (total_rows, counts) = self.space.binning(), self._category_rows
        row_counts = np.array(
            [
                counts.get(category, 0)
                for category in zip(binning.sources, binning.categories)
            ]
        )
        has_min_support = (
            np.minimum(row_counts, total_rows - row_counts) >= min_leaf_rows
        )
        usable_indices = np.flatnonzero(
            np.where(binning.categories < 0, binning.widths > 2, has_min_support)
        )
        return usable_indices if len(usable_indices) else np.zeros(1, np.int64)

    @cached_property
    def _category_rows(self) -> tuple[int, dict[tuple[int, int], int]]:
        """The total row count and the count per (source index, code). The result size is bounded by the bin count."""
        code_counts = (
            self.lots.select("rows", posexplode(CODES))
            .groupBy("pos", "col")
            .sum("rows")
            .collect()
        )
        counts = {(source, code): row_count for source, code, row_count in code_counts}
        return (
            sum(row_count for (source, _), row_count in counts.items() if source == 0),
            counts,
        )

    def members(self) -> DataFrame:
        """Explode groups into unkeyed rows with the group ID (`lot`) and offset (`place`) for out-of-bag scoring."""
        return self.lots.select(
            *_GROUP_KEYS, "lot", expr("explode(sequence(0L, rows - 1)) AS place")
        )

    def named_members(
        self, df: DataFrame, key_col: str, label_col: str, fold_col: str | None = None
    ) -> DataFrame:
        """Return `members` with each row's `key` from the set's source `df`. Duplicates get offsets in key order."""
        encoded_df = _encode_rows(
            df, self.space, label_col, fold_col, column(key_col).alias("key")
        )
        duplicate_idx = col("rank") - 1
        offset = pmod(duplicate_idx, lit(LOT_ROWS))
        ranked_df = with_rank(encoded_df, _GROUP_KEYS, [col("key")], "rank")
        return ranked_df.select(
            "key",
            *_GROUP_KEYS,
            _group_id(duplicate_idx - offset),
            offset.alias("place"),
        )


def _group_id(start_idx: Column) -> Column:
    return xxhash64(*_GROUP_KEYS, start_idx).alias("lot")


def _encode_rows(
    df: DataFrame,
    space: FeatureSpace,
    label_col: str,
    fold_col: str | None,
    *extra_cols: Column,
) -> DataFrame:
    require_columns(df, filter(None, [label_col, fold_col]))
    invalid_label_error = raise_error(
        lit(f"Column {label_col} holds a label other than 0 or 1")
    )
    # Coalescing also puts encoding and binning in separate codegen stages; combined, they are too large to compile.
    labelled_df = coalesce_partitions(df.filter(column(label_col).isNotNull()))
    return space.with_codes(labelled_df).select(
        *extra_cols,
        CODES,
        when(column(label_col).isin(0, 1), column(label_col).cast("int"))
        .otherwise(invalid_label_error)
        .alias("label"),
        (column(fold_col) if fold_col else lit(NO_FOLD + 1)).cast("int").alias("fold"),
    )
