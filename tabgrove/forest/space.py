"""Feature encoding for forests: one small integer code per source column."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, xxhash64

from tabgrove.forest.kernels import MISSING_BIN, Binning
from tabgrove.forest.splits import candidate_thresholds
from tabgrove.functions.columns import column, quote_identifier, require_columns
from tabgrove.operators.bins import with_bins
from tabgrove.sources.scratch import materialize_measured
from tabgrove.stages.matrix import Feature

CODES = "codes"

# A task's histogram output is the same size regardless of its row count, so tasks are large. This caps retry cost.
ROWS_PER_TASK = 2**23


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for training or scoring. Trees cost far more per byte than Spark's partitioning assumes."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


@dataclass(frozen=True)
class FeatureSpace:
    """A forest's features and the candidate split thresholds for each numeric column."""

    features: list[Feature]
    thresholds: dict[str, list[float]]

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str | Feature], max_bins: int
    ) -> Self:
        """Fit thresholds. `features` are numeric column names or features of the `MatrixModel` that encoded `df`."""
        feature_specs = [
            Feature(feature, feature) if isinstance(feature, str) else feature
            for feature in features
        ]
        if not feature_specs:
            raise ValueError("A forest needs at least one feature")
        require_columns(df, [feature.source for feature in feature_specs])
        numeric_cols = list(
            dict.fromkeys(
                feature.source
                for feature in feature_specs
                if feature.category_no is None
            )
        )
        return cls(feature_specs, candidate_thresholds(df, numeric_cols, max_bins))

    @property
    def sources(self) -> list[str]:
        return list(dict.fromkeys(feature.source for feature in self.features))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add the `CODES` array column: a bin index per numeric source and a category index per categorical source."""
        require_columns(df, self.sources)
        bin_cols = {name: f"_bin_{i}" for i, name in enumerate(self.thresholds)}
        code_exprs = [
            (
                f"coalesce({bin_cols[name]} + 1, {MISSING_BIN})"
                if name in bin_cols
                else f"coalesce(int({quote_identifier(name)}), -1)"
            )
            for name in self.sources
        ]
        bin_specs = {
            bin_cols[name]: (column(name).cast("float"), edges)
            for name, edges in self.thresholds.items()
        }
        binned_df = with_bins(df, bin_specs, right_closed=True)
        return binned_df.withColumn(
            CODES, expr(f"array({', '.join(code_exprs)})")
        ).drop(*bin_cols.values())

    def clustered(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return (key, `CODES`) rows clustered by identical codes, which makes scoring with many trees cheap."""
        encoded_df = self.with_codes(df).select(
            column(key_col), CODES, xxhash64(CODES).alias("_order")
        )
        materialized_df, (row_count,) = materialize_measured(encoded_df, count("*"))
        partitioned_df = materialized_df.repartitionByRange(
            task_count(df.sparkSession, row_count), "_order", column(key_col)
        )
        return partitioned_df.sortWithinPartitions("_order").drop("_order")

    def binning(self) -> Binning:
        """Return the bin layout. A feature with n thresholds has a missing-value bin followed by n + 1 value bins."""
        source_index = {name: i for i, name in enumerate(self.sources)}
        return Binning(
            sources=np.array(
                [source_index[feature.source] for feature in self.features]
            ),
            categories=np.array(
                [-1 if f.category_no is None else f.category_no for f in self.features],
                np.int32,
            ),
            widths=np.array(
                [len(self._thresholds_of(feature)) + 2 for feature in self.features]
            ),
        )

    def threshold(self, feature_no: int, last_left_bin: int) -> float:
        """Return the standardized split threshold. Values at or below it go to the left child."""
        feature = self.features[feature_no]
        return (
            self._thresholds_of(feature)[last_left_bin - 1] - feature.scaling.mean
        ) / feature.scaling.scale

    def _thresholds_of(self, feature: Feature) -> list[float]:
        return self.thresholds[feature.source] if feature.category_no is None else [0.5]
