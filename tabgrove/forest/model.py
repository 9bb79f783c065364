"""Fitted random forest model: predictions, out-of-bag votes, feature importances and tree inspection."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, try_divide
from pyspark.sql.types import DoubleType, IntegerType, StructType

from tabgrove.forest.kernels import (
    Trees,
    collect_votes,
    count_node_visits,
    score_groups,
)
from tabgrove.forest.layout import LEAF, LEAF_DEFAULTS, build_trees
from tabgrove.forest.space import CODES, FeatureSpace
from tabgrove.forest.training_set import TrainingSet
from tabgrove.stages.base import Stage

# Leaf rates are quantized to this step so that their sums are exact and a row's score is independent of batching.
_RATE_STEP = 2.0**-36

_VOTES_SCHEMA = (
    StructType()
    .add("probability", DoubleType())
    .add("oob_trees", IntegerType())
    .add("oob_votes", DoubleType())
)


def oob_probability(votes: Column) -> Column:
    """Return the mean out-of-bag vote from a `ForestModel.votes` struct, or null if every tree sampled the row."""
    return try_divide(votes["oob_votes"], votes["oob_trees"])


def oob_correct(probability: Column, label: Column) -> Column:
    """Return 1 if the out-of-bag prediction (probability > 0.5) matches the label, else 0. Nulls propagate."""
    return ((probability > 0.5) == (label == 1)).cast("int")


@dataclass(eq=False, repr=False)
class ForestModel(Stage, Model):
    """Model that writes the positive-class probability to `output`. Rows with null features are also scored."""

    space: FeatureSpace
    nodes: pa.Table
    seed: int
    output: str = "probability"

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.space.features]

    @property
    def tree_count(self) -> int:
        return len(self.nodes["tree_no"].unique())

    def with_trees_of(self, other: Self) -> Self:
        """Return a copy with the trees of `other` appended. They must be later trees from the same training set."""
        return replace(
            self,
            nodes=pa.concat_tables([self.nodes, other.nodes.cast(self.nodes.schema)]),
        )

    def pruned(self, max_depth: int) -> Self:
        """Return a copy pruned to `max_depth`. Equivalent to retraining, since no split depends on that setting."""
        nodes = self.nodes.to_pandas().query(f"node_no < {2 ** (max_depth + 1)}").copy()
        for name, value in LEAF_DEFAULTS.items():
            nodes.loc[nodes["node_no"] >= 2**max_depth, name] = value
        return replace(self, nodes=pa.Table.from_pandas(nodes, preserve_index=False))

    def votes(self, out_of_bag: bool = False) -> Column:
        """Return a struct column with the `probability` predicted from each row's `CODES`.

        With `out_of_bag`, the rows must be members of the forest's `TrainingSet`. The struct then also holds the
        number of trees that did not sample the row (`oob_trees`) and the sum of their votes (`oob_votes`).
        """
        trees, rates = self._trees_and_rates()

        @arrow_udf(_VOTES_SCHEMA)
        def forest_votes(*inputs: pa.Array) -> pa.Array:
            return collect_votes(trees, rates, *inputs)

        return (
            forest_votes(CODES, "lot", "place") if out_of_bag else forest_votes(CODES)
        )

    def importances(self) -> list[float]:
        """Return each feature's normalized Gini importance, averaged over the trees with at least one split."""
        splits = self._sorted_nodes().query(f"feature_no != {LEAF}")
        weights = (
            splits["gain"]
            / splits.groupby("tree_no")["gain"].transform("sum")
            / splits["tree_no"].nunique()
        )
        return (
            np.bincount(
                splits["feature_no"], weights, minlength=len(self.space.features)
            )
            .astype(float)
            .tolist()
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node: a split's feature, standardized threshold and null direction, or a leaf's rate `p1`.

        The root is node 1. From node n, values at or below the threshold go to node 2n and the rest to node 2n + 1.
        """
        return spark.createDataFrame(self._described_nodes())

    def null_routes(self, train: TrainingSet) -> DataFrame:
        """Return, for each internal node, the `null_child` that receives rows whose split feature is null.

        `train_rows` counts the rows of `train` that reach the node, whether sampled or not, and `null_rows` counts
        those among them where the feature is null.
        """
        trees = self._trees(self._sorted_nodes())
        nodes = self._described_nodes()
        count_cols = ("train_rows", "null_rows")
        visits_df = train.lots.mapInArrow(
            lambda batches: count_node_visits(batches, trees),
            "node long, train_rows long, null_rows long",
        )
        totals_df = visits_df.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        nodes_df = visits_df.sparkSession.createDataFrame(
            nodes.append_column("node", pa.array(range(len(nodes))))
        )
        null_child = expr("2 * node_no + int(missing_right) AS null_child")
        return totals_df.join(nodes_df, "node").select(
            "tree_no", "node_no", "feature", "threshold", null_child, *count_cols
        )

    def _described_nodes(self) -> pa.Table:
        nodes = self._sorted_nodes()
        is_leaf = (nodes["feature_no"] == LEAF).to_numpy()
        splits = nodes.loc[~is_leaf, ["feature_no", "last_left_bin"]].drop_duplicates()
        splits["threshold"] = [
            self.space.threshold(*split) for split in splits.itertuples(index=False)
        ]
        splits["feature"] = [
            self.space.features[feature_no].name for feature_no in splits["feature_no"]
        ]
        annotated_nodes = nodes.merge(splits, how="left")
        arrays = {
            "tree_no": pa.array(annotated_nodes["tree_no"], pa.int32()),
            "node_no": pa.array(annotated_nodes["node_no"], pa.int32()),
            "feature": pa.array(
                annotated_nodes["feature"].astype(object), pa.string(), mask=is_leaf
            ),
            "threshold": pa.array(
                annotated_nodes["threshold"], pa.float64(), mask=is_leaf
            ),
            "missing_right": pa.array(annotated_nodes["missing_right"], mask=is_leaf),
            "p1": pa.array(_positive_rates(nodes), mask=~is_leaf),
        }
        return pa.table(arrays)

    def _trees(self, sorted_nodes: pd.DataFrame) -> Trees:
        return build_trees(sorted_nodes, self.space.binning(), self.seed)

    def _trees_and_rates(self) -> tuple[Trees, np.ndarray]:
        nodes = self._sorted_nodes()
        return self._trees(nodes), _positive_rates(nodes)

    def _sorted_nodes(self) -> pd.DataFrame:
        return self.nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        ).to_pandas()

    def _transform(self, df: DataFrame) -> DataFrame:
        return (
            self.space.with_codes(df)
            .withColumn(self.output, self.votes()["probability"])
            .drop(CODES)
        )


def count_scores(forests: Mapping[int, ForestModel], train: TrainingSet) -> DataFrame:
    """Score all of `train` with each fold's forest and aggregate counts by `fold`, `held_out` and score `threshold`.

    The counts are `positives`, `negatives`, `oob_rows` (rows with out-of-bag votes) and `oob_hits` (correct
    out-of-bag predictions).
    """
    fold_models = {fold: forest._trees_and_rates() for fold, forest in forests.items()}
    count_cols = ("positives", "negatives", "oob_rows", "oob_hits")
    schema = "fold int, held_out boolean, threshold double, " + ", ".join(
        f"{name} bigint" for name in count_cols
    )
    scored_df = train.lots.mapInArrow(
        lambda batches: score_groups(batches, fold_models), schema
    )
    return scored_df.groupBy("fold", "held_out", "threshold").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _positive_rates(nodes: pd.DataFrame) -> np.ndarray:
    """Return each node's positive rate. A tree with an empty sample uses the pooled rate of the other trees' roots."""
    weights = nodes["negatives"] + nodes["positives"]
    is_root = nodes["node_no"] == 1
    total_weight = weights[is_root].sum()
    base_rate = (
        nodes["positives"][is_root].sum() / total_weight if total_weight else 0.5
    )
    return (
        np.round(
            (nodes["positives"] / weights).fillna(base_rate).to_numpy() / _RATE_STEP
        )
        * _RATE_STEP
    )
