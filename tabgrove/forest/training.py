"""Distributed random forest training.

Each pass over the training set splits the pending nodes of all trees together. Tasks build histograms by node, feature
and bin, Spark aggregates them and selects the splits, and only one split per node is collected to the driver. A node
with no valid split stays pending and samples more features in the next pass, until it has evaluated them all.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from tabgrove.forest.kernels import Binning, SplitCandidates, count_bins, random_bits
from tabgrove.forest.layout import LEAF, NO_FOLD, TREE_KEYS, LEAF_DEFAULTS, build_trees
from tabgrove.forest.model import ForestModel
from tabgrove.forest.settings import ForestSettings
from tabgrove.forest.space import FeatureSpace
from tabgrove.forest.splits import BIN_COUNTS_SCHEMA, COUNTS, best_splits
from tabgrove.forest.training_set import TrainingSet
from tabgrove.functions.columns import column, require_columns
from tabgrove.stages.base import Stage
from tabgrove.stages.matrix import Feature

# Approximate number of histogram bins a task holds at once, at 24 bytes each. More trees or nodes need extra passes.
BINS_PER_PASS = 4_000_000

# Minimum number of tree traversals (row groups times trees) that justifies the overhead of launching a task.
_MIN_DESCENTS_PER_TASK = 2**19

# Minimum feature draws per pass when retrying a node with no valid split. If a pass runs in a single task, a few extra
# draws are cheaper than another pass, so every node starts with several. Neither value affects the resulting trees.
_REDRAWS_AT_ONCE = 16
_FIRST_DRAWS_IN_ONE_TASK = 3


def trees_per_pass(space: FeatureSpace, settings: ForestSettings) -> int:
    """Return the number of trees that can be trained together within a task's memory budget."""
    candidates_per_tree = 2 ** (settings.max_depth - 1) * settings.features_tried(
        len(space.features)
    )
    return max(
        1, int(BINS_PER_PASS / (candidates_per_tree * space.binning().widths.mean()))
    )


def grow_forest(
    train: TrainingSet,
    settings: ForestSettings,
    tree_numbers: Sequence[int] | None = None,
) -> ForestModel:
    """Train a forest on all rows. Trees are independent, so `tree_numbers` can select a subset to train."""
    return grow_without_folds(train, settings, [NO_FOLD], tree_numbers)[NO_FOLD]


def grow_without_folds(
    train: TrainingSet,
    settings: ForestSettings,
    folds: Sequence[int],
    tree_numbers: Sequence[int] | None = None,
) -> dict[int, ForestModel]:
    """Train one forest per fold, holding out that fold's rows."""
    trees = pd.DataFrame(
        product(sorted(folds), tree_numbers or range(1, settings.trees + 1)),
        columns=TREE_KEYS,
    )
    tree_batches = np.array_split(
        np.arange(len(trees)),
        math.ceil(len(trees) / trees_per_pass(train.space, settings)),
    )
    nodes = pd.concat(
        [_grow_trees(train, settings, trees.iloc[batch]) for batch in tree_batches]
    )
    return {
        int(fold): ForestModel(
            train.space,
            pa.Table.from_pandas(fold_nodes, preserve_index=False),
            settings.seed,
        )
        for fold, fold_nodes in nodes.groupby("held_out")
    }


def _grow_trees(
    train: TrainingSet, settings: ForestSettings, trees: pd.DataFrame
) -> pd.DataFrame:
    binning = train.space.binning()
    usable_features = train.usable_features(settings.min_leaf_rows)
    sampler = FeatureSampler(
        usable_features,
        settings.features_tried(len(train.space.features)),
        settings.seed,
    )
    nodes = trees.assign(
        node_no=1, **dict.fromkeys(COUNTS, 0), **LEAF_DEFAULTS, drawn=0
    ).reset_index(drop=True)
    initial_draws = (
        _FIRST_DRAWS_IN_ONE_TASK
        if train.lot_count * len(trees) <= _MIN_DESCENTS_PER_TASK
        else 1
    )
    while len(
        pending := nodes[
            _is_splittable(nodes, settings) & (nodes["drawn"] < sampler.count)
        ]
    ):
        prior_draws = pending["drawn"].to_numpy()
        new_draws = np.minimum(
            np.where(
                prior_draws == 0,
                initial_draws,
                np.maximum(prior_draws, _REDRAWS_AT_ONCE),
            ),
            sampler.count - prior_draws,
        )
        estimated_bins = (
            new_draws * sampler.size * binning.widths[usable_features].mean()
        )
        in_budget = np.cumsum(estimated_bins) - estimated_bins < BINS_PER_PASS
        candidates = sampler.trials(
            pending[in_budget], prior_draws[in_budget], new_draws[in_budget]
        )
        nodes.loc[pending.index[in_budget], "drawn"] += new_draws[in_budget]
        nodes = _apply_splits(
            nodes, _try_splits(train, settings, binning, nodes, candidates)
        )
    return nodes.drop(columns="drawn")


def _is_splittable(nodes: pd.DataFrame, settings: ForestSettings) -> pd.Series:
    is_new_root = (nodes["node_no"] == 1) & (nodes["drawn"] == 0)
    is_impure = (nodes["negatives"] > 0) & (nodes["positives"] > 0)
    within_limits = (nodes["rows"] >= 2 * settings.min_leaf_rows) & (
        nodes["node_no"] < 2**settings.max_depth
    )
    return is_new_root | ((nodes["feature_no"] == LEAF) & is_impure & within_limits)


def _try_splits(
    train: TrainingSet,
    settings: ForestSettings,
    binning: Binning,
    nodes: pd.DataFrame,
    trials: SplitCandidates,
) -> pd.DataFrame:
    """Find the best splits in one data pass, using only trees with candidates. The result is indexed like `nodes`."""
    tree_ids = (nodes["node_no"] == 1).cumsum()
    active_nodes = nodes[tree_ids.isin(tree_ids[trials.nodes].unique())]
    trees = build_trees(active_nodes, binning, settings.seed, trials.features)
    held_out = active_nodes["held_out"].to_numpy(np.int32)[trees.roots]
    reindexed_trials = trials._replace(
        nodes=active_nodes.index.get_indexer(trials.nodes)
    )

    num_tasks = min(
        math.ceil(train.lot_count * len(trees.roots) / _MIN_DESCENTS_PER_TASK),
        train.partitions,
    )
    bin_counts = train.lots.coalesce(num_tasks).mapInArrow(
        lambda batches: count_bins(batches, trees, held_out, reindexed_trials),
        BIN_COUNTS_SCHEMA,
    )
    num_cells = int(binning.widths[trials.features].sum())
    splits = (
        best_splits(bin_counts, settings.min_leaf_rows, num_cells, num_tasks)
        .toArrow()
        .to_pandas()
    )
    return splits.set_index(active_nodes.index[splits["node"]])


class FeatureSampler:
    """Deterministically samples `size` of the usable features per draw, based on hashes of the node and the draw."""

    def __init__(self, usable_features: np.ndarray, size: int, seed: int):
        self._shuffled = usable_features[random_bits(seed, usable_features).argsort()]
        self._seed = seed
        self.size = min(size, len(usable_features))
        self.count = (
            1
            if self.size == len(usable_features)
            else 1 + math.ceil(len(usable_features) / self.size)
        )

    def trials(
        self, nodes: pd.DataFrame, start_draws: np.ndarray, draw_counts: np.ndarray
    ) -> SplitCandidates:
        """Return candidate features by node index for `draw_counts` draws, beginning at `start_draws`.

        Draw 0 is sampled with Floyd's algorithm. Later draws cycle once through all features from a random offset.
        """
        node_idx = np.repeat(np.arange(len(nodes)), draw_counts)
        draw = (
            start_draws[node_idx]
            + np.arange(len(node_idx))
            - (np.cumsum(draw_counts) - draw_counts)[node_idx]
        )
        node_keys = [
            nodes[name].to_numpy()[node_idx] for name in (*TREE_KEYS, "node_no")
        ]
        num_features = len(self._shuffled)

        def sample_index(max_idx: int) -> np.ndarray:
            return (
                random_bits(self._seed, *node_keys, max_idx) % (max_idx + 1)
            ).astype(np.int64)[:, None]

        sample = np.empty((len(node_idx), 0), np.int64)
        for max_idx in range(num_features - self.size, num_features):
            idx = sample_index(max_idx)
            sample = np.hstack(
                [
                    sample,
                    np.where((sample == idx).any(axis=1, keepdims=True), max_idx, idx),
                ]
            )
        offsets = (draw[:, None] - 1) * self.size + np.arange(self.size)
        positions = np.where(
            offsets < 0, sample, (sample_index(num_features) + offsets) % num_features
        )
        draw_idx, slot = np.nonzero(offsets < num_features)
        return SplitCandidates(
            nodes.index.to_numpy()[node_idx[draw_idx]],
            self._shuffled[positions[draw_idx, slot]],
            draw[draw_idx],
        )


def _apply_splits(nodes: pd.DataFrame, split_results: pd.DataFrame) -> pd.DataFrame:
    """Apply one pass's splits, indexed by node position, and add two child leaves to each split node."""
    nodes = nodes.copy()
    nodes.loc[split_results.index, list(COUNTS)] = split_results[list(COUNTS)]
    splits = split_results.dropna(subset="gain").rename(
        columns={"feature": "feature_no", "bin": "last_left_bin"}
    )
    for name in LEAF_DEFAULTS:
        nodes.loc[splits.index, name] = splits[name].astype(nodes[name].dtype)

    parents = nodes.loc[splits.index].assign(**LEAF_DEFAULTS, drawn=0)
    left = {
        count_col: splits[f"left_{count_col}"].astype(np.int64) for count_col in COUNTS
    }
    right = {count_col: parents[count_col] - left[count_col] for count_col in COUNTS}
    children = [
        parents.assign(node_no=2 * parents["node_no"] + i, **counts)
        for i, counts in enumerate((left, right))
    ]
    return pd.concat([nodes, *children]).sort_values(
        [*TREE_KEYS, "node_no"], ignore_index=True
    )


@dataclass(eq=False)
class RandomForest(Stage, Estimator):
    """Binary classifier for a 0/1 `label`. `features` are numeric column names or the features of a `MatrixModel`.

    Training is deterministic for the same data and settings, regardless of row order or partitioning.
    """

    features: Sequence[str | Feature]
    label: str
    settings: ForestSettings = ForestSettings()

    def _fit(self, rows: DataFrame) -> ForestModel:
        require_columns(rows, [self.label])
        space = FeatureSpace.learn(
            rows.where(column(self.label).isNotNull()),
            self.features,
            self.settings.max_bins,
        )
        return grow_forest(TrainingSet.of(rows, space, self.label), self.settings)
