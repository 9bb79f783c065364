"""Convert a node table into the flat arrays used by executor tasks."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from tabgrove.forest import kernels

cloudpickle.register_pickle_by_value(kernels)

# Sentinels for a leaf's feature number and for the held-out fold of a forest trained on all rows.
LEAF = -1
NO_FOLD = 0

# Key columns that identify a tree, and default split values for leaf nodes.
TREE_KEYS = ["held_out", "tree_no"]
LEAF_DEFAULTS = {
    "feature_no": LEAF,
    "last_left_bin": 0,
    "missing_right": False,
    "gain": 0.0,
}


def build_trees(
    nodes: pd.DataFrame,
    binning: kernels.Binning,
    seed: int,
    candidate_features: Sequence[int] = (0,),
) -> kernels.Trees:
    """Build flat tree arrays from nodes sorted by tree and node number, where node n has children 2n and 2n + 1.

    Tasks will bin the features used by existing splits, plus `candidate_features`.
    """
    node_no = nodes["node_no"].to_numpy(np.int64)
    feature = nodes["feature_no"].to_numpy(np.int64)
    is_leaf = feature == LEAF
    roots = np.flatnonzero(node_no == 1)
    node_keys = (np.cumsum(node_no == 1) << 32) + node_no
    required_features = np.union1d(feature[~is_leaf], candidate_features)
    return kernels.Trees(
        roots=roots,
        salts=kernels.random_bits(
            seed, *(nodes[name].to_numpy()[roots] for name in TREE_KEYS)
        )
        | 1,
        features=required_features,
        binning=kernels.Binning(*(values[required_features] for values in binning)),
        bin_column=np.searchsorted(required_features, feature)
        + len(required_features) * nodes["missing_right"].to_numpy(np.int64),
        last_left_bin=np.where(
            is_leaf, kernels.ABOVE_ALL_BINS, nodes["last_left_bin"]
        ).astype(np.uint8),
        left=np.where(
            is_leaf,
            np.arange(len(nodes)),
            np.searchsorted(node_keys, node_keys + node_no),
        ),
        depth=int(node_no.max()).bit_length() - 1,
    )
