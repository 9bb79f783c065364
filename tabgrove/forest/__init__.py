"""Random forest for binary (0/1) labels, trained level by level with Spark aggregations (Panda et al., PLANET, 2009).

MLlib's forest does not expose each tree's bootstrap sample, so it has no out-of-bag score. It also rejects nulls,
cannot add trees to an existing model, and produces different trees when the partitioning changes. This implementation
derives bootstrap samples from row content hashes, which addresses these limitations and lets the forests for multiple
folds share each pass over the data.

Rows with the same label and feature bins are indistinguishable to a tree, so they are pre-aggregated into counts.
Training cost then scales with the number of distinct binned rows, which plateaus as the table grows.
"""

from tabgrove.forest.model import ForestModel
from tabgrove.forest.settings import ForestSettings
from tabgrove.forest.space import FeatureSpace
from tabgrove.forest.training import (
    RandomForest,
    grow_forest,
    grow_without_folds,
    trees_per_pass,
)
from tabgrove.forest.training_set import TrainingSet

__all__ = [
    "FeatureSpace",
    "ForestModel",
    "ForestSettings",
    "RandomForest",
    "TrainingSet",
    "grow_forest",
    "grow_without_folds",
    "trees_per_pass",
]
