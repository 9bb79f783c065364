"""Random forest hyperparameters."""

import math
from dataclasses import dataclass

# The trees are serialized to every task, so their size limits are enforced before training.
MAX_NODES = 2**24
MAX_TREES = 2**17
MAX_BINS = 254


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters that control forest size and tree growth.

    `min_leaf_rows` counts distinct sampled rows. A numeric column gets up to `max_bins - 1` split thresholds, which is
    lossless if it has no more distinct values than that. Each node samples `features_per_split` features from those
    frequent enough to fill a leaf, and resamples if none of them yields a valid split.
    """

    trees: int = 1750
    max_depth: int = 7
    min_leaf_rows: int = 6
    features_per_split: int | None = None
    max_bins: int = 64
    seed: int = 1234

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.max_depth, self.min_leaf_rows, self.features_tried(1))
            < 1
        ):
            raise ValueError(f"Counts and depth must be at least 1: {self}")
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(
                f"max_bins must be from 2 to {MAX_BINS}, not {self.max_bins}"
            )
        if self.trees > MAX_TREES or self.trees * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"{self.trees} trees of depth {self.max_depth} are too large to send to every task"
            )

    def features_tried(self, feature_count: int) -> int:
        """Return the number of features to evaluate per split. Defaults to floor(sqrt(`feature_count`))."""
        subset_size = (
            math.isqrt(feature_count)
            if self.features_per_split is None
            else self.features_per_split
        )
        return min(subset_size, feature_count)
