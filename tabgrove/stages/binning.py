"""Equal-frequency binning based on exact, interpolated quantiles."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit

from tabgrove.errors import DuplicateEdgesError
from tabgrove.functions.columns import column, require_columns
from tabgrove.operators.bins import with_bins
from tabgrove.operators.quantiles import quantile_edges
from tabgrove.stages.base import Stage

# `QuantileBinner` drops bins that are no wider than this.
MIN_BIN_WIDTH = 1e-8


@dataclass(eq=False)
class BinningModel(Stage, Model):
    """Writes each column's zero-based bin index to `<column><suffix>`.

    Out-of-range values fall into the first or last bin. The index is null for null, NaN and columns without edges.
    """

    edges: dict[str, list[float]]
    right_closed: bool
    suffix: str

    def bounds(self, name: str) -> tuple[Column, Column]:
        """Return the lower and upper edges of a transformed row's bin."""
        edges = lit(self.edges[name]).cast("array<double>")
        bin_index = column(name + self.suffix)
        return get(edges, bin_index), get(edges, bin_index + 1)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.edges)
        bin_specs = {
            name + self.suffix: (column(name) if edges else lit(None), edges[1:-1])
            for name, edges in self.edges.items()
        }
        return with_bins(df, bin_specs, self.right_closed)


@dataclass(eq=False)
class QuantileCut(Stage, Estimator):
    """Fits exactly `bins[column]` right-closed bins per column. Raises `DuplicateEdgesError` on duplicate edges."""

    bins: dict[str, int]
    suffix: str = "_bin"

    def _fit(self, df: DataFrame) -> BinningModel:
        edges_by_column = quantile_edges(df, self.bins)
        for name, edges in edges_by_column.items():
            if len(set(edges)) < len(edges):
                raise DuplicateEdgesError(name, edges)
        return BinningModel(edges_by_column, right_closed=True, suffix=self.suffix)


@dataclass(eq=False)
class QuantileBinner(Stage, Estimator):
    """Fits up to `bins[column]` left-closed bins per column, dropping near-zero-width bins caused by ties."""

    bins: dict[str, int]
    suffix: str = "_bin"

    def _fit(self, df: DataFrame) -> BinningModel:
        edges_by_column = {
            name: edges[:1]
            + [high for low, high in pairwise(edges) if high - low > MIN_BIN_WIDTH]
            for name, edges in quantile_edges(df, self.bins).items()
        }
        return BinningModel(edges_by_column, right_closed=False, suffix=self.suffix)
