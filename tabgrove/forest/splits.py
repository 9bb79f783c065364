"""Candidate split thresholds and best-split selection."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tabgrove.forest.kernels import MISSING_BIN
from tabgrove.functions.columns import column
from tabgrove.operators.bins import with_bins
from tabgrove.operators.ordered import running_totals
from tabgrove.operators.quantiles import unpivot_numeric
from tabgrove.sources.scratch import materialize

BIN_COUNTS_SCHEMA = "node int, draw int, feature int, bin int, rows bigint, negatives bigint, positives bigint"

COUNTS = ("rows", "negatives", "positives")
_CELL = ("node", "draw", "feature", "bin")

# Per-task limits on the partial count rows to aggregate and on the histogram cells to search for splits.
_COUNTS_PER_TASK = 2**20
_CELLS_PER_TASK = 2**16


def candidate_thresholds(
    rows: DataFrame, col_names: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Return up to `max_bins - 1` thresholds per column, each the midpoint of two adjacent distinct values.

    Initial bin edges are placed on both sides of every quantile, computed over both rows and distinct values. The two
    adjacent bins with the fewest rows are then merged until `max_bins` remain, so a frequent value keeps its own bin
    and the other values share the rest. No sampling is used, so the result is independent of partitioning. Values are
    cast to single precision, which merges those that differ only by rounding error.
    """
    if not col_names:
        return {}
    values_df = unpivot_numeric(
        rows.select([column(name).cast("float") for name in col_names]), col_names
    )
    finite_groups = values_df.filter(F.abs("value") < math.inf).groupBy(
        "column_name", "value"
    )
    counts_df = materialize(
        finite_groups.agg(count("*").alias("rows"), lit(1).alias("levels"))
    )

    def quantile_boundary_sql(weight_col: str) -> str:
        exclusive_sum = f"(running_{weight_col} - {weight_col})"
        inclusive_sum = f"running_{weight_col}"
        return f"{exclusive_sum} * {max_bins} DIV total_{weight_col} < {inclusive_sum} * {max_bins} DIV total_{weight_col}"

    is_boundary = expr(
        f"{quantile_boundary_sql('rows')} OR {quantile_boundary_sql('levels')}"
    )
    boundaries_df = running_totals(
        counts_df, ["column_name"], "value", ["rows", "levels"], wanted=is_boundary
    )
    edges = {name: [] for name in col_names}
    for name, value in sorted(boundaries_df.select("column_name", "value").collect()):
        edges[name] += [value, math.nextafter(value, math.inf)]

    value_exprs = {
        name: when(col("column_name") == name, col("value")) for name in col_names
    }
    bin_specs = {
        f"piece_{i}": (value_exprs[name], edges[name])
        for i, name in enumerate(col_names)
    }
    bin_groups = with_bins(counts_df, bin_specs, right_closed=False).groupBy(
        "column_name", coalesce(*bin_specs)
    )
    bins_by_col = {name: [] for name in col_names}
    for name, _, *bin_stats in sorted(
        bin_groups.agg(F.min("value"), F.max("value"), F.sum("rows")).collect()
    ):
        bins_by_col[name].append(bin_stats)
    return {
        name: _merge_bin_edges(bins, max_bins) for name, bins in bins_by_col.items()
    }


def _merge_bin_edges(bins: list[Sequence], max_bins: int) -> list[float]:
    """Merge sorted (min, max, row count) `bins` in place down to `max_bins` and return the midpoints between them."""
    while len(bins) > max_bins:
        pair_sizes = [left + right for (_, _, left), (_, _, right) in pairwise(bins)]
        idx = pair_sizes.index(min(pair_sizes))
        bins[idx : idx + 2] = [(bins[idx][0], bins[idx + 1][1], pair_sizes[idx])]
    return [(low + high) / 2 for (_, low, _), (high, _, _) in pairwise(bins)]


_BEST_SPLITS = """
WITH cells AS (
    SELECT node, draw, feature, bin, sum(rows) AS rows, sum(negatives) AS negatives, sum(positives) AS positives
    FROM {bin_counts} GROUP BY node, draw, feature, bin
),
sums AS (
    SELECT node, draw, feature, bin,
        sum(rows) OVER whole AS all_rows,
        sum(negatives) OVER whole AS all_negatives,
        sum(positives) OVER whole AS all_positives,
        sum(rows) OVER up_to AS low_rows,
        sum(negatives) OVER up_to AS low_negatives,
        sum(positives) OVER up_to AS low_positives,
        sum(IF(bin = {missing_bin}, rows, 0)) OVER up_to AS missing_rows,
        sum(IF(bin = {missing_bin}, negatives, 0)) OVER up_to AS missing_negatives,
        sum(IF(bin = {missing_bin}, positives, 0)) OVER up_to AS missing_positives
    FROM cells
    WINDOW up_to AS (PARTITION BY node, draw, feature ORDER BY bin ROWS UNBOUNDED PRECEDING),
        whole AS (
            PARTITION BY node, draw, feature ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        )
),
candidates AS (
    SELECT *,
        low_rows - IF(missing_right, missing_rows, 0) AS left_rows,
        low_negatives - IF(missing_right, missing_negatives, 0) AS left_negatives,
        low_positives - IF(missing_right, missing_positives, 0) AS left_positives
    FROM sums
    LATERAL VIEW explode(IF(missing_rows > 0, array(false, true), array(2 * low_rows < all_rows))) AS missing_right
),
gains AS (
    SELECT *,
        left_negatives + left_positives AS left_weight,
        all_negatives + all_positives - left_weight AS right_weight,
        try_divide(left_positives, left_weight) - try_divide(all_positives - left_positives, right_weight) AS gap,
        2D * left_weight * right_weight / (left_weight + right_weight) * power(gap, 2) AS gain
    FROM candidates
),
chosen AS (
    SELECT node, max(all_rows) AS rows, max(all_negatives) AS negatives, max(all_positives) AS positives,
        max(struct(-draw, gain, feature, bin, missing_right, left_rows, left_negatives, left_positives)) FILTER (
            WHERE bin <> {missing_bin} AND low_rows < all_rows AND gain > 0
                AND least(left_rows, all_rows - left_rows) >= {min_leaf_rows}
        ) AS best
    FROM gains GROUP BY node
)
SELECT node, rows, negatives, positives, best.* FROM chosen
"""


def best_splits(
    bin_counts: DataFrame, min_leaf_rows: int, cells: int, map_tasks: int
) -> DataFrame:
    """Return each node's class weights and its split with the highest Gini gain (null if no split is valid).

    The split comes from the node's first feature draw that yields a valid one. Rows with a missing value are evaluated
    on both sides. If a node has no such rows in training, missing values default to its larger child.

    Each of the `map_tasks` emits up to `cells` partial counts. If that would overload the split selection tasks, the
    counts are pre-aggregated by histogram cell across as many tasks as needed.
    """
    selection_tasks = math.ceil(cells / _CELLS_PER_TASK)
    agg_tasks = math.ceil(cells * map_tasks / _COUNTS_PER_TASK)
    if agg_tasks > selection_tasks:
        sum_exprs = (F.sum(name).alias(name) for name in COUNTS)
        bin_counts = (
            bin_counts.repartition(agg_tasks, *_CELL).groupBy(*_CELL).agg(*sum_exprs)
        )
    return bin_counts.sparkSession.sql(
        _BEST_SPLITS,
        bin_counts=bin_counts.repartition(selection_tasks, "node"),
        missing_bin=MISSING_BIN,
        min_leaf_rows=min_leaf_rows,
    )
