"""Exact quantiles with linear interpolation, for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module instead counts rows per value,
sums the counts per slice of the value range, and sorts only the slices that contain a requested position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
)

from tabgrove.functions.columns import columns, require_columns
from tabgrove.functions.missing import present
from tabgrove.operators.ordered import running_totals


def unpivot_numeric(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into (column_name, value) rows, dropping nulls and NaN."""
    require_columns(df, col_names)
    numeric_df = df.select(
        [present(df, name).cast("double").alias(name) for name in col_names]
    )
    return numeric_df.unpivot([], columns(col_names), "column_name", "value").filter(
        col("value").isNotNull()
    )


def group_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    steps: Column,
    parts: Column,
) -> DataFrame:
    """Return a (group_cols, step, quantile) row for each fraction `step / parts`, where `steps` is an integer array.

    Nulls and NaN are ignored. Positions use integer arithmetic, so a quantile that falls on a data point returns
    exactly that value.
    """
    require_columns(df, [value_col, *group_cols])
    counts = (
        df.select(
            *columns(group_cols), present(df, value_col).cast("double").alias("_value")
        )
        .filter("_value IS NOT NULL")
        .groupBy(*columns(group_cols), "_value")
        .agg(F.count("*").alias("_rows"))
    )
    return quantiles_from_counts(counts, group_cols, steps, parts)


def quantiles_from_counts(
    counts: DataFrame, group_cols: Sequence[str], steps: Column, parts: Column
) -> DataFrame:
    """Compute `group_quantiles` from pre-aggregated row counts (`_rows`) per group and distinct `_value`."""
    # A value is needed only if a multiple of (total - 1) / parts is less than one position away from its rows.
    index_range = expr("greatest(total__rows - 1, 1)")
    is_near_quantile = (
        pmod(col("running__rows") * parts - 1, index_range) < (col("_rows") + 1) * parts
    )
    positions = (
        running_totals(counts, group_cols, "_value", ["_rows"], wanted=is_near_quantile)
        .select("*", parts.alias("_parts"), explode(steps).alias("step"))
        .selectExpr(
            "*",
            "step * (total__rows - 1) DIV _parts AS _below",
            "(step * (total__rows - 1) + _parts - 1) DIV _parts AS _above",
        )
        .filter("_below < running__rows AND _above >= running__rows - _rows")
    )
    bounds = positions.groupBy(*columns(group_cols), "step").agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        expr("max((step * (total__rows - 1) - _below * _parts) / _parts) AS _share"),
    )
    interpolated = expr("IF(_low = _high, _low, _low * (1 - _share) + _high * _share)")
    return bounds.select(*columns(group_cols), "step", interpolated.alias("quantile"))


def group_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the median of each group with non-missing values, averaging the middle two for even counts."""
    medians = group_quantiles(df, value_col, group_cols, steps=lit([1]), parts=lit(2))
    return medians.drop("step").withColumnRenamed("quantile", output_col)


def quantile_edges(df: DataFrame, bins: Mapping[str, int]) -> dict[str, list[float]]:
    """Return the `bins[name] + 1` equal-frequency bin edges for each column, or an empty list if it has no values."""
    num_bins = bin_count(bins)
    quantiles = group_quantiles(
        unpivot_numeric(df, list(bins)),
        "value",
        ["column_name"],
        sequence(lit(0), num_bins),
        num_bins,
    )
    edges = {name: [] for name in bins}
    for name, _, edge in sorted(quantiles.collect()):
        edges[name].append(edge)
    return edges


def bin_count(bins: Mapping[str, int]) -> Column:
    """Look up the requested number of bins by `column_name` in the output of `unpivot_numeric`."""
    if any(count < 1 for count in bins.values()):
        raise ValueError(f"Every column needs at least one bin: {dict(bins)}")
    return map_from_arrays(lit(list(bins)), lit(list(bins.values())))[
        col("column_name")
    ]
