"""Running totals and ranks within groups of any size.

A window partitioned by group sorts each group in a single task, so it is used only for small groups. Large groups are
range-partitioned into slices. A window runs within each slice, and the totals of preceding slices are added as
offsets from a table with one row per group and slice.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct, xxhash64

from tabgrove.functions.columns import column, columns, quote_identifier
from tabgrove.operators.bins import with_bins
from tabgrove.operators.lookup import Lookup
from tabgrove.session import get_broadcast_threshold, get_shuffle_partitions
from tabgrove.sources.scratch import materialize, materialize_measured

SLICE = "_slice"

# Slices are hash-partitioned across tasks, so many are needed per task to balance the load.
SLICES_PER_TASK = 32

# Tables up to this row count use a single slice, provided they also fit within the broadcast threshold.
SINGLE_SLICE_ROWS = 100_000
_ROW_BYTES = 100

_MAX_SLICES = 2**16
_PROBES_PER_SLICE = 8

# A group is considered large if it would fill at least this many slices.
_LARGE_GROUP_SLICES = 8


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weights: Sequence[str],
    descending: bool = False,
    wanted: Column | None = None,
) -> DataFrame:
    """Add `running_<name>` (inclusive cumulative sum) and `total_<name>` (group total) for each weight column.

    Rows are ordered by the numeric column `value`, which must be non-missing and unique within each group, so
    aggregate ties first. `wanted` is an optional row filter; see `totals_over_slices`.
    """
    sort_key = -column(value) if descending else column(value)

    def assign_slices(df: DataFrame, samples: list[float]) -> DataFrame:
        boundaries = sorted(set(samples))[1:-1:_PROBES_PER_SLICE]
        return with_bins(df, {SLICE: (sort_key, boundaries)}, right_closed=False)

    return _skew_aware_totals(
        rows,
        group_cols,
        [sort_key],
        weights,
        wanted,
        sort_key.cast("double"),
        assign_slices,
    )


def with_rank(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], output: str
) -> DataFrame:
    """Add a one-based row number within each group. `order` may use any data types but must not have ties."""

    def assign_slices(df: DataFrame, _samples: list) -> DataFrame:
        # Spark resamples range boundaries on every execution. Materialize so that all consumers see the same ones.
        return materialize(
            df.repartitionByRange(*columns(group_cols), *order).withColumn(
                SLICE, spark_partition_id()
            )
        )

    ranked = _skew_aware_totals(
        rows.withColumn("_row", lit(1)),
        group_cols,
        order,
        ["_row"],
        None,
        lit(0),
        assign_slices,
    )
    return ranked.select(*columns(rows.columns), col("running__row").alias(output))


def totals_over_slices(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    weights: Sequence[str],
    wanted: Column | None = None,
) -> DataFrame:
    """Compute `running_totals` for rows whose `SLICE` number is non-decreasing along `order` within each group.

    `wanted` is a predicate on the group columns, the weights and their totals. If it holds for a row, it must also
    hold for that row's slice aggregated into one row. Non-matching slices are pruned before the shuffle and sort, so
    finding a few positions in a group costs little more than a scan.
    """
    keys = columns([SLICE, *group_cols])
    slice_sums = sliced.groupBy(keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in weights)
    )
    slice_totals = _window_totals(
        slice_sums, group_cols, [col(SLICE)], weights, wanted
    ).select(
        struct(*keys).alias("_part"),
        *(expr(f"running_{name} - {name} AS _before_{name}") for name in weights),
        *(f"total_{name}" for name in weights),
    )
    lookup = Lookup.of_unique(slice_totals, ["_part"])
    offsets = lookup.table.hint(lookup.join_strategy(sliced.sparkSession))
    # Struct comparison is null-safe per field, so null keys are treated as a regular group.
    join_condition = struct(*keys) == col("_part")

    pruned = (
        sliced if wanted is None else sliced.join(offsets, join_condition, "left_semi")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        pruned.withColumns(
            {f"running_{name}": F.sum(name).over(running_window) for name in weights}
        )
        .join(offsets, join_condition)
        .selectExpr(
            *(quote_identifier(name) for name in sliced.columns if name != SLICE),
            *(f"running_{name} + _before_{name} AS running_{name}" for name in weights),
            *(f"total_{name}" for name in weights),
        )
    )
    return totals if wanted is None else totals.filter(wanted)


def _skew_aware_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    weights: Sequence[str],
    wanted: Column | None,
    sample_expr: Column,
    assign_slices: Callable[[DataFrame, list], DataFrame],
) -> DataFrame:
    """Compute running totals with a plain window for small groups and per-slice windows for large ones.

    `assign_slices` adds `SLICE` to the rows of the large groups, given sampled values of `sample_expr`.
    """
    spark = rows.sparkSession
    df, (count,) = materialize_measured(rows, F.count("*"))
    if count <= SINGLE_SLICE_ROWS and count * _ROW_BYTES <= get_broadcast_threshold(
        spark
    ):
        return _window_totals(df.coalesce(1), group_cols, order, weights, wanted)

    # As in Spark's range partitioner, sampling affects only how work is distributed, never the result.
    n_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICES)
    group_hash = xxhash64(lit(0), *columns(group_cols))
    samples = (
        df.sample(min(1.0, _PROBES_PER_SLICE * n_slices / max(count, 1)), seed=0)
        .select(group_hash, sample_expr)
        .collect()
    )
    group_sizes = Counter(key for key, _ in samples)
    large_groups = {
        key
        for key, size in group_sizes.items()
        if size * n_slices >= _LARGE_GROUP_SLICES * len(samples)
    }
    if not large_groups:
        return _window_totals(df, group_cols, order, weights, wanted)

    is_large = group_hash.isin(sorted(large_groups))
    sliced = assign_slices(
        df.filter(is_large), [value for key, value in samples if key in large_groups]
    )
    small_group_totals = _window_totals(
        df.filter(~is_large), group_cols, order, weights, wanted
    )
    return totals_over_slices(sliced, group_cols, order, weights, wanted).unionByName(
        small_group_totals
    )


def _window_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    weights: Sequence[str],
    wanted: Column | None,
) -> DataFrame:
    """Compute running totals with a plain window, for groups that are known to be small."""
    window = Window.partitionBy(*(columns(group_cols) or [lit(0)])).orderBy(*order)
    running_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    totals = rows.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in weights
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in weights),
    )
    return totals if wanted is None else totals.filter(wanted)
