"""Approximate binning and category counts, using fixed-size sketches to avoid shuffling rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
)

from tabgrove.functions.columns import column, require_columns
from tabgrove.functions.missing import present
from tabgrove.operators.relational import coalesce_partitions, small_table

DEFAULT_RANK_ERROR = 0.001

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def sketch_accuracy(rank_error: float) -> int:
    """Return the `accuracy` that keeps `percentile_approx` well within the given relative rank error."""
    if not 0 < rank_error < 1:
        raise ValueError(f"The rank error must lie between 0 and 1, not {rank_error}")
    return math.ceil(4 / rank_error)


def approx_bins(
    df: DataFrame, bins: Mapping[str, int], rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Compute approximately equal-frequency, right-closed bins for each column, with exact counts per bin.

    The first pass estimates the edges and the second counts the values in each bin. The last edge is the exact maximum.
    """
    require_columns(df, bins)
    accuracy = sketch_accuracy(rank_error)
    values = {name: present(df, name).cast("double") for name in bins}
    edges_row = (
        coalesce_partitions(df)
        .agg(
            *(
                percentile_approx(
                    values[name],
                    [i / num_bins for i in range(1, num_bins + 1)],
                    accuracy,
                )
                for name, num_bins in bins.items()
            )
        )
        .first()
    )

    bin_structs = []
    for (name, value), edges in zip(values.items(), edges_row):
        cumulative_counts = [lit(0), *(count_if(value <= edge) for edge in edges or ())]
        bin_structs += [
            struct(
                lit(name).alias("column_name"),
                lit(bin_no).alias("bin_no"),
                lit(edge).alias("upper_edge"),
                (cumulative_counts[bin_no + 1] - cumulative_counts[bin_no]).alias(
                    "row_count"
                ),
                count(value).alias("value_count"),
            )
            for bin_no, edge in enumerate(edges or ())
        ]
    if not bin_structs:
        schema = "column_name string, bin_no int, upper_edge double, row_count bigint, value_count bigint"
        return small_table(df.sparkSession, [], schema)
    return df.agg(array(*bin_structs).alias("cells")).select(inline("cells"))


def approx_category_counts(
    df: DataFrame, cols: Sequence[str], frequency_error: float = 0.001
) -> DataFrame:
    """Compute each column's exact non-null count, approximate distinct count and approximate mode.

    Frequencies are off by at most `frequency_error` times the non-null count. If no frequency exceeds that bound,
    any value is an acceptable estimate of the mode, and the smallest is reported with a frequency of 1.
    """
    require_columns(df, cols)
    max_items_tracked = math.ceil(10 / frequency_error)
    stats_structs = []
    for name in cols:
        value = column(name).cast("string")
        # The sketch counts null as a value, so fetch the top two in case the first is null.
        top_items = call_function("approx_top_k", value, lit(2), lit(max_items_tracked))
        top_item = get(F.filter(top_items, lambda entry: entry["item"].isNotNull()), 0)
        stats_structs.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("value_count"),
                (
                    hll_sketch_estimate(hll_sketch_agg(value, _DISTINCT_SKETCH_BITS))
                    + least(count_if(value == ""), lit(1))
                ).alias("distinct_count"),
                coalesce(top_item["item"], F.min(value)).alias("top_category"),
                coalesce(top_item["count"], least(count(value), lit(1))).alias(
                    "top_frequency"
                ),
            )
        )
    return (
        coalesce_partitions(df)
        .agg(array(*stats_structs).alias("cells"))
        .select(inline("cells"))
    )
