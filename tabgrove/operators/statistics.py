"""Grouped statistics and value frequencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    when,
)

from tabgrove.functions.columns import (
    column,
    columns,
    quote_identifier,
    require_columns,
)
from tabgrove.functions.missing import present
from tabgrove.operators.lookup import membership_flag
from tabgrove.operators.quantiles import group_medians
from tabgrove.operators.relational import (
    SPLIT,
    TEST,
    TRAIN,
    coalesce_partitions,
    rows_of_split,
    tagged_union,
)
from tabgrove.operators.sketches import DEFAULT_RANK_ERROR, sketch_accuracy
from tabgrove.sources.scratch import materialize


def drop_null_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any key column."""
    return (
        df.dropna(subset=[quote_identifier(key) for key in key_cols])
        if key_cols
        else df
    )


def group_means(
    df: DataFrame, aliases: Mapping[str, str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-group means, ignoring nulls and NaN. `aliases` maps each input column to its output name."""
    require_columns(df, [*aliases, *group_cols])
    return df.groupBy(columns(group_cols)).agg(
        *(avg(present(df, src)).alias(dst) for src, dst in aliases.items())
    )


def approx_group_medians(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    output_col: str,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Approximate each group's median without sorting. Its rank is off by at most `rank_error` times the group size."""
    require_columns(df, [value_col, *group_cols])
    median = percentile_approx(
        present(df, value_col).cast("double"), 0.5, sketch_accuracy(rank_error)
    )
    return (
        coalesce_partitions(df)
        .groupBy(columns(group_cols))
        .agg(median.alias(output_col))
    )


def describe_groups(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's `row_count` and the count, mean and exact median of `value_col`."""
    valid_df = drop_null_keys(df, group_cols)
    value = present(df, value_col)
    stats_df = valid_df.groupBy(columns(group_cols)).agg(
        count("*").alias("row_count"),
        count(value).alias(f"{value_col}_count"),
        avg(value).alias(f"mean_{value_col}"),
    )
    return stats_df.join(
        group_medians(valid_df, value_col, group_cols, f"median_{value_col}"),
        list(group_cols),
        "left",
    )


def pivot_medians(
    df: DataFrame,
    value_col: str,
    index_col: str,
    pivot_col: str,
    aliases: Mapping[object, str],
) -> DataFrame:
    """A cross table of exact medians: a row per value of `down`, and a column per listed value of `across`."""
    stats_df = describe_groups(df, value_col, [index_col, pivot_col])
    pivot_df = (
        stats_df.groupBy(column(index_col))
        .pivot(quote_identifier(pivot_col), list(aliases))
        .agg(F.max(column(f"median_{value_col}")))
    )
    return pivot_df.toDF(index_col, *aliases.values())


def unpivot_as_strings(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast `cols` to strings and unpivot them into (keep, column_name, category) rows, preserving nulls."""
    require_columns(df, [*keep, *cols])
    strings_df = df.select(
        *columns(keep), *(column(name).cast("string") for name in cols)
    )
    return strings_df.unpivot(columns(keep), columns(cols), "column_name", "category")


def _most_frequent(value: Column, frequency: Column) -> Column:
    return min_by(value, struct(-frequency, value))


def group_modes(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the most frequent non-null value per group, breaking ties by the smallest value.

    Values are counted with a shuffle first, because Spark's `mode` keeps all distinct values of a group in one task.
    """
    require_columns(df, [value_col, *group_cols])
    values_df = df.select(
        *columns(group_cols), present(df, value_col).alias("_value")
    ).filter("_value IS NOT NULL")
    counts_df = values_df.groupBy(*columns(group_cols), "_value").agg(
        count("*").alias("_rows")
    )
    return modes_from_counts(counts_df, group_cols, output_col)


def modes_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute `group_modes` from `_rows` counts pre-aggregated by group and `_value`."""
    return counts_df.groupBy(columns(group_cols)).agg(
        _most_frequent(col("_value"), col("_rows")).alias(output_col)
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return (column_name, category, frequency, is_mode) for each column's distinct non-null values, in one scan."""
    values_df = unpivot_as_strings(df, cols).filter("category IS NOT NULL")
    counts_df = materialize(
        values_df.groupBy("column_name", "category").agg(count("*").alias("frequency"))
    )
    column_name = col("column_name")
    category = col("category")
    modes = [
        F.min(when(column_name == name, struct(-col("frequency"), category)))[
            "category"
        ]
        for name in cols
    ]
    mode_by_column = counts_df.agg(
        map_from_arrays(lit(list(cols)), array(*modes))
    ).scalar()
    return counts_df.withColumn("is_mode", category == mode_by_column[column_name])


def unseen_values(
    df: DataFrame, reference_df: DataFrame, cols: Sequence[str], key_col: str
) -> DataFrame:
    """Find each column's non-null values absent from `reference_df`, with their distinct key count and minimum key."""
    values_df = unpivot_as_strings(df, cols, keep=[key_col]).filter(
        "category IS NOT NULL"
    )
    join_keys = ["column_name", "category"]
    return (
        membership_flag(
            values_df, unpivot_as_strings(reference_df, cols), join_keys, "is_known"
        )
        .filter("is_known = 0")
        .groupBy(join_keys)
        .agg(
            count_distinct(column(key_col)).alias("key_count"),
            F.min(column(key_col)).alias("first_key"),
        )
    )


def count_missing(df: DataFrame, cols: Sequence[str], output_col: str) -> DataFrame:
    """Count nulls per split and column as (split, row_count, column_name, output_col) rows, including empty splits."""
    require_columns(df, [SPLIT, *cols])
    count_exprs = [
        count("*").alias("row_count"),
        *(count_if(column(name).isNull()).alias(name) for name in cols),
    ]
    counts_df = tagged_union(
        {split: rows_of_split(df, split).agg(*count_exprs) for split in (TRAIN, TEST)}
    )
    return counts_df.unpivot(
        [SPLIT, "row_count"], columns(cols), "column_name", output_col
    )
