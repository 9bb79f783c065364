"""Aggregation of predictions and feature importances across fold models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tabgrove.functions.columns import column, columns, require_columns
from tabgrove.functions.missing import present
from tabgrove.functions.numeric import exact_mean
from tabgrove.operators.folds import FOLD
from tabgrove.operators.ordered import with_rank


def average_votes(
    predictions: DataFrame, key_col: str, probability_col: str
) -> DataFrame:
    """Return the number of contributing folds (`fold_count`) and their unweighted mean `probability` for each key.

    Predictions are deduplicated and averaged within each fold first, so duplicate rows have no effect and a retried
    fold gets no extra weight. The result is exactly the same for any row order.
    """
    require_columns(predictions, [key_col, FOLD, probability_col])
    return (
        predictions.select(
            column(key_col), FOLD, present(predictions, probability_col).alias("vote")
        )
        .distinct()
        .groupBy(column(key_col), FOLD)
        .agg(exact_mean(col("vote")).alias("vote"))
        .groupBy(column(key_col))
        .agg(
            count("vote").cast("int").alias("fold_count"),
            exact_mean(col("vote")).alias("probability"),
        )
    )


def unpivot_folds(
    df: DataFrame, keys: Sequence[str], fold_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Unpivot to (keys, fold, output_col) rows, dropping missing values. Folds are numbered from 1 in list order."""
    require_columns(df, [*keys, *fold_cols])
    fold_ids = [str(i) for i in range(1, len(fold_cols) + 1)]
    wide_df = df.select(
        *columns(keys),
        *(present(df, name).alias(fold) for name, fold in zip(fold_cols, fold_ids)),
    )
    return (
        wide_df.unpivot(columns(keys), columns(fold_ids), FOLD, output_col)
        .filter(column(output_col).isNotNull())
        .withColumn(FOLD, col(FOLD).cast("int"))
    )


def rank_by_mean(
    df: DataFrame, group_cols: Sequence[str], item_col: str, value_col: str
) -> DataFrame:
    """Rank items within each group by descending mean, breaking ties by item.

    Returns `fold_count`, `mean_<value_col>` and a one-based `<value_col>_rank` for each group and item.
    """
    mean_col = f"mean_{value_col}"
    rank_col = f"{value_col}_rank"
    means = df.groupBy(columns([*group_cols, item_col])).agg(
        count(column(value_col)).cast("int").alias("fold_count"),
        exact_mean(column(value_col)).alias(mean_col),
    )
    ranked = with_rank(
        means, group_cols, [column(mean_col).desc(), column(item_col)], rank_col
    )
    return ranked.withColumn(rank_col, column(rank_col).cast("int"))
