"""Per-group ROC curves, AUC and accuracy for scored rows.

Rows with a missing label or score are ignored. Tied scores are aggregated before sorting, and curves are kept as
integer counts until the final step, so AUC values and grid positions are exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode_outer,
    stddev_pop,
    try_divide,
    when,
)

from tabgrove.functions.columns import columns, require_columns
from tabgrove.functions.missing import present
from tabgrove.functions.numeric import threshold_predict
from tabgrove.operators.ordered import running_totals
from tabgrove.operators.relational import coalesce_partitions

GRID_POINTS = 100

# Rates and standard deviations below this tolerance are treated as floating-point error.
_EPSILON = 1e-12


def _select_valid_scores(
    df: DataFrame, group_cols: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    require_columns(df, [*group_cols, label_col, score_col])
    scored_df = df.select(
        *columns(group_cols),
        (present(df, label_col) == 1).alias("is_positive"),
        present(df, score_col).cast("double").alias("threshold"),
    )
    return scored_df.filter("is_positive IS NOT NULL AND threshold IS NOT NULL")


def roc_steps(
    df: DataFrame, group_cols: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute one ROC step per group and distinct score, as input for the other curve functions.

    Each step has its `threshold`, the `positives` and `negatives` with exactly that score, and the `running_` and
    `total_` counts of positives, negatives and points, accumulated in descending score order.
    """
    counts_df = (
        _select_valid_scores(df, group_cols, label_col, score_col)
        .groupBy(*columns(group_cols), "threshold")
        .agg(
            expr("count_if(is_positive) AS positives"),
            expr("count_if(NOT is_positive) AS negatives"),
        )
    )
    return roc_steps_from_counts(counts_df, group_cols)


def roc_steps_from_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `roc_steps` from `positives` and `negatives` pre-aggregated by group and `threshold`."""
    points_df = counts_df.withColumn("points", lit(1))
    return running_totals(
        points_df,
        group_cols,
        "threshold",
        ["positives", "negatives", "points"],
        descending=True,
    )


def roc_points(
    steps_df: DataFrame, group_cols: Sequence[str], with_counts: bool = False
) -> DataFrame:
    """Return the (point_no, threshold, fpr, tpr) rows of each curve, starting at (0, 0).

    The rate for an absent class is null. `with_counts` adds `true_positives` and `false_positives` before the rates.
    """
    is_origin = explode(
        expr("IF(running_points = 1, array(true, false), array(false))")
    )
    points_df = steps_df.select("*", is_origin.alias("is_origin")).select(
        *columns(group_cols),
        expr("IF(is_origin, 0, running_points) AS point_no"),
        expr("IF(is_origin, NULL, threshold) AS threshold"),
        expr("IF(is_origin, 0, running_positives) AS true_positives"),
        expr("IF(is_origin, 0, running_negatives) AS false_positives"),
        expr("try_divide(IF(is_origin, 0, running_negatives), total_negatives) AS fpr"),
        expr("try_divide(IF(is_origin, 0, running_positives), total_positives) AS tpr"),
    )
    return (
        points_df
        if with_counts
        else points_df.drop("true_positives", "false_positives")
    )


def area_under_steps() -> Column:
    """Build an aggregate that computes the trapezoidal AUC from one curve's steps, or null if a class is absent."""
    # Pair counts overflow 64 bits at a few billion rows; decimals keep the sum exact regardless of order.
    doubled_u_statistic = (
        "sum(CAST(negatives AS DECIMAL(18, 0)) * (2 * running_positives - positives))"
    )
    return expr(
        f"try_divide(double({doubled_u_statistic}), 2D * sum(positives) * sum(negatives))"
    )


def roc_auc(steps_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `positives`, `negatives` and `auc` for each group."""
    total_exprs = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return steps_df.groupBy(columns(group_cols)).agg(
        *total_exprs, area_under_steps().alias("auc")
    )


def _steps_and_grid(steps_df: DataFrame, points: int) -> tuple[DataFrame, Column]:
    """Return the steps of curves with both classes, and an expression for the grid points each step covers.

    The expression is an array of (point_no, fpr, tpr), or null if there are none, which avoids a join with the grid.
    A point on a vertical segment is assigned to the step that starts at the top of that segment.
    """
    if points < 2:
        raise ValueError(f"A grid needs at least two points, not {points}")
    last_idx = points - 1
    spans_df = steps_df.filter(
        "total_positives > 0 AND total_negatives > 0"
    ).selectExpr(
        "*",
        f"(running_negatives - negatives) * {last_idx} AS start",
        "(start + total_negatives - 1) DIV greatest(total_negatives, 1) AS first_point",
        f"(running_negatives * {last_idx} + total_negatives - 1) DIV greatest(total_negatives, 1) AS next_point",
        f"IF(running_points = total_points, {last_idx}, next_point - 1) AS last_point",
    )
    indices = "IF(first_point <= last_point, sequence(int(first_point), int(last_point)), NULL)"
    tp_increment = (
        f"positives * try_divide(n * total_negatives - start, negatives * {last_idx})"
    )
    interpolated_tpr = (
        f"try_divide(running_positives - positives + {tp_increment}, total_positives)"
    )
    tpr = f"CASE n WHEN 0 THEN 0D WHEN {last_idx} THEN 1D ELSE {interpolated_tpr} END"
    point = f"named_struct('point_no', n, 'fpr', n / {last_idx}, 'tpr', {tpr})"
    return spans_df, expr(f"transform({indices}, n -> {point})")


def resample_curves(
    steps_df: DataFrame, group_cols: Sequence[str], points: int = GRID_POINTS
) -> DataFrame:
    """Interpolate (point_no, fpr, tpr) on a uniform FPR grid for each curve with both classes, starting at TPR 0."""
    two_class_df, grid = _steps_and_grid(steps_df, points)
    return two_class_df.select(*columns(group_cols), inline(grid))


def mean_band(resampled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean TPR per group and grid point, with a band of one population standard deviation around it."""

    def snap_to_zero(value: Column) -> Column:
        return when(value < _EPSILON, 0.0).otherwise(value)

    mean = avg("tpr")
    stddev = snap_to_zero(stddev_pop("tpr"))
    return resampled_df.groupBy(*columns(group_cols), "point_no", "fpr").agg(
        count("*").cast("int").alias("fold_count"),
        snap_to_zero(mean).alias("mean_tpr"),
        stddev.alias("std_tpr"),
        snap_to_zero(mean - stddev).alias("tpr_lower"),
        snap_to_zero(least(mean + stddev, lit(1.0))).alias("tpr_upper"),
    )


def summarize_auc(
    steps_df: DataFrame,
    group_cols: Sequence[str],
    fold_col: str,
    points: int = GRID_POINTS,
) -> DataFrame:
    """Compute each group's AUC of the mean curve across folds, and the mean and standard deviation of fold AUCs."""
    two_class_df, grid = _steps_and_grid(steps_df, points)

    def add_area(acc: Column, point: Column) -> Column:
        width = when(point["point_no"].isin(0, points - 1), 0.5).otherwise(1.0) / (
            points - 1
        )
        return acc + point["tpr"] * width

    return (
        two_class_df.groupBy(columns([*group_cols, fold_col]))
        .agg(
            area_under_steps().alias("auc"),
            F.sum(aggregate(grid, lit(0.0), add_area)).alias("grid_auc"),
        )
        .groupBy(columns(group_cols))
        .agg(
            count("*").cast("int").alias("fold_count"),
            avg("grid_auc").alias("mean_curve_auc"),
            avg("auc").alias("mean_fold_auc"),
            stddev_pop("auc").alias("std_auc"),
        )
    )


def approx_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    score_col: str,
    error: float = 0.002,
) -> DataFrame:
    """Approximate `roc_auc` within an absolute `error`, in a single pass that shuffles only sketches.

    Each class's scores are summarized by evenly spaced quantiles, which approximate the true distribution to within
    half the error regardless of its shape. The AUC is computed from the two summaries.
    """
    if not 0 < error < 1:
        raise ValueError(f"The error must lie between 0 and 1, not {error}")
    size = math.ceil(2 / error)
    probabilities = ", ".join(f"{(i + 0.5) / size}D" for i in range(size))

    def quantiles_agg(condition: str) -> Column:
        return expr(
            f"percentile_approx(IF({condition}, threshold, NULL), array({probabilities}), {4 * size})"
        )

    quantiles_df = (
        coalesce_partitions(_select_valid_scores(df, group_cols, label_col, score_col))
        .groupBy(columns(group_cols))
        .agg(
            expr("count_if(is_positive) AS positives"),
            expr("count_if(NOT is_positive) AS negatives"),
            concat(
                quantiles_agg("is_positive"), quantiles_agg("NOT is_positive")
            ).alias("quantiles"),
        )
    )
    keys = columns([*group_cols, "positives", "negatives"])
    counts_df = (
        quantiles_df.select(
            *keys, posexplode_outer("quantiles").alias("position", "quantile")
        )
        .groupBy(*keys, "quantile")
        .agg(
            expr(f"count_if(position < {size}) AS hits"),
            expr(f"count_if(position >= {size}) AS misses"),
        )
        .withColumn(
            "misses_so_far",
            F.sum("misses").over(Window.partitionBy(*keys).orderBy("quantile")),
        )
    )
    auc = expr(
        "try_divide(sum(hits * (misses_so_far - misses / 2)), sum(hits) * sum(misses))"
    )
    return counts_df.groupBy(*keys).agg(auc.alias("auc"))


def confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    score_col: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the confusion matrix and accuracy per group, predicting 1 for scores at or above `threshold`."""
    predicted = threshold_predict(col("threshold"), threshold) == 1
    actual = col("is_positive")
    return (
        _select_valid_scores(df, group_cols, label_col, score_col)
        .groupBy(columns(group_cols))
        .agg(
            count_if(predicted & actual).alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
            count_if(~predicted & actual).alias("false_negatives"),
            try_divide(count_if(predicted == actual), count("*")).alias("accuracy"),
        )
    )
