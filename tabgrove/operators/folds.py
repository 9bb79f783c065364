"""Randomized k-fold assignment with exact stratification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from tabgrove.functions.columns import column, require_columns
from tabgrove.functions.numeric import first_match
from tabgrove.operators.ordered import SLICE, SLICES_PER_TASK, totals_over_slices
from tabgrove.session import get_shuffle_partitions

FOLD = "fold"
DEFAULT_FOLDS = 5
DEFAULT_SEED = 123

# Limit on classes times folds. A label that far exceeds it is likely continuous rather than categorical.
MAX_STRATA = 2000


def stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    output: str = FOLD,
) -> DataFrame:
    """Assign a fold from 1 to `folds`, such that each label's row counts differ by at most one between folds.

    Each class is ordered by a seeded hash of the unique `key` and split into equal-sized ranges, so the result does
    not depend on row order or partitioning. Two passes over keys and labels find the first row of each range. Folds
    are assigned by comparing each row with those boundaries, so the full table is never shuffled.
    """
    if folds < 2:
        raise ValueError(f"Need at least two folds, not {folds}")
    require_columns(df, [key, label])
    hashed_df = df.withColumn("_place", xxhash64(lit(seed).cast("long"), column(key)))
    key_hash = col("_place")
    keys_df = hashed_df.select(column(label), key_hash, column(key)).toDF(
        "label", "place", "key"
    )
    boundaries = (
        _fold_starts(keys_df, folds).orderBy(desc(FOLD), "label").take(MAX_STRATA + 1)
    )
    if len(boundaries) > MAX_STRATA:
        raise ValueError(f"Column {label} has too many classes to stratify by")

    rules = []
    for start in (start for start in boundaries if start[FOLD] > 1):
        at_or_after_start = (key_hash > start["place"]) | (
            (key_hash == start["place"]) & (column(key) >= start["key"])
        )
        rules.append(
            (column(label).eqNullSafe(start["label"]) & at_or_after_start, start[FOLD])
        )
    return hashed_df.withColumn(output, first_match([*rules, (lit(True), 1)])).drop(
        "_place"
    )


def _fold_starts(hashed_df: DataFrame, folds: int) -> DataFrame:
    """Return the first row of each class and fold, using the leading hash bits to split the range into even slices."""
    slice_bits = (
        SLICES_PER_TASK * get_shuffle_partitions(hashed_df.sparkSession)
    ).bit_length()
    sliced = hashed_df.selectExpr(
        "*", f"shiftright(place, {64 - slice_bits}) AS {SLICE}", "1 AS rows"
    )
    current_fold = f"((running_rows - 1) * {folds} + total_rows) DIV total_rows"
    previous_fold = f"((running_rows - rows - 1) * {folds} + total_rows) DIV total_rows"
    is_fold_start = expr(f"{current_fold} > {previous_fold}")
    boundaries = totals_over_slices(
        sliced, ["label"], [col("place"), col("key")], ["rows"], wanted=is_fold_start
    )
    return boundaries.selectExpr("label", "place", "key", f"{current_fold} AS {FOLD}")
