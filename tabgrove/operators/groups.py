"""Group-level statistics as per-row features.

Groups are aggregated and joined back rather than windowed, so a hot key's rows are never shuffled to a single task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    when,
)

from tabgrove.functions.columns import column, columns, require_columns
from tabgrove.functions.missing import present
from tabgrove.operators.lookup import Lookup, join_lookups
from tabgrove.operators.quantiles import group_quantiles
from tabgrove.operators.relational import SPLIT, TEST, TRAIN, rows_of_split
from tabgrove.operators.statistics import unpivot_as_strings, drop_null_keys
from tabgrove.session import run_concurrently

# Quantile positions use integer arithmetic, so the denominator times the row count must not overflow.
MAX_DENOMINATOR = 10**6


class Group:
    """Exposes a row's group statistics as column expressions to a `group_transform` callback."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._aggregates: list[Column] = []
        self._quantiles: dict[tuple[str, Fraction], str] = {}

    def value(self, col_name: str) -> Column:
        """Return the current row's value, treating NaN as null."""
        require_columns(self._rows, [col_name])
        return present(self._rows, col_name)

    def aggregate(self, expression: Column) -> Column:
        """Register a Spark aggregate over the group and return its result column."""
        output_col = f"_aggregate_{len(self._aggregates)}"
        self._aggregates.append(expression.alias(output_col))
        return col(output_col)

    def size(self) -> Column:
        return self.aggregate(count("*"))

    def mean(self, col_name: str) -> Column:
        return self.aggregate(avg(self.value(col_name)))

    def deviation(self, col_name: str) -> Column:
        """Return the population standard deviation."""
        return self.aggregate(stddev_pop(self.value(col_name)))

    def quantile(self, col_name: str, fraction: float) -> Column:
        """Return the exact, linearly interpolated quantile. `fraction` may have a denominator up to `MAX_DENOMINATOR`."""
        if not 0 <= fraction <= 1:
            raise ValueError(f"A quantile lies between 0 and 1, not at {fraction}")
        ratio = Fraction(fraction).limit_denominator(MAX_DENOMINATOR)
        if not math.isclose(ratio, fraction, rel_tol=1e-15):
            raise ValueError(
                f"{fraction} is no fraction with a denominator up to {MAX_DENOMINATOR}"
            )
        return col(
            self._quantiles.setdefault(
                (col_name, ratio), f"_quantile_{len(self._quantiles)}"
            )
        )

    def median(self, col_name: str) -> Column:
        return self.quantile(col_name, 0.5)

    def lookups(self) -> list[Lookup]:
        """Compute all registered statistics concurrently and return them as lookups."""
        jobs = [
            partial(self._quantile_lookup, *spec, output_col)
            for spec, output_col in self._quantiles.items()
        ]
        if self._aggregates:
            jobs.append(self._aggregate_lookup)
        return run_concurrently(self._rows.sparkSession, *jobs)

    def _aggregate_lookup(self) -> Lookup:
        stats = self._rows.groupBy(columns(self._keys)).agg(
            count("*").alias("_group_size"), *self._aggregates
        )
        return Lookup.of_groups(stats, self._keys, "_group_size")

    def _quantile_lookup(
        self, col_name: str, fraction: Fraction, output_col: str
    ) -> Lookup:
        steps = lit([fraction.numerator])
        parts = lit(fraction.denominator)
        quantiles = group_quantiles(
            drop_null_keys(self._rows, self._keys), col_name, self._keys, steps, parts
        )
        return Lookup.of_unique(
            quantiles.drop("step").withColumnRenamed("quantile", output_col), self._keys
        )


def group_transform(
    rows: DataFrame,
    keys: Sequence[str],
    output_col: str,
    func: Callable[[Group], Column],
) -> DataFrame:
    """Add `output_col`, computed by `func` from each row and its group statistics. Rows with a null key have no group.

    For example, `lambda group: group.value("age") - group.median("age")`.
    """
    require_columns(rows, keys)
    group = Group(rows, keys)
    result = func(group)
    lookups = group.lookups()
    temp_cols = [name for lookup in lookups for name in lookup.values]
    return join_lookups(rows, *lookups).withColumn(output_col, result).drop(*temp_cols)


def group_frequency(rows: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add the row count of each row's group, or null if its key is null."""
    return group_transform(rows, keys, output_col, Group.size)


def count_by_split(
    rows: DataFrame, col_names: Sequence[str], label: str | None = None
) -> DataFrame:
    """Count `train_rows` and `test_rows` per column and value. If `label` is set, add its train mean as `outcome_rate`."""
    agg_exprs = [
        count_if(col(SPLIT) == split).alias(f"{split}_rows") for split in (TRAIN, TEST)
    ]
    if label:
        agg_exprs.append(
            avg(when(col(SPLIT) == TRAIN, column(label))).alias("outcome_rate")
        )
    unpivoted = unpivot_as_strings(
        rows, col_names, keep=[SPLIT, label] if label else [SPLIT]
    )
    return unpivoted.groupBy("column_name", "category").agg(*agg_exprs)


def shared_keys(rows: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each column's non-null values that occur in both splits, with their row counts per split."""
    return count_by_split(rows, col_names).filter(
        "category IS NOT NULL AND train_rows > 0 AND test_rows > 0"
    )


@dataclass(frozen=True)
class RateKey:
    """A grouping column for `group_outcome_rates`.

    `size` names a column that holds the group size. If omitted, the group's row count is used.
    """

    name: str
    size: str | None = None


def group_outcome_rates(
    rows: DataFrame, keys: Sequence[RateKey], label: str
) -> DataFrame:
    """Add `<key>_frequency`, `<key>_rate` and `<key>_flag` for each key to both train and test rows.

    A group is eligible (flag 1) if it occurs in both splits and its mean size over its train rows exceeds 1.
    Eligible groups use their mean train label as the rate; all other rows fall back to the global train mean.

    Each train row's label contributes to its own rate, and this target leakage makes validation scores optimistic.
    Use a `TargetEncoder` with folds to avoid it.
    """
    require_columns(
        rows,
        [
            SPLIT,
            label,
            *(name for key in keys for name in (key.name, key.size) if name),
        ],
    )
    is_train = col(SPLIT) == TRAIN

    def build_rate_lookup(key: RateKey) -> Lookup:
        group_size = (
            avg(when(is_train, present(rows, key.size))) if key.size else count("*")
        )
        is_eligible = bool_or(col(SPLIT) == TEST) & (group_size > 1)
        frequency_col = f"{key.name}_frequency"
        stats = rows.groupBy(column(key.name)).agg(
            count("*").alias(frequency_col),
            when(is_eligible, avg(when(is_train, column(label)))).alias(
                f"{key.name}_rate"
            ),
        )
        # Single-row groups need no lookup entry: their frequency is 1 and they have no rate.
        return Lookup.of_groups(
            stats.filter(column(frequency_col) > 1), [key.name], frequency_col
        )

    prior_df = rows_of_split(rows, TRAIN).agg(avg(column(label)))
    (prior,), *lookups = run_concurrently(
        rows.sparkSession,
        prior_df.first,
        *(partial(build_rate_lookup, key) for key in keys),
    )
    features = {}
    for key in keys:
        frequency = column(f"{key.name}_frequency")
        rate = column(f"{key.name}_rate")
        features[f"{key.name}_frequency"] = when(
            column(key.name).isNotNull(), coalesce(frequency, lit(1))
        )
        features[f"{key.name}_rate"] = coalesce(rate, lit(prior))
        features[f"{key.name}_flag"] = rate.isNotNull().cast("int")
    return join_lookups(rows, *lookups).withColumns(features)
