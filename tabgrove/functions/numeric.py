"""Numeric expressions: rule-based labels, binning, row-wise means, smoothed rates and thresholding."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, count, lit, try_divide, try_sum, when

# Decimal addition is exact. This type has 24 decimal places and holds magnitudes below ten billion.
_EXACT_DECIMAL_TYPE = "decimal(34, 24)"


def first_match(rules: Sequence[tuple[Column, object]]) -> Column:
    """Return the label of the first matching (condition, label) rule, or null if none matches."""
    return reduce(lambda acc, rule: acc.when(*rule), rules[1:], when(*rules[0]))


def fixed_bins(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-closed bin containing `value`, or null if it is out of range."""
    bounds = list(pairwise(edges))
    if (
        not bounds
        or len(bounds) != len(labels)
        or any(low >= high for low, high in bounds)
    ):
        raise ValueError(
            f"Need rising edges and one label between each two, not {list(edges)} and {list(labels)}"
        )
    return first_match(
        [
            ((value > low) & (value <= high), label)
            for (low, high), label in zip(bounds, labels)
        ]
    )


def row_mean(*values: Column) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null."""
    return reduce(operator.add, values) / len(values)


def exact_mean(value: Column) -> Column:
    """Aggregate the mean using an exact decimal sum, so that row order cannot affect ties through rounding.

    Falls back to a double-precision average on decimal overflow.
    """
    decimal_value = value.try_cast(_EXACT_DECIMAL_TYPE)
    mean = try_divide(try_sum(decimal_value).cast("double"), count(value))
    return coalesce(when(count(decimal_value) == count(value), mean), avg(value))


def exact_row_mean(*values: Column) -> Column:
    """Return the row-wise mean using decimal arithmetic, matching `exact_mean` for the same values."""
    total = reduce(
        lambda acc, value: (acc + value.try_cast(_EXACT_DECIMAL_TYPE)).try_cast(
            _EXACT_DECIMAL_TYPE
        ),
        values,
        lit(0),
    )
    return coalesce(total.cast("double") / len(values), row_mean(*values))


def smoothed_rate(row_count: Column, positive_count: Column, prior: Column) -> Column:
    """Return a group's positive rate shrunk towards `prior`. Smaller and higher-variance groups shrink more.

    This is the empirical Bayes estimate of Micci-Barreca (2001). Returns `prior` if the group is empty, or if both
    the group and the population have zero variance.
    """
    rate = try_divide(positive_count, row_count)
    scaled_prior_variance = row_count * prior * (1 - prior)
    weight = try_divide(
        scaled_prior_variance, scaled_prior_variance + rate * (1 - rate)
    )
    return coalesce(weight * rate + (1 - weight) * prior, prior)


def threshold_predict(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if `probability` is at least `threshold`, else 0. Nulls propagate."""
    return (probability >= threshold).cast("int")
