"""Document quality rules: two fixed thresholds, plus outlier detection within each language and source.

Outlier detection is multivariate, with no per-statistic thresholds. A document is rejected if its feature vector is
far from the robust mean of its group, so a table-heavy source can tolerate symbols that would be noise in prose.
Everything runs as Spark SQL expressions.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tabgrove.functions.columns import columns
from tabgrove.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    text_or_empty,
    extract_words,
)
from tabgrove.llm.outliers import chi_square_quantile, fit_estimates, with_distance
from tabgrove.llm.steps import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Feature expressions, each with a minimum standard deviation that applies even to a constant group.
_COORDINATES = (
    ("ln(word_chars / n_words)", 0.08),
    ("sqrt(n_symbols / word_chars)", 0.03),
    ("sqrt(n_capitals / word_chars)", 0.05),
    ("n_dup_lines / n_lines", 0.15),
    ("n_repeat_words / n_words", 0.1),
)

# Features are quantized to multiples of 1 / _GRID, so their sums are exact in any order.
_GRID = 1024


@dataclass(frozen=True)
class RuleSettings:
    """Settings for the fixed thresholds and outlier detection.

    A document fails if it has fewer than `min_words` words, or more than `max_repeat_percent` of them are in repeated
    n-grams. The rest are checked for outliers within their `groups`. `support` is the fraction of a group used for the
    robust estimate, and `coverage` is the fraction of a normal distribution that falls within the distance cutoff.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    groups: Sequence[str] = ("lang", "source")
    support: float = 0.75
    coverage: float = 0.99999


def evaluate_quality(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` counts, `base_failed`, `kept` and the robust `distance` for each row.

    Rows that fail the fixed thresholds, including null and empty texts, get a null distance and are excluded from
    fitting. A null language or source forms its own group. Every row is counted and evaluated, even if its id is null
    or repeated.
    """
    group_key = (
        to_json(struct(*columns(settings.groups))) if settings.groups else lit("")
    )
    stats = checkpoint(
        docs.select(
            "doc_id",
            group_key.alias("group"),
            text_statistics(text_or_empty()).alias("counts"),
        )
    )

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < max(settings.min_words, 1)) | (
        100 * n_repeat_words > settings.max_repeat_percent * n_words
    )
    features = array(
        *(rint(expr(feature_expr) * _GRID) / _GRID for feature_expr, _ in _COORDINATES)
    )
    df = stats.select("doc_id", "group", "counts.*")
    df = df.withColumns(
        {"base_failed": base_failed, "point": when(~base_failed, features)}
    )

    min_stddevs = [min_stddev for _, min_stddev in _COORDINATES]
    estimates = fit_estimates(
        df.filter(~col("base_failed")), min_stddevs, settings.support
    )
    max_distance = chi_square_quantile(settings.coverage, len(min_stddevs)) ** 0.5
    # Exclude failed rows from the join, because the lookup's group sizes do not account for them.
    passed = with_distance(df.filter(~col("base_failed")), estimates, len(min_stddevs))
    return passed.unionByName(
        df.filter("base_failed"), allowMissingColumns=True
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("base_failed") & (col("distance") <= max_distance)).alias("kept"),
        *("distance", "n_capitals", "n_lines"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    `word_chars` counts code points in words. `n_lines` counts lines that contain a word, and `n_dup_lines` counts those
    that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sorting makes duplicates adjacent, keeping the cost near-linear."""
    num_ngrams = size(words) - (REPEAT_WINDOW - 1)
    shifted_words = [
        F.slice(words, offset + 1, num_ngrams) for offset in range(REPEAT_WINDOW)
    ]
    # Each n-gram is a flat struct of its words followed by its position. A nested struct would sort many times slower.
    ngrams = arrays_zip(*shifted_words, sequence(lit(0), num_ngrams - 1))
    *word_fields, position_field = map(str, range(REPEAT_WINDOW + 1))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_next(idx: Column) -> Column:
            return reduce(
                operator.and_,
                (
                    sorted_ngrams[idx][field] == sorted_ngrams[idx + 1][field]
                    for field in word_fields
                ),
            )

        def get_word_positions(idx: Column) -> Column:
            return array(
                *(
                    sorted_ngrams[idx + shift][position_field] + offset
                    for shift in (0, 1)
                    for offset in range(REPEAT_WINDOW)
                )
            )

        duplicate_indices = F.filter(sequence(lit(0), num_ngrams - 2), equals_next)
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(
        num_ngrams >= 2, let(sort_array(ngrams), count_covered_words)
    ).otherwise(0)
