"""Mix sources to target weights using entropy balancing (Hainmueller, 2012) in Spark SQL.

Each document gets a sampling rate: its expected number of copies in the mix. Rates stay as close to 1 as possible in
relative entropy, subject to each source meeting its target word count and each stratum (e.g. language) keeping its
share of all words. The solution is an exponential tilt:
rate = min(max_repeats, exp(source multiplier + stratum multiplier)).

The multipliers minimise the convex dual and are found with Newton's method. Source multipliers are solved within each
source's row, so an iteration is a single aggregation and only the small system for the strata is collected to the
driver. Source targets are hard constraints. Stratum shares are relaxed by a ridge penalty where the two conflict.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    ceil,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    md5,
    nanvl,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tabgrove.functions.columns import column
from tabgrove.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    count_matches,
    let,
    text_or_empty,
    row_as_struct,
)
from tabgrove.llm.steps import build_group_lookup, checkpoint, checkpoint_with_metrics
from tabgrove.operators.lookup import Lookup, join_lookups

# Number of strata, largest first, that get their own multiplier. The rest use only their source's multiplier.
BALANCED_STRATA = 256

_RIDGE = 0.02
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 40
_DOCUMENTS_PER_BUCKET = 512


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    `budget` is the output size as a multiple of the corpus word count, and `max_repeats` caps the copies per document.
    `strata` names the column whose values keep their share of the words; if None, only sources are balanced.
    """

    budget: float = 1.0
    max_repeats: int = 3
    strata: str | None = "lang"

    def __post_init__(self) -> None:
        if self.budget <= 0 or self.max_repeats < 1:
            raise ValueError("The budget must be positive, and max_repeats at least 1")


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are `doc_id`, `size` (word count), `source_size`, `target` (the source's target word count), `taken`
    (words sampled), `copies` and `rate`.

    `weights` holds a `weight` per `source`, where null is a valid source. Duplicate sources have their weights summed;
    sources with a missing or non-positive weight are excluded. Each target is capped at `max_repeats` times the source
    size, and the excess is redistributed by weight. Documents without words are never sampled. Rows with the same id,
    source, stratum and text are all counted and get the same number of copies, and a null id is treated like any other
    id. The result does not depend on partitioning.
    """
    doc_sizes = checkpoint(_compute_document_sizes(docs, settings))
    planned = join_lookups(
        doc_sizes.select("fingerprint", "doc_id", "size"),
        _build_sampling_plan(doc_sizes, weights, settings),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged as many times as `plan_mix` specifies."""
    sampling_plan = _build_sampling_plan(
        checkpoint(_compute_document_sizes(docs, settings)), weights, settings
    )
    planned = join_lookups(
        docs.select(row_as_struct(docs), _fingerprint(settings)), sampling_plan
    )
    return planned.select("row", explode(array_repeat(lit(0), F.col("copies")))).select(
        "row.*"
    )


def _null_safe_key(value: Column) -> Column:
    """Encode a value as a non-null string key. Distinct values get distinct keys."""
    return to_json(array(value.cast("string")))


def _stratum(settings: MixSettings) -> Column:
    return _null_safe_key(column(settings.strata) if settings.strata else lit(""))


def _fingerprint(settings: MixSettings) -> Column:
    parts = (
        _null_safe_key(F.col("doc_id")),
        _null_safe_key(F.col("source")),
        _stratum(settings),
        _null_safe_key(xxhash64(text_or_empty())),
    )
    return unhex(md5(concat(*parts))).alias("fingerprint")


def _compute_document_sizes(docs: DataFrame, settings: MixSettings) -> DataFrame:
    return docs.select(
        "doc_id",
        _fingerprint(settings),
        _null_safe_key(F.col("source")).alias("source"),
        _stratum(settings).alias("stratum"),
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> Lookup:
    """Build a lookup from fingerprint to source size, source target, sampling rate and number of copies."""
    stratum_sizes = (
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("words"))
        .filter("words > 0")
    )
    strata = (
        stratum_sizes.orderBy(desc("words"), "stratum").limit(BALANCED_STRATA).collect()
    )
    stratum_keys = lit([row.stratum for row in strata]).cast("array<string>")
    indexed = doc_sizes.withColumn(
        "stratum", array_position(stratum_keys, F.col("stratum")).cast("int")
    )

    cells = indexed.groupBy("source", "stratum").agg(
        F.sum("size").alias("words"), F.count("*").alias("documents")
    )
    source_sizes = cells.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sum("documents").alias("documents"),
        sort_array(collect_list(struct("stratum", "words"))).alias("cells"),
    )
    source_weights = weights.groupBy(
        _null_safe_key(F.col("source")).alias("source")
    ).agg(F.sum("weight").cast("double").alias("weight"))
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    sources, (total_words,) = checkpoint_with_metrics(
        source_sizes.join(source_weights, "source", "left").withColumn(
            "weight", weight
        ),
        F.sum("source_size"),
    )

    target, mixed_words = _compute_source_targets(
        sources, settings.budget * (total_words or 0), settings.max_repeats
    )
    sources = sources.withColumn("target", target)
    stratum_targets = np.array(
        [row.words * mixed_words / total_words for row in strata]
    )
    multipliers = (
        _solve_stratum_multipliers(sources, stratum_targets, settings.max_repeats)
        if mixed_words
        else np.zeros(len(strata))
    )
    source_rates = _with_rates(sources, multipliers, settings.max_repeats)
    rates = map_from_arrays("cells.stratum", "cells.rate").alias("rates")
    source_lookup = build_group_lookup(
        source_rates.select("source", "source_size", "target", "documents", rates),
        ["source"],
        "documents",
    )

    distinct_docs = indexed.groupBy("fingerprint", "source", "stratum", "size").agg(
        F.count("*").alias("rows")
    )
    doc_rates = join_lookups(distinct_docs, source_lookup).withColumn(
        "rate", F.col("rates")[F.col("stratum")]
    )
    return build_group_lookup(
        _round_rates_to_copies(doc_rates), ["fingerprint"], "rows"
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> tuple[Column, float]:
    """Return each source's target word count and the sum of the targets.

    Uses water-filling: the words per unit of weight increase until no further source reaches its capacity.
    """
    capacity = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= words_per_weight * weight)
        totals = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        capped_words, uncapped_weight = (value or 0.0 for value in totals)
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return least(capacity, words_per_weight * weight), (
                budget if uncapped_weight else capped_words
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _solve_stratum_multipliers(
    sources: DataFrame, stratum_targets: np.ndarray, max_repeats: int
) -> np.ndarray:
    """Solve for the stratum multipliers with Newton's method, halving steps that do not reduce the gradient norm."""
    multipliers = np.zeros(len(stratum_targets))
    step = np.zeros(len(stratum_targets))
    error = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial = multipliers + step
        word_counts, hessian = _derivatives(
            _with_rates(sources, trial, max_repeats), len(stratum_targets), max_repeats
        )
        gradient = word_counts - stratum_targets + _RIDGE * stratum_targets * trial
        trial_error = np.sqrt(
            np.square(gradient) @ (1 / stratum_targets) / stratum_targets.sum()
        )
        if trial_error >= error:
            step /= 2
            continue
        multipliers, error = trial, trial_error
        if error < _TOLERANCE:
            break
        step = -np.linalg.solve(hessian + np.diag(_RIDGE * stratum_targets), gradient)
        step /= max(np.abs(step).max() / 4, 1)
    # Round for reproducibility: the last digits depend on Spark's summation order.
    return multipliers.round(6)


def _with_rates(
    sources: DataFrame, multipliers: np.ndarray, max_repeats: int
) -> DataFrame:
    """Add a sampling rate to each (source, stratum) cell, solving for the source multiplier that meets the target.

    A source's word count is piecewise linear in exp(multiplier), so each Newton step either caps a cell or converges.
    """
    tilts = lit([1.0, *np.exp(multipliers).tolist()])
    cells = F.col("cells")

    def newton_step(scale: Column, _: Column) -> Column:
        def is_capped(cell: Column) -> Column:
            return scale * tilts[cell["stratum"]] >= max_repeats

        capped_words = array_sum(
            F.filter(cells, is_capped), lambda cell: cell["words"] * max_repeats
        )
        uncapped_cells = F.filter(cells, lambda cell: ~is_capped(cell))
        slope = array_sum(
            uncapped_cells, lambda cell: cell["words"] * tilts[cell["stratum"]]
        )
        return greatest(try_divide(F.col("target") - capped_words, slope), scale)

    def assign_rates(scale: Column) -> Column:
        cap = lit(float(max_repeats))
        return transform(
            cells,
            lambda cell: cell.withField(
                "rate", least(scale * tilts[cell["stratum"]], cap)
            ),
        )

    return sources.withColumn(
        "cells", let(aggregate(cells, lit(0.0), newton_step), assign_rates)
    )


def _derivatives(
    source_rates: DataFrame, num_strata: int, max_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected word count per stratum and its derivatives in each multiplier, with source targets fixed."""

    def uncapped_words(cell: Column) -> Column:
        return when(cell["rate"] < max_repeats, cell["words"] * cell["rate"]).otherwise(
            0.0
        )

    cell_i, cell_j = F.col("one"), F.col("other")
    exploded = source_rates.withColumn(
        "free", array_sum(F.col("cells"), uncapped_words)
    ).withColumn("one", explode("cells"))
    is_diagonal = (cell_i["stratum"] == cell_j["stratum"]).cast("double")
    pairs = exploded.withColumn("other", explode("cells")).groupBy(
        cell_i["stratum"], cell_j["stratum"]
    )
    entries = pairs.agg(
        F.sum(is_diagonal * cell_i["words"] * cell_i["rate"]),
        F.sum(
            uncapped_words(cell_i)
            * (is_diagonal - try_divide(uncapped_words(cell_j), "free"))
        ),
    )
    word_counts = np.zeros(num_strata + 1)
    hessian = np.zeros((num_strata + 1, num_strata + 1))
    for row, col, word_count, derivative in entries.collect():
        word_counts[row] += word_count
        hessian[row, col] = derivative or 0.0
    return word_counts[1:], hessian[1:, 1:]


def _round_rates_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Round sampling rates to integer copy counts within hash buckets of each source, largest document first.

    The rounding error, in words, carries over to the next document, so a bucket's total is off by at most half a
    document, usually a small one.
    """
    bucket = pmod(
        xxhash64("fingerprint"), ceil(F.col("documents") / _DOCUMENTS_PER_BUCKET)
    ).alias("lot")
    doc = struct(
        (F.col("size") * F.col("rows")).alias("words"), "fingerprint", "rows", "rate"
    )
    buckets = doc_rates.groupBy("source", bucket, "source_size", "target").agg(
        sort_array(collect_list(doc), asc=False).alias("members")
    )

    def make_state(residual: Column, copies: Column) -> Column:
        return struct(residual.alias("owed"), copies.alias("copies"))

    def round_next(acc: Column, doc: Column) -> Column:
        words, rate = doc["words"], doc["rate"]
        rounds_up = acc["owed"] + (rate - floor(rate)) * words >= words / 2
        copies = (
            when(words == 0, 0)
            .when(rounds_up, ceil(rate))
            .otherwise(floor(rate))
            .cast("int")
        )
        return make_state(
            acc["owed"] + (rate - copies) * words, concat(acc["copies"], array(copies))
        )

    copies = aggregate(
        "members", make_state(lit(0.0), array().cast("array<int>")), round_next
    )["copies"]
    docs_with_copies = zip_with(
        "members", copies, lambda doc, count: doc.withField("copies", count)
    )
    return buckets.select("source_size", "target", inline(docs_with_copies)).drop(
        "words"
    )
