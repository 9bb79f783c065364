"""Tune a forest's maximum depth and minimum leaf size by cross-validated AUC."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tabgrove.forest import FeatureSpace, ForestSettings, TrainingSet, grow_forest
from tabgrove.operators import roc
from tabgrove.operators.folds import DEFAULT_FOLDS, DEFAULT_SEED, FOLD, stratified_folds
from tabgrove.operators.relational import small_table, union_all
from tabgrove.plans.fitted_recipe import (
    fit_model,
    fit_recipe,
    publish_model,
    replace_text_with_features,
)
from tabgrove.session import map_concurrently
from tabgrove.sources.scratch import materialize, materialize_as_parquet
from tabgrove.sources.tables import ID, LABEL

# A (max_depth, min_leaf_rows) hyperparameter pair.
Candidate = tuple[int, int]

CANDIDATES = tuple(product((5, 7, 9), (6, 60)))

_CURVE_KEYS = ["max_depth", "min_leaf_rows", FOLD]
_REPORT_SCHEMA = (
    "max_depth int, min_leaf_rows int, fold int, validation_rows bigint, validation_auc double, mean_auc double, "
    "std_auc double, candidate_rank int"
)


def tune_forest(
    train_df: DataFrame,
    model_dir: str,
    settings: ForestSettings = ForestSettings(),
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate each candidate on the same folds, refit the best on all training data, and publish it to `model_dir`.

    Returns one row per candidate and fold. Candidates are ranked by descending mean AUC, with ties broken by smaller
    depth, then larger leaf size. A fold missing a class has no AUC and is excluded from the mean.
    """
    if not candidates:
        raise ValueError("Tuning needs at least one candidate")
    spark = train_df.sparkSession
    df = materialize_as_parquet(
        replace_text_with_features(stratified_folds(train_df, ID, LABEL, folds, seed))
    )
    fold_ids = range(1, folds + 1)
    scores_df = union_all(
        map_concurrently(
            spark, lambda fold: _score_fold(df, fold, settings, candidates), fold_ids
        )
    )
    auc_rows = roc.roc_auc(
        roc.roc_steps(scores_df, _CURVE_KEYS, LABEL, "probability"), _CURVE_KEYS
    ).collect()
    metrics = {
        row[:3]: (row["positives"] + row["negatives"], row["auc"]) for row in auc_rows
    }

    results = {
        params: [metrics.get((*params, fold), (0, None)) for fold in fold_ids]
        for params in candidates
    }
    fold_aucs = {
        params: [auc for _, auc in per_fold if auc is not None]
        for params, per_fold in results.items()
    }
    auc_stats = {
        params: (fmean(aucs), pstdev(aucs)) if aucs else (None, None)
        for params, aucs in fold_aucs.items()
    }
    ranking = sorted(
        auc_stats,
        key=lambda params: (-(auc_stats[params][0] or 0), params[0], -params[1]),
    )

    depth, leaf_size = ranking[0]
    publish_model(
        spark,
        fit_model(df, replace(settings, max_depth=depth, min_leaf_rows=leaf_size)),
        model_dir,
    )
    report_rows = [
        (*params, fold, *result, *auc_stats[params], rank)
        for rank, params in enumerate(ranking, 1)
        for fold, result in zip(fold_ids, results[params])
    ]
    return small_table(spark, report_rows, _REPORT_SCHEMA)


def _score_fold(
    df: DataFrame, fold: int, settings: ForestSettings, candidates: Sequence[Candidate]
) -> DataFrame:
    """Score one fold with every candidate. All share a recipe, and those with the same leaf size share a forest."""
    recipe, encoded_df = fit_recipe(df.filter(col(FOLD) != fold))
    space = FeatureSpace.learn(encoded_df, recipe.matrix.features, settings.max_bins)
    train = TrainingSet.of(encoded_df, space, LABEL)
    deepest_settings = {
        size: replace(settings, max_depth=depth, min_leaf_rows=size)
        for depth, size in sorted(candidates)
    }
    forests = {
        size: grow_forest(train, forest_settings)
        for size, forest_settings in deepest_settings.items()
    }

    def score(depth: int, leaf_size: int) -> Column:
        probability = (
            forests[leaf_size].pruned(depth).votes()["probability"].alias("probability")
        )
        return struct(
            lit(depth).alias("max_depth"),
            lit(leaf_size).alias("min_leaf_rows"),
            probability,
        )

    holdout_df = space.with_codes(recipe.transform(df.filter(col(FOLD) == fold)))
    votes_df = materialize(
        holdout_df.select(
            LABEL, FOLD, array(*(score(*c) for c in set(candidates))).alias("votes")
        )
    )
    return votes_df.select(LABEL, FOLD, inline("votes"))
