"""Out-of-bag and out-of-fold evaluation of random forests."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from tabgrove.forest import (
    FeatureSpace,
    ForestModel,
    ForestSettings,
    TrainingSet,
    grow_forest,
)
from tabgrove.forest.model import oob_correct, oob_probability
from tabgrove.operators import roc
from tabgrove.operators.folds import DEFAULT_FOLDS, DEFAULT_SEED, FOLD, stratified_folds
from tabgrove.operators.relational import (
    TRAIN,
    rows_of_split,
    small_table,
    union_splits,
    tagged_union,
    union_all,
)
from tabgrove.plans.cleaning import clean_passengers
from tabgrove.plans.combined_recipe import FeatureMatrix, combined_matrix
from tabgrove.plans.cross_validation import cross_validate, run_fingerprint
from tabgrove.plans.fitted_recipe import fit_model, replace_text_with_features
from tabgrove.session import map_concurrently, run_concurrently
from tabgrove.sources.journal import Journal
from tabgrove.sources.scratch import materialize, materialize_as_parquet
from tabgrove.sources.tables import ID, LABEL


def build_training_set(matrix: FeatureMatrix, settings: ForestSettings) -> TrainingSet:
    """Bin and aggregate the matrix's training rows into a `TrainingSet`."""
    train_df = rows_of_split(matrix.rows, TRAIN)
    return TrainingSet.of(
        train_df,
        FeatureSpace.learn(train_df, matrix.model.features, settings.max_bins),
        LABEL,
    )


def out_of_bag_scores(
    matrix: FeatureMatrix, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a forest and score each training row with its out-of-bag trees; `oob_score` is the overall accuracy."""
    train = build_training_set(matrix, settings)
    forest, members_df = run_concurrently(
        matrix.rows.sparkSession,
        lambda: grow_forest(train, settings),
        lambda: train.named_members(rows_of_split(matrix.rows, TRAIN), ID, LABEL),
    )
    votes = col("votes")
    scored_df = materialize(
        members_df.withColumn("votes", forest.votes(out_of_bag=True)).select(
            col("key").alias(ID),
            col("label").alias(LABEL),
            lit(forest.tree_count).alias("tree_count"),
            votes["oob_trees"].alias("oob_trees"),
            oob_probability(votes).alias("oob_probability"),
        )
    )
    accuracy_df = scored_df.agg(avg(oob_correct(col("oob_probability"), col(LABEL))))
    return scored_df.withColumn("oob_score", accuracy_df.scalar())


def out_of_bag_accuracy(forest: ForestModel, train: TrainingSet) -> float | None:
    """Return the out-of-bag accuracy over training rows that have at least one out-of-bag tree."""
    votes_df = train.members().withColumn("votes", forest.votes(out_of_bag=True))
    return votes_df.agg(
        avg(oob_correct(oob_probability(col("votes")), col("label")))
    ).first()[0]


def grow_until_converged(
    matrix: FeatureMatrix,
    run_dir: str,
    settings: ForestSettings = ForestSettings(),
    trees_per_step: int = 25,
    tolerance: float = 0.005,
) -> tuple[ForestModel, DataFrame]:
    """Add trees until the out-of-bag accuracy changes by less than `tolerance`, or `settings.trees` is reached.

    Returns the forest and a history with one row per step. Each step's trees are saved in `run_dir`, so a rerun with
    the same data and settings resumes from the last completed step.
    """
    spark = matrix.rows.sparkSession
    train = build_training_set(matrix, settings)
    journal = Journal(spark, run_dir)
    fingerprint = run_fingerprint(
        train.digest,
        train.space.thresholds,
        matrix.model.feature_names,
        settings,
        trees_per_step,
        tolerance,
    )
    history = journal.matching(identity=fingerprint)
    subforests = [
        ForestModel.read().session(spark).load(journal.path(entry["name"]))
        for entry in history
    ]

    while not (history and history[-1]["is_last"]):
        prev_tree_count, prev_score = (
            (history[-1]["tree_count"], history[-1]["oob_score"])
            if history
            else (0, None)
        )
        tree_count = min(prev_tree_count + trees_per_step, settings.trees)
        subforests.append(
            grow_forest(train, settings, range(prev_tree_count + 1, tree_count + 1))
        )
        score = out_of_bag_accuracy(
            reduce(ForestModel.with_trees_of, subforests), train
        )
        change = None if prev_score is None else score - prev_score
        is_last = tree_count == settings.trees or (
            change is not None and abs(change) < tolerance
        )

        name = journal.new_name("trees")
        subforests[-1].write().session(spark).save(journal.path(name))
        history.append(
            {
                "tree_count": tree_count,
                "oob_score": score,
                "score_change": change,
                "is_last": is_last,
            }
        )
        journal.append(identity=fingerprint, name=name, **history[-1])

    steps = [
        (n, e["tree_count"], e["oob_score"], e["score_change"], e["is_last"])
        for n, e in enumerate(history, 1)
    ]
    schema = "round_no int, tree_count int, oob_score double, score_change double, is_last boolean"
    return reduce(ForestModel.with_trees_of, subforests), small_table(
        spark, steps, schema
    )


def out_of_fold_scores(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(),
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each training row with a recipe and forest fitted only on the other folds."""
    folds_df = materialize_as_parquet(
        replace_text_with_features(stratified_folds(train, ID, LABEL, folds, seed))
    )
    return score_folds(folds_df, settings, folds)


def score_folds(df: DataFrame, settings: ForestSettings, folds: int) -> DataFrame:
    """Compute `out_of_fold_scores` for passengers already assigned to folds."""

    def score_fold(fold: int) -> DataFrame:
        model = fit_model(df.filter(col(FOLD) != fold), settings)
        return materialize(
            model.transform(df.filter(col(FOLD) == fold)).select(
                ID, LABEL, FOLD, "probability"
            )
        )

    return union_all(map_concurrently(df.sparkSession, score_fold, range(1, folds + 1)))


def compare_recipes(
    train: DataFrame,
    test: DataFrame,
    run_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return `validation_rows`, `validation_auc` and `accuracy` per recipe and fold, using the same folds for both.

    The combined recipe leaks validation labels through its group rates, so the gap shows its optimistic bias.
    """
    metric_cols = [FOLD, "validation_rows", "validation_auc", "accuracy"]

    def evaluate_combined_recipe() -> DataFrame:
        matrix = combined_matrix(clean_passengers(union_splits(train, test)))
        train_matrix = replace(matrix, rows=rows_of_split(matrix.rows, TRAIN))
        return (
            cross_validate(train_matrix, run_dir, settings)
            .metrics()
            .select(metric_cols)
        )

    def evaluate_fitted_recipe() -> DataFrame:
        scores_df = out_of_fold_scores(train, settings)
        auc_df = roc.roc_auc(
            roc.roc_steps(scores_df, [FOLD], LABEL, "probability"), [FOLD]
        )
        metrics_df = auc_df.join(
            roc.confusion_counts(scores_df, [FOLD], LABEL, "probability"), FOLD
        )
        return metrics_df.selectExpr(
            FOLD, "positives + negatives", "auc", "accuracy"
        ).toDF(*metric_cols)

    results = run_concurrently(
        train.sparkSession, evaluate_combined_recipe, evaluate_fitted_recipe
    )
    return tagged_union(dict(zip(("combined", "fitted"), results)), tag="recipe")
