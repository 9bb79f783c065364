"""Queries for random forest training, evaluation and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabgrove.forest import ForestModel, ForestSettings, grow_forest
from tabgrove.operators.relational import small_table
from tabgrove.plans import evaluation, training, tuning
from tabgrove.plans.cross_validation import CrossValidation
from tabgrove.plans.fitted_recipe import fit_model, load_model, publish_model
from tabgrove.queries.recipes import full_matrix
from tabgrove.sources.scratch import create_scratch_folder
from tabgrove.sources.tables import ID, LABEL, read_test, read_train

# Reports use small forests by default; pass `ForestSettings()` for the full 1,750 trees.
REPORT_FOREST = ForestSettings(trees=20)


def _train_forest(
    spark: SparkSession, tables_dir: str, settings: ForestSettings
) -> ForestModel:
    return grow_forest(
        evaluation.build_training_set(full_matrix(spark, tables_dir), settings),
        settings,
    )


def _run_cross_validation(
    spark: SparkSession, tables_dir: str, settings: ForestSettings
) -> CrossValidation:
    train_df = read_train(spark, tables_dir)
    test_df = read_test(spark, tables_dir)
    return training.cross_validate_forests(
        train_df, test_df, create_scratch_folder(spark, "cross-validation"), settings
    )


def forest_fit(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Fit a forest on the full training matrix, save it and return its trees with one row per node."""
    forest = _train_forest(spark, tables_dir, settings)
    forest.write().session(spark).save(
        f"{create_scratch_folder(spark, 'forest')}/model"
    )
    return forest.node_table(spark).drop("missing_right")


def forest_null_routes(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return each split's missing-value branch in the saved `forest_fit` model, and how many train rows take it."""
    training_set = evaluation.build_training_set(
        full_matrix(spark, tables_dir), settings
    )
    path = f"{create_scratch_folder(spark, 'forest')}/model"
    grow_forest(training_set, settings).write().session(spark).save(path)
    return ForestModel.read().session(spark).load(path).null_routes(training_set)


def feature_importances(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return the normalized impurity-based feature importances of the `forest_fit` model."""
    forest = _train_forest(spark, tables_dir, settings)
    rows = [
        (index, *pair)
        for index, pair in enumerate(zip(forest.feature_names, forest.importances()))
    ]
    return small_table(spark, rows, "column_no int, feature string, importance double")


def oob_score(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return each train passenger's out-of-bag probability and the overall out-of-bag accuracy."""
    return evaluation.out_of_bag_scores(full_matrix(spark, tables_dir), settings)


def forest_growth(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Add 25 trees at a time until out-of-bag accuracy converges, and return the accuracy at each step."""
    _, history_df = evaluation.grow_until_converged(
        full_matrix(spark, tables_dir), create_scratch_folder(spark, "growth"), settings
    )
    return history_df


def cross_validate(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return the train AUC, validation AUC and out-of-bag accuracy for each of the five folds."""
    return _run_cross_validation(spark, tables_dir, settings).metrics().drop("accuracy")


def importance_report(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return each feature's per-fold importance, mean importance across folds and rank."""
    return _run_cross_validation(spark, tables_dir, settings).ranked_importances()


def roc_report(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return the mean validation ROC curve across the five folds, with its variability band and AUC."""
    return _run_cross_validation(spark, tables_dir, settings).mean_curve()


def fold_roc_curves(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return each fold's validation ROC curve and AUC; `roc_report` averages these five curves."""
    return _run_cross_validation(spark, tables_dir, settings).fold_curves()


def fold_test_probabilities(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return the per-fold class probabilities for each test passenger, before `train_and_predict` averages them."""
    predictions_df = _run_cross_validation(spark, tables_dir, settings).test_votes()
    return predictions_df.selectExpr(
        ID, "fold", "1 - probability AS p0", "probability AS p1"
    )


def train_and_predict(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Build features, train a forest for each of five folds, then write and return the test predictions."""
    train_df = read_train(spark, tables_dir)
    test_df = read_test(spark, tables_dir)
    return training.train_and_predict(
        train_df, test_df, create_scratch_folder(spark, "predictions"), settings
    ).predictions()


def predict_probability(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Train and publish the fitted recipe and a forest, then reload the model and score the test passengers."""
    model_dir = create_scratch_folder(spark, "model")
    publish_model(spark, fit_model(read_train(spark, tables_dir), settings), model_dir)
    scored_df = load_model(spark, model_dir).transform(read_test(spark, tables_dir))
    p1 = col("probability")
    return scored_df.select(
        ID, (1 - p1).alias("p0"), p1.alias("p1"), col("prediction").alias(LABEL)
    )


def out_of_fold_scores(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Return each train passenger's out-of-fold probability, with both recipe and forest fitted on the other folds."""
    return evaluation.out_of_fold_scores(read_train(spark, tables_dir), settings)


def tune_forest(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Grid-search six depth and leaf size pairs, refit and save the best, and return the five-fold validation AUCs."""
    return tuning.tune_forest(
        read_train(spark, tables_dir), create_scratch_folder(spark, "tuned"), settings
    )


def recipe_comparison(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Compare the validation AUC and accuracy of the combined and fitted recipes on the same five folds."""
    train_df = read_train(spark, tables_dir)
    test_df = read_test(spark, tables_dir)
    return evaluation.compare_recipes(
        train_df, test_df, create_scratch_folder(spark, "comparison"), settings
    )
