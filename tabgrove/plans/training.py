"""End-to-end jobs that train on passenger tables and write predictions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabgrove.forest import ForestSettings
from tabgrove.functions.missing import present
from tabgrove.functions.numeric import threshold_predict
from tabgrove.operators.ensemble import average_votes
from tabgrove.operators.relational import TEST, TRAIN, union_splits
from tabgrove.plans.cleaning import clean_passengers
from tabgrove.plans.combined_recipe import combined_matrix
from tabgrove.plans.cross_validation import CrossValidation, cross_validate
from tabgrove.plans.fitted_recipe import (
    fit_model,
    publish_model,
    replace_text_with_features,
)
from tabgrove.session import run_concurrently
from tabgrove.sources.csv_tables import write_csv, write_submission
from tabgrove.sources.scratch import materialize, materialize_as_parquet
from tabgrove.sources.tables import MISSING_AGE_SENTINEL, ID, LABEL

logger = logging.getLogger(__name__)


def cross_validate_forests(
    train_df: DataFrame,
    test_df: DataFrame,
    run_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> CrossValidation:
    """Cross-validate forests on the combined recipe, with fare medians computed over both splits."""
    cleaned_df = clean_passengers(
        union_splits(train_df, test_df), fare_splits=(TRAIN, TEST)
    )
    return cross_validate(combined_matrix(cleaned_df), run_dir, settings)


def train_and_predict(
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> CrossValidation:
    """Predict test labels by averaging the probabilities of the five fold models.

    Writes `submission` and `fold_metrics` as CSV under `output_dir`, alongside the cross-validation results.
    """
    cv_result = cross_validate_forests(
        train_df, test_df, f"{output_dir}/cross_validation", settings
    )
    for fold in cv_result.metrics().collect():
        metrics = (
            fold["fold"],
            fold["train_auc"],
            fold["validation_auc"],
            fold["oob_score"],
        )
        logger.info(
            "Fold %s: train AUC %s, validation AUC %s, out-of-bag accuracy %s", *metrics
        )
    run_concurrently(
        train_df.sparkSession,
        lambda: write_submission(cv_result.predictions(), f"{output_dir}/submission"),
        lambda: write_csv(cv_result.metrics(), f"{output_dir}/fold_metrics"),
    )
    return cv_result


def write_reports(cv_result: CrossValidation, output_dir: str) -> None:
    """Write the `importances`, `mean_roc` and `fold_roc` chart data as CSV under `output_dir`."""
    run_concurrently(
        cv_result.journal.spark,
        lambda: write_csv(cv_result.ranked_importances(), f"{output_dir}/importances"),
        lambda: write_csv(cv_result.mean_curve(), f"{output_dir}/mean_roc"),
        lambda: write_csv(cv_result.fold_curves(), f"{output_dir}/fold_roc"),
    )


def predict_from_votes(votes_df: DataFrame, submission_path: str) -> DataFrame:
    """Average the fold models' `p1` votes per passenger, write the submission, and return the full predictions."""
    averaged_df = average_votes(votes_df, ID, "p1")
    predictions_df = materialize(
        averaged_df.withColumn(LABEL, threshold_predict(col("probability")))
    )
    write_submission(predictions_df, submission_path)
    return predictions_df


def retrain(
    passengers_df: DataFrame,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on the currently labelled passengers and predict the unlabelled ones.

    Publishes the model to `model` and writes `predictions` as CSV, both under `output_dir`.
    """
    spark = passengers_df.sparkSession
    input_df = passengers_df.withColumn(
        "age", present(passengers_df, "age", MISSING_AGE_SENTINEL)
    )
    features_df = materialize_as_parquet(replace_text_with_features(input_df))
    model = fit_model(features_df.filter(col(LABEL).isNotNull()), settings)

    def predict() -> DataFrame:
        scored_df = model.transform(features_df.filter(col(LABEL).isNull()))
        predictions_df = materialize(
            scored_df.select(ID, "record_id", "probability", "prediction")
        )
        write_submission(predictions_df, f"{output_dir}/predictions", "prediction")
        return predictions_df

    return run_concurrently(
        spark, predict, lambda: publish_model(spark, model, f"{output_dir}/model")
    )[0]
