"""The fitted recipe: a pipeline fitted only on training data, so new rows can be encoded and scored independently."""

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from tabgrove.forest import ForestModel, ForestSettings, RandomForest
from tabgrove.functions import passenger
from tabgrove.functions.columns import require_columns
from tabgrove.functions.missing import present
from tabgrove.functions.numeric import threshold_predict
from tabgrove.operators.folds import stratified_folds
from tabgrove.plans.cleaning import fit_imputers
from tabgrove.plans.combined_recipe import (
    ONE_HOT_FEATURES,
    ORDINAL_FEATURES,
    QUANTILE_BINS,
)
from tabgrove.session import run_concurrently
from tabgrove.sources.journal import Journal
from tabgrove.sources.scratch import materialize_as_parquet
from tabgrove.sources.tables import MISSING_AGE_SENTINEL, ID, LABEL
from tabgrove.stages import (
    MatrixEncoder,
    MatrixModel,
    QuantileBinner,
    Stage,
    TargetEncoder,
)

# Fold column for out-of-fold target encoding, which keeps a training row's own label out of its family encoding.
ENCODING_FOLD = "code_fold"

_ROW_LEVEL_FEATURES = ("deck", "family", "title", "family_size_group")
_INPUT_COLUMNS = (
    ID,
    LABEL,
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    *_ROW_LEVEL_FEATURES,
)


def replace_text_with_features(df: DataFrame) -> DataFrame:
    """Add the row-level passenger features and drop the name, ticket and cabin columns.

    This step is stateless and idempotent, so a caller fitting several recipes on subsets of one table can apply it
    once, up front.
    """
    if "full_name" not in df.columns and set(_ROW_LEVEL_FEATURES) <= set(df.columns):
        return df
    require_columns(df, ["full_name", "cabin", "sibsp", "parch"])
    features = {
        "deck": passenger.deck(col("cabin")),
        "family": passenger.surname(col("full_name")),
        "title": passenger.title(col("full_name")),
        "family_size_group": passenger.family_size_group(col("sibsp"), col("parch")),
    }
    return df.withColumns(features).drop("full_name", "ticket", "cabin")


@dataclass(eq=False, repr=False)
class FittedRecipe(Stage, Model):
    """Encodes raw passenger rows into the features defined by `matrix`. Unknown columns pass through."""

    stages: list[Transformer]
    matrix: MatrixModel

    def _transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel([*self.stages, self.matrix]).transform(
            replace_text_with_features(df)
        )


def fit_recipe(
    train_df: DataFrame, on_unseen: str = "null"
) -> tuple[FittedRecipe, DataFrame]:
    """Fit the recipe and return it with the encoded training rows, where `family` is target-encoded out of fold.

    `on_unseen` controls categories or bins not seen in training: `"null"` treats them as null, and `"error"` raises.
    """
    parsed_df = replace_text_with_features(train_df)
    require_columns(parsed_df, _INPUT_COLUMNS)
    input_df = parsed_df.select(*_INPUT_COLUMNS)

    def fit_numeric() -> list[Transformer]:
        imputers = fit_imputers(input_df)
        return [
            *imputers.stages,
            QuantileBinner(QUANTILE_BINS, suffix="").fit(imputers.transform(input_df)),
        ]

    def fit_family_encoder() -> tuple[Transformer, DataFrame]:
        folds_df = stratified_folds(input_df, ID, LABEL, output=ENCODING_FOLD)
        return (
            TargetEncoder("family", LABEL, output="family", fold=ENCODING_FOLD).fit(
                folds_df
            ),
            folds_df,
        )

    numeric_stages, (family_stage, folds_df) = run_concurrently(
        train_df.sparkSession, fit_numeric, fit_family_encoder
    )
    stages = [*numeric_stages, family_stage]
    prepared_df = materialize_as_parquet(
        PipelineModel(stages).transform(folds_df).drop("sibsp", "parch")
    )
    matrix = MatrixEncoder(
        ["family"], ORDINAL_FEATURES, ONE_HOT_FEATURES, on_unseen=on_unseen
    ).fit(prepared_df)
    return FittedRecipe(stages, matrix), matrix.transform(prepared_df)


@dataclass(eq=False, repr=False)
class PassengerModel(Stage, Model):
    """A fitted recipe, the forest trained on its feature matrix, and that forest's settings.

    Adds `probability` and a 0/1 `prediction` to raw rows.
    """

    recipe: FittedRecipe
    forest: ForestModel
    settings: ForestSettings

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.forest.transform(self.recipe.transform(df))
        return scored_df.withColumn("prediction", threshold_predict(col("probability")))

    def score_records(self, df: DataFrame) -> DataFrame:
        """Return each feed `record` with its `probability` and `prediction`; both are null for an unseen `pclass`."""
        input_df = df.withColumns(
            {"record": struct("*"), "age": present(df, "age", MISSING_AGE_SENTINEL)}
        )
        is_scorable = isnull("record.pclass") | col("pclass").isNotNull()
        score_cols = (
            when(is_scorable, col(name)).alias(name)
            for name in ("probability", "prediction")
        )
        return self.transform(input_df).select("record", *score_cols)


def fit_model(
    train_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> PassengerModel:
    """Fit the recipe and one forest on labelled passengers."""
    recipe, encoded_df = fit_recipe(train_df)
    return PassengerModel(
        recipe,
        RandomForest(recipe.matrix.features, LABEL, settings).fit(encoded_df),
        settings,
    )


def publish_model(spark: SparkSession, model: PassengerModel, model_dir: str) -> None:
    """Publish `model` as the current version in `model_dir`. Readers see the previous one until the save completes."""
    journal = Journal(spark, model_dir)
    name = journal.new_name("model")
    model.write().session(spark).save(journal.path(name))
    journal.append(name=name)


def load_model(spark: SparkSession, model_dir: str) -> PassengerModel:
    """Load the latest model published to `model_dir`."""
    journal = Journal(spark, model_dir)
    latest_entry = journal.latest()
    if latest_entry is None:
        raise FileNotFoundError(f"No model has been published to {model_dir}")
    return PassengerModel.read().session(spark).load(journal.path(latest_entry["name"]))
