"""The combined recipe: feature engineering over the union of the train and test sets.

Bin edges and ticket counts use both splits, and a group's outcome rate is defined only if the group occurs in both.
As a result, this recipe cannot encode new data, and each training row's label leaks into its own features. The fitted
recipe has neither limitation.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabgrove.functions import passenger
from tabgrove.functions.columns import require_columns
from tabgrove.functions.numeric import row_mean
from tabgrove.operators.groups import RateKey, group_outcome_rates
from tabgrove.operators.relational import SPLIT, TEST, TRAIN, rows_of_split
from tabgrove.plans.cleaning import CLEAN_SCHEMA
from tabgrove.session import run_concurrently
from tabgrove.sources.scratch import materialize_as_parquet
from tabgrove.sources.tables import ID, LABEL
from tabgrove.stages import MatrixEncoder, MatrixModel, QuantileCut

# Quantile binning, ordinal encoding and one-hot encoding settings shared by both recipes.
QUANTILE_BINS = {"age": 10, "fare": 13}
ORDINAL_FEATURES = ("pclass", "age", "fare")
ONE_HOT_FEATURES = ("sex", "deck", "embarked", "title", "family_size_group")

GROUP_FEATURES = ("ticket_frequency", "is_married", "survival_rate", "survival_rate_na")

DERIVED_COLUMNS = (
    SPLIT,
    ID,
    LABEL,
    "pclass",
    "sex",
    "age_bin",
    "fare_bin",
    "embarked",
    "deck",
    "family_size_group",
    "ticket_frequency",
    "title",
    "is_married",
    "survival_rate",
    "survival_rate_na",
)


@dataclass(frozen=True)
class FeatureMatrix:
    """An encoded DataFrame and the fitted model that describes its features."""

    rows: DataFrame
    model: MatrixModel


def with_family(passengers_df: DataFrame) -> DataFrame:
    """Add the `family` key and `family_size` used to compute group outcome rates."""
    return passengers_df.withColumns(
        {
            "family": passenger.surname(col("full_name"), ","),
            "family_size": passenger.family_size(col("sibsp"), col("parch")),
        }
    )


def with_group_rates(df: DataFrame) -> DataFrame:
    """Add the family and ticket outcome rates, their mean `survival_rate`, and `survival_rate_na`.

    `survival_rate_na` is the fraction of the two rates that are available: 1 means neither fell back to the global rate.
    """
    rates_df = group_outcome_rates(
        df, [RateKey("family", size="family_size"), RateKey("ticket")], LABEL
    )
    return rates_df.withColumns(
        {
            "survival_rate": row_mean(col("family_rate"), col("ticket_rate")),
            "survival_rate_na": row_mean(col("family_flag"), col("ticket_flag")),
        }
    )


def with_own_features(passengers_df: DataFrame) -> DataFrame:
    """Add row-level features derived from each passenger's name and number of relatives."""
    name = col("full_name")
    return with_family(passengers_df).withColumns(
        {
            "family_size_group": passenger.family_size_label(col("family_size")),
            "title": passenger.title(name),
            "is_married": passenger.is_married(name),
        }
    )


def derive_features(cleaned_df: DataFrame) -> DataFrame:
    """Derive `DERIVED_COLUMNS` (the keys, the label and twelve features) from cleaned train and test rows."""
    require_columns(cleaned_df, CLEAN_SCHEMA.names)
    # `full_name` is the widest column and expensive to parse, so read it once and drop it before the joins.
    df = materialize_as_parquet(
        with_own_features(cleaned_df).drop("full_name", "sibsp", "parch")
    )
    binning_model, rates_df = run_concurrently(
        cleaned_df.sparkSession,
        lambda: QuantileCut(QUANTILE_BINS).fit(df),
        lambda: with_group_rates(df),
    )
    return binning_model.transform(rates_df).select(*DERIVED_COLUMNS)


def encode_features(features_df: DataFrame) -> FeatureMatrix:
    """Encode and standardize derived features with an encoder fitted on the train split.

    A class or bin seen only in the test split fails the job; an unseen category is encoded as zeros with a warning.
    """
    df = materialize_as_parquet(
        features_df.withColumnsRenamed({f"{name}_bin": name for name in QUANTILE_BINS})
    )
    encoder = MatrixEncoder(
        ordinal=ORDINAL_FEATURES, one_hot=ONE_HOT_FEATURES, trailing=GROUP_FEATURES
    )
    model = encoder.fit(rows_of_split(df, TRAIN))
    encoded_df = model.transform(df)
    model.check_unseen(rows_of_split(encoded_df, TEST))
    return FeatureMatrix(encoded_df, model)


def combined_matrix(cleaned_df: DataFrame) -> FeatureMatrix:
    """Run the full recipe to build a feature matrix from cleaned train and test rows."""
    return encode_features(derive_features(cleaned_df))
