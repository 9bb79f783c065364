"""Passenger data cleaning: impute age, fare and embarkation port, and extract the deck from the cabin."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from tabgrove.functions import passenger
from tabgrove.functions.columns import require_columns
from tabgrove.functions.missing import normalize_nulls
from tabgrove.operators.relational import SPLIT, TRAIN, rows_of_split
from tabgrove.operators.statistics import count_missing, drop_null_keys
from tabgrove.sources.tables import LABEL, TRAIN_SCHEMA
from tabgrove.stages import FunctionTransformer, GroupImputer, ModeImputer
from tabgrove.stages.impute import fit_together

# Grouping columns for age and fare imputation.
AGE_GROUPS = ("sex", "pclass")
FARE_GROUPS = ("pclass", "sibsp", "parch")

CLEAN_SCHEMA = StructType(
    [
        StructField(SPLIT, StringType()),
        *(field for field in TRAIN_SCHEMA if field.name != "cabin"),
        StructField("deck", StringType()),
    ]
)


def age_imputer(**options) -> GroupImputer:
    """Create an imputer that uses the median age by sex and class."""
    return GroupImputer("age", AGE_GROUPS, strategy="median", **options)


def fare_imputer(**options) -> GroupImputer:
    """Create an imputer that uses the median fare by class and family composition."""
    return GroupImputer("fare", FARE_GROUPS, strategy="median", **options)


def deck_stage() -> FunctionTransformer:
    return FunctionTransformer(passenger.deck, ["cabin"], "deck")


def fit_imputers(
    train_df: DataFrame, age_sentinel: float | None = None
) -> PipelineModel:
    """Fit the age, fare and port imputers on training data only, for use on new data."""
    imputers = [
        age_imputer(missing_marker=age_sentinel),
        fare_imputer(),
        ModeImputer("embarked"),
    ]
    return PipelineModel(
        fit_together(train_df, [(imputer, lit(True)) for imputer in imputers])
    )


def clean_passengers(
    passengers_df: DataFrame, fare_splits: Sequence[str] = (TRAIN,)
) -> DataFrame:
    """Clean the unioned train and test rows to match `CLEAN_SCHEMA`. NaN and empty strings count as missing.

    Age medians are computed from the train split, fare medians from `fare_splits`, and the port mode from all rows.
    """
    require_columns(passengers_df, [SPLIT, *TRAIN_SCHEMA.names])
    df = normalize_nulls(passengers_df, missing_text=("",))
    fit_specs = [
        (age_imputer(), col(SPLIT) == TRAIN),
        (fare_imputer(), col(SPLIT).isin(*fare_splits)),
        (ModeImputer("embarked"), lit(True)),
    ]
    return (
        PipelineModel([*fit_together(df, fit_specs), deck_stage()])
        .transform(df)
        .select(CLEAN_SCHEMA.names)
    )


def profile_missing(passengers_df: DataFrame) -> DataFrame:
    """Count missing values per split and raw column, before and after cleaning.

    `missing_clean` is null for columns that cleaning drops.
    """
    cleaned_df = clean_passengers(passengers_df)
    retained_cols = [name for name in TRAIN_SCHEMA.names if name in cleaned_df.columns]
    before_df = count_missing(
        normalize_nulls(passengers_df, missing_text=("",)),
        TRAIN_SCHEMA.names,
        "missing_raw",
    )
    after_df = count_missing(cleaned_df, retained_cols, "missing_clean").drop(
        "row_count"
    )
    return before_df.join(after_df, [SPLIT, "column_name"], "left")


def summarize_age_imputation(passengers_df: DataFrame) -> DataFrame:
    """Count ages imputed with the train median per sex and class, with the resulting mean age and the outcome rate."""
    df = drop_null_keys(normalize_nulls(passengers_df), AGE_GROUPS)
    model = age_imputer().fit(rows_of_split(df, TRAIN))
    age, median = col("age"), col("median_age")
    return (
        model.with_statistic(df, "median_age")
        .groupBy(*AGE_GROUPS)
        .agg(
            count("*").alias("row_count"),
            count_if(age.isNull() & median.isNotNull()).alias("filled_count"),
            F.max(median).alias("median_age"),
            avg(coalesce(age, median)).alias("mean_age"),
            avg(when(col(SPLIT) == TRAIN, col(LABEL))).alias("outcome_rate"),
        )
    )
