"""Data profiling queries for the passenger tables: missing values, frequencies and group statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabgrove.functions import passenger
from tabgrove.functions.missing import normalize_nulls
from tabgrove.operators import sketches, statistics
from tabgrove.operators.groups import count_by_split
from tabgrove.operators.quantiles import group_medians, unpivot_numeric
from tabgrove.plans.cleaning import (
    AGE_GROUPS,
    FARE_GROUPS,
    clean_passengers,
    profile_missing,
)
from tabgrove.plans.combined_recipe import QUANTILE_BINS, with_family, with_own_features
from tabgrove.queries import shared_sql as sql
from tabgrove.queries.recipes import DERIVED
from tabgrove.sources.tables import LABEL, read_feed, read_passengers, read_train
from tabgrove.stages import QuantileCut

_TEXT_COLUMNS = ("sex", "embarked", "cabin", "ticket")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing values per split and column, before and after cleaning."""
    return profile_missing(read_passengers(spark, tables_dir))


NULL_PROFILE_SQL = f"""
WITH {sql.CLEANED},
raw AS (
    UNPIVOT (SELECT split, count(*) AS row_count, count(COLUMNS(* EXCLUDE (split))) FROM blanked GROUP BY split)
    ON COLUMNS(* EXCLUDE (split, row_count)) INTO NAME column_name VALUE present_raw
),
clean AS (
    UNPIVOT (SELECT split, count(COLUMNS(* EXCLUDE (split))) FROM cleaned GROUP BY split)
    ON COLUMNS(* EXCLUDE (split)) INTO NAME column_name VALUE present_clean
)
SELECT split, column_name, row_count, row_count - present_raw AS missing_raw, row_count - present_clean AS missing_clean
FROM raw LEFT JOIN clean USING (split, column_name)
"""


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count value frequencies in the text columns across both splits, and flag each column's mode."""
    return statistics.value_counts(read_passengers(spark, tables_dir), _TEXT_COLUMNS)


VALUE_COUNTS_SQL = f"""
WITH {sql.PASSENGERS}
SELECT column_name, category, count(*) AS frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) = 1 AS is_mode
FROM (UNPIVOT passengers ON sex, embarked, cabin, ticket INTO NAME column_name VALUE category)
GROUP BY column_name, category
"""


def most_frequent_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mode of each text column, breaking ties by the smallest value."""
    unpivoted_df = statistics.unpivot_as_strings(
        read_passengers(spark, tables_dir), _TEXT_COLUMNS
    )
    return statistics.group_modes(unpivoted_df, "category", ["column_name"], "category")


MOST_FREQUENT_VALUE_SQL = (
    f"SELECT column_name, category FROM ({VALUE_COUNTS_SQL}) WHERE is_mode"
)


def group_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, mean and exact median of train fares by `pclass`, `sibsp` and `parch`."""
    return statistics.describe_groups(
        read_train(spark, tables_dir), "fare", FARE_GROUPS
    )


GROUP_STATISTICS_SQL = f"""
WITH {sql.PASSENGERS}
SELECT pclass, sibsp, parch, count(*) AS row_count, count(fare) AS fare_count, avg(fare) AS mean_fare,
    median(fare) AS median_fare
FROM train WHERE pclass IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL GROUP BY ALL
"""


def group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact median train age per sex and class, omitting groups whose ages are all missing."""
    train_df = statistics.drop_null_keys(read_train(spark, tables_dir), AGE_GROUPS)
    return group_medians(train_df, "age", AGE_GROUPS, "median_age")


GROUP_MEDIAN_SQL = f"""
WITH {sql.PASSENGERS}
SELECT sex, pclass, median(age) AS median_age
FROM train WHERE sex IS NOT NULL AND pclass IS NOT NULL AND age IS NOT NULL GROUP BY ALL
"""


def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean fare and outcome rate for each ticket in train."""
    train_df = statistics.drop_null_keys(read_train(spark, tables_dir), ["ticket"])
    return statistics.group_means(
        train_df, {"fare": "mean_fare", LABEL: "outcome_rate"}, ["ticket"]
    )


GROUP_MEAN_SQL = f"""
WITH {sql.PASSENGERS}
SELECT ticket, avg(fare) AS mean_fare, avg(survived) AS outcome_rate FROM train WHERE ticket IS NOT NULL GROUP BY ALL
"""


def global_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the global train mean and exact median of age, fare and label, the fallbacks for rows with no group."""
    unpivoted_df = unpivot_numeric(
        read_train(spark, tables_dir), ["age", "fare", LABEL]
    )
    return statistics.describe_groups(unpivoted_df, "value", ["column_name"]).drop(
        "row_count"
    )


GLOBAL_STATISTIC_SQL = f"""
WITH {sql.PASSENGERS}
SELECT column_name, count(*) AS value_count, avg(number) AS mean_value, median(number) AS median_value
FROM (UNPIVOT train ON age, fare, survived INTO NAME column_name VALUE number) GROUP BY ALL
"""


def pivot_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a pivot table of median train age by sex and class."""
    pivot_cols = {pclass: f"class_{pclass}" for pclass in (1, 2, 3)}
    return statistics.pivot_medians(
        read_train(spark, tables_dir), "age", "sex", "pclass", pivot_cols
    )


PIVOT_MEDIAN_SQL = f"""
WITH {sql.PASSENGERS}
SELECT sex, median(age) FILTER (pclass = 1) AS class_1, median(age) FILTER (pclass = 2) AS class_2,
    median(age) FILTER (pclass = 3) AS class_3
FROM train WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY sex
"""


def outcome_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the train and test row counts and outcome rate for each category or bin of the derived features."""
    cleaned_df = clean_passengers(read_passengers(spark, tables_dir))
    features_df = (
        QuantileCut(QUANTILE_BINS)
        .fit(cleaned_df)
        .transform(with_own_features(cleaned_df))
    )
    feature_cols = [
        "pclass",
        "sex",
        "age_bin",
        "fare_bin",
        "embarked",
        "deck",
        "family_size_group",
        "title",
        "is_married",
    ]
    return count_by_split(features_df, feature_cols, LABEL).withColumnRenamed(
        "column_name", "feature"
    )


OUTCOME_BY_FEATURE_SQL = f"""
WITH {DERIVED},
spelled AS (SELECT survived AS outcome, COLUMNS(* EXCLUDE (survived))::VARCHAR FROM derived)
SELECT feature, category, count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows, avg(outcome) AS outcome_rate
FROM spelled UNPIVOT INCLUDE NULLS (
    category FOR feature IN (pclass, sex, age_bin, fare_bin, embarked, deck, family_size_group, title, is_married)
)
GROUP BY ALL
"""


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feed categories not seen in train, with the record count and first record ID for each."""
    derived_cols = {
        "deck": passenger.deck(col("cabin")),
        "title": passenger.title(col("full_name")),
    }
    train_df, feed_df = (
        reader(spark, tables_dir).withColumns(derived_cols)
        for reader in (read_train, read_feed)
    )
    unseen_df = statistics.unseen_values(
        feed_df, train_df, ["pclass", "sex", "embarked", "deck", "title"], "record_id"
    )
    return unseen_df.toDF("feature", "category", "record_count", "first_record_id")


_CATEGORIES = f"pclass::VARCHAR AS pclass, sex, embarked, {sql.DECK} AS deck, {sql.TITLE} AS title"
_ONE_PER_ROW = "ON pclass, sex, embarked, deck, title INTO NAME feature VALUE category"

UNSEEN_CATEGORIES_SQL = f"""
WITH known AS (UNPIVOT (SELECT {_CATEGORIES} FROM passengers_train) {_ONE_PER_ROW}),
arrived AS (UNPIVOT (SELECT record_id, {_CATEGORIES} FROM passenger_feed) {_ONE_PER_ROW})
SELECT feature, category, count(DISTINCT record_id) AS record_count, min(record_id) AS first_record_id
FROM arrived ANTI JOIN known USING (feature, category) GROUP BY ALL
"""


def approx_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each text column's cardinality and heavy hitters to help choose an encoding."""
    passengers_df = with_family(read_passengers(spark, tables_dir))
    return sketches.approx_category_counts(
        passengers_df, ["ticket", "cabin", "embarked", "family"]
    )


def approx_quantile_cut(
    spark: SparkSession,
    tables_dir: str,
    rank_error: float = sketches.DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for age and fare, with exact counts per bin."""
    return sketches.approx_bins(
        normalize_nulls(read_passengers(spark, tables_dir)), QUANTILE_BINS, rank_error
    )
