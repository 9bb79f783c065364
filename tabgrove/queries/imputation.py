"""Queries that impute missing age, fare and embarkation port values."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, nanvl

from tabgrove.operators.relational import SPLIT, TRAIN, rows_of_split
from tabgrove.operators.sketches import DEFAULT_RANK_ERROR
from tabgrove.plans.cleaning import age_imputer, fare_imputer, summarize_age_imputation
from tabgrove.queries import shared_sql as sql
from tabgrove.sources.scratch import create_scratch_folder
from tabgrove.sources.tables import (
    MISSING_AGE_SENTINEL,
    ID,
    read_feed,
    read_passengers,
    read_test,
    read_train,
)
from tabgrove.stages import GroupImputer, ModeImputer
from tabgrove.stages.compose import fit_concurrently


def imputation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the imputed age count, fill value, post-imputation mean age and outcome rate per sex and class."""
    return summarize_age_imputation(read_passengers(spark, tables_dir))


IMPUTATION_SUMMARY_SQL = f"""
WITH {sql.PASSENGERS}
SELECT sex, pclass, count(*) AS row_count, count(fill) FILTER (age IS NULL) AS filled_count, max(fill) AS median_age,
    avg(coalesce(age, fill)) AS mean_age, avg(survived) AS outcome_rate
FROM (SELECT *, {sql.AGE_MEDIAN} AS fill FROM passengers)
WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY ALL
"""


def group_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit group median imputers for age and fare on train, save and reload them, then impute both splits."""
    passengers_df = read_passengers(spark, tables_dir)
    train_df = rows_of_split(passengers_df, TRAIN)
    imputers = [
        age_imputer(filled_flag="age_filled"),
        fare_imputer(filled_flag="fare_filled"),
    ]
    model_path = f"{create_scratch_folder(spark, 'imputers')}/fitted"
    PipelineModel(fit_concurrently([(imputer, train_df) for imputer in imputers])).save(
        model_path
    )
    return (
        PipelineModel.load(model_path)
        .transform(passengers_df)
        .select(SPLIT, ID, "age", "fare", "age_filled", "fare_filled")
    )


GROUP_IMPUTER_SQL = f"""
WITH {sql.PASSENGERS}
SELECT split, passenger_id, coalesce(age, age_fill) AS age, coalesce(fare, fare_fill) AS fare,
    age IS NULL AND age_fill IS NOT NULL AS age_filled, fare IS NULL AND fare_fill IS NOT NULL AS fare_filled
FROM (SELECT *, {sql.AGE_MEDIAN} AS age_fill, {sql.FARE_MEDIAN} AS fare_fill FROM passengers)
"""


def sentinel_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute null or sentinel ages in the feed with the mean train age for the same ticket."""
    imputer = GroupImputer(
        "age",
        ["ticket"],
        strategy="mean",
        missing_marker=MISSING_AGE_SENTINEL,
        filled_flag="age_filled",
    )
    feed_df = (
        read_feed(spark, tables_dir).select("record_id", ID, "age", "ticket").distinct()
    )
    return imputer.fit(read_train(spark, tables_dir)).transform(feed_df).drop("ticket")


SENTINEL_IMPUTER_SQL = f"""
WITH {sql.PASSENGERS}, {sql.FEED_RECORDS}
SELECT record_id, passenger_id, coalesce(nullif(age, -1), fill) AS age,
    nullif(age, -1) IS NULL AND fill IS NOT NULL AS age_filled
FROM records LEFT JOIN (SELECT ticket, avg(nullif(age, -1)) AS fill FROM train GROUP BY ticket) USING (ticket)
"""


def global_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute with global train statistics: the mean age, median fare and most frequent embarkation port."""
    passengers_df = read_passengers(spark, tables_dir)
    train_df = rows_of_split(passengers_df, TRAIN)
    imputers = [
        GroupImputer("age", strategy="mean"),
        GroupImputer("fare", strategy="median"),
        ModeImputer("embarked"),
    ]
    model = PipelineModel(
        fit_concurrently([(imputer, train_df) for imputer in imputers])
    )
    return model.transform(passengers_df).select(SPLIT, ID, "age", "fare", "embarked")


GLOBAL_IMPUTER_SQL = f"""
WITH {sql.PASSENGERS}
SELECT split, passenger_id, coalesce(age, (SELECT avg(age) FROM train)) AS age,
    coalesce(fare, (SELECT median(fare) FROM train)) AS fare,
    coalesce(embarked, {sql.mode_sql("embarked", "train")}) AS embarked
FROM passengers
"""


def fill_group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing fares with group medians computed over both splits, and include the median in the output."""
    passengers_df = read_passengers(spark, tables_dir)
    with_median_df = (
        fare_imputer().fit(passengers_df).with_statistic(passengers_df, "group_median")
    )
    imputed_fare = coalesce(nanvl("fare", "group_median"), "group_median")
    return with_median_df.select(SPLIT, ID, imputed_fare.alias("fare"), "group_median")


FILL_GROUP_MEDIAN_SQL = f"""
WITH {sql.PASSENGERS}
SELECT split, passenger_id, coalesce(fare, group_median) AS fare, group_median
FROM (SELECT *, {sql.group_median("fare", "pclass, sibsp, parch", among="true")} AS group_median FROM passengers)
"""


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing test fares with the mean train fare per ticket, falling back to the global train mean."""
    train_df = read_train(spark, tables_dir)
    models = fit_concurrently(
        [(GroupImputer("fare", ["ticket"]), train_df), (GroupImputer("fare"), train_df)]
    )
    return PipelineModel(models).transform(
        read_test(spark, tables_dir).select(ID, "ticket", "fare")
    )


FILL_NULLS_SQL = f"""
WITH {sql.PASSENGERS}
SELECT passenger_id, ticket, coalesce(fare, fill, (SELECT avg(fare) FROM train)) AS fare
FROM test LEFT JOIN (SELECT ticket, avg(fare) AS fill FROM train GROUP BY ticket) USING (ticket)
"""


def fill_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing embarkation ports with the mode computed over both splits."""
    ports_df = read_passengers(spark, tables_dir).select(SPLIT, ID, "embarked")
    return ModeImputer("embarked").fit(ports_df).transform(ports_df)


FILL_MODE_SQL = f"""
WITH {sql.PASSENGERS}
SELECT split, passenger_id, coalesce(embarked, {sql.mode_sql("embarked", "passengers")}) AS embarked FROM passengers
"""


def mode_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing embarkation ports in the feed with the train mode."""
    model = ModeImputer("embarked", filled_flag="embarked_filled").fit(
        read_train(spark, tables_dir)
    )
    return model.transform(
        read_feed(spark, tables_dir).select("record_id", "embarked").distinct()
    )


MODE_IMPUTER_SQL = f"""
WITH {sql.FEED_RECORDS}
SELECT record_id, coalesce(embarked, fill) AS embarked, embarked IS NULL AND fill IS NOT NULL AS embarked_filled
FROM (SELECT *, {sql.mode_sql("embarked", "passengers_train")} AS fill FROM records)
"""


def approx_median_imputer(
    spark: SparkSession, tables_dir: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Impute missing fares with approximate group medians, computed in a single pass without sorting."""
    passengers_df = read_passengers(spark, tables_dir)
    model = fare_imputer(rank_error=rank_error, filled_flag="fare_filled").fit(
        rows_of_split(passengers_df, TRAIN)
    )
    return model.transform(passengers_df).select(SPLIT, ID, "fare", "fare_filled")
