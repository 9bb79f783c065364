"""Queries for individual passenger features, computed per row or over family and ticket groups."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    count,
    lit,
    size,
    split,
    try_divide,
)

from tabgrove.functions import numeric, passenger, text
from tabgrove.functions.missing import normalize_nulls
from tabgrove.operators import groups
from tabgrove.operators.relational import SPLIT
from tabgrove.plans.combined_recipe import with_family, with_group_rates
from tabgrove.queries import shared_sql as sql
from tabgrove.sources.tables import ID, LABEL, read_passengers
from tabgrove.stages import FunctionTransformer


def _select_features(
    spark: SparkSession, tables_dir: str, **features: Column
) -> DataFrame:
    feature_cols = [expr.alias(name) for name, expr in features.items()]
    return read_passengers(spark, tables_dir).select(SPLIT, ID, *feature_cols)


def _select_features_sql(features: str) -> str:
    return (
        f"WITH {sql.PASSENGERS} SELECT split, passenger_id, {features} FROM passengers"
    )


def split_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each full name into the raw surname and the title with given names."""
    surname, titled_name = (
        text.split_token(col("full_name"), ", ", position) for position in (0, 1)
    )
    return _select_features(spark, tables_dir, surname=surname, titled_name=titled_name)


SPLIT_TOKEN_SQL = _select_features_sql(
    "string_split(full_name, ', ')[1] AS surname, string_split(full_name, ', ')[2] AS titled_name"
)


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip punctuation from names and tickets to normalize spelling variants."""
    name, ticket = (
        text.strip_punctuation(col(col_name)) for col_name in ("full_name", "ticket")
    )
    return _select_features(spark, tables_dir, plain_name=name, plain_ticket=ticket)


STRIP_PUNCTUATION_SQL = _select_features_sql(
    "regexp_replace(full_name, '[[:punct:]]', '', 'g') AS plain_name, "
    "regexp_replace(ticket, '[[:punct:]]', '', 'g') AS plain_ticket"
)


def extract_surname(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the family key, splitting on "," for the combined recipe and on ", " for the fitted recipe."""
    name = col("full_name")
    return _select_features(
        spark,
        tables_dir,
        family=passenger.surname(name, ","),
        family_spaced=passenger.surname(name),
    )


EXTRACT_SURNAME_SQL = _select_features_sql(
    f"{sql.FAMILY} AS family, {sql.FAMILY_SPACED} AS family_spaced"
)


def extract_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each passenger's raw title, its title group and whether it denotes a married woman."""
    extractors = {
        "raw_title": passenger.raw_title,
        "title": passenger.title,
        "is_married": passenger.is_married,
    }
    return _select_features(
        spark,
        tables_dir,
        **{name: func(col("full_name")) for name, func in extractors.items()},
    )


EXTRACT_TITLE_SQL = _select_features_sql(
    f"{sql.RAW_TITLE} AS raw_title, {sql.TITLE} AS title, {sql.IS_MARRIED} AS is_married"
)


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mapping from raw title to title group, with passenger counts."""
    return (
        extract_title(spark, tables_dir)
        .groupBy("raw_title", "title")
        .agg(count("*").alias("row_count"))
    )


RECODE_VALUES_SQL = f"SELECT raw_title, title, count(*) AS row_count FROM ({EXTRACT_TITLE_SQL}) GROUP BY ALL"


def equality_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 0/1 indicators `is_female` and `is_married`; missing values map to 0."""
    is_female = text.equality_flag(col("sex"), "female")
    return _select_features(
        spark,
        tables_dir,
        is_female=is_female,
        is_married=passenger.is_married(col("full_name")),
    )


EQUALITY_FLAG_SQL = _select_features_sql(
    f"(sex IS NOT DISTINCT FROM 'female')::INT AS is_female, {sql.IS_MARRIED} AS is_married"
)


def deck_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each passenger's deck letter and deck group, with a separate group for missing cabins."""
    cabin = col("cabin")
    return _select_features(
        spark,
        tables_dir,
        deck_letter=passenger.deck_letter(cabin),
        deck=passenger.deck(cabin),
    )


DECK_GROUP_SQL = _select_features_sql(
    f"{sql.DECK_LETTER} AS deck_letter, {sql.DECK} AS deck"
)


def initial_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count passengers by split and deck letter, before decks are grouped."""
    return (
        deck_group(spark, tables_dir)
        .groupBy(SPLIT, "deck_letter")
        .agg(count("*").alias("row_count"))
    )


INITIAL_OR_DEFAULT_SQL = f"SELECT split, deck_letter, count(*) AS row_count FROM ({DECK_GROUP_SQL}) GROUP BY ALL"


def family_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the size of each passenger's family aboard, including the passenger."""
    return _select_features(
        spark, tables_dir, family_size=passenger.family_size(col("sibsp"), col("parch"))
    )


FAMILY_SIZE_SQL = _select_features_sql(f"{sql.FAMILY_SIZE} AS family_size")


def family_size_group(
    spark: SparkSession,
    tables_dir: str,
    edges: tuple[float, ...] = passenger.FAMILY_SIZE_EDGES,
    labels: tuple[str, ...] = passenger.FAMILY_SIZE_LABELS,
) -> DataFrame:
    """Return each passenger's family size and the label of its right-closed bin."""
    label = numeric.fixed_bins(col("family_size"), edges, labels)
    return family_size(spark, tables_dir).withColumn("family_size_group", label)


FAMILY_SIZE_GROUP_SQL = _select_features_sql(
    f"{sql.FAMILY_SIZE} AS family_size, {sql.SIZE_GROUP} AS family_size_group"
)


def fixed_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the passenger count and the minimum and maximum family size for each family size bin."""
    agg_exprs = [
        count("*").alias("row_count"),
        F.min("family_size").alias("low"),
        F.max("family_size").alias("high"),
    ]
    return (
        family_size_group(spark, tables_dir)
        .groupBy("family_size_group")
        .agg(*agg_exprs)
    )


FIXED_BINS_SQL = f"""
SELECT family_size_group, count(*) AS row_count, min(family_size) AS low, max(family_size) AS high
FROM ({FAMILY_SIZE_GROUP_SQL}) GROUP BY ALL
"""


def case_when_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each passenger's family size by the first matching condition, as in the combined recipe."""
    label = passenger.family_size_label(col("family_size"))
    return family_size(spark, tables_dir).withColumn("family_size_group", label)


CASE_WHEN_LABEL_SQL = _select_features_sql(
    f"{sql.FAMILY_SIZE} AS family_size, {sql.SIZE_LABEL} AS family_size_group"
)


def count_cabins(cabin: Column) -> Column:
    """Count the space-separated cabins, returning 0 for a null or empty value."""
    return size(array_remove(split(coalesce(cabin, lit("")), " "), ""))


def fare_per_head(fare: Column, sibsp: Column, parch: Column) -> Column:
    """Divide the booking's fare by the family size."""
    return try_divide(fare, passenger.family_size(sibsp, parch))


def function_transformer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive two features with custom functions: one with a single input column and one with several."""
    stages = [
        FunctionTransformer(count_cabins, ["cabin"], "cabin_count"),
        FunctionTransformer(fare_per_head, ["fare", "sibsp", "parch"], "fare_per_head"),
    ]
    features_df = PipelineModel(stages).transform(
        normalize_nulls(read_passengers(spark, tables_dir))
    )
    return features_df.select(SPLIT, ID, "cabin_count", "fare_per_head")


FUNCTION_TRANSFORMER_SQL = _select_features_sql(
    "len(regexp_extract_all(coalesce(cabin, ''), '[^ ]+'))::INT AS cabin_count, "
    f"fare / nullif({sql.FAMILY_SIZE}, 0) AS fare_per_head"
)


def group_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each passenger's ticket frequency, counted across both splits."""
    tickets_df = read_passengers(spark, tables_dir).select(SPLIT, ID, "ticket")
    return groups.group_frequency(tickets_df, ["ticket"], "ticket_frequency")


GROUP_FREQUENCY_SQL = _select_features_sql(
    "ticket, nullif(count(ticket) OVER (PARTITION BY ticket), 0) AS ticket_frequency"
)


def age_offset(group: groups.Group) -> Column:
    """Return the passenger's age minus the median age of their group."""
    return group.value("age") - group.median("age")


def group_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtract the per-ticket median from each passenger's age, as an example of a custom group transform."""
    ages_df = read_passengers(spark, tables_dir).select(SPLIT, ID, "ticket", "age")
    return groups.group_transform(ages_df, ["ticket"], "age_offset", age_offset).drop(
        "ticket", "age"
    )


GROUP_TRANSFORM_SQL = _select_features_sql(
    f"age - {sql.group_median('age', 'ticket', among='true')} AS age_offset"
)


def group_outcome_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each passenger's family and ticket survival rates from train, availability flags and their means."""
    df = with_family(read_passengers(spark, tables_dir)).select(
        SPLIT, ID, LABEL, "family", "family_size", "ticket"
    )
    return with_group_rates(df).select(
        SPLIT,
        ID,
        "family_rate",
        "family_flag",
        "ticket_rate",
        "ticket_flag",
        "survival_rate",
        "survival_rate_na",
    )


GROUP_OUTCOME_RATE_SQL = f"""
WITH {sql.PASSENGERS}, {sql.outcome_rates_cte("passengers")}
SELECT split, passenger_id, family_rate, family_flag, ticket_rate, ticket_flag, survival_rate, survival_rate_na
FROM rated
"""


def row_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return passenger count and mean `survival_rate` by split and group rate availability (none, one or both)."""
    agg_exprs = [
        count("*").alias("row_count"),
        avg("survival_rate").alias("mean_survival_rate"),
    ]
    return (
        group_outcome_rate(spark, tables_dir)
        .groupBy(SPLIT, "survival_rate_na")
        .agg(*agg_exprs)
    )


ROW_MEAN_SQL = f"""
SELECT split, survival_rate_na, count(*) AS row_count, avg(survival_rate) AS mean_survival_rate
FROM ({GROUP_OUTCOME_RATE_SQL}) GROUP BY ALL
"""
