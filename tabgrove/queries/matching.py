"""Union, projection, filter and join queries over the passenger tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabgrove.functions import passenger
from tabgrove.functions.missing import normalize_nulls
from tabgrove.operators import groups, lookup, relational
from tabgrove.operators.relational import SPLIT, TEST
from tabgrove.operators.statistics import group_means, drop_null_keys
from tabgrove.plans.combined_recipe import with_family
from tabgrove.queries import shared_sql as sql
from tabgrove.sources.tables import (
    CSV_HEADERS,
    ID,
    LABEL,
    read_passengers,
    read_test,
    read_train,
)


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the train and test passengers with a split column. Test rows have a null label."""
    return normalize_nulls(read_passengers(spark, tables_dir))


TAGGED_UNION_SQL = f"WITH {sql.PASSENGERS} SELECT * FROM passengers"


def filter_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the union to the test split without scanning the train table."""
    return relational.rows_of_split(tagged_union(spark, tables_dir), TEST)


FILTER_SPLIT_SQL = (
    f"WITH {sql.PASSENGERS} SELECT * FROM passengers WHERE split = 'test'"
)


def split_features_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the train features without the label column, for use as model input."""
    features_df, _ = relational.split_features_label(
        normalize_nulls(read_train(spark, tables_dir)), ID, LABEL
    )
    return features_df


SPLIT_FEATURES_LABEL_SQL = (
    f"WITH {sql.PASSENGERS} SELECT * EXCLUDE (survived) FROM train"
)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop personally identifying columns from train and rename the rest to the raw CSV headers."""
    deidentified_df = read_train(spark, tables_dir).drop("full_name", "ticket", "cabin")
    return normalize_nulls(deidentified_df).withColumnsRenamed(CSV_HEADERS)


PROJECT_COLUMNS_SQL = f"""
WITH {sql.PASSENGERS}
SELECT passenger_id AS PassengerId, survived AS Survived, pclass AS Pclass, sex AS Sex, age AS Age, sibsp AS SibSp,
    parch AS Parch, fare AS Fare, embarked AS Embarked
FROM train
"""


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct tickets in each split."""
    return read_passengers(spark, tables_dir).select(SPLIT, "ticket").distinct()


DISTINCT_VALUES_SQL = (
    f"WITH {sql.PASSENGERS} SELECT DISTINCT split, ticket FROM passengers"
)


def shared_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the families and tickets present in both train and test, with row counts per split."""
    passengers_df = read_passengers(spark, tables_dir).withColumn(
        "family", passenger.surname(col("full_name"), ",")
    )
    shared_keys_df = groups.shared_keys(passengers_df, ["family", "ticket"])
    return shared_keys_df.withColumnsRenamed(
        {"column_name": "key_kind", "category": "key_text"}
    )


SHARED_KEYS_SQL = f"""
WITH {sql.PASSENGERS},
keyed AS (
    SELECT split, 'ticket' AS key_kind, ticket AS key_text FROM passengers
    UNION ALL SELECT split, 'family', {sql.FAMILY} FROM passengers
)
SELECT key_kind, key_text,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
FROM keyed WHERE key_text IS NOT NULL GROUP BY ALL HAVING train_rows > 0 AND test_rows > 0
"""


def filter_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean size and outcome rate of train families whose mean size is greater than 1."""
    train_df = drop_null_keys(with_family(read_train(spark, tables_dir)), ["family"])
    return group_means(
        train_df, {"family_size": "mean_size", LABEL: "outcome_rate"}, ["family"]
    ).filter("mean_size > 1")


FILTER_GROUPS_SQL = f"""
SELECT {sql.FAMILY} AS family, avg({sql.FAMILY_SIZE}) AS mean_size, avg(survived) AS outcome_rate
FROM passengers_train WHERE full_name IS NOT NULL GROUP BY ALL HAVING mean_size > 1
"""


def semi_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the train passengers whose ticket also appears in test."""
    train_df = read_train(spark, tables_dir).select(ID, LABEL, "ticket")
    return lookup.semi_join_keys(train_df, read_test(spark, tables_dir), ["ticket"])


SEMI_JOIN_KEYS_SQL = """
SELECT passenger_id, survived, ticket FROM passengers_train SEMI JOIN passengers_test USING (ticket)
"""


def membership_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each test passenger's ticket also appears in train."""
    test_df = read_test(spark, tables_dir).select(ID, "ticket")
    return lookup.membership_flag(
        test_df, read_train(spark, tables_dir), ["ticket"], "ticket_in_train"
    )


MEMBERSHIP_FLAG_SQL = """
SELECT passenger_id, ticket, coalesce(ticket IN (SELECT ticket FROM passengers_train), false)::INT AS ticket_in_train
FROM passengers_test
"""


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join test passengers to the mean train fare for the same ticket and class."""
    keys = ["ticket", "pclass"]
    test_df = normalize_nulls(read_test(spark, tables_dir)).select(ID, *keys, "fare")
    return lookup.lookup_join(
        test_df,
        group_means(read_train(spark, tables_dir), {"fare": "fare"}, keys),
        keys,
        "_train",
    )


LOOKUP_JOIN_SQL = f"""
WITH {sql.PASSENGERS}
SELECT passenger_id, ticket, pclass, fare, fare_train
FROM test LEFT JOIN (SELECT ticket, pclass, avg(fare) AS fare_train FROM train GROUP BY ALL) USING (ticket, pclass)
"""


def attach_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive family features without the label, then join them back to the labels on passenger ID."""
    features_df, labels_df = relational.split_features_label(
        read_train(spark, tables_dir), ID, LABEL
    )
    return labels_df.join(
        with_family(features_df).select(ID, "family", "family_size"), ID, "left"
    )


ATTACH_BY_KEY_SQL = f"""
SELECT passenger_id, survived, {sql.FAMILY} AS family, {sql.FAMILY_SIZE} AS family_size FROM passengers_train
"""
