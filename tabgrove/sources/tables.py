"""Passenger record schemas and readers for the Parquet input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tabgrove.functions.columns import require_columns
from tabgrove.operators.relational import TEST, TRAIN, tagged_union
from tabgrove.session import map_concurrently

ID = "passenger_id"
LABEL = "survived"

# Passenger fields in file order: (column name, data type, raw CSV header).
_PASSENGER_FIELDS = (
    (ID, LongType(), "PassengerId"),
    (LABEL, IntegerType(), "Survived"),
    ("pclass", IntegerType(), "Pclass"),
    ("full_name", StringType(), "Name"),
    ("sex", StringType(), "Sex"),
    ("age", DoubleType(), "Age"),
    ("sibsp", IntegerType(), "SibSp"),
    ("parch", IntegerType(), "Parch"),
    ("ticket", StringType(), "Ticket"),
    ("fare", DoubleType(), "Fare"),
    ("cabin", StringType(), "Cabin"),
    ("embarked", StringType(), "Embarked"),
)

CSV_HEADERS = {name: header for name, _, header in _PASSENGER_FIELDS}
TRAIN_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type, _ in _PASSENGER_FIELDS]
)
TEST_SCHEMA = StructType([field for field in TRAIN_SCHEMA if field.name != LABEL])
FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("recorded_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("withdrawn", BooleanType()),
        *TRAIN_SCHEMA,
    ]
)
DELIVERIES_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("delivered_at", TimestampType()),
        *FEED_SCHEMA,
    ]
)
LINES_SCHEMA = (
    "line_id bigint, split string, file_name string, line_no int, line_text string"
)
VOTES_SCHEMA = "passenger_id bigint, fold int, p0 double, p1 double"

# Sentinel value for a missing age in feed records.
MISSING_AGE_SENTINEL = -1.0


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read `<name>.parquet`. If `schema` is given, validate that its columns exist and select only those."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if schema is None:
        return df
    require_columns(df, schema.names)
    return df if df.columns == schema.names else df.select(schema.names)


def read_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the labelled passengers in the training set."""
    return read_table(spark, tables_dir, "passengers_train", TRAIN_SCHEMA)


def read_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the unlabelled passengers in the test set."""
    return read_table(spark, tables_dir, "passengers_test", TEST_SCHEMA)


def read_passengers(
    spark: SparkSession, tables_dir: str, splits: Sequence[str] = (TRAIN, TEST)
) -> DataFrame:
    """Read and union the requested passenger splits, adding a `split` column."""
    readers = {TRAIN: read_train, TEST: read_test}
    split_dfs = map_concurrently(
        spark, lambda split: readers[split](spark, tables_dir), splits
    )
    return tagged_union(dict(zip(splits, split_dfs)))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed of records that arrive after training, including redeliveries."""
    return read_table(spark, tables_dir, "passenger_feed", FEED_SCHEMA)
