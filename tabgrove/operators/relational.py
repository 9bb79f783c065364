"""DataFrame helpers for unions, projections, partitioning and content digests."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabgrove.functions.columns import columns, quote_identifier, require_columns
from tabgrove.session import get_shuffle_partitions

SPLIT, TRAIN, TEST = "split", "train", "test"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs: Mapping[object, DataFrame], tag: str = SPLIT) -> DataFrame:
    """Union DataFrames by column name, prepending a `tag` column that identifies each row's source."""
    return union_all(df.select(lit(name).alias(tag), "*") for name, df in dfs.items())


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, tagging each row with a `split` column."""
    return tagged_union({TRAIN: train_df, TEST: test_df})


def rows_of_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to one split. On the output of `union_splits`, the scan of the other split is pruned."""
    return df.where(col(SPLIT) == split)


def split_features_label(
    df: DataFrame, key_col: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the input without its label column, and a DataFrame of keys and labels."""
    require_columns(df, [key_col, label_col])
    return df.drop(label_col), df.select(columns([key_col, label_col]))


def move_keys_first(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Move the key columns to the front."""
    ordered_cols = [*key_cols, *(name for name in df.columns if name not in key_cols)]
    return df if ordered_cols == df.columns else df.select(columns(ordered_cols))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown through a plain projection inlines the expression at every reference in the filter. Wrapping
    it in a generator blocks that pushdown.
    """
    return df.select("*", explode(array(expr)).alias(name))


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most a few partitions per core, without a shuffle.

    Useful for aggregates such as sketches, where each task's output size is roughly independent of its row count.
    """
    spark = df.sparkSession
    return df.coalesce(
        4 * max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as model parameters, without triggering a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def digest_agg(cols: Sequence[str]) -> Column:
    """Build an aggregate that computes a string checksum of `cols`, independent of row order and partitioning."""
    hash_args = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL" for name in cols
    )
    return F.expr(
        f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_args}) AS DECIMAL(20, 0))))"
    )


def content_digest(df: DataFrame) -> str:
    """Compute `digest_agg` over all columns of a DataFrame."""
    return df.agg(digest_agg(df.columns)).first()[0]
