"""Binning, encoding and scaling queries built from individual stages and pipelines."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from tabgrove.functions import passenger
from tabgrove.functions.columns import column
from tabgrove.operators import folds
from tabgrove.operators.folds import FOLD
from tabgrove.operators.relational import SPLIT, TRAIN, rows_of_split, union_splits
from tabgrove.plans.cleaning import age_imputer, fare_imputer
from tabgrove.plans.combined_recipe import QUANTILE_BINS
from tabgrove.queries import shared_sql as sql
from tabgrove.sources.scratch import create_scratch_folder
from tabgrove.sources.tables import (
    ID,
    LABEL,
    read_feed,
    read_passengers,
    read_test,
    read_train,
)
from tabgrove.stages import (
    Branch,
    ColumnTransformer,
    FunctionTransformer,
    GroupImputer,
    OneHotEncoder,
    OrdinalEncoder,
    QuantileBinner,
    QuantileCut,
    Stage,
    StandardScaler,
    TargetEncoder,
)


def quantile_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each passenger's right-closed age and fare quantile bins and their edges, fitted on both splits."""
    passengers_df = read_passengers(spark, tables_dir)
    model = QuantileCut(QUANTILE_BINS).fit(passengers_df)
    output_cols = []
    for name in QUANTILE_BINS:
        low, high = model.bounds(name)
        output_cols += [
            f"{name}_bin",
            low.alias(f"{name}_low"),
            high.alias(f"{name}_high"),
        ]
    return model.transform(passengers_df).select(SPLIT, ID, *output_cols)


QUANTILE_CUT_SQL = f"""
WITH {sql.PASSENGERS}, {sql.edges("age", "passengers", 10)}, {sql.edges("fare", "passengers", 13)}
SELECT split, passenger_id,
    age_bin, (SELECT edge FROM age_edges WHERE step = age_bin) AS age_low,
    (SELECT edge FROM age_edges WHERE step = age_bin + 1) AS age_high,
    fare_bin, (SELECT edge FROM fare_edges WHERE step = fare_bin) AS fare_low,
    (SELECT edge FROM fare_edges WHERE step = fare_bin + 1) AS fare_high
FROM (SELECT *, {sql.right_closed_bin("age")} AS age_bin, {sql.right_closed_bin("fare")} AS fare_bin FROM passengers)
"""


def quantile_discretizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit left-closed age and fare bins on train and apply them to the feed, including out-of-range values."""
    model = QuantileBinner(QUANTILE_BINS).fit(read_train(spark, tables_dir))
    return (
        model.transform(read_feed(spark, tables_dir))
        .select("record_id", "age_bin", "fare_bin")
        .distinct()
    )


QUANTILE_DISCRETIZER_SQL = f"""
WITH {sql.PASSENGERS}, {sql.FEED_RECORDS}, {sql.edges("age", "train", 10)}, {sql.edges("fare", "train", 13)}
SELECT record_id, {sql.left_closed_bin("age")} AS age_bin, {sql.left_closed_bin("fare")} AS fare_bin FROM records
"""


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal-encode low- and high-cardinality train columns in sorted value order."""
    input_cols = ["pclass", "sibsp", "fare", "ticket"]
    train_df = read_train(spark, tables_dir).select(ID, *input_cols)
    return (
        OrdinalEncoder(input_cols).fit(train_df).transform(train_df).drop(*input_cols)
    )


ORDINAL_ENCODE_SQL = f"""
WITH {sql.PASSENGERS}
SELECT passenger_id, {sql.rank("pclass")} AS pclass_code, {sql.rank("sibsp")} AS sibsp_code,
    {sql.rank("fare")} AS fare_code, {sql.rank("ticket")} AS ticket_code
FROM train
"""


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a one-hot encoder on train and return the active indicator for each test passenger and input column."""
    input_cols = ["sex", "embarked", "sibsp", "cabin"]
    model = OneHotEncoder(input_cols).fit(read_train(spark, tables_dir))
    return model.active_columns(
        read_test(spark, tables_dir).select(ID, *input_cols), keys=[ID]
    )


_ONE_HOT_COLUMNS = f"""{sql.PASSENGERS},
cells AS (
    SELECT split, passenger_id, unnest(['sex', 'embarked', 'sibsp', 'cabin']) AS source_column,
        unnest([0, 1, 2, 3]) AS source_no, unnest([NULL, NULL, sibsp, NULL]) AS number,
        unnest([sex, embarked, sibsp::VARCHAR, cabin]) AS category
    FROM passengers
),
indicators AS (
    SELECT source_column, category, source_column || '_' || coalesce(category, 'nan') AS feature,
        (row_number() OVER (ORDER BY source_no, number NULLS LAST, category NULLS LAST) - 1)::INT AS column_no
    FROM cells WHERE split = 'train' GROUP BY source_column, source_no, number, category
)"""

ONE_HOT_ENCODE_SQL = f"""
WITH {_ONE_HOT_COLUMNS}
SELECT passenger_id, cells.source_column, column_no, feature
FROM cells LEFT JOIN indicators
    ON cells.source_column = indicators.source_column AND cells.category IS NOT DISTINCT FROM indicators.category
WHERE split = 'test'
"""


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ordered feature names of the encoder used in `one_hot_encode`."""
    model = OneHotEncoder(["sex", "embarked", "sibsp", "cabin"]).fit(
        read_train(spark, tables_dir)
    )
    return model.column_table(spark)


FEATURE_NAMES_SQL = (
    f"WITH {_ONE_HOT_COLUMNS} SELECT column_no, source_column, feature FROM indicators"
)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize the numeric columns of both splits using the train mean and population standard deviation."""
    input_cols = ["age", "fare", "sibsp", "parch"]
    numeric_df = read_passengers(spark, tables_dir).select(SPLIT, ID, *input_cols)
    return (
        StandardScaler(input_cols)
        .fit(rows_of_split(numeric_df, TRAIN))
        .transform(numeric_df)
        .drop(*input_cols)
    )


STANDARD_SCALE_SQL = f"""
WITH {sql.PASSENGERS}
SELECT split, passenger_id, {sql.z_score("age")} AS age_z, {sql.z_score("fare")} AS fare_z,
    {sql.z_score("sibsp")} AS sibsp_z, {sql.z_score("parch")} AS parch_z
FROM passengers
"""


def _select_families(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(ID, *keep, passenger.surname(col("full_name")).alias("family"))


def target_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target-encode each test passenger's family as its train survival rate, smoothed towards the global mean."""
    encoder = TargetEncoder(
        "family", LABEL, output="family_code", rows_output="train_rows"
    )
    model = encoder.fit(_select_families(read_train(spark, tables_dir), LABEL))
    return model.transform(_select_families(read_test(spark, tables_dir))).select(
        ID, "family", "train_rows", "family_code"
    )


TARGET_ENCODE_SQL = f"""
WITH families AS (
    SELECT {sql.FAMILY_SPACED} AS known, count(*) AS n, avg(survived) AS m FROM passengers_train GROUP BY 1
),
wanted AS (
    SELECT passenger_id, {sql.FAMILY_SPACED} AS family, (SELECT avg(survived) FROM passengers_train) AS p
    FROM passengers_test
)
SELECT passenger_id, family, coalesce(n, 0) AS train_rows, {sql.smoothed_rate("n", "m", "p")} AS family_code
FROM wanted LEFT JOIN families ON family IS NOT DISTINCT FROM known
"""


def stratified_folds(
    spark: SparkSession,
    tables_dir: str,
    count: int = folds.DEFAULT_FOLDS,
    seed: int = folds.DEFAULT_SEED,
) -> DataFrame:
    """Assign the train passengers to shuffled folds, stratified by label."""
    return folds.stratified_folds(
        read_train(spark, tables_dir).select(ID, LABEL), ID, LABEL, count, seed
    )


def target_encode_crossfit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target-encode families without leakage: train rows use out-of-fold statistics and test rows use all folds."""
    train_df = folds.stratified_folds(
        _select_families(read_train(spark, tables_dir), LABEL), ID, LABEL
    )
    model = TargetEncoder("family", LABEL, output="family_code", fold=FOLD).fit(
        train_df
    )
    encoded_df = model.transform(
        union_splits(train_df, _select_families(read_test(spark, tables_dir)))
    )
    return encoded_df.select(SPLIT, ID, "family", FOLD, "family_code")


def column_transformer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit three independent branches on the raw train columns and apply them to test."""
    branches = [
        Branch(GroupImputer("age", strategy="median", output="age_imputed"), ["age"]),
        Branch(StandardScaler(["age", "fare"]), ["age", "fare"]),
        Branch(
            FunctionTransformer(
                passenger.family_size, ["sibsp", "parch"], "family_size"
            ),
            ["sibsp", "parch"],
        ),
    ]
    model = ColumnTransformer(branches, keys=[ID], remainder="passthrough").fit(
        read_train(spark, tables_dir)
    )
    return model.transform(read_test(spark, tables_dir))


COLUMN_TRANSFORMER_SQL = f"""
WITH {sql.PASSENGERS}
SELECT passenger_id, coalesce(age, (SELECT median(age) FROM train)) AS age_imputed, {sql.z_score("age")} AS age_z,
    {sql.z_score("fare")} AS fare_z, {sql.FAMILY_SIZE} AS family_size, pclass, full_name, sex, ticket, cabin, embarked
FROM passengers QUALIFY split = 'test'
"""


def chain_fit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a pipeline on train that imputes, bins and standardizes age in sequence, then apply it to test."""
    pipeline = Pipeline(
        stages=[
            age_imputer(),
            QuantileBinner({"age": QUANTILE_BINS["age"]}),
            StandardScaler(["age_bin"]),
        ]
    )
    model = pipeline.fit(read_train(spark, tables_dir))
    return model.transform(read_test(spark, tables_dir)).select(
        ID, "age", "age_bin", "age_bin_z"
    )


CHAIN_FIT_TRANSFORM_SQL = f"""
WITH {sql.PASSENGERS},
filled AS (SELECT split, passenger_id, coalesce(age, {sql.AGE_MEDIAN}) AS age FROM passengers),
filled_train AS (SELECT * FROM filled WHERE split = 'train'),
{sql.edges("age", "filled_train", 10)}
SELECT passenger_id, age, age_bin, {sql.z_score("age_bin")} AS age_bin_z
FROM (SELECT *, {sql.left_closed_bin("age")} AS age_bin FROM filled) QUALIFY split = 'test'
"""


@dataclass(eq=False)
class CapModel(Stage, Model):
    """Clips the `target` column to the upper bound `cap`."""

    target: str
    cap: float | None

    def _transform(self, rows: DataFrame) -> DataFrame:
        value, cap = column(self.target), lit(self.cap)
        return rows.withColumn(self.target, when(value > cap, cap).otherwise(value))


@dataclass(eq=False)
class OutlierCap(Stage, Estimator):
    """Fits an upper bound `deviations` standard deviations above the mean.

    This is a minimal example of a custom stage that can be used in a pipeline, saved and loaded.
    """

    target: str
    deviations: float = 3.0

    def _fit(self, rows: DataFrame) -> CapModel:
        value = column(self.target)
        return CapModel(
            self.target,
            rows.agg(avg(value) + self.deviations * stddev_pop(value)).first()[0],
        )


def fitted_chain_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a pipeline with a custom stage, then reload it and apply it to the feed."""
    pipeline = Pipeline(
        stages=[fare_imputer(), OutlierCap("fare"), StandardScaler(["fare"])]
    )
    path = f"{create_scratch_folder(spark, 'chain')}/fitted"
    pipeline.fit(read_train(spark, tables_dir)).save(path)
    transformed_df = PipelineModel.load(path).transform(read_feed(spark, tables_dir))
    return transformed_df.select("record_id", "fare", "fare_z").distinct()


FITTED_CHAIN_RELOAD_SQL = f"""
WITH {sql.PASSENGERS}, {sql.FEED_RECORDS},
together AS (SELECT 'train' AS split, * FROM train UNION ALL BY NAME SELECT 'feed' AS split, * FROM records),
filled AS (SELECT split, record_id, coalesce(fare, {sql.FARE_MEDIAN}) AS fare FROM together),
capped AS (
    SELECT split, record_id, CASE WHEN fare > cap THEN cap ELSE fare END AS fare
    FROM (SELECT *, (SELECT avg(fare) + 3 * stddev_pop(fare) FROM filled WHERE split = 'train') AS cap FROM filled)
)
SELECT record_id, fare, {sql.z_score("fare")} AS fare_z FROM capped QUALIFY split = 'feed'
"""
