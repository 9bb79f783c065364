"""Queries for the combined and fitted feature recipes, and the staged jobs that run the combined recipe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabgrove.operators.folds import FOLD
from tabgrove.operators.relational import SPLIT, TEST, TRAIN, small_table, union_splits
from tabgrove.plans import combined_recipe, staged
from tabgrove.plans.cleaning import clean_passengers
from tabgrove.plans.combined_recipe import (
    GROUP_FEATURES,
    ORDINAL_FEATURES,
    FeatureMatrix,
)
from tabgrove.plans.fitted_recipe import ENCODING_FOLD, fit_recipe
from tabgrove.queries import shared_sql as sql
from tabgrove.sources.scratch import materialize, create_scratch_folder
from tabgrove.sources.tables import ID, LABEL, read_passengers, read_test, read_train

# A feature matrix's one-hot columns depend on the categories in train. Reports use a fixed schema with the
# expected categories, mapped here as output column -> (source column, category).
USUAL_CATEGORIES = {
    "sex_female": ("sex", "female"),
    "sex_male": ("sex", "male"),
    "deck_abc": ("deck", "ABC"),
    "deck_de": ("deck", "DE"),
    "deck_fg": ("deck", "FG"),
    "deck_m": ("deck", "M"),
    "embarked_c": ("embarked", "C"),
    "embarked_q": ("embarked", "Q"),
    "embarked_s": ("embarked", "S"),
    "title_dr": ("title", "Dr/Military/Noble/Clergy"),
    "title_master": ("title", "Master"),
    "title_mr": ("title", "Mr"),
    "title_mrs": ("title", "Mrs/Ms/Miss"),
    "size_alone": ("family_size_group", "Alone"),
    "size_large": ("family_size_group", "Large"),
    "size_medium": ("family_size_group", "Medium"),
    "size_small": ("family_size_group", "Small"),
}


def _build_report_layout(
    leading: tuple[str, ...], trailing: tuple[str, ...] = ()
) -> dict[str, str]:
    one_hot_cols = {
        name: f"{source_col}_{category}"
        for name, (source_col, category) in USUAL_CATEGORIES.items()
    }
    return (
        {name: name for name in leading}
        | one_hot_cols
        | {name: name for name in trailing}
    )


def _build_combined_report(matrix: FeatureMatrix) -> DataFrame:
    return matrix.model.expand_as(
        matrix.rows,
        [SPLIT, ID, LABEL],
        _build_report_layout(ORDINAL_FEATURES, GROUP_FEATURES),
    )


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute age, fare and embarkation port in both splits, and replace cabin with deck."""
    return clean_passengers(read_passengers(spark, tables_dir))


CLEAN_TABLE_SQL = f"WITH {sql.CLEANED} SELECT * FROM cleaned"


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the combined recipe's twelve unencoded features for each passenger."""
    return combined_recipe.derive_features(clean_table(spark, tables_dir))


DERIVED = f"""{sql.CLEANED}, {sql.edges("age", "cleaned", 10)}, {sql.edges("fare", "cleaned", 13)},
{sql.outcome_rates_cte("cleaned")},
derived AS (
    SELECT split, passenger_id, survived, pclass, sex, {sql.right_closed_bin("age")} AS age_bin,
        {sql.right_closed_bin("fare")} AS fare_bin, embarked, deck, {sql.SIZE_LABEL} AS family_size_group,
        ticket_frequency, {sql.TITLE} AS title, {sql.IS_MARRIED} AS is_married, survival_rate, survival_rate_na
    FROM rated
)"""

DERIVE_FEATURES_SQL = f"WITH {DERIVED} SELECT * FROM derived"


def full_matrix(spark: SparkSession, tables_dir: str) -> FeatureMatrix:
    """Build the combined recipe's feature matrix for both splits."""
    return combined_recipe.combined_matrix(clean_table(spark, tables_dir))


def encode_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the combined recipe's standardized feature matrix from the source tables without writing files."""
    return _build_combined_report(full_matrix(spark, tables_dir))


_RANKED = f"""{DERIVED},
ranked AS (
    SELECT * EXCLUDE (pclass), {sql.rank("pclass", "split = 'train'")} AS pclass,
        {sql.rank("age_bin", "split = 'train'")} AS age, {sql.rank("fare_bin", "split = 'train'")} AS fare
    FROM derived
)"""
_UNSCALED = (
    {name: name for name in ORDINAL_FEATURES}
    | {
        name: f"{source_col} IS NOT DISTINCT FROM '{category}'"
        for name, (source_col, category) in USUAL_CATEGORIES.items()
    }
    | {name: name for name in GROUP_FEATURES}
)

ENCODE_MATRIX_SQL = f"""
WITH {_RANKED}
SELECT split, passenger_id, survived,
    {", ".join(f"{sql.z_score(expr)} AS {name}" for name, expr in _UNSCALED.items())}
FROM ranked
"""


def feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned tables to a data directory, run the feature job on them and return its output matrix."""
    data_dir = create_scratch_folder(spark, "data")
    staged.run_cleaning(spark, data_dir, tables_dir)
    return _build_combined_report(staged.run_features(spark, data_dir))


FEATURE_JOB_SQL = ENCODE_MATRIX_SQL


def matrix_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature matrices and labels to CSV, then read back each row's label and numeric features."""
    data_dir = create_scratch_folder(spark, "data")
    staged.write_matrices(full_matrix(spark, tables_dir), data_dir)
    return staged.read_matrices(spark, data_dir).select(
        SPLIT, ID, LABEL, *ORDINAL_FEATURES, *GROUP_FEATURES
    )


MATRIX_CSV_SINK_SQL = f"""
SELECT split, passenger_id, survived, {", ".join(ORDINAL_FEATURES + GROUP_FEATURES)} FROM ({ENCODE_MATRIX_SQL})
"""


def matrix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the combined recipe's matrix columns in order, with the fitted mean and scale of each."""
    features = full_matrix(spark, tables_dir).model.features
    rows = [
        (i, feature.name, feature.scaling.mean, feature.scaling.scale)
        for i, feature in enumerate(features)
    ]
    return small_table(
        spark,
        rows,
        "column_no int, feature string, train_mean double, train_scale double",
    )


MATRIX_COLUMNS_SQL = f"""
WITH {_RANKED},
numbers AS (
    SELECT unnest([0, 1, 2, 8, 9, 10, 11]) AS source_no, unnest({list(ORDINAL_FEATURES + GROUP_FEATURES)}) AS feature,
        unnest([{", ".join(ORDINAL_FEATURES + GROUP_FEATURES)}]) AS number
    FROM ranked WHERE split = 'train'
),
categories AS (
    SELECT unnest([3, 4, 5, 6, 7]) AS source_no,
        unnest(['sex', 'deck', 'embarked', 'title', 'family_size_group']) AS source,
        unnest([sex, deck, embarked, title, family_size_group]) AS category
    FROM ranked WHERE split = 'train'
),
described AS (
    SELECT source_no, NULL AS category, feature, avg(number) AS train_mean,
        CASE WHEN min(number) = max(number) THEN 1 ELSE stddev_pop(number) END AS train_scale
    FROM numbers GROUP BY source_no, feature
    UNION ALL
    SELECT source_no, category, source || '_' || coalesce(category, 'nan'),
        count(*) / sum(count(*)) OVER (PARTITION BY source) AS share, coalesce(nullif(sqrt(share * (1 - share)), 0), 1)
    FROM categories GROUP BY source_no, source, category
)
SELECT (row_number() OVER (ORDER BY source_no, category NULLS LAST) - 1)::INT AS column_no, feature, train_mean,
    train_scale
FROM described
"""


def fitted_preprocessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the recipe on train with cross-fitted family encodings, apply it to test and return the feature matrix."""
    recipe, train_df = fit_recipe(read_train(spark, tables_dir), on_unseen="error")
    test_df = materialize(recipe.transform(read_test(spark, tables_dir)))
    recipe.matrix.check_unseen(test_df)
    features_df = union_splits(train_df, test_df).withColumn(FOLD, col(ENCODING_FOLD))
    return recipe.matrix.expand_as(
        features_df,
        [SPLIT, ID, FOLD],
        _build_report_layout(("family", *ORDINAL_FEATURES)),
    )


def staged_run_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop after the cleaning stage, let a second run do what is left, and account for every output."""
    data_dir = create_scratch_folder(spark, "data")
    staged.run_stages(spark, data_dir, ["clean"], tables_dir)
    staged.run_stages(spark, data_dir, ["clean", "features"], tables_dir)
    return staged.audit_outputs(spark, data_dir)


_OUTPUTS = (
    (staged.ALL_CLEAN, "passengers", "13", "count(*) FILTER (survived = 1)"),
    (staged.TRAIN_CLEAN, TRAIN, "12", "count(*) FILTER (survived = 1)"),
    (staged.TEST_CLEAN, TEST, "12", "0"),
    (staged.X_TRAIN, TRAIN, "(SELECT count(*) + 1 FROM features)", "NULL"),
    (staged.X_TEST, TEST, "(SELECT count(*) + 1 FROM features)", "NULL"),
    (staged.Y_TRAIN, TRAIN, "2", "count(*) FILTER (survived = 1)"),
)

STAGED_RUN_RESTART_SQL = f"WITH {sql.PASSENGERS}, features AS ({MATRIX_COLUMNS_SQL})" + " UNION ALL".join(
    f"""
    SELECT '{name}' AS output_name, count(*) AS row_count, count(DISTINCT passenger_id) AS distinct_ids,
        {column_count}::INT AS column_count, {positives} AS positives
    FROM {table}""" for name, table, column_count, positives in _OUTPUTS
)
