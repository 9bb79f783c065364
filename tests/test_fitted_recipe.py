"""Test the fitted preprocessing recipe against a pandas reference implementation."""

import numpy as np
import pandas as pd
import pytest

from tabgrove.queries import encoding, recipes
from tabgrove.queries import shared_sql as sql
from tests.helpers import connect_duckdb, to_pandas

KEYS = ["split", "passenger_id"]


def family_codes(pdf: pd.DataFrame) -> list[float]:
    train = pdf[pdf["split"] == "train"]
    codes = []
    for row in pdf.itertuples():
        fit_pdf = train[train["fold"] != row.fold]
        labels = fit_pdf[
            (
                fit_pdf["family"].isna()
                if pd.isna(row.family)
                else fit_pdf["family"] == row.family
            )
        ]["survived"]
        prior = fit_pdf["survived"].mean()
        rate = labels.mean()
        weight = len(labels) * prior * (1 - prior)
        codes.append(
            prior + (rate - prior) * weight / (weight + rate * (1 - rate))
            if weight
            else prior
        )
    return codes


def load_reference_features(tables_dir: str) -> pd.DataFrame:
    statement = f"""
        WITH {sql.PASSENGERS},
        filled AS (
            SELECT * REPLACE (coalesce(age, {sql.AGE_MEDIAN}) AS age, coalesce(fare, {sql.FARE_MEDIAN}) AS fare,
                coalesce(embarked, {sql.mode_sql("embarked", "train")}) AS embarked)
            FROM passengers
        ),
        known AS (SELECT * FROM filled WHERE split = 'train'),
        {sql.edges("age", "known", 10)}, {sql.edges("fare", "known", 13)}
        SELECT split, passenger_id, survived, pclass, sex, embarked, {sql.FAMILY_SPACED} AS family, {sql.DECK} AS deck,
            {sql.TITLE} AS title, {sql.SIZE_GROUP} AS family_size_group, {sql.left_closed_bin("age")} AS age,
            {sql.left_closed_bin("fare")} AS fare
        FROM filled
    """
    return connect_duckdb(tables_dir).sql(statement).to_arrow_table().to_pandas()


@pytest.fixture(
    params=[("spark", "small_tables"), ("spread_out", "awkward_tables")],
    ids=["small", "awkward"],
)
def case(request):
    return tuple(map(request.getfixturevalue, request.param))


def test_cross_fitted_target_encoding_matches_reference(case):
    actual = to_pandas(encoding.target_encode_crossfit(*case))
    pdf = actual.drop(columns="family").merge(
        load_reference_features(case[1]), on=KEYS, how="outer", validate="1:1"
    )
    assert pdf["fold"].isna().equals(pdf["split"] == "test")
    assert list(pdf["family_code"]) == pytest.approx(family_codes(pdf))

    folds = to_pandas(encoding.stratified_folds(*case)).set_index("passenger_id")[
        "fold"
    ]
    assert (
        pdf.query("split == 'train'").set_index("passenger_id")["fold"].to_dict()
        == folds.to_dict()
    )


def test_feature_matrix_matches_reference(case):
    actual = to_pandas(recipes.fitted_preprocessor(*case))
    pdf = actual[[*KEYS, "fold"]].merge(
        load_reference_features(case[1]), on=KEYS, validate="1:1"
    )
    is_train = pdf["split"] == "train"

    unscaled = {"family": pd.Series(family_codes(pdf))}
    for name in ("pclass", "age", "fare"):
        ranks = {
            value: rank
            for rank, value in enumerate(np.unique(pdf[name][is_train].dropna()))
        }
        unscaled[name] = pdf[name].map(ranks)
    for name, (source, category) in recipes.USUAL_CATEGORIES.items():
        unscaled[name] = (pdf[source] == category).astype(float)

    assert list(actual.columns) == [*KEYS, "fold", *unscaled] and len(actual) == len(
        load_reference_features(case[1])
    )
    for name, values in unscaled.items():
        expected = (values - values[is_train].mean()) / (
            values[is_train].std(ddof=0) or 1
        )
        np.testing.assert_allclose(actual[name], expected, atol=1e-9, err_msg=name)
