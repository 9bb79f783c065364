"""Test that approximate results stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tabgrove.operators import roc, sketches
from tabgrove.queries import imputation, model_logs, profiles
from tabgrove.sources.tables import read_passengers
from tabgrove.stages import GroupImputer
from tests.helpers import to_pandas, collect_sorted_rows


def assert_near_rank(value, values, quantile, rank_error=0.001):
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = math.floor((quantile - rank_error) * count)
    max_rank = math.ceil((quantile + rank_error) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= value
        <= sorted_values[min(max_rank, count) - 1]
    )


def assert_bins(bins_pdf, values, num_bins):
    edges = bins_pdf.sort_values("bin_no")["upper_edge"].to_numpy()
    assert (
        len(edges) == num_bins
        and edges[-1] == values.max()
        and (np.diff(edges) >= 0).all()
    )
    for bin_no, edge in enumerate(edges, 1):
        assert_near_rank(edge, values, bin_no / num_bins)
    expected_counts = np.bincount(np.searchsorted(edges, values), minlength=num_bins)
    assert list(bins_pdf.sort_values("bin_no")["row_count"]) == list(expected_counts)
    assert set(bins_pdf["value_count"]) == {len(values)}


def assert_category_counts(actual, values):
    exact_counts = Counter(values.dropna())
    assert actual.value_count == exact_counts.total()
    assert abs(actual.distinct_count - len(exact_counts)) <= 0.05 * len(exact_counts)
    assert (
        (actual.top_category in exact_counts)
        if exact_counts
        else (actual.top_category is None)
    )
    assert (
        max(exact_counts.values(), default=0) - exact_counts[actual.top_category]
        <= 0.001 * exact_counts.total()
    )
    assert (
        abs(actual.top_frequency - exact_counts[actual.top_category])
        <= 0.001 * exact_counts.total()
    )


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(0, 200_000, 1, 7).selectExpr(
        "exp(hash(id) / 2e8) AS skewed",
        "double(IF(id % 3 = 0, id % 100, 7)) AS tied",
        "1000 + hash(id) / 1e18 AS narrow",
        "double(NULL) AS blank",
        "int(hash(id) / 2 + hash(-id) > 1e9) AS label",
        "string(id) AS unique",
        "CASE id % 6 WHEN 0 THEN '' WHEN 1 THEN string(id) END AS mostly_null",
    )


def test_approx_bins_within_error_bounds(many):
    bins_per_column = {"skewed": 13, "tied": 10, "blank": 4}
    bins_pdf = to_pandas(sketches.approx_bins(many, bins_per_column))
    input_pdf = to_pandas(many)
    assert set(bins_pdf["column_name"]) == {"skewed", "tied"}
    for name, column_bins in bins_pdf.groupby("column_name"):
        assert_bins(column_bins, input_pdf[name], bins_per_column[name])
    assert sketches.approx_bins(many, {"blank": 4}).count() == 0


def test_approx_category_counts_within_error_bounds(many):
    input_pdf = to_pandas(many)
    for row in sketches.approx_category_counts(
        many, ["unique", "mostly_null", "blank"]
    ).collect():
        assert_category_counts(row, input_pdf[row.column_name])


def test_approx_median_within_error_bounds(many):
    model = GroupImputer("skewed", strategy="median", rank_error=0.001).fit(many)
    assert_near_rank(model.statistics.table.first()[0], to_pandas(many)["skewed"], 0.5)


@pytest.mark.parametrize("score", ["skewed", "tied", "narrow"])
def test_approx_auc_within_error_bounds_across_distributions(many, score):
    exact = roc.roc_auc(roc.roc_steps(many, [], "label", score), []).first()
    assert tuple(roc.approx_roc_auc(many, [], "label", score).first()) == pytest.approx(
        tuple(exact), abs=0.002
    )


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_approx_reports_within_error_bounds(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    passengers = to_pandas(read_passengers(spark, tables_dir))

    approx_aucs = collect_sorted_rows(model_logs.approx_fold_auc(spark, tables_dir))
    exact_aucs = collect_sorted_rows(model_logs.fold_auc(spark, tables_dir))
    assert approx_aucs == [pytest.approx(row, abs=0.002) for row in exact_aucs]

    for name, column_bins in to_pandas(
        profiles.approx_quantile_cut(spark, tables_dir)
    ).groupby("column_name"):
        assert_bins(
            column_bins, passengers[name].dropna(), {"age": 10, "fare": 13}[name]
        )

    passengers["family"] = (
        passengers["full_name"]
        .str.split(",")
        .str[0]
        .str.replace(r"[!-/:-@\[-`{-~]", "", regex=True)
    )
    for row in profiles.approx_category_counts(spark, tables_dir).collect():
        assert_category_counts(row, passengers[row.column_name])

    imputed_pdf = to_pandas(imputation.approx_median_imputer(spark, tables_dir)).rename(
        columns={"fare": "result"}
    )
    joined_pdf = passengers.merge(imputed_pdf)
    assert len(joined_pdf) == len(passengers) and joined_pdf["result"].mask(
        joined_pdf["fare_filled"]
    ).equals(joined_pdf["fare"])
    for _, group in joined_pdf.groupby(["pclass", "sibsp", "parch"]):
        train_fares = group.query("split == 'train'")["fare"].dropna()
        assert group["fare_filled"].equals(
            group["fare"].isna() & (len(train_fares) > 0)
        )
        for value in group.query("fare_filled")["result"]:
            assert_near_rank(value, train_fares, 0.5)
