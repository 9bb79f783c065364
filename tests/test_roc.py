"""Test ROC curves and AUC against hand-computed results, including very large row counts."""

import pytest

from tabgrove.operators import roc
from tabgrove.operators.relational import small_table
from tests.helpers import assert_rows


@pytest.fixture
def steps(any_session):
    scores_df = small_table(
        any_session, [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0)], "score double, label int"
    )
    return roc.roc_steps(scores_df, [], "label", "score")


def test_tied_scores_produce_single_roc_point(steps):
    expected_points = [
        (0, None, 0.0, 0.0),
        (1, 0.9, 0.0, 0.5),
        (2, 0.8, 0.5, 1.0),
        (3, 0.3, 1.0, 1.0),
    ]
    assert_rows(roc.roc_points(steps, []), expected_points)
    assert_rows(roc.roc_auc(steps, []), [(2, 2, 0.875)])


def test_resampled_curve_starts_at_zero(steps):
    expected_tprs = [0.0, 0.75, 1.0, 1.0, 1.0]
    assert_rows(
        roc.resample_curves(steps, [], points=5),
        [(n, n / 4, tpr) for n, tpr in enumerate(expected_tprs)],
    )


def test_single_class_folds_are_excluded_from_resampling_and_summary(any_session):
    scores = [
        (1, 0.9, 1),
        (1, 0.1, 0),
        (2, 0.4, 0),
        (2, 0.6, 0),
        (3, 0.4, 1),
        (3, 0.6, 1),
    ]
    scores_df = small_table(any_session, scores, "fold int, score double, label int")
    steps = roc.roc_steps(scores_df, ["fold"], "label", "score")
    assert_rows(
        roc.resample_curves(steps, ["fold"], points=3),
        [(1, 0, 0.0, 0.0), (1, 1, 0.5, 1.0), (1, 2, 1.0, 1.0)],
    )
    assert_rows(roc.summarize_auc(steps, [], "fold", points=3), [(1, 0.75, 1.0, 0.0)])


def test_large_row_counts_do_not_overflow(spark):
    num_rows = 10**13
    counts = [(0.9, num_rows, 0), (0.8, num_rows, num_rows), (0.3, 0, num_rows)]
    steps = roc.roc_steps_from_counts(
        small_table(spark, counts, "threshold double, positives long, negatives long"),
        [],
    )
    assert_rows(roc.roc_auc(steps, []), [(2 * num_rows, 2 * num_rows, 0.875)])
    assert_rows(
        roc.resample_curves(steps, [], points=5).filter("point_no = 1"),
        [(1, 0.25, 0.75)],
    )
