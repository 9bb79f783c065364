"""Test forest training jobs for held-out accuracy, report consistency and checkpoint recovery."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tabgrove.forest import ForestSettings
from tabgrove.operators.folds import stratified_folds
from tabgrove.plans import cross_validation, evaluation, tuning
from tabgrove.plans.backtest import backtest
from tabgrove.plans.fitted_recipe import fit_model, load_model, publish_model
from tabgrove.queries import feeds, forests, recipes
from tabgrove.queries.catalog import all_queries
from tabgrove.session import map_concurrently
from tabgrove.sources.tables import read_feed, read_test, read_train
from tests.helpers import (
    assert_rows,
    read_csv_folder,
    connect_duckdb,
    to_pandas,
    pairwise_auc,
    collect_sorted_rows,
)

TINY_FOREST_SETTINGS = ForestSettings(trees=4, max_depth=2)


class Stopped(Exception):
    pass


def fail_on_nth_call(monkeypatch, module, name, call_number):
    """Patch a function to fail on its n-th call, and return a list that records each call's arguments."""
    original, calls = getattr(module, name), []

    def wrapper(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise Stopped
        return original(*args)

    monkeypatch.setattr(module, name, wrapper)
    return calls


@pytest.fixture(scope="module")
def reports(spark, small_tables):
    """Run each query that trains a forest and return the results keyed by query."""
    queries = [
        query
        for query in all_queries().values()
        if query.__module__ == forests.__name__
    ]
    queries += [feeds.retrain_on_corrections, feeds.model_backtest]
    return dict(
        zip(
            queries,
            map_concurrently(
                spark, lambda query: to_pandas(query(spark, small_tables)), queries
            ),
        )
    )


@pytest.fixture(scope="module")
def train(spark, small_tables):
    return to_pandas(read_train(spark, small_tables))


@pytest.fixture(scope="module")
def sex_auc(train):
    return pairwise_auc(train["survived"], train["sex"] == "female")


@pytest.fixture(scope="module")
def majority_share(train):
    return train["survived"].value_counts(normalize=True).max()


@pytest.fixture(scope="module")
def awkward_matrix(spread_out, awkward_tables):
    return recipes.full_matrix(spread_out, awkward_tables)


def mean_difference_by_sex(pdf: pd.DataFrame, col_name: str) -> float:
    means = pdf.groupby("sex")[col_name].mean()
    return means["female"] - means["male"]


@pytest.mark.parametrize(
    ("query", "name"),
    [(forests.train_and_predict, "probability"), (forests.predict_probability, "p1")],
)
def test_every_test_passenger_gets_a_plausible_prediction(
    reports, spark, small_tables, train, query, name
):
    pdf = to_pandas(read_test(spark, small_tables)).merge(
        reports[query], how="outer", validate="1:1"
    )
    assert (
        pdf[name].between(0, 1).all() and ((pdf[name] >= 0.5) == pdf["survived"]).all()
    )
    assert pdf[name].mean() == pytest.approx(train["survived"].mean(), abs=0.1)
    assert (
        mean_difference_by_sex(pdf, name)
        >= mean_difference_by_sex(train, "survived") / 2
    )


def test_cross_validation_accounts_for_every_row(
    reports, train, sex_auc, majority_share
):
    folds = reports[forests.cross_validate]
    assert list(folds["fold"]) == [1, 2, 3, 4, 5] and set(
        folds["fit_rows"] + folds["validation_rows"]
    ) == {len(train)}
    assert folds["validation_rows"].sum() == len(train)
    assert folds["validation_positives"].sum() == train["survived"].sum()
    assert folds["train_auc"].mean() > folds["validation_auc"].mean() > sex_auc
    assert list(folds["mean_oob_score"]) == pytest.approx(
        [folds["oob_score"].mean()] * 5
    )
    assert folds["oob_score"].min() > majority_share


def test_importance_report(reports):
    report = reports[forests.importance_report]
    assert list(report.groupby("fold")["importance"].sum()) == pytest.approx([1] * 5)
    means = report.groupby("column_no")["importance"].transform("mean")
    assert list(report["mean_importance"]) == pytest.approx(list(means))
    ranked = report.query("fold == 1").sort_values(
        ["mean_importance", "column_no"], ascending=[False, True]
    )
    assert list(ranked["importance_rank"]) == list(range(1, len(ranked) + 1))
    assert "survival_rate" in list(ranked["feature"][:5])
    importances = ranked.set_index("feature")["mean_importance"]
    assert (
        importances.filter(like="sex_").sum()
        > importances.filter(like="embarked_").sum()
    )


def test_single_forest_feature_importances(reports):
    scores = reports[forests.feature_importances].set_index("feature")["importance"]
    assert (
        scores.sum() == pytest.approx(1)
        and scores.filter(like="sex_").sum() > scores.filter(like="embarked_").sum()
    )


def test_roc_report(reports, sex_auc):
    curve = reports[forests.roc_report].sort_values("point_no")
    assert list(curve["point_no"]) == list(range(100)) and curve.notna().all(axis=None)
    assert curve["mean_tpr"].is_monotonic_increasing and list(
        curve["mean_tpr"].iloc[[0, -1]]
    ) == [0, 1]
    assert list(curve["mean_auc"]) == pytest.approx(
        [np.trapezoid(curve["mean_tpr"], curve["fpr"])] * 100
    )
    assert curve["mean_auc"].min() > sex_auc


def test_fold_roc_curves_match_reported_auc_and_mean_curve(reports):
    folds = reports[forests.cross_validate].set_index("fold")
    interpolated_tprs = []
    for fold, curve in (
        reports[forests.fold_roc_curves].sort_values("point_no").groupby("fold")
    ):
        assert (
            list(curve["point_no"]) == list(range(len(curve)))
            and (curve["threshold"].diff()[2:] < 0).all()
        )
        counts, (row_count, positives) = (
            curve[["true_positives", "false_positives"]],
            folds.iloc[fold - 1, 1:3],
        )
        assert counts.iloc[[0, -1]].values.tolist() == [
            [0, 0],
            [positives, row_count - positives],
        ]
        assert set(curve["auc"]) == {folds.loc[fold, "validation_auc"]}
        assert np.trapezoid(curve["tpr"], curve["fpr"]) == pytest.approx(
            folds.loc[fold, "validation_auc"]
        )
        interpolated_tprs.append(
            np.interp(np.arange(1, 100) / 99, curve["fpr"], curve["tpr"])
        )
    mean_curve = reports[forests.roc_report].sort_values("point_no")["mean_tpr"]
    assert len(interpolated_tprs) == 5 and list(mean_curve[1:]) == pytest.approx(
        np.mean(interpolated_tprs, axis=0)
    )


def test_predictions_equal_mean_of_fold_probabilities(reports):
    fold_scores = reports[forests.fold_test_probabilities]
    by_fold = fold_scores.pivot(index="passenger_id", columns="fold", values="p1")
    predicted = (
        reports[forests.train_and_predict]
        .set_index("passenger_id")["probability"]
        .sort_index()
    )
    assert list(by_fold.mean(axis=1, skipna=False)) == pytest.approx(list(predicted))
    assert len(by_fold.T.drop_duplicates()) == 5 and np.allclose(
        fold_scores["p0"] + fold_scores["p1"], 1
    )


def test_null_routes_match_tree_traversal_of_training_rows(
    reports, spark, small_tables
):
    matrix = recipes.full_matrix(spark, small_tables)
    train_pdf = to_pandas(matrix.model.expand(matrix.rows, keep=["split"])).query(
        "split == 'train'"
    )
    nodes = reports[forests.forest_fit].merge(
        reports[forests.forest_null_routes], how="outer", validate="1:1"
    )
    assert (
        nodes["null_child"].isna().equals(nodes["feature"].isna())
        and nodes["null_rows"].sum() > 0
    )
    for _, tree in nodes.sort_values("node_no").groupby("tree_no"):
        node_ids = np.ones(len(train_pdf), int)
        for node in tree.dropna(subset="feature").itertuples():
            in_node = node_ids == node.node_no
            values = train_pdf[node.feature]
            assert (node.train_rows, node.null_rows) == (
                in_node.sum(),
                values[in_node].isna().sum(),
            )
            child_ids = np.where(
                values.isna(), node.null_child, 2 * node_ids + (values > node.threshold)
            )
            node_ids = np.where(in_node, child_ids, node_ids)
        assert set(node_ids) == set(tree.dropna(subset="p1")["node_no"])


def test_tuning_ranks_candidates_by_out_of_fold_auc(reports, train):
    report = reports[forests.tune_forest]
    candidates = report.groupby(["max_depth", "min_leaf_rows"])
    assert list(candidates.groups) == [
        (5, 6),
        (5, 60),
        (7, 6),
        (7, 60),
        (9, 6),
        (9, 60),
    ]
    assert set(candidates["validation_rows"].sum()) == {len(train)}
    assert list(report["mean_auc"]) == pytest.approx(
        list(candidates["validation_auc"].transform("mean"))
    )
    assert list(report["std_auc"]) == pytest.approx(
        list(candidates["validation_auc"].transform("std", ddof=0))
    )
    ranked = report.query("fold == 1").sort_values(
        ["mean_auc", "max_depth"], ascending=[False, True]
    )
    assert list(ranked["candidate_rank"]) == [1, 2, 3, 4, 5, 6]
    assert ranked["mean_auc"].min() > 0.7 and ranked["mean_auc"].nunique() > 1

    scores = reports[forests.out_of_fold_scores].groupby("fold")
    fold_aucs = [
        pairwise_auc(fold["survived"], fold["probability"]) for _, fold in scores
    ]
    assert list(
        candidates.get_group((7, 6)).sort_values("fold")["validation_auc"]
    ) == pytest.approx(fold_aucs)


def test_tuning_breaks_ties_and_publishes_best_model(spark, awkward_tables, tmp_path):
    tied_grid = [(3, 500), (2, 400), (2, 500)]
    report = tuning.tune_forest(
        read_train(spark, awkward_tables),
        str(tmp_path),
        TINY_FOREST_SETTINGS,
        tied_grid,
        folds=2,
    )
    ranks = report.where("fold = 1").select(
        "max_depth", "min_leaf_rows", "mean_auc", "candidate_rank"
    )
    assert_rows(ranks, [(2, 500, 0.5, 1), (2, 400, 0.5, 2), (3, 500, 0.5, 3)])
    assert load_model(spark, str(tmp_path)).settings == replace(
        TINY_FOREST_SETTINGS, min_leaf_rows=500
    )


def test_backtest_evaluates_new_labelled_passengers(
    spread_out, awkward_tables, tmp_path
):
    train = read_train(spread_out, awkward_tables)
    feed = read_feed(spread_out, awkward_tables)
    model = fit_model(train, TINY_FOREST_SETTINGS)
    report = backtest(model, feed, train, str(tmp_path))

    holdout_sql = f"""SELECT DISTINCT record_id, now.survived, now.sex, now.pclass::VARCHAR AS pclass, 'all' AS all,
            make_timestamp(epoch_us(received_at))::DATE::VARCHAR AS received_on
        FROM ({feeds.CORRECTIONS_UPSERT_SQL}) now JOIN passenger_feed USING (record_id)
        WHERE now.survived IS NOT NULL AND now.passenger_id NOT IN (SELECT passenger_id FROM passengers_train)"""
    scored_df = model.transform(
        feed.where("NOT pclass <=> 4").withColumn("age", expr("nullif(age, -1)"))
    )
    scores = to_pandas(scored_df.select("record_id", "probability").distinct())
    pdf = (
        connect_duckdb(awkward_tables)
        .sql(holdout_sql)
        .to_arrow_table()
        .to_pandas()
        .merge(scores, how="left")
    )
    expected = []
    for segment in ("all", "sex", "pclass", "received_on"):
        for category, group in pdf.groupby(segment, dropna=False):
            labels, probs = (
                group.dropna(subset="probability")[["survived", "probability"]]
                .to_numpy()
                .T
            )
            means = (
                (probs.mean(), ((probs >= 0.5) == labels).mean())
                if len(probs)
                else (None, None)
            )
            auc = pairwise_auc(labels, probs) if len(set(labels)) == 2 else None
            counts = len(group), len(probs), int(labels.sum())
            expected.append(
                (segment, None if pd.isna(category) else category, *counts, *means, auc)
            )
    assert_rows(report, expected)
    assert len(read_csv_folder(tmp_path)[1]) == len(expected)


def test_published_model_generalizes_to_new_passengers(reports):
    report = reports[feeds.model_backtest].set_index(["segment", "category"])
    assert (
        len(
            report.groupby("segment")[["labelled_rows", "scored_rows", "positives"]]
            .sum()
            .drop_duplicates()
        )
        == 1
    )
    assert report.loc[("all", "all"), "auc"] > 0.65
    assert report["mean_probability"].isna().equals(report["scored_rows"] == 0)


def test_published_trees_apply_to_the_standardized_matrix(
    reports, spark, small_tables, sex_auc
):
    matrix = recipes.full_matrix(spark, small_tables)
    pdf = to_pandas(matrix.model.expand(matrix.rows, keep=["survived"])).dropna()
    score_sums = np.zeros(len(pdf))
    for _, tree in (
        reports[forests.forest_fit].sort_values("node_no").groupby("tree_no")
    ):
        node_ids = np.ones(len(pdf), int)
        for node in tree.dropna(subset="feature").itertuples():
            node_ids = np.where(
                node_ids == node.node_no,
                2 * node_ids + (pdf[node.feature] > node.threshold),
                node_ids,
            )
        score_sums += tree.set_index("node_no")["p1"].loc[node_ids].to_numpy()
    assert pairwise_auc(pdf["survived"], score_sums) > sex_auc


def test_out_of_bag_scores(reports, train, majority_share):
    report = reports[forests.oob_score]
    assert len(report.merge(train)) == len(report) == len(train)
    assert (report["oob_trees"] / report["tree_count"]).mean() == pytest.approx(
        1 / np.e, abs=0.02
    )
    assert report["oob_probability"].isna().equals(report["oob_trees"] == 0)
    scored_pdf = report.dropna()
    accuracy = ((scored_pdf["oob_probability"] > 0.5) == scored_pdf["survived"]).mean()
    assert (
        list(report["oob_score"].unique()) == pytest.approx([accuracy])
        and accuracy > majority_share
    )


def test_training_stops_when_oob_score_converges(reports, majority_share):
    steps = reports[forests.forest_growth]
    assert list(steps["tree_count"]) == [25 * step for step in range(1, len(steps) + 1)]
    np.testing.assert_allclose(steps["score_change"], steps["oob_score"].diff())
    assert (
        list(steps["is_last"])
        == list(steps["score_change"].abs() < 0.005)
        == [False] * (len(steps) - 1) + [True]
    )
    assert steps["oob_score"].iloc[-1] > majority_share


def test_out_of_fold_scores_match_recipe_comparison(reports, train, sex_auc):
    scores = reports[forests.out_of_fold_scores]
    assert len(scores.merge(train)) == len(scores) == len(train)
    assert scores["probability"].mean() == pytest.approx(
        train["survived"].mean(), abs=0.05
    )
    assert pairwise_auc(scores["survived"], scores["probability"]) > sex_auc

    comparison = (
        reports[forests.recipe_comparison].set_index(["recipe", "fold"]).sort_index()
    )
    for fold, fold_pdf in scores.groupby("fold"):
        accuracy = ((fold_pdf["probability"] >= 0.5) == fold_pdf["survived"]).mean()
        expected = [
            len(fold_pdf),
            pairwise_auc(fold_pdf["survived"], fold_pdf["probability"]),
            accuracy,
        ]
        assert list(comparison.loc["fitted", fold]) == pytest.approx(expected)
        assert comparison.loc["combined", fold]["validation_rows"] == len(fold_pdf)
    assert comparison.loc["combined"]["validation_auc"].mean() > sex_auc


def test_held_out_labels_do_not_leak_into_out_of_fold_scores(spark, awkward_tables):
    folds_df = stratified_folds(
        read_train(spark, awkward_tables), "passenger_id", "survived", folds=2
    )
    flipped_df = folds_df.withColumn(
        "survived", expr("IF(fold = 1, 1 - survived, survived)")
    )
    before, after = (
        evaluation.score_folds(df, TINY_FOREST_SETTINGS, 2).drop("survived")
        for df in (folds_df, flipped_df)
    )
    assert collect_sorted_rows(before.where("fold = 1")) == collect_sorted_rows(
        after.where("fold = 1")
    )
    assert collect_sorted_rows(before) != collect_sorted_rows(after)


def test_retraining_scores_exactly_the_current_unlabelled_passengers(
    reports, small_tables
):
    current = (
        connect_duckdb(small_tables)
        .sql(feeds.CORRECTIONS_UPSERT_SQL)
        .to_arrow_table()
        .to_pandas()
    )
    predicted = reports[feeds.retrain_on_corrections]
    joined = current[current["survived"].isna()].merge(
        predicted, how="outer", validate="1:1"
    )
    assert len(joined) == len(predicted) == current["survived"].isna().sum()
    assert ((joined["probability"] >= 0.5) == joined["prediction"]).all()
    assert (
        mean_difference_by_sex(joined, "probability")
        >= mean_difference_by_sex(current, "survived") / 2
    )


def test_latest_published_model_scores_rows_independently(
    spread_out, awkward_tables, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_model(spread_out, str(tmp_path))
    model = fit_model(read_train(spread_out, awkward_tables), TINY_FOREST_SETTINGS)
    for seed in (1, model.forest.seed):
        publish_model(
            spread_out,
            replace(model, forest=replace(model.forest, seed=seed)),
            str(tmp_path),
        )
    loaded = load_model(spread_out, str(tmp_path))
    assert loaded.forest.seed == model.forest.seed

    test_df = read_test(spread_out, awkward_tables)
    all_scores = dict(
        model.transform(test_df).select("passenger_id", "probability").collect()
    )
    subset_scores = dict(
        loaded.transform(test_df.where("sex = 'female'"))
        .select("passenger_id", "probability")
        .collect()
    )
    assert (
        len(all_scores) == test_df.count()
        and subset_scores
        and subset_scores.items() < all_scores.items()
    )


def test_cross_validation_resumes_without_retraining_completed_folds(
    awkward_matrix, tmp_path, monkeypatch
):
    def run(name, settings=TINY_FOREST_SETTINGS, **options):
        return cross_validation.cross_validate(
            awkward_matrix, f"{tmp_path}/{name}", settings, folds=3, **options
        )

    baseline = run("unbroken")
    calls = fail_on_nth_call(monkeypatch, cross_validation, "grow_without_folds", 2)
    with pytest.raises(Stopped):
        run("broken", folds_at_once=1)
    resumed = run("broken")
    assert [folds for _, _, folds in calls] == [[1], [2], [2, 3]]
    for method in (
        "metrics",
        "importances",
        "validation_steps",
        "test_votes",
        "predictions",
    ):
        assert collect_sorted_rows(getattr(resumed, method)()) == collect_sorted_rows(
            getattr(baseline, method)()
        )
    assert_rows(
        resumed.test_votes().groupBy("passenger_id").avg("probability"),
        resumed.predictions().drop("survived"),
    )

    run("broken", replace(TINY_FOREST_SETTINGS, seed=1))
    assert calls[-1][2] == [1, 2, 3]


def test_incremental_training_resumes_from_last_completed_step(
    awkward_matrix, tmp_path, monkeypatch
):
    def run(name):
        run_dir = f"{tmp_path}/{name}"
        settings = replace(TINY_FOREST_SETTINGS, trees=5)
        return evaluation.grow_until_converged(
            awkward_matrix, run_dir, settings, trees_per_step=2, tolerance=0
        )

    _, baseline = run("unbroken")
    calls = fail_on_nth_call(monkeypatch, evaluation, "grow_forest", 2)
    with pytest.raises(Stopped):
        run("broken")
    forest, resumed = run("broken")
    assert [list(trees) for _, _, trees in calls] == [[1, 2], [3, 4], [3, 4], [5]]
    assert (
        collect_sorted_rows(resumed) == collect_sorted_rows(baseline)
        and forest.tree_count == 5
    )
