"""Test the random forest against a row-level reference implementation, and against MLlib on held-out data."""

import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tabgrove.forest import (
    FeatureSpace,
    ForestModel,
    ForestSettings,
    RandomForest,
    TrainingSet,
    kernels,
    training,
)
from tabgrove.forest import splits as split_choice
from tabgrove.forest.layout import LEAF, build_trees
from tabgrove.forest.model import count_scores, oob_correct, oob_probability
from tabgrove.forest.training import FeatureSampler, grow_forest, grow_without_folds
from tabgrove.stages import Feature
from tests.helpers import (
    assert_rows,
    to_pandas,
    pairwise_auc,
    physical_plan,
    collect_sorted_rows,
)

FEATURES = [
    "a",
    "b",
    "noise",
    *(Feature(f"c_{category}", "c", category) for category in range(3)),
]
SETTINGS = ForestSettings(trees=6, max_depth=4, max_bins=16)


def sample(session, start=0, end=1200):
    """Generate rows with nulls and many duplicates, labelled from two numeric features and a categorical one."""
    df = session.range(start, end).selectExpr(
        "id",
        "int(id % 3 + 1) AS fold",
        "double(nullif(pmod(hash(id), 6), 0)) AS a",
        "pmod(hash(id, 1), 40) / 4 AS b",
        "pmod(hash(id, 2), 2) AS noise",
        "nullif(pmod(hash(id, 3), 4), 3) AS c",
    )
    return df.selectExpr(
        "*",
        "int(coalesce(a, 6) + b / 2 + 3 * int(c <=> 1) + pmod(hash(id, 4), 6) > 9) AS y",
    )


@pytest.fixture(scope="module")
def train(spark):
    return TrainingSet.of(
        sample(spark),
        FeatureSpace.learn(sample(spark), FEATURES, SETTINGS.max_bins),
        "y",
        "fold",
    )


@pytest.fixture(scope="module")
def forest(train):
    return grow_forest(train, SETTINGS)


@pytest.fixture(scope="module")
def members(spark, train):
    keyed_members = to_pandas(
        train.named_members(sample(spark), "id", "y", "fold")
    ).drop(columns="fold")
    pdf = to_pandas(sample(spark)).merge(keyed_members, left_on="id", right_on="key")
    return pdf.assign(
        **{
            f"c_{category}": (pdf["c"] == category).astype(float)
            for category in range(3)
        }
    )


def get_bootstrap_counts(forest, members):
    """Return the number of times each row appears in each tree's bootstrap sample."""
    salts = build_trees(
        forest.nodes.to_pandas(), forest.space.binning(), forest.seed
    ).salts
    return kernels.bootstrap_weights(
        salts, members["lot"].to_numpy(), members["place"].to_numpy()
    ).astype(int)


def enumerate_split_trials(nodes, num_features, subset_size):
    """Return every feature draw for every node, with columns `nodes`, `features` and `draws`."""
    sampler = FeatureSampler(np.arange(num_features), subset_size, SETTINGS.seed)
    return pd.DataFrame(
        sampler.trials(
            nodes, np.zeros(len(nodes), int), np.full(len(nodes), sampler.count)
        )._asdict()
    )


def predict_with_tree(nodes: pd.DataFrame, row) -> float:
    node = nodes.loc[1]
    while node["feature"] is not None:
        value = row[node["feature"]]
        node = nodes.loc[
            2 * node.name
            + (node["missing_right"] if np.isnan(value) else value > node["threshold"])
        ]
    return node["p1"]


def gini_impurity(weights, labels):
    return 2 * weights[labels == 0].sum() * weights[labels == 1].sum() / weights.sum()


def test_every_node_uses_best_split_for_its_bootstrap_sample(forest, members):
    labels = members["y"].to_numpy()
    for (_, nodes), weights in zip(
        forest.nodes.to_pandas().groupby("tree_no"),
        get_bootstrap_counts(forest, members),
    ):
        node_masks = {1: weights > 0}
        for node, (_, trials) in zip(
            nodes.itertuples(),
            enumerate_split_trials(nodes, len(FEATURES), 2).groupby("nodes"),
        ):
            in_node = node_masks[node.node_no]
            counts = (
                in_node.sum(),
                weights[in_node & (labels == 0)].sum(),
                weights[in_node & (labels == 1)].sum(),
            )
            assert (node.rows, node.negatives, node.positives) == counts

            gains, current_draw = {}, 0
            for _, feature_no, draw in (
                trials.itertuples(index=False)
                if node.node_no < 2**SETTINGS.max_depth
                else ()
            ):
                if draw > current_draw and any(
                    gain > 1e-9 for gain, _ in gains.values()
                ):
                    break
                current_draw = draw
                name = forest.feature_names[feature_no]
                values = members[name].to_numpy(float)
                for last_bin, threshold in enumerate(
                    forest.space.thresholds.get(name, [0.5]), 1
                ):
                    for missing_right in (False, True):
                        left = in_node & np.where(
                            np.isnan(values), not missing_right, values <= threshold
                        )
                        child_masks = (left, in_node & ~left)
                        if all(
                            mask.sum() >= 6 and np.isfinite(values[mask]).any()
                            for mask in child_masks
                        ):
                            child_impurity = sum(
                                gini_impurity(weights[mask], labels[mask])
                                for mask in child_masks
                            )
                            gain = (
                                gini_impurity(weights[in_node], labels[in_node])
                                - child_impurity
                            )
                            gains[feature_no, last_bin, missing_right] = (
                                gain,
                                child_masks,
                            )
            assert node.gain == pytest.approx(
                max((gain for gain, _ in gains.values()), default=0), abs=1e-9
            )
            if node.feature_no != LEAF:
                gain, child_masks = gains[
                    node.feature_no, node.last_left_bin, node.missing_right
                ]
                assert gain == pytest.approx(node.gain)
                node_masks[2 * node.node_no], node_masks[2 * node.node_no + 1] = (
                    child_masks
                )


def test_votes_match_node_table_predictions(spark, train, forest, members):
    subset = members.iloc[::8]
    trees = [
        nodes.set_index("node_no")
        for _, nodes in to_pandas(forest.node_table(spark)).groupby("tree_no")
    ]
    predictions = np.array(
        [
            [predict_with_tree(nodes, row) for _, row in subset.iterrows()]
            for nodes in trees
        ]
    )
    is_oob = get_bootstrap_counts(forest, subset) == 0

    scored_df = train.named_members(sample(spark), "id", "y", "fold").withColumn(
        "votes", forest.votes(out_of_bag=True)
    )
    votes = (
        to_pandas(scored_df.select("key", "votes.*")).set_index("key").loc[subset["id"]]
    )
    assert votes["probability"].to_numpy() == pytest.approx(predictions.mean(axis=0))
    assert list(votes["oob_trees"]) == list(is_oob.sum(axis=0))
    assert votes["oob_votes"].to_numpy() == pytest.approx(
        (predictions * is_oob).sum(axis=0)
    )


def test_samples_approximate_independent_bootstraps(forest, members):
    counts = get_bootstrap_counts(forest, members)
    assert counts.mean() == pytest.approx(1, abs=0.05) and (
        counts == 0
    ).mean() == pytest.approx(1 / np.e, abs=0.02)
    assert np.abs(np.corrcoef(counts) - np.eye(SETTINGS.trees)).max() < 0.12


def test_candidate_features_are_distinct_and_uniformly_sampled():
    nodes = pd.DataFrame(
        {
            "held_out": 0,
            "tree_no": np.arange(6000) // 60,
            "node_no": np.arange(6000) % 60,
        }
    )
    first_draws = (
        enumerate_split_trials(nodes, 30, 5)
        .query("draws == 0")["features"]
        .to_numpy()
        .reshape(6000, 5)
    )
    assert {len(set(row)) for row in first_draws} == {5}
    assert np.abs(np.bincount(first_draws.ravel()) - 1000).max() < 130
    redraws = enumerate_split_trials(nodes[:50], 33, 5).query("draws > 0")
    assert all(
        sorted(features) == list(range(33))
        for _, features in redraws.groupby("nodes")["features"]
    )


@pytest.mark.parametrize("levels", [64, 65, 10_000])
def test_frequent_value_gets_own_bin_regardless_of_cardinality(any_session, levels):
    df = any_session.range(1_000_000).selectExpr(
        f"IF(id % 100 = 0, 1 + id DIV 100 % {levels - 1}, 0) AS x"
    )
    thresholds = FeatureSpace.learn(df, ["x"], 64).thresholds["x"]
    assert (
        len(thresholds) == 63
        and thresholds[0] == 0.5
        and {threshold % 1 for threshold in thresholds} == {0.5}
    )
    assert np.diff(thresholds).max() <= 2.1 * levels / 63


def test_thresholds_isolate_frequent_and_low_cardinality_values(spark):
    df = spark.range(1000).selectExpr(
        "IF(id < 700, 500, id * 2 - 1300) AS x", "pow(id % 3, 2) AS y", "1e300 AS z"
    )
    thresholds = FeatureSpace.learn(df, ["x", "y", "z"], 3).thresholds
    assert thresholds == {"x": [499.0, 501.0], "y": [0.5, 2.5], "z": []}


@pytest.mark.parametrize("size", [kernels.LOT_ROWS, kernels.LOT_ROWS // 2, 100])
def test_duplicate_row_weight_is_distributed_as_sum_of_independent_draws(spark, size):
    df = spark.range(size).selectExpr("0 AS x", "1 AS y")
    roots = (
        RandomForest(["x"], "y", ForestSettings(trees=2000, max_depth=1))
        .fit(df)
        .nodes.to_pandas()
    )
    in_bag_rate = 1 - 1 / np.e
    assert [roots["positives"].mean(), roots["rows"].mean()] == pytest.approx(
        [size, size * in_bag_rate], rel=0.01
    )
    expected_stds = np.sqrt([size, size * in_bag_rate * (1 - in_bag_rate)])
    assert [roots["positives"].std(), roots["rows"].std()] == pytest.approx(
        expected_stds, rel=0.05
    )


def test_counts_beyond_32_bits_are_exact(spark):
    def get_root_counts(num_lots):
        columns = (
            "array(1) AS codes",
            "1 AS label",
            "1 AS fold",
            "7L AS lot",
            f"{kernels.LOT_ROWS}L AS rows",
        )
        space = FeatureSpace([Feature("x", "x")], {"x": []})
        train = TrainingSet(
            space,
            spark.range(num_lots, numPartitions=1).selectExpr(*columns),
            num_lots,
            1,
            "",
        )
        return (
            grow_forest(train, ForestSettings(trees=1))
            .nodes.to_pandas()
            .loc[0, ["rows", "positives"]]
        )

    large_counts = get_root_counts(250_000)
    assert large_counts.min() > 2**32 and list(large_counts) == list(
        250_000 * get_root_counts(1)
    )


def test_trees_reach_max_depth_with_thousands_of_rare_categories(spark):
    df = sample(spark, 0, 6000).selectExpr(
        "*", "CASE WHEN id < 2000 THEN id WHEN id < 5000 THEN id % 400 END AS d"
    )
    features = [
        *FEATURES,
        *(Feature(f"d_{category}", "d", category) for category in range(2000)),
    ]
    forest = RandomForest(features, "y", ForestSettings(trees=20, max_depth=3)).fit(df)
    assert len(forest.feature_names) == 2006
    assert (forest.nodes.to_pandas().groupby("tree_no")["node_no"].max() >= 8).all()


def test_reducer_count_scales_with_map_tasks(spark):
    def count_reducers(map_tasks):
        counts_df = spark.createDataFrame([(0,) * 7], split_choice.BIN_COUNTS_SCHEMA)
        plan = physical_plan(
            split_choice.best_splits(counts_df, 6, cells=2**10, map_tasks=map_tasks)
        )
        return max(
            map(int, re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)), default=1
        )

    assert [count_reducers(map_tasks) for map_tasks in (8, 2**13, 2**17)] == [1, 8, 128]


def test_pruning_matches_training_with_lower_max_depth(train, forest):
    assert forest.pruned(2).nodes.equals(
        grow_forest(train, replace(SETTINGS, max_depth=2)).nodes
    )


def test_null_routes_count_all_rows_reaching_each_split(spark, train, forest, members):
    expected = []
    for tree_no, nodes in (
        to_pandas(forest.node_table(spark)).dropna(subset="feature").groupby("tree_no")
    ):
        node_ids = np.ones(len(members), int)
        for node in nodes.sort_values("node_no").itertuples():
            in_node = node_ids == node.node_no
            values = members[node.feature]
            route = (
                2 * node.node_no + node.missing_right,
                in_node.sum(),
                values[in_node].isna().sum(),
            )
            expected.append(
                (tree_no, node.node_no, node.feature, node.threshold, *route)
            )
            goes_right = np.where(
                values.isna(), node.missing_right, values > node.threshold
            )
            node_ids = np.where(in_node, 2 * node_ids + goes_right, node_ids)
    assert any(null_rows for *_, null_rows in expected)
    assert_rows(forest.null_routes(train), expected)


def test_trees_are_independent_of_partitioning_and_batching(
    spread_out, forest, monkeypatch
):
    monkeypatch.setattr(training, "BINS_PER_PASS", 200)
    monkeypatch.setattr(training, "_MIN_DESCENTS_PER_TASK", 300)
    monkeypatch.setattr(split_choice, "_COUNTS_PER_TASK", 20)
    df = sample(spread_out).repartition(11)
    train_set = TrainingSet.of(
        df, FeatureSpace.learn(df, FEATURES, SETTINGS.max_bins), "y", "fold"
    )
    refit = grow_forest(train_set, SETTINGS, range(1, 5)).with_trees_of(
        grow_forest(train_set, SETTINGS, range(5, 7))
    )
    assert refit.nodes.equals(forest.nodes)


def test_joint_histograms_match_per_trial_histograms(spark, monkeypatch):
    def compare_histograms(train, settings, binning, nodes, trials):
        trees = build_trees(nodes, binning, settings.seed, trials.features)
        held_out = nodes["held_out"].to_numpy(np.int32)[trees.roots]
        counts = []
        for min_lots, unused_method in (
            (kernels._MIN_JOINT_LOTS, "_add_by_trial"),
            (len(lots) + 1, "_add_jointly"),
        ):
            with monkeypatch.context() as patched:
                patched.setattr(kernels, "_MIN_JOINT_LOTS", min_lots)
                patched.delattr(kernels._HistogramAccumulator, unused_method)
                counts.append(
                    list(
                        kernels.count_bins(
                            iter(lots.to_batches(1000)), trees, held_out, trials
                        )
                    )
                )
        assert counts[0] == counts[1]
        return original_try_splits(train, settings, binning, nodes, trials)

    base_df = sample(spark, 0, 30_000).selectExpr(
        "*", "nullif(pmod(hash(id, 5), 50), 0) AS d"
    )
    df = base_df.union(base_df.where("id < 5").crossJoin(spark.range(700).select()))
    features = [
        *FEATURES,
        *(Feature(f"d_{category}", "d", category) for category in range(3, 40, 2)),
    ]
    train = TrainingSet.of(
        df, FeatureSpace.learn(df, features, SETTINGS.max_bins), "y", "fold"
    )
    lots = train.lots.toArrow()
    original_try_splits = training._try_splits
    monkeypatch.setattr(training, "_try_splits", compare_histograms)
    for forest in grow_without_folds(train, SETTINGS, [1, 2]).values():
        assert forest.nodes.to_pandas()["node_no"].max() >= 2**SETTINGS.max_depth


def test_held_out_labels_do_not_leak_into_fold_forest(spark, train):
    flipped_df = sample(spark).selectExpr("* EXCEPT (y)", "IF(fold = 2, 1 - y, y) AS y")
    before = grow_without_folds(train, SETTINGS, [1, 2])
    after = grow_without_folds(
        TrainingSet.of(flipped_df, train.space, "y", "fold"), SETTINGS, [1, 2]
    )
    assert after[2].nodes.equals(before[2].nodes) and not after[1].nodes.equals(
        before[1].nodes
    )


@pytest.mark.parametrize("rows_per_leaf", [0, 10_000])
def test_aggregated_score_counts_match_row_level_scoring(
    spark, monkeypatch, rows_per_leaf
):
    monkeypatch.setattr(kernels, "_MIN_ROWS_PER_LEAF", rows_per_leaf)
    monkeypatch.setattr(kernels, "_LOTS_PER_PILE", 50)
    df = sample(spark).union(sample(spark, 0, 5).crossJoin(spark.range(300).select()))
    train = TrainingSet.of(
        df, FeatureSpace.learn(df, FEATURES, SETTINGS.max_bins), "y", "fold"
    )
    forests = grow_without_folds(train, SETTINGS, [1, 2])
    actual = count_scores(forests, train)

    is_correct = oob_correct(oob_probability(col("votes")), col("label"))
    agg_exprs = (
        F.sum("label"),
        F.sum(1 - col("label")),
        count(is_correct),
        count_if(is_correct == 1),
    )
    for fold, forest in forests.items():
        scored_df = train.members().withColumn("votes", forest.votes(out_of_bag=True))
        expected = scored_df.groupBy(col("fold") == fold, "votes.probability").agg(
            *agg_exprs
        )
        assert collect_sorted_rows(
            actual.where(col("fold") == fold).drop("fold")
        ) == collect_sorted_rows(expected)


def test_large_duplicate_group_is_split_at_row_limit(spark):
    df = spark.range(100_000).selectExpr("id", "int(id < 10) AS x", "int(id < 10) AS y")
    train = TrainingSet.of(df, FeatureSpace.learn(df, ["x"], 8), "y")
    assert sorted(to_pandas(train.lots)["rows"]) == [
        10,
        99_990 - 3 * kernels.LOT_ROWS,
        *[kernels.LOT_ROWS] * 3,
    ]
    assert (
        train.named_members(df, "id", "y")
        .drop("key")
        .exceptAll(train.members())
        .isEmpty()
    )

    tree = grow_forest(train, ForestSettings(trees=1, max_depth=1))
    oob_count = (
        train.members().where(tree.votes(out_of_bag=True)["oob_trees"] == 1).count()
    )
    assert tree.nodes["rows"][0].as_py() + oob_count == 100_000


def test_held_out_auc_is_comparable_to_mllib(spark):
    feature_cols = ["a", "b", "noise", "c"]
    train_df, test_df = (
        sample(spark, *id_range).fillna({"a": 6, "c": 3})
        for id_range in ((0, 3000), (3000, 5000))
    )
    actual = to_pandas(
        RandomForest(feature_cols, "y", ForestSettings(trees=30))
        .fit(train_df)
        .transform(test_df)
    )

    assemble = VectorAssembler(inputCols=feature_cols, outputCol="features").transform
    mllib = RandomForestClassifier(
        labelCol="y", numTrees=30, maxDepth=7, minInstancesPerNode=6, maxBins=64, seed=1
    )
    scored_df = mllib.fit(assemble(train_df)).transform(assemble(test_df))
    baseline = to_pandas(
        scored_df.select("y", vector_to_array("probability")[1].alias("probability"))
    )
    assert (
        pairwise_auc(actual["y"], actual["probability"])
        > pairwise_auc(baseline["y"], baseline["probability"]) - 0.01
    )


def test_importances_rank_informative_features_above_noise(forest):
    importances = dict(zip(forest.feature_names, forest.importances()))
    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) >= 0
    )
    assert (
        min(importances["a"], importances["b"], importances["c_1"])
        > importances["noise"]
    )


@pytest.mark.parametrize("lots_per_pile", [3, 1000])
def test_joint_histograms_produce_identical_importances(
    train, forest, monkeypatch, lots_per_pile
):
    monkeypatch.setattr(kernels, "_MIN_JOINT_LOTS", 0)
    monkeypatch.setattr(kernels, "_JOINT_CELLS_PER_LOT", np.inf)
    monkeypatch.setattr(kernels, "_LOTS_PER_PILE", lots_per_pile)
    refit = grow_forest(train, SETTINGS)
    assert (
        refit.nodes.equals(forest.nodes) and refit.importances() == forest.importances()
    )


def test_save_load_round_trip_preserves_predictions(spark, forest, tmp_path):
    forest.save(f"{tmp_path}/forest")
    loaded = ForestModel.load(f"{tmp_path}/forest")
    assert loaded.feature_names == forest.feature_names
    assert collect_sorted_rows(
        loaded.transform(sample(spark).repartition(3))
    ) == collect_sorted_rows(forest.transform(sample(spark)))


def test_unsplittable_data_produces_single_leaf_trees(spark):
    df = spark.range(2).selectExpr("double(NULL) AS x", "1 AS y")
    model = RandomForest(["x"], "y", ForestSettings(trees=40)).fit(df)
    assert pc.min(model.nodes["rows"]).as_py() == 0
    assert (
        model.importances() == [0.0]
        and model.node_table(spark).where("p1 = 1").count() == 40
    )
    assert collect_sorted_rows(model.transform(df)) == [(None, 1, 1.0)] * 2


def test_rejects_invalid_input(spark):
    with pytest.raises(Exception, match="other than 0 or 1"):
        RandomForest(["id"], "id").fit(spark.range(3))
    with pytest.raises(ValueError, match="labelled row"):
        RandomForest(["id"], "id").fit(spark.range(0))
    for overrides in (
        {"trees": 0},
        {"max_bins": 300},
        {"max_depth": 20},
        {"features_per_split": 0},
    ):
        with pytest.raises(ValueError):
            replace(ForestSettings(), **overrides)
