"""Test joins, ranks, quantiles and folds against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, spark_partition_id

from tabgrove.errors import RepeatedKeyError
from tabgrove.operators import lookup, ordered
from tabgrove.operators.bins import with_bins
from tabgrove.operators.folds import stratified_folds
from tabgrove.operators.groups import (
    RateKey,
    group_frequency,
    group_outcome_rates,
    group_transform,
)
from tabgrove.operators.lookup import (
    HotKeys,
    Lookup,
    join_lookups,
    lookup_join,
    filter_by_keys,
)
from tabgrove.operators.ordered import running_totals, with_rank
from tabgrove.operators.quantiles import group_quantiles, quantile_edges
from tabgrove.operators.relational import content_digest, small_table
from tests.helpers import NAN, assert_rows, physical_plan, collect_sorted_rows


def skewed(session, num_rows=30_000):
    """Build a skewed DataFrame where a third of the keys are 0, a third are null and the rest are unique."""
    return session.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def max_partition_size(df) -> int:
    return max(
        Counter(
            df.select("*", spark_partition_id().alias("task"))
            .toArrow()["task"]
            .to_pylist()
        ).values()
    )


@pytest.mark.parametrize("null_is_key", [False, True])
def test_lookup_join_preserves_all_rows(any_session, null_is_key):
    data = [(0, "hot"), (4, "cold"), (None, "none"), (5, "unused")]
    lookup_df = small_table(any_session, data, "key int, found string")
    joined_df = join_lookups(
        skewed(any_session, 300), Lookup.build(lookup_df, ["key"], null_is_key)
    )
    value_by_key = {0: "hot", 4: "cold"} | ({None: "none"} if null_is_key else {})
    assert_rows(
        joined_df,
        [
            (row_id, key, value_by_key.get(key))
            for row_id, key in collect_sorted_rows(skewed(any_session, 300))
        ],
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, spread_out):
    def get_join_plan(session):
        return physical_plan(
            lookup_join(
                skewed(session), skewed(session).groupBy("key").count(), ["key"]
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(spread_out)


def test_lookup_size_includes_key_length(spark):
    assert (
        Lookup.build(
            spark.range(3).selectExpr("repeat(string(id), 1000) AS key"), ["key"]
        ).size_bytes
        > 3000
    )


def test_lookup_join_spreads_hot_keys_across_partitions(spread_out):
    joined_df = lookup_join(
        skewed(spread_out), skewed(spread_out).groupBy("key").count(), ["key"]
    )
    assert max_partition_size(joined_df) < 10_000


def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(spread_out):
    df = spread_out.range(0, 30_000, 1, 30).selectExpr("id DIV 30000 AS key")
    joined_df = lookup_join(
        df, small_table(spread_out, [(0, "found")], "key long, value string"), ["key"]
    )
    assert max_partition_size(joined_df) < 15_000
    assert_rows(joined_df.groupBy("value").count(), [("found", 30_000)])


def test_streaming_join_spreads_hot_keys_detected_in_historical_data(
    spread_out, tmp_path
):
    history_df, batches = skewed(spread_out), []
    history_df.write.parquet(f"{tmp_path}/rows")
    count_lookup = Lookup.build(history_df.groupBy("key").count(), ["key"]).spread_like(
        history_df
    )
    joined_df = join_lookups(
        spread_out.readStream.schema(history_df.schema).parquet(f"{tmp_path}/rows"),
        count_lookup,
    )
    writer = joined_df.writeStream.foreachBatch(
        lambda df, _: batches.append((max_partition_size(df), collect_sorted_rows(df)))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    ((max_partition_rows, rows),) = batches
    assert max_partition_rows < 10_000
    assert Counter(count for *_, count in rows) == {
        1: 10_000,
        10_000: 10_000,
        None: 10_000,
    }


def test_group_frequency_spreads_skewed_groups_across_partitions(spread_out):
    frequency_df = group_frequency(skewed(spread_out), ["key"], "rows")
    assert max_partition_size(frequency_df) < 10_000
    assert_rows(
        frequency_df.groupBy("rows").count(),
        [(1, 10_000), (10_000, 10_000), (None, 10_000)],
    )


def test_oversized_lookup_falls_back_to_sort_merge_join(spread_out, monkeypatch):
    def build_join():
        return lookup_join(
            skewed(spread_out, 300),
            skewed(spread_out, 300).groupBy("key").count(),
            ["key"],
        )

    hash_join_df = build_join()
    monkeypatch.setattr(lookup, "HASH_TABLE_BYTES", 100)
    sort_merge_df = build_join()
    assert "ShuffledHashJoin" in physical_plan(
        hash_join_df
    ) and "SortMergeJoin" in physical_plan(sort_merge_df)
    assert_rows(sort_merge_df, hash_join_df)


@pytest.mark.parametrize("null_is_key", [False, True])
def test_small_input_joins_large_lookup_without_shuffle(spark, null_is_key):
    lookup_df = spark.range(5000).selectExpr("nullif(id, 9) AS key", "id * 2 AS found")
    large_lookup = replace(
        Lookup.build(lookup_df, ["key"], null_is_key), size_bytes=2**40
    )
    joined_df = join_lookups(
        small_table(spark, [(3,), (3,), (None,), (-1,)], "key int"), large_lookup
    )
    assert_rows(
        joined_df, [(3, 6), (3, 6), (None, 18 if null_is_key else None), (-1, None)]
    )
    assert "hashpartitioning" not in physical_plan(joined_df)


def test_hot_key_split_count_is_proportional_to_row_count(spread_out):
    counts_df = small_table(
        spread_out, [(1, 120), (2, 500), (3, 99)], "key long, rows long"
    )
    assert list(
        HotKeys.among(counts_df, col("key"), col("rows"), 1000).ways.items()
    ) == [(2, 10), (1, 3)]


def test_small_lookup_join_is_pruned_when_values_are_unused(spark):
    joined_df = lookup_join(
        skewed(spark, 9), skewed(spark, 9).groupBy("key").count(), ["key"]
    )
    assert "Join" in physical_plan(joined_df) and "Join" not in physical_plan(
        joined_df.select("id")
    )


def test_filter_by_keys_is_exact_despite_bitmap_collisions(any_session, monkeypatch):
    monkeypatch.setattr(lookup, "_BITMAP_WORD_BITS", 1)
    df = any_session.range(2000).selectExpr("nullif(id, 7) AS key")
    keys = [(None,), *((key,) for key in range(-50, 3000, 50))]
    key_lookup = Lookup.build(
        small_table(any_session, keys, "key int"), ["key"], null_is_key=True
    )
    assert_rows(
        filter_by_keys(df, key_lookup),
        [(None,), *((key,) for key in range(0, 2000, 50))],
    )


def test_running_totals_and_ranks_spread_skewed_group_across_partitions(spread_out):
    df = spread_out.range(30_000).selectExpr("id", "0 AS key", "1 AS rows")
    assert max_partition_size(running_totals(df, ["key"], "id", ["rows"])) < 10_000
    assert max_partition_size(with_rank(df, ["key"], [col("id")], "rank")) < 20_000


@pytest.fixture(params=["one slice", "broadcast totals", "shuffled totals"])
def any_slicing(request, spark, spread_out, monkeypatch):
    if request.param == "broadcast totals":
        monkeypatch.setattr(ordered, "SINGLE_SLICE_ROWS", 0)
    return spread_out if request.param == "shuffled totals" else spark


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals_and_ranks_carry_over_between_slices(any_slicing, groups):
    df = skewed(any_slicing, 600)
    rows_by_group = defaultdict(list)
    for row_id, key in collect_sorted_rows(df):
        rows_by_group[key if groups else None].append((row_id, key))
    expected_totals = [
        (
            row_id,
            key,
            sum(other_id for other_id, _ in group if other_id >= row_id),
            sum(other_id for other_id, _ in group),
        )
        for group in rows_by_group.values()
        for row_id, key in group
    ]
    assert_rows(
        running_totals(df, groups, "id", ["id"], descending=True), expected_totals
    )
    expected_ranks = [
        (*row, rank)
        for group in rows_by_group.values()
        for rank, row in enumerate(group, 1)
    ]
    assert_rows(with_rank(df, groups, [col("id")], "rank"), expected_ranks)


def test_operators_return_no_rows_for_empty_input(any_slicing):
    empty_df = skewed(any_slicing, 0)
    assert running_totals(empty_df, ["key"], "id", ["id"]).isEmpty()
    assert with_rank(empty_df, ["key"], [col("id")], "rank").isEmpty()
    assert stratified_folds(empty_df, "id", "key").isEmpty()
    assert group_frequency(empty_df, ["key"], "rows").isEmpty()


def test_quantiles_match_numpy(any_slicing):
    rng = random.Random(1)
    samples = {
        "ties": [float(rng.randrange(4)) for _ in range(200)],
        "narrow": [1000 + rng.random() * 1e-9 for _ in range(300)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(50)],
        "pair": [1.0, 2.0],
        None: [5.0],
    }
    data = [
        (key, value) for key, group in samples.items() for value in [*group, None, NAN]
    ] + [("empty", None)]
    df = small_table(any_slicing, data, "key string, value double")
    quantiles_df = group_quantiles(
        df, "value", ["key"], sequence(lit(0), lit(7)), lit(7)
    )
    assert_rows(
        quantiles_df,
        [
            (key, n, np.quantile(group, n / 7))
            for key, group in samples.items()
            for n in range(8)
        ],
    )


def test_quantile_edges_on_data_points_are_exact(spark):
    values = [0.1 * i for i in range(50)]
    df = small_table(
        spark, [(value, None) for value in values], "x double, blank double"
    )
    assert quantile_edges(df, {"x": 49, "blank": 3}) == {"x": values, "blank": []}


@pytest.mark.parametrize(
    ("right_closed", "expected"), [(True, [0, 0, 0, 1, 2]), (False, [0, 1, 1, 2, 2])]
)
def test_bin_assignment_for_boundary_values(spark, right_closed, expected):
    df = small_table(
        spark, enumerate([-9.0, -0.0, 0.0, 3.0, 1e300, NAN, None]), "n int, x double"
    )
    binned_df = with_bins(
        df, {"bin": (col("x"), [0.0, 3.0]), "only": (col("x"), [])}, right_closed
    )
    unbinned_rows = [(5, None, None), (6, None, None)]
    assert_rows(
        binned_df.drop("x"),
        [(n, bin_no, 0) for n, bin_no in enumerate(expected)] + unbinned_rows,
    )


def test_group_transform_combines_multiple_statistics(any_session):
    data = [("a", 1.0), ("a", 2.0), ("a", 9.0), ("a", NAN), (None, 4.0)]
    df = small_table(any_session, data, "key string, x double")

    def combine_statistics(group):
        return (group.value("x") - group.mean("x")) / group.deviation(
            "x"
        ) + group.quantile("x", 0.25) * group.size()

    expected = [(float((x - 4) / np.std([1, 2, 9]) + 1.5 * 4),) for x in (1, 2, 9)] + [
        (None,),
        (None,),
    ]
    assert_rows(
        group_transform(df, ["key"], "result", combine_statistics).drop("key", "x"),
        expected,
    )


def test_group_outcome_rate_requires_non_singleton_group_in_both_splits(spark):
    train_rows = [
        ("train", *row) for row in [("A", 3, 1), ("A", 3, 0), ("B", 1, 1), ("C", 2, 1)]
    ]
    test_rows = [("test", key, 9, None) for key in "ABD"]
    df = small_table(
        spark, train_rows + test_rows, "split string, key string, size int, label int"
    )
    rates_df = group_outcome_rates(df, [RateKey("key", "size")], "label").select(
        "key", "key_rate", "key_flag"
    )
    assert_rows(
        rates_df.distinct(),
        [("A", 0.5, 1), ("B", 0.75, 0), ("C", 0.75, 0), ("D", 0.75, 0)],
    )


def labelled(session):
    return session.range(1003).selectExpr("id", "int(id % 7 = 0) AS label")


@pytest.mark.parametrize("count", [2, 5, 11])
def test_folds_preserve_class_balance(spark, count):
    sizes = Counter(
        row[1:]
        for row in collect_sorted_rows(
            stratified_folds(labelled(spark), "id", "label", folds=count)
        )
    )
    assert sizes.total() == 1003
    for label in (0, 1):
        fold_sizes = [sizes[label, fold] for fold in range(1, count + 1)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_folds_depend_on_seed_but_not_partitioning(spark, spread_out):
    folds = collect_sorted_rows(stratified_folds(labelled(spark), "id", "label"))
    assert (
        collect_sorted_rows(
            stratified_folds(labelled(spread_out).repartition(7), "id", "label")
        )
        == folds
    )
    reseeded_folds = collect_sorted_rows(
        stratified_folds(labelled(spark), "id", "label", seed=5)
    )
    assert (
        0.1
        < np.mean(
            [row == reseeded_row for row, reseeded_row in zip(folds, reseeded_folds)]
        )
        < 0.3
    )


def test_folds_handle_rare_classes_and_string_keys_without_shuffle(spark):
    df = spark.range(60).selectExpr(
        "string(id) AS key",
        "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'x' END AS y",
    )
    folds_df = stratified_folds(df, "key", "y")
    sizes = Counter(row[1:] for row in collect_sorted_rows(folds_df))
    sizes_by_class = {
        label: sorted(sizes[label, fold] for fold in range(1, 6))
        for label in ("rare", None, "x")
    }
    assert sizes_by_class == {
        "rare": [0, 0, 1, 1, 1],
        None: [1, 1, 1, 2, 2],
        "x": [10] * 5,
    }
    assert "Exchange" not in physical_plan(folds_df)


def test_stratified_folds_rejects_continuous_label(spark):
    with pytest.raises(ValueError, match="too many classes"):
        stratified_folds(
            spark.range(3000).selectExpr("id", "id / 7 AS fare"), "id", "fare"
        )


def test_content_digest_ignores_row_order_but_not_null_position(spark):
    def compute_digest(rows):
        return content_digest(small_table(spark, rows, "a int, b int"))

    assert (
        compute_digest([(1, None), (2, 3)])
        == compute_digest([(2, 3), (1, None)])
        != compute_digest([(None, 1), (2, 3)])
    )


@pytest.mark.parametrize("keys", [10, 5000])
def test_lookup_rejects_duplicate_keys_at_any_size(any_session, keys):
    lookup_df = any_session.range(keys + 1).selectExpr(
        "greatest(id, 1) AS key", "id AS value"
    )
    with pytest.raises(RepeatedKeyError, match="'key': 1"):
        lookup_join(skewed(any_session, 10), lookup_df, ["key"])
    assert (
        lookup_join(
            skewed(any_session, 10), lookup_df.replace(1, None, "key"), ["key"]
        ).count()
        == 10
    )


def test_high_precision_quantile_is_exact_or_raises(spark):
    df = spark.range(50).selectExpr("0 AS key", "double(id * id) AS value")
    result_df = group_transform(
        df, ["key"], "top", lambda group: group.quantile("value", 0.99999)
    )
    assert result_df.first()["top"] == pytest.approx(
        np.quantile(np.arange(50) ** 2, 0.99999), rel=1e-12
    )
    with pytest.raises(ValueError, match="denominator"):
        group_transform(
            df, ["key"], "top", lambda group: group.quantile("value", 0.999999999)
        )
