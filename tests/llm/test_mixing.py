"""Test data mixing against hand-computed targets and the optimality conditions for sampling rates."""

import random

import numpy as np
import pytest

from tabgrove.llm.mixing import MixSettings, mix, plan_mix
from tabgrove.llm.queries import cycling_weights
from tabgrove.operators.relational import small_table
from tests.helpers import NAN, assert_rows, to_pandas
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents


def weights(spark, rows):
    return small_table(spark, rows, "source string, weight double")


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["B", "a", "é", "￿", "\U0001f600", None]
    docs_df = documents(spark, [(1, "", "en", source) for source in sources * 2])
    assert_rows(cycling_weights(docs_df), zip(sources, [1, 2, 3, 1, 2, 3]))


def test_redistributes_excess_budget_from_small_sources(spark):
    source_specs = {
        "a": (2, 5),
        "b": (8, 10),
        None: (80, 10),
        "unlisted": (1, 50),
        "nan": (1, 60),
    }
    rows = [
        (n, "w " * size, "en", source)
        for source, (count, size) in source_specs.items()
        for n in range(count)
    ]
    rows += [(None, None, None, "a"), (7, " ", "en", "empty")]
    weight_rows = [
        ("a", 1),
        ("a", 1),
        ("b", 0.5),
        (None, 1),
        ("empty", 1),
        ("nan", NAN),
        ("absent", 9),
    ]
    plan_df = plan_mix(documents(spark, rows), weights(spark, weight_rows))
    source_totals_df = plan_df.groupBy("source_size", "target").agg({"taken": "sum"})
    assert_rows(
        source_totals_df,
        [
            (10, 30.0, 30),
            (80, 240.0, 240),
            (800, 730.0, 730),
            (50, 0, 0),
            (60, 0, 0),
            (0, 0, 0),
        ],
    )
    assert plan_df.count() == len(rows)


def test_sampling_rates_preserve_language_distribution_regardless_of_partitioning(
    spark, spread_out
):
    rng = random.Random(0)
    sources = {
        "big": (1500, [8, 1, 1]),
        "mid": (600, [3, 5, 2]),
        "small": (300, [2, 1, 4]),
    }
    langs = ["en", "de", None]
    strata = [
        (lang, name)
        for name, (count, lang_weights) in sources.items()
        for lang in rng.choices(langs, lang_weights, k=count)
    ]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1) + 1), *stratum)
        for n, stratum in enumerate(strata)
    ]
    weight_rows = [("big", 4), ("mid", 3), ("small", 2.5)]
    plan_df, other_plan_df = (
        plan_mix(documents(session, rows), weights(session, weight_rows))
        for session in (spark, spread_out)
    )
    assert_rows(plan_df, other_plan_df)

    plan_pdf = (
        to_pandas(plan_df)
        .sort_values("doc_id")
        .assign(lang=[str(r[2]) for r in rows], source=[r[3] for r in rows])
    )
    plan_pdf["expected"] = plan_pdf["rate"] * plan_pdf["size"]
    by_source = plan_pdf.groupby("source")
    by_lang = plan_pdf.groupby("lang")[["expected", "size"]].sum()
    targets = plan_pdf["size"].sum() * np.array([4, 3, 2.5]) / 9.5
    assert by_source["expected"].sum().to_numpy() == pytest.approx(targets)
    assert by_source["taken"].sum().to_numpy() == pytest.approx(targets, abs=10)
    assert by_lang["expected"].to_numpy() == pytest.approx(
        by_lang["size"].to_numpy(), rel=0.02
    )
    assert (plan_pdf["copies"] - plan_pdf["rate"]).abs().max() < 1 and plan_pdf[
        "copies"
    ].max() == plan_pdf["rate"].max() == 3

    rates = plan_pdf.groupby(["source", "lang"])["rate"].first()
    assert (
        np.ptp(np.log(rates["big"] / rates["mid"])) < 1e-9
        and rates["big", "en"] > 1.5 * rates["big", "None"]
    )


def test_emits_unchanged_rows_with_planned_copy_counts(spread_out):
    long_text = "w " * 100_000
    rows = [
        *[(1, long_text, None, "a")] * 2,
        (None, long_text, "en", "b"),
        (2, long_text, "en", "c"),
        (3, None, "en", "a"),
    ]
    docs_df = documents(spread_out, rows)
    mixed_df = mix(
        docs_df,
        weights(spread_out, [("a", 4), ("b", 1)]),
        MixSettings(budget=1.25, strata=None),
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows(
        mixed_df,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in [rows[0]] * 4 + [rows[2]]],
    )
