"""Test quality rules against Python and NumPy references, and the classifier on held-out texts. Low-quality samples are synthetic."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull

from tabgrove.llm.outliers import chi_square_quantile, fit_estimates, with_distance
from tabgrove.llm.quality_classifier import ClassifierSettings, QualityClassifier
from tabgrove.llm.quality_rules import evaluate_quality, text_statistics
from tabgrove.operators.relational import small_table
from tests.helpers import assert_rows, to_pandas, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of

SETTINGS = ClassifierSettings(shard_examples=150, bucket_bits=16)


def reference_quality_counts(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    char_counts = sum(map(text.count, "#*$%&|<>")), sum(map(str.isupper, text))
    return (
        len(words),
        sum(map(len, words)),
        *char_counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def table(seed):
    return " | ".join(
        f"{word}{column}"
        for column, word in enumerate(words_of(generate_text(seed, 120)))
    )


def example(seed):
    """Return a (text, label) pair: prose labelled 1, or one of three kinds of low-quality text labelled 0."""
    text = generate_text(seed, 40 + seed % 100)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        table(seed),
        " ".join(f"{word} " * 15 for word in words_of(text)[:6]),
    ]
    return (low_quality_texts[seed % 9], 0) if seed % 9 < 3 else (text, 1)


def test_text_statistics_match_reference_on_full_text(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abÉ#<  \n\n\r\x0b", k=rng.randint(0, 80)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        "a a a",
        "a a a a",
        "a bc d ab c d",
        generate_text(1, 30_000) + " ha" * 30_000,
    ]
    df = small_table(spark, enumerate(texts), "id int, text string")
    counts_df = df.select("id", text_statistics(col("text")).alias("counts")).select(
        "id", "counts.*"
    )
    assert_rows(
        counts_df,
        [
            (row_id, *reference_quality_counts(text))
            for row_id, text in enumerate(texts)
        ],
    )


def test_estimates_are_robust_to_twenty_percent_outliers(spread_out):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 4]])
    inliers = rng.multivariate_normal([5, 0, -2], covariance, 2400)
    points = np.vstack([inliers, rng.normal([8, -3, -2], 0.8, (600, 3))])
    rows = [
        *(("mixed", n, point) for n, point in enumerate(points.tolist())),
        ("single", 3000, [1.0, 2.0, 3.0]),
    ]
    points_df = small_table(
        spread_out, rows, "group string, id int, point array<double>"
    )
    distances_df = with_distance(
        points_df, fit_estimates(points_df, [1e-3] * 3, 0.75), 3
    )
    *distances, singleton_distance = to_pandas(distances_df).sort_values("id")[
        "distance"
    ]

    support = inliers
    for _ in range(30):
        centered = points - support.mean(axis=0)
        squared_distances = np.einsum(
            "ij,ji->i",
            centered,
            np.linalg.solve(np.cov(support.T, bias=True), centered.T),
        )
        support = points[np.argsort(squared_distances)[:2250]]
    assert distances == pytest.approx(
        np.sqrt(squared_distances / 1.6089), rel=0.02, abs=0.02
    )
    assert (
        min(distances[2400:]) > np.quantile(distances[:2400], 0.99)
        and singleton_distance == 0
    )


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.975, 5),
        chi_square_quantile(0.5, 1),
    ] == pytest.approx([12.8325, 0.4549], abs=1e-4)


def test_quality_is_evaluated_per_language_and_source(spark):
    unique_words = [f"word{number}" for number in range(50)]
    half_repeated = " ".join(unique_words[:15] + unique_words[:45])
    valid_rows = [
        (n, generate_text(n, 100 + 20 * n), None, None) for n in range(30)
    ] + [(None, generate_text(0, 100), None, None)]
    valid_rows += [(50, table(n), None, "tables") for n in range(10)]
    valid_rows += [
        (60, " ".join(unique_words), "en", "a"),
        (61, half_repeated, "en", "b"),
    ]
    outlier_rows = [
        (70, table(1), None, None),
        (71, generate_text(1, 200).upper(), None, None),
        (72, generate_text(2, 200), None, "tables"),
    ]
    invalid_rows = [
        (80, text)
        for text in [
            *EDGE_CASE_TEXTS,
            " ".join(unique_words[1:]),
            half_repeated.rsplit(" ", 1)[0],
        ]
    ]

    quality_df = evaluate_quality(
        documents(spark, valid_rows + outlier_rows + invalid_rows)
    )
    cases = [
        (valid_rows, False, True),
        (outlier_rows, False, False),
        (invalid_rows, True, False),
    ]
    expected = [
        (row[0], base_failed, is_kept, base_failed)
        for rows, base_failed, is_kept in cases
        for row in rows
    ]
    assert_rows(
        quality_df.select("doc_id", "base_failed", "kept", isnull("distance")), expected
    )


def fit(session, settings=SETTINGS, extra_docs=(), extra_labels=()):
    docs = documents(
        session, [*((seed, example(seed)[0]) for seed in range(300)), *extra_docs]
    )
    labels = [*((seed, example(seed)[1]) for seed in range(300)), *extra_labels]
    return QualityClassifier.fit(
        docs, small_table(session, labels, "doc_id long, label int"), settings
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark)


def test_classifier_generalizes_to_held_out_texts(spark, classifier):
    docs = documents(spark, [(seed, example(seed)[0]) for seed in range(1000, 1300)])
    filtered_df = classifier.keep(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert (
        len(
            set(to_pandas(filtered_df)["doc_id"])
            ^ {seed for seed in range(1000, 1300) if example(seed)[1]}
        )
        <= 3
    )


def test_scores_depend_only_on_full_text_and_match_after_reload(
    spark, classifier, tmp_path
):
    clean_text = generate_text(1, 2000)
    rows = [
        (None, clean_text),
        (1, clean_text, "de", None),
        (2, clean_text + " SALE!!" * 100_000),
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    scores = collect_sorted_rows(classifier.score(documents(spark, rows)))
    assert scores[0][1] == scores[-1][1] > 0.5 > scores[1][1]
    assert [score for _, score in scores[2:5]] == [0, 0, 0] and all(
        0 <= score <= 1 for _, score in scores
    )

    classifier.save(spark, f"{tmp_path}/model")
    assert (
        collect_sorted_rows(
            QualityClassifier.load(spark, f"{tmp_path}/model").score(
                documents(spark, rows)
            )
        )
        == scores
    )


def test_partitioning_and_invalid_labels_do_not_affect_weights(spread_out, classifier):
    docs = [
        (5, example(5)[0]),
        (None, "no id"),
        (400, None),
        (401, "torn"),
        (402, "unknown"),
        (403, "other"),
    ]
    labels = [
        (5, 1),
        (None, 0),
        (400, 1),
        (401, 0),
        (401, 1),
        (402, None),
        (403, 7),
        (999, 0),
    ]
    assert np.array_equal(
        fit(spread_out, SETTINGS, docs, labels).weights, classifier.weights
    )


def test_score_is_one_half_without_training_examples(spark):
    untrained_classifier = fit(spark, replace(SETTINGS, max_examples=0))
    assert collect_sorted_rows(
        untrained_classifier.score(documents(spark, [(1, "some words")]))
    ) == [(1, 0.5)]
