"""Test near-duplicate clustering against an all-pairs baseline, and its components against reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabgrove.llm.arrays import Words
from tabgrove.llm.components import LINKS_SCHEMA, connected_components
from tabgrove.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tabgrove.llm.shingles import Shingles
from tabgrove.operators.relational import small_table
from tabgrove.sources.scratch import materialize_as_parquet
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    words_of,
)

SHORT_TEXTS = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


def weighted_shingles(text, size=5):
    words = words_of(text and text.lower())
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def similarity(x, y):
    weight_pairs = (
        Counter((x[key], y[key]) for key in x.keys() | y.keys())
        if x.keys() & y.keys()
        else {}
    )
    shared = [(a, b, count) for (a, b), count in weight_pairs.items() if a and b]
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pairs.items())
        for a, b, count in shared
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return {node: min(component) for node, component in components.items()}


def assert_matches_all_pairs(session, rows, settings):
    shingles = [
        (doc_id, weighted_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles, 2)
        if similarity(x, y) >= settings.threshold - 1e-9
    ]
    roots = reference_connected_components(
        [doc_id for doc_id, _ in shingles], edges
    ) | {None: None}
    expected = [(doc_id, roots[doc_id], roots[doc_id] != doc_id) for doc_id, _ in rows]
    assert_rows(near_duplicate_classes(documents(session, rows), settings), expected)


@given(
    st.lists(
        st.none() | st.text(" \t\n\x0b\x1c\0abé", max_size=40), min_size=1, max_size=6
    )
)
def test_word_hashes_match_iff_words_match(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert (
        words.passages(
            np.arange(len(expected)), np.ones(len(expected), int)
        ).to_pylist()
        == expected
    )
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(st.lists(st.tuples(SHORT_TEXTS, SHORT_TEXTS), min_size=1, max_size=4))
def test_similarity_matches_reference(pairs):
    left, right = (Shingles(pa.array(texts), 2) for texts in zip(*pairs))
    expected = [
        similarity(weighted_shingles(text_a, 2), weighted_shingles(text_b, 2))
        for text_a, text_b in pairs
    ]
    assert left.similarities(right) == pytest.approx(expected)


def test_signatures_estimate_weighted_similarity_regardless_of_batching():
    texts = [
        "a " * 30 + "b c d",
        "a " + "b " * 10 + "c e",
        "lone",
        generate_text(1, 30_000),
    ]
    signatures = Shingles(pa.array(texts), 1).signatures(4096)
    exact = similarity(*(weighted_shingles(text, 1) for text in texts[:2]))
    assert exact < 0.2 and (signatures[0] == signatures[1]).mean() == pytest.approx(
        exact, abs=0.02
    )
    for text, signature in zip(texts, signatures):
        assert (Shingles(pa.array([text]), 1).signatures(4096) == signature).all()


def test_clusters_transitive_matches_exact_duplicates_and_edge_cases(spark):
    base = generate_text(1, 300)
    long_text = generate_text(2, 100_000)
    unique_text = " ".join(f"w{n}" for n in range(24))
    chain = [replace_words(base, range(10, 10 + 50 * step, 10), 0) for step in range(5)]
    boundary_texts = [
        unique_text,
        unique_text.rsplit(" ", 4)[0],
        unique_text.split(" ", 5)[5],
    ]
    texts = [
        *chain[::-1],
        *boundary_texts,
        long_text,
        f"{long_text} end",
        generate_text(3, 80),
        generate_text(3, 80).replace("a", "A"),
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "one", generate_text(4, 80)], -2),
        (None, base),
        (70, generate_text(5, 50)),
    ]
    rows += [
        (71, generate_text(5, 50)),
        (71, generate_text(5, 50)),
        (71, generate_text(6, 50)),
        (72, generate_text(6, 50)),
    ]
    assert_matches_all_pairs(spark, rows, NearDuplicateSettings())


def test_finds_pairs_dissimilar_to_large_bucket_representative(spread_out):
    # All texts contain the first text. With one band of one register, it is the representative of the only shared LSH bucket.
    prefix = "x " * 4000
    suffixes = [
        f"{generate_text(n // 2, 3)} end{n % 2 if n < 20 else n}" for n in range(30)
    ]
    settings = NearDuplicateSettings(
        threshold=0.9993, bands=1, band_registers=1, block_shingles=30_000
    )
    rows = list(enumerate([prefix, *(prefix + suffix for suffix in suffixes)]))
    signatures = Shingles(pa.array([text for _, text in rows]), 5).signatures(1)
    assert len(np.unique(signatures)) == 1
    assert (
        similarity(weighted_shingles(prefix), weighted_shingles(rows[1][1]))
        < settings.threshold
    )
    assert (
        similarity(weighted_shingles(rows[1][1]), weighted_shingles(rows[2][1]))
        > settings.threshold
    )
    assert_matches_all_pairs(spread_out, rows, settings)


def test_clusters_many_documents_near_similarity_threshold(spark):
    rng = random.Random(0)
    base = generate_text(1, 100)
    rows = [
        (n, replace_words(base, rng.sample(range(5, 95, 6), rng.randint(3, 5)), 0))
        for n in range(120)
    ]
    assert_matches_all_pairs(spark, rows, NearDuplicateSettings(block_shingles=2000))


def test_deduplication_keeps_one_row_per_cluster(any_session):
    original = generate_text(1, 200)
    unrelated = generate_text(2, 200)
    near_duplicate = replace_words(generate_text(1, 200), [9], 0)
    expected = [
        (5, original),
        (7, unrelated),
        (None, unrelated),
        (None, original),
        (None, None),
    ]
    docs = documents(
        any_session,
        [
            *expected,
            (5, original),
            (6, near_duplicate),
            (6, near_duplicate),
            (8, unrelated),
            (None, unrelated),
            (None, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df,
        [(*row, "en", "web", *CONFLICTING_COLUMN_NAMES) for row in expected],
    )


def test_unique_documents_are_kept_without_shuffle(spark):
    docs = materialize_as_parquet(
        documents(
            spark,
            [
                (1, generate_text(1, 50)),
                (2, generate_text(1, 50)),
                (3, generate_text(3, 50)),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    first_branch = physical_plan(deduplicated_df).partition("FileScan")[0]
    assert "Union" in first_branch and "Exchange" not in first_branch
    assert_rows(deduplicated_df.select("doc_id"), [(1,), (3,)])


def test_connected_components_of_graph_split_across_tasks(spread_out):
    rng = random.Random(0)
    path = rng.sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, n) for n in range(200, 240)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        small_table(spread_out, edges, LINKS_SCHEMA), links_per_task=30
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
