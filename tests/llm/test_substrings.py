"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest

from tabgrove.llm import substrings
from tabgrove.llm.substrings import RepeatSettings, find_repeats, remove_repeats
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    words_of,
)


def brute_force_dedup(rows, size):
    """Yield the document ID, word count, removed word count and remaining text for each row."""
    min_doc_ids = {}
    ngrams_per_row = [
        [tuple(w[i : i + size]) for i in range(len(w) - size + 1)]
        for w in (words_of(t) for _, t in rows)
    ]
    for (doc_id, _), ngrams in zip(rows, ngrams_per_row):
        if doc_id is not None:
            min_doc_ids |= {
                ngram: min(min_doc_ids.get(ngram, doc_id), doc_id) for ngram in ngrams
            }
    for (doc_id, text), ngrams in zip(rows, ngrams_per_row):
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        words = words_of(text)
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def assert_matches_brute_force(session, rows, settings):
    result_rows = find_repeats(documents(session, rows), settings).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup(rows, settings.min_words), key=repr
    )


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 120_000)
    texts = [
        base,
        base,
        replace_words(base, range(0, 200, 14), 1),
        replace_words(base, range(0, 200, 13), 2),
        long_text,
        long_text[5000:],
    ]
    texts += [
        f"{generate_text(10 + n, 30)} {passage}\t{generate_text(20 + n, 5)}"
        for n in range(5)
    ]
    texts += [" ".join(words_of(passage)[:size]) for size in (12, 13)] + [
        "ha " * 12,
        "ha " * 500,
        "ha " * 13 + "ho",
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS], -3),
        (None, base),
        (None, generate_text(4, 40)),
        (90, generate_text(4, 40)),
    ]
    rows += [
        (91, generate_text(5, 40)),
        (91, generate_text(5, 40)),
        (91, f"other {passage}"),
        (2**62, generate_text(5, 40)),
    ]
    assert_matches_brute_force(spark, rows, RepeatSettings())


@pytest.mark.parametrize("settings", [RepeatSettings(7, 2), RepeatSettings(6, 6)])
def test_handles_spurious_anchor_matches_in_small_vocabulary(
    spread_out, settings, monkeypatch
):
    monkeypatch.setattr(substrings, "SEEDS_PER_LANE", 8)
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spread_out, rows, settings)


def test_repeats_are_maximal_and_removal_preserves_remaining_whitespace(spark):
    passage = generate_text(1, 50)
    docs = documents(
        spark,
        [
            (4, passage),
            (7, f" Head\n\n{passage}\n  tail  end"),
            (8, passage),
            (9, None),
        ],
    )
    assert collect_sorted_rows(
        find_repeats(docs).filter("doc_id = 7").selectExpr("inline(repeats)")
    ) == [(1, 51, 4)]

    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(4, passage), (7, " Head\n\ntail  end"), (9, None)]
    assert_rows(
        deduplicated_df,
        [(*row, "en", "web", *CONFLICTING_COLUMN_NAMES) for row in expected],
    )


def test_rejects_anchor_longer_than_min_words():
    with pytest.raises(ValueError, match="anchor_words"):
        RepeatSettings(min_words=5)
