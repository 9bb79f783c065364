"""Test license scans against hand-computed results, and the block-template join against a brute-force reference."""

import random
from itertools import pairwise

import pytest

from tabgrove.llm.licenses import scan_licenses
from tests.helpers import assert_rows
from tests.llm.corpus import documents, generate_text


def test_detects_license_phrases_and_notices(spark):
    modified_mit_notice = (
        "# Permission is hereby granted, free of charge, to any PERSON getting a copy\n# of this software and "
        "associated documentation files (the Software), to deal\n# in the Software without restriction"
    )
    rows = [
        (1, "See CC BY-NC 4.0; all_rights\nRESERVED, cc by"),
        (2, "acc by, cc bye, ccé by, general public"),
        (3, f"{generate_text(1, 50_000)}\n{modified_mit_notice}"),
        (4, "Licensed under the Apache License, Version 2.0."),
        (4, "ALL RİGHTS RESERVED"),
        (None, "General Public License"),
        (5, None),
        (5, ""),
    ]
    expected = [
        (1, 11, 3, 1, 9, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 8, 0, None, None, "", "", 0.0),
        (3, 50_029, 0, None, None, "", "mit", 25 / 27),
        (4, 8, 0, None, None, "", "apache-2.0", 1.0),
        (4, 3, 0, None, None, "", "", 0.0),
        (None, 3, 1, 0, 0, "gpl", "gpl", 0.0),
        *[(5, 0, 0, None, None, "", "", 0.0)] * 2,
    ]
    assert_rows(scan_licenses(documents(spark, rows)).drop("matches"), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_filters_keep_all_matching_blocks(spread_out, threshold):
    rng = random.Random(0)

    def make_text(num_words):
        return " ".join(rng.choices("abcdefg", [8, 6, 4, 2, 1, 1, 1], k=num_words))

    templates = [
        (f"t{i}", make_text(size))
        for i, size in enumerate([4, 5, 6, 8, 10, 12, 12, 7, 9])
    ]
    rows = [(doc_id, make_text(rng.randint(0, 90))) for doc_id in range(60)]
    expected = []
    for doc_id, text in rows:
        bigrams = list(pairwise(text.split()))
        for label, template in templates:
            template_bigrams = set(pairwise(template.split()))
            scores = {
                i: len(template_bigrams.intersection(bigrams[i : i + 24]))
                / len(template_bigrams)
                for i in range(0, 90, 12)
            }
            expected += [
                (doc_id, offset, label, score)
                for offset, score in scores.items()
                if score >= threshold
            ]

    result_df = scan_licenses(
        documents(spread_out, rows), templates=templates, threshold=threshold
    )
    assert len(expected) > 20
    assert_rows(result_df.selectExpr("doc_id", "inline(matches)"), expected)


@pytest.mark.parametrize(
    "change",
    [{"threshold": 0}, {"templates": [("x", "one")]}, {"phrases": [("x", "...")]}],
)
def test_rejects_invalid_settings(spark, change):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **change)
