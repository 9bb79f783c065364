"""Test URL classification on synthetic sites."""

import pytest
from pyspark.sql.functions import col, lit

from tabgrove.llm.queries import URL_RULES
from tabgrove.llm.urls import TemplateSettings, UrlRule, is_junk_page, classify_urls
from tabgrove.operators.relational import small_table
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import generate_text


def pages(session, rows):
    df = small_table(session, rows, "page_id long, url string, spam boolean")
    return df.withColumns(
        {
            name: lit(0)
            for name in ("host", "path", "rule", "verdict", "shape", "is_bad")
        }
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            1,
            "https://WWW.Example.com/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://a.b.example.com/en/#top",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (5, "http://example.com?to=://x.net/es/", "example.com", "", None, "allow"),
        (6, "://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
        (6, "http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (None, "x.net/es/", "", "", None, "allow"),
        (7, None, "", "", None, "allow"),
        (
            8,
            "http://x.net/es" + "/a" * 5000,
            "x.net",
            "/es" + "/a" * 5000,
            "net/es/",
            "block",
        ),
    ]
    pages_df = pages(spark, [(page_id, url, None) for page_id, url, *_ in cases])
    classified_df = classify_urls(
        pages_df, URL_RULES, col("spam"), TemplateSettings(max_depth=1)
    )
    assert_rows(
        classified_df.drop("template", "purity"),
        [(page_id, *expected) for page_id, _, *expected in cases],
    )
    assert collect_sorted_rows(
        classified_df.filter("page_id = 8").select("template", "purity")
    ) == [("/es/**", 0.0)]


def test_merges_similar_paths_and_blocks_high_spam_templates(spread_out):
    names = [first + second for first in "abcde" for second in "vwxyz"]
    url_groups = {
        1: [(f"shop.org/tag/{name}", True) for name in names]
        + [("shop.org/tag/unlabelled", None)],
        2: [
            (f"shop.org/{lang}/{number}", number == 0)
            for lang in ("en", "de", "fr")
            for number in range(8)
        ],
        3: [(f"shop.org/new/{number:032x}", None) for number in range(20)],
        4: [(f"blog.org/tag/{name}", False) for name in names],
        5: [("tiny.org/only", True)],
    }
    pages_df = pages(
        spread_out,
        [
            (group_id, f"http://{url}", spam)
            for group_id, urls in url_groups.items()
            for url, spam in urls
        ],
    )
    classified_df = (
        classify_urls(pages_df, [], col("spam"))
        .select("page_id", "template", "purity", "verdict")
        .distinct()
    )

    global_prior = 29 / (75 + 4)
    shop_prior, blog_prior, tiny_prior = (
        (n_spam + 4 * global_prior) / (n_labelled + 4)
        for n_spam, n_labelled in ((28, 49), (0, 25), (1, 1))
    )
    expected = [
        (1, "/tag/*", (25 + 4 * shop_prior) / 29, "block"),
        (2, "/*/{n}", (3 + 4 * shop_prior) / 28, "allow"),
        (3, "/new/{id}", shop_prior, "allow"),
        (4, "/tag/*", 4 * blog_prior / 29, "allow"),
        (5, "/only", (1 + 4 * tiny_prior) / 5, "allow"),
    ]
    assert_rows(classified_df, expected)


def test_junk_page_detection_uses_visible_text(spark):
    text = generate_text(1, 80)
    cases = [
        (f"<p class='###'>{text}</p><script>{'x|| ' * 900}", False),
        (f"<STYLE>{text}</style><!-- {text} --><b>thin</b>", True),
        ("buy now " * 60, True),
        (text.replace(" ", "!! "), True),
        ("", True),
        (None, None),
    ]
    df = small_table(spark, cases, "html string, expected boolean")
    assert df.filter(~is_junk_page(col("html")).eqNullSafe(col("expected"))).isEmpty()


def test_url_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "com", "/")
