"""URL filtering with static rules, falling back to a per-host tree of path templates learned from labelled pages.

Numbers and IDs in a path are first replaced with wildcards. The tree is then traversed level by level. Nodes whose
bad-page rate does not differ significantly from their siblings' are merged into `*`, along with their subtrees. Each
template's purity is its labelled bad-page rate, smoothed towards the host's rate. High-purity templates are blocked.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from tabgrove.errors import check_choice
from tabgrove.llm.expressions import ascii_lower, count_matches, let, extract_words
from tabgrove.llm.steps import build_group_lookup, checkpoint, checkpoint_with_metrics
from tabgrove.operators.lookup import Lookup, join_lookups

ALLOW, BLOCK = "allow", "block"

# Captures the host and path after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# (pattern, wildcard) pairs for variable path components, applied in order: UUIDs and long hex IDs, then numbers.
_VARIABLE_PARTS = (
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}", "{id}"),
    (r"[0-9]+", "{n}"),
)

# Matches HTML scripts, style sheets, comments and tags.
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)"
)

_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        check_choice("verdict", self.verdict, (ALLOW, BLOCK))

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for learning and blocking path templates.

    A segment stays literal if it has at least `min_labelled` labels and differs from its siblings by more than
    `deviations` standard errors, or if it has at least `common_urls` pages but too few labels to compare. Segments
    deeper than `max_depth` collapse into a single wildcard.

    A template is blocked if its purity is at least `min_purity` after smoothing with `prior_pages` pseudo-observations
    at its host's bad-page rate.
    """

    min_labelled: int = 3
    deviations: float = 3.0
    common_urls: int = 20
    max_depth: int = 6
    prior_pages: float = 4.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each page's `url` as allowed or blocked.

    Returns `page_id`, `host`, `path`, the matching `rule` (or null), `verdict`, `template` and `purity` for each row.

    `is_bad` is a label expression over the page's columns, null for unlabelled pages. The longest matching rule takes
    precedence, with ties broken by list order. A null URL, or one without "://", has an empty host and path. Every row
    is counted and classified, including those with null or duplicate IDs. Without labels, only rules can block a URL.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    host = ascii_lower(host)
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    normalized_path = col("path")
    for pattern, wildcard in _VARIABLE_PARTS:
        normalized_path = regexp_replace(normalized_path, pattern, wildcard)
    paths = checkpoint(parsed.withColumn("shape", normalized_path))

    scored = join_lookups(paths, _learn_templates(paths, settings)).withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("fitting.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fitting.rule", verdict, "template", "purity"
    )


def is_junk_page(
    html: Column,
    min_words: int = 50,
    min_variety: float = 0.2,
    max_symbols: float = 0.25,
) -> Column:
    """Flag pages whose visible text is too short, repetitive or symbol-heavy, as a label for `classify_urls`.

    Variety is the distinct word count divided by the total word count, with the denominator capped at 1,000.
    Returns null for null HTML.
    """

    def is_junk(text: Column, words: Column) -> Column:
        is_repetitive = size(array_distinct(words)) < min_variety * least(
            size(words), lit(1000)
        )
        is_symbol_heavy = count_matches(text, r"[#*$%|!]") > max_symbols * size(words)
        return (size(words) < min_words) | is_symbol_heavy | is_repetitive

    visible = regexp_replace(html, _MARKUP_PATTERN, " ")
    return when(
        html.isNotNull(),
        let(
            visible,
            lambda text: let(extract_words(text), lambda words: is_junk(text, words)),
        ),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _learn_templates(paths: DataFrame, settings: TemplateSettings) -> Lookup:
    """Build a lookup of `template` and `purity`, keyed by host and normalized path (`shape`)."""
    counts = paths.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    depth = count_matches(col("shape"), "/")
    shapes, (max_path_depth, total_labelled, total_bad) = checkpoint_with_metrics(
        counts.withColumn("template", lit("")),
        F.max(depth),
        F.sum("labelled"),
        F.sum("bad"),
    )
    for level in range(1, min(max_path_depth or 0, settings.max_depth) + 1):
        shapes = checkpoint(_extend_templates(shapes, level, settings))
    shapes = shapes.withColumn(
        "template", concat_ws("/", "template", when(depth > settings.max_depth, "**"))
    )

    def smooth_rate(prior: Column) -> Column:
        return (col("bad") + settings.prior_pages * prior) / (
            col("labelled") + settings.prior_pages
        )

    base_rate = lit((total_bad or 0) / ((total_labelled or 0) + settings.prior_pages))
    hosts = _tally(shapes, "host").select(
        "host", smooth_rate(base_rate).alias("host_rate"), col("parts").alias("shapes")
    )
    leaves = join_lookups(
        _tally(shapes, "host", "template"),
        build_group_lookup(hosts, ["host"], "shapes"),
    )
    purities = leaves.select(
        "host", "template", smooth_rate(col("host_rate")).alias("purity"), "parts"
    )
    scored = join_lookups(
        shapes, build_group_lookup(purities, ["host", "template"], "parts")
    )
    return build_group_lookup(
        scored.select("host", "shape", "template", "purity", "urls"),
        ["host", "shape"],
        "urls",
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Append each normalized path's segment at `level` to its template, either as a literal or as `*`."""
    node_keys = ["host", "template"]
    child_keys = ["host", "template", "segment"]
    segments = shapes.withColumn("segment", get(split("shape", "/"), level))
    children = checkpoint(
        _tally(segments.filter(col("segment").isNotNull()), *child_keys)
    )
    parent_counts = struct(*_COUNT_COLUMNS).alias("family")
    parents = _tally(children, *node_keys).select(
        *node_keys, parent_counts, col("parts").alias("siblings")
    )

    labelled, bad = col("labelled"), col("bad")
    sibling_labelled = col("family.labelled") - labelled
    sibling_bad = col("family.bad") - bad
    rate = try_divide("family.bad", "family.labelled")
    rate_diff = F.abs(
        try_divide(bad, labelled) - try_divide(sibling_bad, sibling_labelled)
    )
    std_err = sqrt(
        rate
        * (1 - rate)
        * (try_divide(lit(1), labelled) + try_divide(lit(1), sibling_labelled))
    )
    is_comparable = (labelled >= settings.min_labelled) & (sibling_labelled > 0)
    is_common = col("urls") >= settings.common_urls
    keep_literal = when(
        is_comparable, rate_diff > settings.deviations * std_err
    ).otherwise(is_common)
    name = when(keep_literal | (col("siblings") == 1), col("segment")).otherwise("*")
    names = join_lookups(
        children, build_group_lookup(parents, node_keys, "siblings")
    ).select(*child_keys, name.alias("name"), "parts")

    joined = join_lookups(
        segments.filter(col("segment").isNotNull()),
        build_group_lookup(names, child_keys, "parts"),
    )
    extended = joined.withColumn("template", concat_ws("/", "template", "name")).select(
        shapes.columns
    )
    completed = segments.filter(col("segment").isNull()).select(shapes.columns)
    return extended.union(completed).repartition("host", "shape")


def _tally(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the count columns by key and add `parts`, the number of input rows in each group."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), count("*").alias("parts")
    )
