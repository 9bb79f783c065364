"""License detection using phrase matching and an exact set-similarity join of text blocks with notice templates.

Tokens are word bigrams. A block matches a template if it contains at least a `threshold` fraction of the template's
tokens, so rewrapped, repunctuated or lightly edited notices are still detected. Blocks are twice as long as the
longest template and overlap by half, so every passage of that template's length falls entirely within a block.

The join follows PPJoin (Xiao et al., 2008). Tokens are sorted by ascending corpus frequency. A block and a template
form a candidate pair only if their prefixes share a token (prefix filter), the block has enough tokens (length
filter), and enough remain from the shared token onward (positional filter). None of these filters causes false
negatives. Everything runs as Spark SQL expressions.
"""

import math
import re
import string
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from tabgrove.llm.expressions import (
    ascii_lower,
    let,
    literal_table,
    text_or_empty,
    extract_words,
)
from tabgrove.llm.license_notices import PHRASES, TEMPLATES
from tabgrove.llm.steps import checkpoint

# After ASCII lowercasing, a word is a sequence of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast, so cap their total token count.
MAX_TEMPLATE_TOKENS = 200_000

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan documents for license phrases and notice templates.

    Returns one row per input row, even for null or duplicate ids. Null text is treated as empty.

    `n_base` counts phrase matches, `first_word` and `last_word` are their minimum and maximum start positions
    (zero-based, null if there are none), and `base_labels` holds their labels. `labels` also includes template labels;
    both are deduplicated, sorted and comma-separated. `score` is the highest containment that meets the threshold, or
    0. `matches` lists every block that matches a template, ordered by the position of the block's first word.
    """
    if not phrases or not all(_tokenize(text) for _, text in phrases):
        raise ValueError("There must be phrases, each with a word")
    token_sets = _token_sets(templates, threshold)
    vocabulary = sorted(
        {token for template in token_sets for token in template["tokens"]}
    )
    hits = let(
        extract_words(ascii_lower(text_or_empty()), WORD_PATTERN),
        lambda words: _find_occurrences(words, phrases, vocabulary),
    )
    scanned = checkpoint(
        docs.select(
            "doc_id", hits.alias("found"), monotonically_increasing_id().alias("item")
        )
    )

    stride = max(len(_tokenize(text)) for _, text in templates)
    blocks = _match_template_blocks(
        scanned.select("item", inline("found.tokens")), token_sets, stride
    )
    match = struct((col("block") * stride).alias("first_word"), "label", "containment")
    matches = blocks.groupBy("item").agg(
        sort_array(collect_set(match)).alias("matches")
    )

    def format_labels(*label_cols: str) -> Column:
        return array_join(sort_array(array_distinct(concat(*label_cols))), ",")

    joined = scanned.select("item", "doc_id", "found.n_words", "found.places").join(
        matches, "item", "left"
    )
    return joined.withColumn("matches", coalesce("matches", array())).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        array_min("places.at").cast("long").alias("first_word"),
        array_max("places.at").cast("long").alias("last_word"),
        format_labels("places.label").alias("base_labels"),
        format_labels("places.label", "matches.label").alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        "matches",
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _token_sets(templates: LabelledTexts, threshold: float) -> list[dict]:
    """Return each template's index, label, token set and minimum overlap for a match (`needed`)."""
    token_sets = [
        sorted({" ".join(bigram) for bigram in pairwise(_tokenize(text))})
        for _, text in templates
    ]
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    if (
        not token_sets
        or not all(token_sets)
        or sum(map(len, token_sets)) > MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"There must be templates, of two words or more each and {MAX_TEMPLATE_TOKENS} at most in all"
        )
    return [
        {
            "template": index,
            "label": label,
            "tokens": tokens,
            "needed": math.ceil(round(threshold * len(tokens), 9)),
        }
        for index, ((label, _), tokens) in enumerate(zip(templates, token_sets))
    ]


def _find_occurrences(
    words: Column, phrases: LabelledTexts, vocabulary: Sequence[str]
) -> Column:
    """Find the positions of phrases and template tokens. Other tokens cannot contribute to containment."""
    first_words = sorted(
        {_tokenize(text)[0] for text in (*vocabulary, *(text for _, text in phrases))}
    )
    starts = F.filter(
        sequence(lit(0), F.size(words)), lambda pos: get(words, pos).isin(first_words)
    )

    def ngram_at(pos: Column, size: int) -> Column:
        return concat_ws(" ", *(get(words, pos + offset) for offset in range(size)))

    def match_phrase(starts: Column, label: str, phrase: list[str]) -> Column:
        candidates = F.filter(starts, lambda pos: words[pos] == phrase[0])
        matches = F.filter(
            candidates, lambda pos: ngram_at(pos, len(phrase)) == " ".join(phrase)
        )
        return transform(
            matches, lambda pos: struct(pos.alias("at"), lit(label).alias("label"))
        )

    def build_occurrences(starts: Column) -> Column:
        matches = concat(
            *(match_phrase(starts, label, _tokenize(text)) for label, text in phrases)
        )
        token_starts = F.filter(starts, lambda pos: ngram_at(pos, 2).isin(vocabulary))
        tokens = transform(
            token_starts,
            lambda pos: struct(pos.alias("at"), ngram_at(pos, 2).alias("token")),
        )
        return struct(
            F.size(words).cast("long").alias("n_words"),
            matches.alias("places"),
            tokens.alias("tokens"),
        )

    return let(starts, build_occurrences)


def _match_template_blocks(
    occurrences: DataFrame, token_sets: list[dict], stride: int
) -> DataFrame:
    """Return `item`, `block`, `label` and `containment` for each matching pair of block and template."""
    schema = "template: int, label: string, tokens: array<string>, needed: int"
    token_sets_df = literal_table(occurrences.sparkSession, token_sets, schema)
    template_tokens = token_sets_df.withColumn("token", explode("tokens"))
    counts = (
        occurrences.select("token")
        .union(template_tokens.select("token"))
        .groupBy("token")
        .count()
    )
    frequency_window = Window.partitionBy(lit(0)).orderBy("count", "token")
    token_ranks = broadcast(
        checkpoint(
            counts.select("token", row_number().over(frequency_window).alias("rank"))
        )
    )

    def collect_ranks(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        return (
            df.join(token_ranks, "token")
            .groupBy(*keys)
            .agg(sort_array(collect_set("rank")).alias(output_col))
        )

    def explode_prefix(df: DataFrame, ranks: str, overlap: Column) -> DataFrame:
        """Emit one row per prefix token with the token count from there on. Any match must share a prefix token."""
        exploded = df.select(
            "*",
            posexplode(F.slice(ranks, 1, F.size(ranks) - overlap + 1)).alias(
                "skipped", "rank"
            ),
        )
        return exploded.withColumn("left", F.size(ranks) - col("skipped")).drop(
            "skipped"
        )

    templates = checkpoint(
        collect_ranks(template_tokens, ["template", "label", "needed"], "wanted")
    )
    template_prefixes = explode_prefix(templates, "wanted", col("needed")).select(
        "rank", "template", "needed"
    )

    last_block = floor(col("at") / stride)
    block_tokens = occurrences.withColumn(
        "block", explode(sequence(greatest(last_block - 1, lit(0)), last_block))
    )
    min_overlap = min(template["needed"] for template in token_sets)
    blocks = collect_ranks(block_tokens, ["item", "block"], "present").filter(
        F.size("present") >= min_overlap
    )

    prefix_matches = explode_prefix(blocks, "present", lit(min_overlap)).join(
        broadcast(template_prefixes), "rank"
    )
    candidates = prefix_matches.filter(
        (F.size("present") >= col("needed")) & (col("left") >= col("needed"))
    )
    candidate_pairs = candidates.join(broadcast(templates.drop("needed")), "template")
    shared = array_intersect("present", "wanted")
    # A pair can join on several tokens; deduplicate by keeping the row for the rarest shared token.
    verified = candidate_pairs.filter(
        (F.size(shared) >= col("needed")) & (get(shared, 0) == col("rank"))
    )
    return verified.select(
        "item",
        "block",
        "label",
        (F.size(shared) / F.size("wanted")).alias("containment"),
    )
