"""Exact substring deduplication across documents, using seed-and-extend matching.

A word is removed if it is in a window of `min_words` words that also occurs in a document with a smaller `doc_id`.

1. Winnowing (Schleimer et al., 2003) selects an anchor for every window: the word n-gram inside it with the
   smallest hash. Identical windows have identical anchors, and adjacent windows usually share one.
2. Documents are joined on their anchors. Only anchors that occur in multiple documents become seeds.
3. Each seed is extended left and right, word by word, against the anchor's earliest occurrence. The number of
   comparisons is therefore linear, not quadratic, in the number of documents that contain a passage.
4. Two later documents may still match beyond the end of an extension. Windows that no extension covers are
   matched again on their full content, which makes the result exact.
5. Overlapping matches are merged into maximal repeats, which are then removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    get,
    inline,
    least,
    lit,
    md5,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tabgrove.llm import arrays
from tabgrove.llm.arrays import Words
from tabgrove.llm.expressions import document_id, let, row_as_struct
from tabgrove.llm.steps import build_group_lookup, checkpoint
from tabgrove.operators.lookup import join_lookups
from tabgrove.session import get_shuffle_partitions

# To limit skew, an anchor's seeds are salted into buckets ("lanes") of about this size.
# The earliest seed is replicated to every bucket.
SEEDS_PER_LANE = 512

_SEEDS_SCHEMA = "anchor long, lanes int, doc_id long, variant int, lead int, excerpt string, starts array<int>"
_CUT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: int, end: int, origin: long>>, text string"


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for substring deduplication.

    `min_words` is the minimum repeat length. `anchor_words` only affects performance: a larger value produces more
    anchors, but each occurs less often.
    """

    min_words: int = 13
    anchor_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be between 1 and min_words")

    @property
    def flank_words(self) -> int:
        """The number of words in a window outside its anchor."""
        return self.min_words - self.anchor_words


def find_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the maximal `repeats` and the deduplicated `text` for each row.

    Each repeat has a 0-based, end-exclusive word range and the smallest id of a document it was found in.
    The remaining text keeps its formatting, and null text stays null. Passages repeated only within one document
    are kept. Rows with the same id are not deduplicated against each other. Rows with a null id are never matched.
    """
    return _with_repeats_removed(docs, settings).select("doc_id", "cut.*")


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Replace `text` with the deduplicated text from `find_repeats`, dropping documents that lose all their words."""
    is_fully_removed = (col("cut.n_removed") > 0) & (
        col("cut.n_removed") == col("cut.n_words")
    )
    deduped_row = col("row").withField("text", col("cut.text")).alias("row")
    return (
        _with_repeats_removed(docs, settings)
        .filter(~is_fully_removed)
        .select(deduped_row)
        .select("row.*")
    )


def _with_repeats_removed(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    # `variant` distinguishes different texts that share a doc_id.
    texts = docs.select(
        row_as_struct(docs), document_id(), F.hash("text").alias("variant"), "text"
    )
    texts_with_id = texts.drop("row").filter(col("doc_id").isNotNull())
    seeds = checkpoint(
        _build_seeds(texts_with_id, _shared_anchors(texts_with_id, settings), settings)
    )
    extended = checkpoint(_extend_seeds(seeds, settings))

    matches = extended.filter(col("origin").isNotNull()).unionByName(
        _match_remaining_windows(extended, settings), True
    )
    occurrences = matches.withColumn("at", explode("starts"))
    span = struct(
        (col("at") + col("low")).alias("start"),
        (col("at") + col("high")).alias("end"),
        "origin",
    )
    spans = checkpoint(
        occurrences.groupBy("doc_id", "variant").agg(collect_set(span).alias("spans"))
    )

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice for every text.
    result = arrow_udf(_remove_spans_batch, _CUT_SCHEMA).asNondeterministic()(
        "row.text", "spans"
    )
    return (
        texts.drop("text")
        .join(spans, ["doc_id", "variant"], "left")
        .select("row", "doc_id", result.alias("cut"))
    )


def _shared_anchors(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Collect each document's shared anchors and their salt bucket counts, negated in an anchor's first document."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            chunk_anchors = _Anchors(Words(chunk["text"]), settings)
            _, unique_idx = np.unique(
                _salt_hashes_by_text(chunk_anchors.hashes, chunk_anchors.text_of),
                return_index=True,
            )
            doc_ids = chunk["doc_id"].take(chunk_anchors.text_of[unique_idx])
            yield pa.record_batch(
                {"anchor": chunk_anchors.hashes[unique_idx], "doc_id": doc_ids}
            )

    anchors = texts.select("doc_id", "text").mapInArrow(
        extract_anchors, "anchor long, doc_id long"
    )
    shared = _with_first_document(anchors, "anchor")
    lanes = least(
        ceil(col("holders") / SEEDS_PER_LANE),
        lit(4 * get_shuffle_partitions(texts.sparkSession)),
    ).cast("int")
    entry = struct(
        "anchor",
        when(col("doc_id") == col("origin"), -lanes).otherwise(lanes).alias("lanes"),
    )
    return checkpoint(shared.groupBy("doc_id").agg(collect_set(entry).alias("shared")))


def _with_first_document(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding its min doc_id (`origin`) and row count (`holders`)."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("origin"),
        F.max("doc_id").alias("last"),
        count("*").alias("holders"),
    )
    lookup = build_group_lookup(
        key_stats.filter(col("origin") < col("last")).drop("last"), [key], "holders"
    )
    return join_lookups(rows, lookup).filter(col("origin").isNotNull())


def _build_seeds(
    texts: DataFrame, shared_anchors: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Build seeds: each shared anchor, the `excerpt` its windows span, and the excerpt's word offsets (`starts`).

    The hash already identifies the anchor's words, so the excerpt replaces them with a placeholder at index `lead`.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            words = Words(chunk["text"])
            anchors = _Anchors(words, settings)
            shared = chunk["shared"].flatten()
            shared_text_idx, _ = arrays.expand_runs(
                chunk["shared"].value_lengths().to_numpy()
            )
            shared_keys = pa.array(
                _salt_hashes_by_text(shared.field("anchor").to_numpy(), shared_text_idx)
            )
            shared_idx = pc.index_in(
                _salt_hashes_by_text(anchors.hashes, anchors.text_of), shared_keys
            )
            seed_idx = np.flatnonzero(
                shared_idx.is_valid().to_numpy(zero_copy_only=False)
            )
            text_idx = anchors.text_of[seed_idx]
            start = anchors.begins[seed_idx]
            anchor_start = anchors.places[seed_idx]
            anchor_end = anchor_start + settings.anchor_words
            flanks = words.passages(start, anchor_start - start), words.passages(
                anchor_end, anchors.ends[seed_idx] - anchor_end
            )
            seed_columns = {
                "anchor": anchors.hashes[seed_idx],
                "lanes": shared.field("lanes").take(shared_idx.drop_null()),
                "doc_id": chunk["doc_id"].take(text_idx),
                "variant": chunk["variant"].take(text_idx),
                "lead": (anchor_start - start).astype(np.int32),
                "excerpt": pc.ascii_trim(
                    pc.binary_join_element_wise(*flanks, " _ "), " "
                ),
            }
            occurrences = pa.table(
                {
                    **seed_columns,
                    "start": (start - words.first[text_idx]).astype(np.int32),
                }
            )
            seeds = occurrences.group_by(
                list(seed_columns), use_threads=False
            ).aggregate([("start", "list")])
            yield from seeds.rename_columns({"start_list": "starts"}).to_batches()

    return texts.join(shared_anchors, "doc_id").mapInArrow(extract_seeds, _SEEDS_SCHEMA)


def _extend_seeds(seeds: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Find each seed's word range [`low`, `high`) matching an earlier `origin`, and its `unreached` windows."""
    lanes = col("lanes")
    window_size = settings.flank_words + 1
    salts = when(lanes < 0, sequence(lit(0), -lanes - 1)).otherwise(
        array(pmod(F.hash("doc_id"), lanes))
    )
    window_spec = Window.partitionBy("anchor", "lane").orderBy(
        "doc_id", "lead", "excerpt"
    )
    earliest = first(struct("doc_id", "lead", "excerpt")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    paired = seeds.withColumn("lane", explode(salts)).withColumn("first", earliest)
    compared = paired.withColumn("words", split("excerpt", " ")).withColumn(
        "match", _match_extent()
    )

    low = col("match.low")
    high = col("match.high")
    unmatched_starts = F.filter(
        sequence(lit(0), size("words") - window_size),
        lambda i: (i < low) | (i + window_size > high),
    )

    def hash_window(start: Column) -> Column:
        content = concat_ws(
            " ", "anchor", col("lead") - start, F.slice("words", start + 1, window_size)
        )
        return struct(start.alias("low"), unhex(md5(content)).alias("content"))

    is_repeat = (high - low >= window_size) & (col("first.doc_id") < col("doc_id"))
    origin = when(is_repeat, col("first.doc_id")).alias("origin")
    unmatched_windows = transform(unmatched_starts, hash_window).alias("unreached")
    high_in_text = (high + settings.anchor_words - 1).alias("high")
    return compared.select(
        "doc_id", "variant", "starts", low, high_in_text, origin, unmatched_windows
    )


def _match_extent() -> Column:
    """Return the range around the anchor in which an excerpt's `words` match the `first` excerpt."""
    words, lead = col("words"), col("lead")

    def make_extent(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    def find_mismatches(first_words: Column) -> Column:
        positions = sequence(lit(0), size(words) - 1)
        return F.filter(
            positions,
            lambda i: ~words[i].eqNullSafe(
                get(first_words, i - lead + col("first.lead"))
            ),
        )

    def find_extent(mismatches: Column) -> Column:
        left = array_max(F.filter(mismatches, lambda i: i < lead))
        right = array_min(F.filter(mismatches, lambda i: i >= lead))
        return make_extent(coalesce(left + 1, lit(0)), coalesce(right, size(words)))

    is_identical = (lead == col("first.lead")) & (
        col("excerpt") == col("first.excerpt")
    )
    partial_extent = let(let(split("first.excerpt", " "), find_mismatches), find_extent)
    return when(is_identical, make_extent(lit(0), size(words))).otherwise(
        partial_extent
    )


def _match_remaining_windows(
    extended: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Match windows that no extension covered against each other. All duplicates of such a window are uncovered too."""
    windows = extended.select("doc_id", "variant", "starts", inline("unreached"))
    duplicates = _with_first_document(windows, "content").filter(
        col("origin") < col("doc_id")
    )
    return duplicates.withColumn("high", col("low") + settings.min_words).drop(
        "content", "holders"
    )


class _Anchors:
    """Winnowed anchors for a batch of texts: each anchor's hash, text index, position and the span of its windows."""

    def __init__(self, words: Words, settings: RepeatSettings):
        num_candidates = settings.flank_words + 1
        hashes = np.append(
            words.gram_hashes(settings.anchor_words),
            np.zeros(num_candidates, np.uint64),
        ).view(np.int64)
        windows = np.flatnonzero(words.remaining >= settings.min_words)
        positions = (
            windows
            + np.lib.stride_tricks.sliding_window_view(hashes, num_candidates).argmin(
                axis=1
            )[windows]
        )
        is_first = np.diff(positions, prepend=-1) != 0
        is_last = np.diff(positions, append=-1) != 0
        self.places = positions[is_first]
        self.hashes, self.text_of = hashes[self.places], words.text_of[self.places]
        self.begins = windows[is_first]
        self.ends = windows[is_last] + settings.min_words


def _salt_hashes_by_text(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index, so equal hashes from different texts in a batch stay distinct."""
    return hashes + texts


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans(texts[rows], spans[rows])
            for rows in arrays.iter_row_slices(texts)
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping spans into maximal repeats, and remove them with their trailing whitespace."""
    words = Words(texts)
    text_idx, _ = arrays.expand_runs(spans.value_lengths().fill_null(0).to_numpy())
    span_starts, span_ends, span_origins = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    order = np.lexsort((span_starts, text_idx))
    starts = span_starts[order] + words.first[text_idx]
    running_max_end = np.maximum.accumulate(span_ends[order] + words.first[text_idx])
    group_offsets = np.flatnonzero(
        starts >= np.concatenate([[0], running_max_end])[:-1]
    )
    text_idx, starts, ends = (
        text_idx[group_offsets],
        starts[group_offsets],
        np.maximum.reduceat(running_max_end, group_offsets),
    )
    bounds = [
        (positions - words.first[text_idx]).astype(np.int32)
        for positions in (starts, ends)
    ]
    origins = np.minimum.reduceat(span_origins[order], group_offsets)
    repeats = pa.StructArray.from_arrays([*bounds, origins], ["start", "end", "origin"])

    def sum_per_text(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_idx]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for byte_start, byte_end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[byte_start:byte_end] = False
    deduped_sizes = (
        np.diff(words.text_offsets) - 1 - sum_per_text(byte_ends - byte_starts)
    )
    deduped = arrays.binary_column(
        words.data[keep_mask], arrays.sizes_to_offsets(deduped_sizes)
    ).view(pa.string())
    fields = {
        "n_words": words.counts,
        "n_removed": sum_per_text(ends - starts),
        "repeats": arrays.list_column(repeats, sum_per_text()),
        "text": pc.if_else(texts.is_valid(), deduped, None),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
