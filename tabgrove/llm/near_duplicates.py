"""Near-duplicate document clustering with ProbMinHash signatures, LSH banding and exact verification.

Two texts are linked if the probability Jaccard similarity of their weighted, lower-cased word shingles reaches the
threshold. Each connected component of these links is a cluster, identified by its `class_id`.

1. Exact duplicates are linked to the document with the smallest id, which represents them in later steps.
2. Texts whose signatures match on an entire band are assigned to the same bucket.
3. Every bucket member is verified against the bucket leader, the member with the smallest id. This resolves a group
   of very similar texts in linear time.
4. Buckets that still span several clusters are split into tiles (pairs of blocks) of bounded size. Each task verifies
   the cross-cluster pairs in its tile and returns only the links that merge clusters, so buckets are never truncated
   and their candidate pairs are never materialized.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tabgrove.llm import arrays
from tabgrove.llm.components import LINKS_SCHEMA, connected_components
from tabgrove.llm.expressions import document_id, text_or_empty, row_as_struct
from tabgrove.llm.shingles import Shingles, probability_jaccard
from tabgrove.llm.steps import build_group_lookup, checkpoint
from tabgrove.operators.lookup import Lookup, join_lookups, split_by_candidate_keys

# Skip exact verification when signature agreement is more than this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 6
_ROUNDING_TOLERANCE = 1e-9

# Fixed overhead per text, measured in shingles, used when sizing tiles.
_SHINGLES_PER_TEXT = 128


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    With the defaults, LSH banding misses one pair in 17,000 at the threshold, and one in 4 million at 0.85.
    `block_shingles` bounds per-task memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_registers) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive"
            )
        if not 1 <= self.block_shingles <= 2**21:
            raise ValueError("block_shingles must be between 1 and 2^21")

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the cluster) and an `is_duplicate` flag for each row.

    Null texts and texts without words are duplicates of each other. Rows that share an id are treated as one document
    with the links of all their texts. Rows with a null id are never linked and get a null `class_id`.
    """
    clustered = _with_class(
        docs.select(document_id()), _link_to_canonical(docs, settings)
    )
    return clustered.withColumn(
        "is_duplicate", ~col("class_id").eqNullSafe(col("doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row for each cluster's canonical document. Rows with a null id are deduplicated by text.

    Only rows with a null, repeated or non-canonical id need deduplication. The rest are split off before the shuffle.
    """
    duplicate_ids = _link_to_canonical(docs, settings).select(
        col("node").alias("doc_id")
    )
    id_counts = (
        docs.select(document_id()).union(duplicate_ids).groupBy("doc_id").count()
    )
    dedup_lookup = Lookup.of_unique(
        id_counts.filter("count > 1 OR doc_id IS NULL").drop("count"),
        ["doc_id"],
        null_is_key=True,
    )
    candidates, unique_docs = split_by_candidate_keys(
        docs.select(row_as_struct(docs), document_id()), dedup_lookup
    )

    def build_dedup_key(text_hash: Column) -> Column:
        # A single struct key lets the window and the join share a shuffle.
        return struct("doc_id", text_hash.cast("long").alias("text_hash"))

    text_hash = when(col("doc_id").isNull(), xxhash64(coalesce("row.text", lit(""))))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64("row.text"))
    )
    deduplicated = (
        candidates.withColumn("key", build_dedup_key(text_hash))
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    canonical = deduplicated.join(
        duplicate_ids.select(build_dedup_key(lit(None)).alias("key")),
        "key",
        "left_anti",
    )
    return unique_docs.select("row.*").union(canonical.select("row.*"))


def _link_to_canonical(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Link each duplicate to its cluster's canonical document, the one with the smallest id."""
    fingerprint = unhex(sha2(text_or_empty(), 256)).alias("fingerprint")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        document_id(), fingerprint, "text"
    )
    distinct_texts, exact_links = _deduplicate_texts(texts, settings)
    members = _bucket_members(distinct_texts, settings)

    candidate_sketches = distinct_texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidate_texts = texts.join(
        candidate_sketches, ["doc_id", "fingerprint"]
    ).dropDuplicates(["doc_id", "fingerprint"])
    candidates = checkpoint(
        candidate_texts.select("doc_id", "signature", lower("text").alias("text"))
    )

    clusters = connected_components(
        _link_to_bucket_leaders(members, candidates, settings)
    )
    tile_links = _link_within_tiles(members, clusters, candidates, settings)
    return connected_components(clusters.union(tile_links).union(exact_links))


def _deduplicate_texts(
    texts: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text's smallest id, signature and shingle count, plus links from its exact duplicates."""

    @arrow_udf("signature binary, shingles long")
    def sketch(batch: pa.Array) -> pa.Array:
        signatures, totals = [], []
        for row_slice in arrays.iter_row_slices(batch):
            shingles = Shingles(batch[row_slice], settings.shingle_words)
            signatures.append(shingles.signatures(settings.registers).ravel())
            totals.append(shingles.totals)
        packed = arrays.binary_column(
            np.concatenate(signatures), np.arange(len(batch) + 1) * settings.registers
        )
        return pa.StructArray.from_arrays(
            [packed, np.concatenate(totals)], ["signature", "shingles"]
        )

    sketches = checkpoint(
        texts.select("doc_id", "fingerprint", sketch(lower("text")).alias("sketch"))
    )
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    distinct_texts = checkpoint(
        groups.select("fingerprint", "doc_id", "copies", "sketch.*")
    )
    duplicate_groups = distinct_texts.filter("copies > 1").select(
        "fingerprint", col("doc_id").alias("parent"), "copies"
    )
    with_parent = join_lookups(
        sketches.drop("sketch"),
        build_group_lookup(duplicate_groups, ["fingerprint"], "copies"),
    )
    return distinct_texts, with_parent.filter("parent < doc_id").select(
        col("doc_id").alias("node"), "parent"
    )


def _bucket_members(
    distinct_texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members of LSH buckets with more than one text, with each bucket's `band`, `leader` and `size`."""
    band = col("band")
    band_bytes = 2 * settings.band_registers
    banded = distinct_texts.withColumn(
        "band", explode(sequence(lit(0), lit(settings.bands - 1)))
    )
    bucket = xxhash64(
        band, substring("signature", band * band_bytes + 1, band_bytes)
    ).alias("bucket")
    members = banded.select(bucket, "band", "doc_id", "shingles")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    return checkpoint(
        join_lookups(
            members, build_group_lookup(buckets.filter("size > 1"), ["bucket"], "size")
        ).filter("size > 1")
    )


def _link_to_bucket_leaders(
    members: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    @arrow_udf("double")
    def similarity(first: pa.Array, second: pa.Array) -> pa.Array:
        size = settings.shingle_words
        shingle_pairs = (
            (Shingles(first[row_slice], size), Shingles(second[row_slice], size))
            for row_slice in arrays.iter_row_slices(first, second)
        )
        return pa.array(
            np.concatenate([left.similarities(right) for left, right in shingle_pairs])
        )

    leaders_by_doc = (
        members.filter("leader < doc_id")
        .groupBy("doc_id")
        .agg(collect_set("leader").alias("leaders"))
    )
    pairs = leaders_by_doc.join(candidates, "doc_id").select(
        "doc_id", "text", explode("leaders").alias("leader")
    )
    leader_docs = (
        leaders_by_doc.select(explode("leaders").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .join(candidates, "doc_id")
    )
    leaders = leader_docs.select(
        col("doc_id").alias("leader"), col("text").alias("leading_text"), "count"
    )
    text_pairs = join_lookups(pairs, build_group_lookup(leaders, ["leader"], "count"))
    matches = text_pairs.filter(
        similarity("text", "leading_text") >= settings.threshold - _ROUNDING_TOLERANCE
    )
    return matches.select(col("doc_id").alias("node"), col("leader").alias("parent"))


def _link_within_tiles(
    members: DataFrame,
    clusters: DataFrame,
    candidates: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return the links that merge `clusters` within each bucket.

    A bucket's largest cluster and its remaining members are hashed into separate blocks. A tile is a pair of blocks,
    at most one of them from the largest cluster, so comparing a few texts against a huge cluster scans it only once.
    """
    clustered = checkpoint(
        _with_class(
            members.filter("size > 2 AND leader < doc_id").drop("leader", "size"),
            clusters,
        )
    )
    cluster_sizes = clustered.groupBy("bucket", "class_id").agg(
        F.sum(col("shingles") + _SHINGLES_PER_TEXT).alias("load")
    )
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("main_class"),
        ceil(F.max("load") / settings.block_shingles).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / settings.block_shingles).alias(
            "stray_blocks"
        ),
        F.sum("load").alias("load"),
    )
    unresolved = join_lookups(
        clustered,
        build_group_lookup(buckets.filter("stray_blocks > 0"), ["bucket"], "load"),
    ).filter("load > 0")

    is_main = col("class_id") == col("main_class")
    num_other_blocks = col("stray_blocks")
    block = col("block")

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("doc_id"), num_blocks)

    blocked = unresolved.join(candidates, "doc_id").withColumn(
        "block",
        when(is_main, num_other_blocks + hash_to_block(col("main_blocks"))).otherwise(
            hash_to_block(num_other_blocks)
        ),
    )
    num_paired_blocks = when(is_main, num_other_blocks).otherwise(
        num_other_blocks + col("main_blocks")
    )
    tiled = blocked.withColumn(
        "partner", explode(sequence(lit(0), num_paired_blocks - 1))
    ).select(
        *(
            "bucket",
            least(block, "partner").alias("low"),
            greatest(block, "partner").alias("high"),
        ),
        *("band", "block", "class_id", "signature", "text"),
    )
    return tiled.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _link_classes(tile, settings), LINKS_SCHEMA
    )


def _link_classes(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Return links between a tile's clusters. Pairs that share an earlier band are handled in that band's bucket."""
    cluster_ids = tile["class_id"].to_numpy().copy()
    block_ids = tile["block"].to_numpy()
    signatures = (
        arrays.flat_bytes(tile["signature"].combine_chunks())[0]
        .view("<u2")
        .reshape(len(tile), -1)
    )
    earlier_bands = np.unique(
        signatures.view(f"V{2 * settings.band_registers}"), return_inverse=True
    )[1]
    earlier_bands = earlier_bands.reshape(len(tile), -1)[:, : tile["band"][0].as_py()]
    stddev = (settings.registers * settings.threshold * (1 - settings.threshold)) ** 0.5
    min_agreement = settings.registers * settings.threshold - _ESTIMATE_MARGIN * stddev

    shingles = Shingles(tile["text"].combine_chunks(), settings.shingle_words)
    vocabulary, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
    weight_lookup = np.zeros(len(vocabulary), np.int64)

    def compute_similarities(row: int, candidates: np.ndarray) -> np.ndarray:
        shingle_slice = slice(shingles.first[row], shingles.first[row + 1])
        weight_lookup[shingle_ids[shingle_slice]] = shingles.weights[shingle_slice]
        pair_idx, position = arrays.expand_runs(shingles.sizes[candidates])
        candidate_shingle_idx = shingles.first[candidates][pair_idx] + position
        row_weights = weight_lookup[shingle_ids[candidate_shingle_idx]]
        weight_lookup[shingle_ids[shingle_slice]] = 0
        shared = np.flatnonzero(row_weights)
        weights = row_weights[shared], shingles.weights[candidate_shingle_idx[shared]]
        return probability_jaccard(
            pair_idx[shared],
            *weights,
            shingles.totals[row],
            shingles.totals[candidates],
        )

    is_pending = block_ids == tile["high"][0].as_py()
    for row in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (cluster_ids != cluster_ids[row]))
        candidates = candidates[
            ~(earlier_bands[candidates] == earlier_bands[row]).any(axis=1)
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_agreement
        ]
        if len(candidates):
            matches = candidates[
                compute_similarities(row, candidates)
                >= settings.threshold - _ROUNDING_TOLERANCE
            ]
            cluster_ids[np.isin(cluster_ids, cluster_ids[matches])] = cluster_ids[row]
    original_ids, first_idx = np.unique(tile["class_id"].to_numpy(), return_index=True)
    is_reassigned = original_ids != cluster_ids[first_idx]
    return pa.table(
        {
            "node": original_ids[is_reassigned],
            "parent": cluster_ids[first_idx][is_reassigned],
        }
    )


def _with_class(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("parent", "doc_id")).drop("parent")
