"""A fastText-style quality classifier on averaged subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the mean of
its feature embeddings, with each feature type weighted equally, and a softmax layer maps that to the probability of
label 1. Training uses stochastic gradient descent (SGD) in NumPy: in each epoch every task trains on its own shard of
the examples, and Spark averages the weight updates.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from tabgrove.llm import arrays
from tabgrove.llm.arrays import Words
from tabgrove.llm.expressions import WORD_PATTERN, document_id
from tabgrove.llm.steps import checkpoint, checkpoint_with_metrics
from tabgrove.sources import files

# The example ids and the weights are both broadcast, so their sizes are capped.
MAX_EXAMPLES = 2**21
MAX_WEIGHTS = 2**26

_CLASSES = 2
_WEIGHT_BLOCK_ROWS = 2**13
_WEIGHT_BLOCKS_SCHEMA = "strip long, shard long, weights binary"

# Odd multipliers for the rolling character hash and for mapping that hash to a bucket.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the quality classifier.

    `max_examples` caps the number of labelled training documents; larger inputs are sampled by hash. Each shard holds
    about `shard_examples` examples. Smaller shards make multiple passes to reach a similar number of SGD steps.
    """

    max_examples: int = 16_000
    shard_examples: int = 1_000
    epochs: int = 3
    learning_rate: float = 0.5
    bucket_bits: int = 18
    dimensions: int = 8
    min_gram: int = 3
    max_gram: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.max_examples > MAX_EXAMPLES
            or 2**self.bucket_bits * self.dimensions > MAX_WEIGHTS
        ):
            raise ValueError(
                f"There may be {MAX_EXAMPLES} examples and {MAX_WEIGHTS} weights at most"
            )


@dataclass(frozen=True)
class QualityClassifier:
    """Binary text quality classifier. `weights` has one row per hash bucket, followed by one per softmax class."""

    settings: ClassifierSettings
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> Self:
        """Train on the full text of documents that have a `label` of 0 or 1 in `labels`, joined on `doc_id`.

        Other label values, conflicting labels, null ids and texts without words are ignored. If an id has several
        texts, only one is used. With no training examples, every text with words scores 0.5. The model does not
        depend on input partitioning.
        """
        examples, (num_examples,) = checkpoint_with_metrics(
            _sample_examples(docs, labels, settings), count("*")
        )
        weights = np.zeros(
            (2**settings.bucket_bits + _CLASSES, settings.dimensions), "<f4"
        )
        stddev = settings.dimensions**-0.5
        weights[-_CLASSES:] = np.random.default_rng(settings.seed).normal(
            0, stddev, (_CLASSES, settings.dimensions)
        )
        if not num_examples:
            return cls(settings, weights)

        num_shards = math.ceil(num_examples / settings.shard_examples)
        sharded = examples.withColumn(
            "shard", pmod(F.hash("doc_id"), lit(num_shards))
        ).repartition(4 * num_shards, "shard")
        for epoch in range(settings.epochs):
            weights = _run_epoch(sharded, weights, epoch, settings)
        return cls(settings, weights)

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for the full text, or 0 if it is null or has no words."""
        settings, (negative_weights, positive_weights) = (
            self.settings,
            self.weights[-_CLASSES:],
        )
        # The logits are linear in the mean embedding, so apply the output layer once to the table, not per document.
        margins = spark.sparkContext.broadcast(
            (self.weights[:-_CLASSES] * (positive_weights - negative_weights)).sum(
                axis=1
            )
        )

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = [
                _score(texts[row_slice], margins.value, settings)
                for row_slice in arrays.iter_row_slices(texts)
            ]
            return pa.array(np.concatenate(scores))

        return score(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for each row. The score depends only on the row's text."""
        return docs.select(
            "doc_id", self.probability(docs.sparkSession, col("text")).alias("score")
        )

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least `threshold`."""
        return docs.filter(
            self.probability(docs.sparkSession, col("text")) >= threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        spark.createDataFrame(_to_weight_blocks(self.weights, 0)).write.parquet(
            f"{path}/weights"
        )
        files.write_json(spark, f"{path}/settings.json", asdict(self.settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings = ClassifierSettings(**files.read_json(spark, f"{path}/settings.json"))
        return cls(
            settings, _collect_weights(spark.read.parquet(f"{path}/weights"), settings)
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Sample training examples by id before joining their texts, so only the sampled texts are shuffled."""
    texts = docs.select(document_id(), "text")
    valid_labels = labels.filter(col("label").isin(0, 1)).select(
        document_id(), col("label").cast("int")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    matched_labels = consistent_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = matched_labels.orderBy(
        xxhash64("doc_id", lit(settings.seed)), "doc_id"
    ).limit(settings.max_examples)
    examples = texts.join(broadcast(checkpoint(sampled)), "doc_id").filter(
        col("text").rlike(WORD_PATTERN)
    )
    return examples.groupBy("doc_id", col("label").cast("int").alias("label")).agg(
        F.min("text").alias("text")
    )


def _run_epoch(
    examples: DataFrame, weights: np.ndarray, epoch: int, settings: ClassifierSettings
) -> np.ndarray:
    """Train for one epoch and apply the mean of the shards' float16 deltas. The shuffle is released afterwards."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_weights = broadcast_weights.value.copy()
        _run_sgd(local_weights, shard.sort_by("doc_id"), epoch, settings)
        return _to_weight_blocks(
            (local_weights - broadcast_weights.value).astype("<f2"),
            shard["shard"][0].as_py(),
        )

    def average_deltas(updates: pa.Table) -> pa.Table:
        deltas = [
            np.frombuffer(update.as_buffer(), "<f2")
            for update in updates.sort_by("shard")["weights"]
        ]
        mean = np.mean(deltas, axis=0, dtype="<f4")
        return pa.table(
            {"strip": updates["strip"][:1], "shard": [0], "weights": [mean.tobytes()]}
        )

    shard_deltas = examples.groupBy("shard").applyInArrow(
        train_shard, _WEIGHT_BLOCKS_SCHEMA
    )
    mean_delta = _collect_weights(
        checkpoint(
            shard_deltas.groupBy("strip").applyInArrow(
                average_deltas, _WEIGHT_BLOCKS_SCHEMA
            )
        ),
        settings,
    )
    broadcast_weights.unpersist()
    return weights + mean_delta


def _run_sgd(
    weights: np.ndarray, shard: pa.Table, epoch: int, settings: ClassifierSettings
) -> None:
    """Update `weights` in place with one cross-entropy gradient step per example.

    The learning rate decays linearly to zero over all epochs.
    """
    passes = max(round(settings.shard_examples / len(shard)), 1)
    rng = np.random.default_rng([settings.seed, epoch])
    output_weights = weights[-_CLASSES:]
    progress = epoch / settings.epochs
    for _ in range(passes):
        shuffled = shard.take(rng.permutation(len(shard)))
        for label, (buckets, frequencies) in zip(
            shuffled["label"].to_pylist(),
            _iter_bucket_frequencies(shuffled["text"], settings),
        ):
            embeddings = weights.take(buckets, axis=0)
            mean = frequencies @ embeddings
            logits = output_weights @ mean
            gradient = np.exp(logits - np.logaddexp.reduce(logits))
            gradient[label] -= 1
            gradient *= settings.learning_rate * (1 - progress)
            # Normalize the update so the mean embedding moves equally far for long and short documents.
            weights[buckets] = embeddings - np.outer(
                frequencies / (frequencies @ frequencies), gradient @ output_weights
            )
            output_weights -= (
                np.outer(gradient, mean) / (1 + mean @ mean) / settings.dimensions
            )
            progress += 1 / (settings.epochs * passes * len(shard))


def _iter_bucket_frequencies(
    texts: pa.ChunkedArray, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their weights in its mean embedding."""
    frequencies = np.zeros(2**settings.bucket_bits, np.float32)
    for row_slice in arrays.iter_row_slices(texts):
        feature_groups = list(
            _hash_features(texts[row_slice].combine_chunks(), settings)
        )
        for row in range(row_slice.stop - row_slice.start):
            row_buckets = [
                buckets[starts[row] : stops[row]]
                for buckets, starts, stops in feature_groups
            ]
            for buckets in filter(len, row_buckets):
                np.add.at(
                    frequencies,
                    buckets,
                    np.float32(1 / (len(buckets) * len(feature_groups))),
                )
            sorted_buckets = np.sort(np.concatenate(row_buckets))
            distinct_buckets = sorted_buckets[
                np.append(True, sorted_buckets[1:] != sorted_buckets[:-1])
            ]
            yield distinct_buckets, frequencies[distinct_buckets]
            frequencies[distinct_buckets] = 0


def _score(
    texts: pa.Array, margins: np.ndarray, settings: ClassifierSettings
) -> np.ndarray:
    means, counts = [], []
    for buckets, starts, stops in _hash_features(texts, settings):
        values = np.append(margins.take(buckets), np.float32(0))
        sums = np.add.reduceat(values, np.column_stack([starts, stops]).ravel())[::2]
        counts.append(stops - starts)
        means.append(
            np.divide(sums, counts[-1], out=np.zeros(len(texts)), where=stops > starts)
        )
    return np.where(counts[0] > 0, (1 + np.tanh(sum(means) / len(means) / 2)) / 2, 0.0)


def _hash_features(
    texts: pa.Array, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hash buckets with per-text start and stop offsets for words, bigrams and each character n-gram size."""
    words = Words(texts)
    hashes = words.hashes()
    starts, stops = words.first[:-1], words.first[1:]
    yield (hashes >> (64 - settings.bucket_bits)).astype(np.uint32), starts, stops

    # All bigrams that repeat a word share one bucket; otherwise averaging could not distinguish repetition from prose.
    next_hashes = np.roll(hashes, -1)
    bigram_hashes = arrays.mix64(hashes * arrays.GOLDEN_GAMMA + next_hashes) * (
        hashes != next_hashes
    )
    yield (bigram_hashes >> (64 - settings.bucket_bits)).astype(
        np.uint32
    ), starts, np.maximum(stops - 1, starts)

    padded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    offsets = arrays.sizes_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        "".join([*padded, " " * settings.max_gram]).encode("utf-32-le"), "<u4"
    )
    ngram_hashes = np.zeros(offsets[-1], np.uint32)
    for shift in range(settings.max_gram):
        ngram_hashes *= _ROLL
        ngram_hashes += code_points[shift : shift + len(ngram_hashes)]
        if shift + 1 >= settings.min_gram:
            buckets = ngram_hashes * _SPREAD >> (32 - settings.bucket_bits)
            yield buckets, offsets[:-1], np.maximum(offsets[1:] - shift, offsets[:-1])


def _to_weight_blocks(weights: np.ndarray, shard_id: int) -> pa.Table:
    """Split the weights into blocks, one per table row, so each block can be averaged by a separate task."""
    blocks = [
        weights[row : row + _WEIGHT_BLOCK_ROWS].tobytes()
        for row in range(0, len(weights), _WEIGHT_BLOCK_ROWS)
    ]
    return pa.table(
        {
            "strip": range(len(blocks)),
            "shard": [shard_id] * len(blocks),
            "weights": blocks,
        }
    )


def _collect_weights(blocks: DataFrame, settings: ClassifierSettings) -> np.ndarray:
    sorted_blocks = sorted(blocks.select("strip", "weights").collect())
    return np.frombuffer(b"".join(row.weights for row in sorted_blocks), "<f4").reshape(
        -1, settings.dimensions
    )
