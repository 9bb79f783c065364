"""Read and write a corpus as Huffman-coded token ids, in a directory layout that supports random access.

    code.json   the canonical code length of each token id, and the checkpoint interval; written last
    blocks/     Parquet files that hold the blocks in order, one per row

Each block contains whole documents and can be decoded independently. It stores its global `start` and `stop` token
offsets, the `doc_ids` and `lengths` of its documents, the encoded `payload`, and the bit offsets of its `checkpoints`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from tabgrove.llm import arrays
from tabgrove.llm.expressions import document_id, text_or_empty
from tabgrove.llm.huffman import HuffmanCode, code_lengths
from tabgrove.llm.steps import checkpoint
from tabgrove.llm.tokenizing import DocumentEncoder
from tabgrove.sources import files

_BLOCKS_SCHEMA = "start long, stop long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    max_code_bits: int = 18,
    block_ids: int = 2**17,
    checkpoint_ids: int = 128,
) -> None:
    """Tokenize every row and write the token ids to the new directory `path`, in ascending `doc_id` order.

    The Huffman code is built from corpus-wide token frequencies. A null or empty text produces only the end token.
    Rows with the same `doc_id` are all written, ordered by text hash, and rows with a null `doc_id` come last.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    id_dtype = np.min_scalar_type(encoder.vocabulary_size - 1).newbyteorder("<")
    uncompressed = checkpoint(
        _build_uncompressed_blocks(docs, encoder, block_ids, id_dtype)
    )
    lengths = code_lengths(
        _count_token_ids(uncompressed, encoder.vocabulary_size, id_dtype), max_code_bits
    )
    shard_sizes = sorted(uncompressed.groupBy("shard").agg(F.max("stop")).collect())
    shard_offsets = dict(
        zip(
            (shard for shard, _ in shard_sizes),
            arrays.sizes_to_offsets([size for _, size in shard_sizes]),
        )
    )

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths, checkpoint_ids)
        for block in _iter_single_row_batches(batches):
            ids = np.frombuffer(block["ids"][0].as_buffer(), id_dtype)
            payload, checkpoints = code.encode(ids)
            stop = shard_offsets[block["shard"][0].as_py()] + block["stop"].to_numpy()
            metadata = {
                "start": stop - len(ids),
                "stop": stop,
                "doc_ids": block["doc_ids"],
                "lengths": block["lengths"],
            }
            yield pa.record_batch(
                {**metadata, "checkpoints": [checkpoints], "payload": [payload]}
            )

    compressed = uncompressed.mapInArrow(compress_blocks, _BLOCKS_SCHEMA)
    # Small row groups let readers skip the blocks they don't need.
    parquet_options = {
        "parquet.block.size": str(2**23),
        "parquet.page.size.row.check.min": "1",
    }
    compressed.write.options(**parquet_options).parquet(
        f"{path}/blocks", compression="zstd"
    )
    files.write_json(
        spark,
        f"{path}/code.json",
        {"checkpoint_ids": checkpoint_ids, "lengths": lengths.tolist()},
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, global `start` offset, `n_tokens` and `ids` (little-endian 32-bit ints)."""
    lengths, checkpoint_ids = _read_code(spark, path)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths, checkpoint_ids)
        for block in _iter_single_row_batches(batches):
            doc_lengths = block["lengths"].flatten()
            offsets = arrays.sizes_to_offsets(doc_lengths.to_numpy())
            ids = arrays.binary_column(_decode(code, block, 0, offsets[-1]), offsets)
            doc_ids = block["doc_ids"].flatten()
            starts = block["start"][0].as_py() + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": doc_lengths,
                    "ids": ids,
                }
            )

    return _read_blocks(spark, path).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets [`start`, `stop`), returning one row of `start` and `ids` per overlapping block."""
    lengths, checkpoint_ids = _read_code(spark, path)

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths, checkpoint_ids)
        for block in _iter_single_row_batches(batches):
            offset = block["start"][0].as_py()
            low = max(start, offset)
            high = min(stop, block["stop"][0].as_py())
            yield pa.record_batch(
                {
                    "start": [low],
                    "ids": [
                        _decode(code, block, low - offset, high - offset).tobytes()
                    ],
                }
            )

    blocks = _read_blocks(spark, path).filter(
        (col("start") < stop) & (col("stop") > start) & lit(start < stop)
    )
    return blocks.drop("doc_ids", "lengths").mapInArrow(
        decode_range, "start long, ids binary"
    )


def _build_uncompressed_blocks(
    docs: DataFrame, encoder: DocumentEncoder, block_ids: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize documents into uncompressed blocks. Each `shard` is a range partition, and `stop` is relative to it."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in arrays.iter_text_chunks(batches):
            ids, offsets = encoder.encode(chunk["text"])
            _, docs_per_block = np.unique(offsets[:-1] // block_ids, return_counts=True)
            block_offsets = offsets[arrays.sizes_to_offsets(docs_per_block)]
            fields = {
                "stop": tokens_written + block_offsets[1:],
                "doc_ids": arrays.list_column(chunk["doc_id"], docs_per_block),
                "lengths": arrays.list_column(np.diff(offsets), docs_per_block),
                "ids": arrays.binary_column(ids.astype(id_dtype), block_offsets),
            }
            yield pa.record_batch(fields)
            tokens_written += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = sorted_texts.mapInArrow(
        build_blocks, "stop long, doc_ids array<long>, lengths array<long>, ids binary"
    )
    return blocks.withColumn("shard", spark_partition_id())


def _count_token_ids(
    blocks: DataFrame, vocabulary_size: int, id_dtype: np.dtype
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for block in _iter_single_row_batches(batches):
            counts += np.bincount(
                np.frombuffer(block["ids"][0].as_buffer(), id_dtype),
                minlength=vocabulary_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = np.zeros(vocabulary_size, np.int64)
    partial_counts = blocks.select("ids").mapInArrow(
        count_tokens, "id long, count long"
    )
    for token_id, total in partial_counts.groupBy("id").sum("count").collect():
        totals[token_id] = total
    return totals


def _read_code(spark: SparkSession, path: str) -> tuple[np.ndarray, int]:
    header = files.read_json(spark, f"{path}/code.json")
    return np.array(header["lengths"], np.uint8), header["checkpoint_ids"]


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _decode(
    code: HuffmanCode, block: pa.RecordBatch, start: int, stop: int
) -> np.ndarray:
    return code.decode(
        block["payload"][0].as_py(),
        block["checkpoints"].flatten().to_numpy(),
        start,
        stop,
    )
