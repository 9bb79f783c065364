"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Document pieces are hash-partitioned into lots, so each lot follows the corpus's length distribution, and each lot is
packed by one task. A sequence starts with the longest remaining piece. A subset-sum search over the available lengths
then finds the combination with the least slack, and that combination is repeated while enough pieces remain.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabgrove.llm import arrays
from tabgrove.llm.expressions import document_id, row_as_struct
from tabgrove.llm.steps import checkpoint_with_metrics
from tabgrove.llm.tokenizing import DocumentEncoder

SEQUENCE_TOKENS = 4096


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` tokens; the last piece may be shorter.

    Returns one row per piece with `doc_id`, the zero-based `piece` index, its `start` offset in the document, `length`,
    and token `ids` as little-endian 32-bit integers. A null or empty text yields one piece holding only the end token.
    Rows are processed independently, even if their ids are null or repeated.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_chunks(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_idx, piece_idx = arrays.expand_runs(-(-np.diff(offsets) // capacity))
            boundaries = np.append(
                offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            fields = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(boundaries),
                "ids": arrays.binary_column(token_ids, boundaries),
            }
            yield pa.record_batch(fields)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(document_id(), "text").mapInArrow(encode_and_split, schema)


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, lot_pieces: int = 2**14
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, replacing any columns with these names.

    Every `length` must be between 1 and `capacity`. Duplicate rows are packed separately. Only lengths are sent to the
    packing tasks; the other columns are checkpointed once and joined back.
    """
    payload = pieces.drop("sequence_id", "offset")
    length = col("length").cast("long").alias("length")
    indexed, (total_count, valid_count) = checkpoint_with_metrics(
        payload.select(
            row_as_struct(payload), monotonically_increasing_id().alias("item"), length
        ),
        count("*"),
        count(when(col("length").between(1, capacity), 1)),
    )
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {capacity}"
        )
    num_lots = max(math.ceil(total_count / lot_pieces), 1)

    def pack_lot(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by([("length", "ascending"), ("item", "ascending")])
        sequences = list(_pack_lengths(lot["length"].to_numpy(), capacity))
        lengths = np.concatenate(sequences)
        sequence_idx, position = arrays.expand_runs(
            np.array([len(sequence) for sequence in sequences])
        )
        lot_offsets = arrays.sizes_to_offsets(lengths)[:-1]
        offsets = lot_offsets - lot_offsets[np.arange(len(lengths)) - position]
        sort_order = np.argsort(lengths, kind="stable")
        sequence_id = sequence_idx[sort_order] * num_lots + lot["lot"][0].as_py()
        return pa.table(
            {
                "item": lot["item"],
                "sequence_id": sequence_id,
                "offset": offsets[sort_order],
            }
        )

    with_lot = indexed.select(
        "item", "length", pmod(xxhash64("item"), lit(num_lots)).alias("lot")
    )
    assignments = with_lot.groupBy("lot").applyInArrow(
        pack_lot, "item long, sequence_id long, offset long"
    )
    return (
        indexed.drop("length")
        .join(assignments, "item")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, token `ids`, and its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_lengths(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths of each sequence. `available_mask` has a bit set for each length left in `counts`."""
    counts = Counter(lengths.tolist())
    available_mask = sum(1 << length for length in counts)
    while available_mask:
        longest = available_mask.bit_length() - 1
        counts[longest] -= 1
        remaining_mask = (
            available_mask if counts[longest] else available_mask ^ (1 << longest)
        )
        sequence = [
            longest,
            *_best_subset_sum(counts, remaining_mask, capacity - longest),
        ]
        counts[longest] += 1
        required_counts = Counter(sequence)
        repeats = min(
            counts[length] // required for length, required in required_counts.items()
        )
        for length, required in required_counts.items():
            counts[length] -= repeats * required
            if not counts[length]:
                available_mask ^= 1 << length
        yield from [sequence] * repeats


def _best_subset_sum(counts: Counter, available_mask: int, capacity: int) -> list[int]:
    """Return the lengths with the largest sum that does not exceed `capacity`.

    Longer pieces are tried first, which saves short ones for small gaps. Bit s of `sums` is set if a subset of the
    lengths tried so far adds up to s. No two lengths above half the capacity fit together, so they are all added to
    the bitset in one step.
    """
    capacity_mask = (2 << capacity) - 1
    pending_mask = available_mask & ((2 << capacity // 2) - 1)
    sums = (available_mask & capacity_mask) ^ pending_mask | 1
    history = []
    while pending_mask and not sums >> capacity:
        length = pending_mask.bit_length() - 1
        pending_mask ^= 1 << length
        for _ in range(min(counts[length], capacity // length)):
            history.append((length, sums))
            sums |= (sums << length) & capacity_mask

    remaining, selected = sums.bit_length() - 1, []
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining & 1:
            selected.append(length)
            remaining -= length
    return [*selected, remaining] if remaining else selected
