"""Test token files with exact round trips, and sequence packing against its invariants and an exhaustive search."""

import heapq
import math
import random
from collections import Counter
from itertools import combinations, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabgrove.llm import packing, tokenizing
from tabgrove.llm.huffman import HuffmanCode, code_lengths
from tabgrove.llm.packing import assemble_sequences, chunk_documents, pack
from tabgrove.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tabgrove.llm.tokenizing import ID_TYPE, DocumentEncoder, tokenizer_file
from tabgrove.operators.relational import small_table
from tests.helpers import to_pandas, collect_sorted_rows
from tests.llm.corpus import (
    BYTEWISE,
    EDGE_CASE_TEXTS,
    WORDWISE,
    documents,
    encode_texts,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|>ΟΔΟΣ é ́a 12,5\x1c\x85!",
    *(generate_text(n, 40 * n) for n in range(20)),
]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, tokenizer_file(WORDWISE), end_id=2)


@pytest.mark.parametrize("name", [WORDWISE, BYTEWISE])
def test_batch_encoding_matches_full_text_tokenization(spark, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_SLOTS", 256)
    monkeypatch.setattr(tokenizing, "MEMORY_IDS", 10_000)
    encoder = DocumentEncoder(spark, tokenizer_file(name), end_id=1)
    assert encoder.is_wordwise == (name == WORDWISE)
    shared_prefix_texts = [
        "abcdefghijklmnopqrst"[:size] + suffix
        for size in range(20)
        for suffix in ("", "\0", "z")
    ]
    for texts in (
        TEXTS[:1],
        TEXTS[:12],
        TEXTS[10:20],
        TEXTS[15:],
        TEXTS,
        shared_prefix_texts,
        shared_prefix_texts[::-1],
    ):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
            texts, 1, name
        )


def test_word_encoder_fast_path_is_exact_or_disabled():
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(WORDWISE))
    alphabet = [chr(code) for code in range(256) if chr(code).isalpha()] + list(
        "etaoin" * 20 + ".,!'3"
    )
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) + rng.choice(["", "?"])
        for _ in range(5000)
    ]
    for added_tokens in ([], ["tea"]):
        tokenizer.add_tokens(added_tokens)
        encoder = tokenizing._WordEncoder(tokenizer)
        assert (encoder.encode == encoder._by_shortcut) == (not added_tokens)
        assert all(
            encoder.encode(word) == tokenizer.encode(word, add_special_tokens=False).ids
            for word in words
        )


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7), st.integers(3, 4))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = [
        np.dot(candidate, sorted(counts)[::-1])
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    ]
    assert lengths @ counts == min(costs)


def test_large_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 5000, 300)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError, match="enough for 300 ids"):
        code_lengths(counts, 8)


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=200),
    st.integers(1, 20),
    st.data(),
)
def test_decodes_any_token_range_from_checkpoints(ids, stride, data):
    skewed_counts = np.bincount(ids) * 2 ** np.arange(max(ids) + 1)
    code = HuffmanCode(code_lengths(skewed_counts, 14), stride)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        code.decode(*code.encode(np.array(ids)), start, stop).tolist()
        == ids[start:stop]
    )


def test_token_files_round_trip_all_ids_in_order(spread_out, encoder, tmp_path):
    rows = [
        *enumerate([*TEXTS, generate_text(1, 60_000)], -5),
        (80, "twice"),
        (80, "twice"),
        (2**62, "far"),
        (None, "last"),
    ]
    path = f"{tmp_path}/corpus"
    write_token_files(
        documents(spread_out, rows[::-1]),
        path,
        encoder,
        block_ids=2000,
        checkpoint_ids=16,
    )

    expected = encode_texts([text for _, text in rows], 2)
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    actual = read_token_files(spread_out, path).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids))
        for row in actual
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]

    blocks = pa.concat_tables(
        pq.read_table(file) for file in sorted(Path(path).glob("blocks/*.parquet"))
    )
    assert len(blocks) > 5 and blocks["start"].to_pylist() == [
        0,
        *blocks["stop"].to_pylist()[:-1],
    ]
    assert sum(map(len, blocks["payload"].to_pylist())) < 1.25 * starts[-1]
    range_rows = collect_sorted_rows(read_token_range(spread_out, path, 9001, 23_456))
    assert (
        unpack_token_ids(b"".join(ids for _, ids in range_rows))
        == np.concatenate(expected)[9001:23_456].tolist()
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spread_out, rows), path, encoder)


@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_each_sequence_is_best_fit_containing_longest_remaining_chunk(lengths):
    remaining = Counter(lengths)
    for sequence in packing._pack_lengths(np.array(lengths), 40):
        *others, longest = sorted(remaining.elements())
        subset_sums = (
            longest + sum(subset)
            for size in range(len(others) + 1)
            for subset in combinations(others, size)
        )
        assert Counter(sequence) <= remaining and longest in sequence
        assert sum(sequence) == max(total for total in subset_sums if total <= 40)
        remaining -= Counter(sequence)
    assert not remaining


def test_sequences_contain_all_chunks_without_gaps(spark, encoder):
    rows = [*enumerate(TEXTS), (3, "one"), (None, generate_text(1, 300))]
    packed_df = pack(
        chunk_documents(documents(spark, rows), encoder, 256), 256, lot_pieces=50
    )
    chunks = packed_df.collect()
    expected = [
        (
            doc_id,
            start // 256,
            start,
            len(ids[start : start + 256]),
            ids[start : start + 256],
        )
        for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows], 2))
        for start in range(0, len(ids), 256)
    ]
    assert sorted(
        ((*row[:4], unpack_token_ids(row.ids)) for row in chunks), key=repr
    ) == sorted(expected, key=repr)

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 256
    end_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
        assert sequences[chunk.sequence_id][
            chunk.offset : end_offsets[chunk.sequence_id]
        ] == unpack_token_ids(chunk.ids)


def test_packing_is_near_optimal_and_preserves_extra_columns(spread_out):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.5, 1, 6000)
        .clip(1, 4096)
        .astype(int)
        .tolist()
    )
    rows = [(length, "a", "b", -1) for length in lengths]
    chunks_df = small_table(
        spread_out, rows, "length int, item string, row string, offset int"
    )
    packed_df = to_pandas(pack(chunks_df, lot_pieces=2000))
    assert (
        list(packed_df) == ["length", "item", "row", "sequence_id", "offset"]
        and len(packed_df) == 6000
    )
    assert packed_df.groupby("sequence_id")["length"].sum().max() == 4096
    assert packed_df["sequence_id"].nunique() <= 1.003 * math.ceil(sum(lengths) / 4096)


@pytest.mark.parametrize("length", [0, 4097, None])
def test_packing_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack(small_table(spark, [(5,), (length,)], "length int"))
