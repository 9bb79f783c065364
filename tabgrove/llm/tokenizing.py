"""Batch tokenization using a Hugging Face `tokenizers` file."""

import os
import re
import string
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabgrove.llm import arrays
from tabgrove.llm.arrays import Words

# Token ids are passed between steps as binary columns of this dtype, which `numpy.frombuffer` reads without a copy.
ID_TYPE = np.dtype("<u4")

# Per-worker word cache limits: the slot count, and the token id count that triggers a reset. About 150 MB in total.
MEMORY_SLOTS = 2**22
MEMORY_IDS = 2**24
_KEY_BYTES = 15

# Synthetic text that a whitespace-sensitive tokenizer encodes differently as a whole than word by word.
_PROBE = " The quick  fox's\n\n12 34,\tit's (né) New York 東京 ... !\r\nEnd "

# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(string.punctuation)}]{{0,4}})")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Tokenizes texts on executors, appending `end_id` to each instead of adding the tokenizer's special tokens.

    The tokenizer file is read on the driver and broadcast. If the tokenizer discards whitespace, a text's token ids
    are the concatenation of its words' ids. Each Python worker then encodes a word once and caches the result, which
    is several times faster than encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        full_text_ids, *ids_per_word = _encode_texts(
            tokenizer, [_PROBE, *_PROBE.split()]
        )
        self.is_wordwise = full_text_ids == [
            token_id for ids in ids_per_word for token_id in ids
        ]
        self.end_id = end_id
        self.vocabulary_size = max(*tokenizer.get_vocab().values(), end_id) + 1
        # Workers reuse broadcast values across tasks, so entries that a worker adds to this dict persist too.
        self._worker_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Null texts are treated as empty."""
        state = self._worker_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = _load(state["definition"])
            state["words"] = _WordCache(state["tokenizer"])
        if self.is_wordwise:
            ids, offsets = state["words"].encode(Words(texts))
        else:
            ids, offsets = _flatten_ids(
                _encode_texts(state["tokenizer"], texts.fill_null("").to_pylist())
            )
        return np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(len(offsets))


class _WordCache:
    """A direct-mapped cache from words to token ids, with vectorized lookups. A collision evicts the existing entry.

    Keys hold a word's bytes and length, so false hits are impossible. Words longer than `_KEY_BYTES` are not cached.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = _WordEncoder(tokenizer)
        self._forget()

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-text offsets."""
        if len(self._ids) > MEMORY_IDS:
            self._forget()
        lengths = words.ends - words.starts
        head = words.load(words.starts, lengths)
        tail = words.load(words.starts + 8, lengths - 8) << 8 | np.minimum(
            lengths, _KEY_BYTES + 1
        ).view(np.uint64)
        slots = (
            arrays.mix64(head + tail * arrays.GOLDEN_GAMMA) & (MEMORY_SLOTS - 1)
        ).view(np.int64)
        cached_head, cached_tail, spans = self._slots.take(slots, axis=0).T

        misses = np.flatnonzero((cached_head != head) | (cached_tail != tail))
        missed_words = words.spelled(misses).dictionary_encode()
        ids, offsets = _flatten_ids(
            map(
                self._encoder.encode,
                missed_words.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        spans[misses] = ((len(self._ids) + offsets[:-1]) << 32 | np.diff(offsets))[
            missed_words.indices
        ]
        self._ids.frombytes(ids.tobytes())
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [head[cacheable], tail[cacheable], spans[cacheable]]
        )

        starts = (spans >> 32).view(np.int64)
        sizes = (spans & 0xFFFFFFFF).view(np.int64)
        all_ids = np.frombuffer(self._ids, np.uint32).take(
            arrays.concat_ranges(starts, sizes)
        )
        return all_ids, arrays.sizes_to_offsets(sizes)[words.first]

    def _forget(self) -> None:
        """Reset the cache. Each slot holds the two halves of a key, and the offset and count of the word's ids."""
        self._slots, self._ids = np.zeros((MEMORY_SLOTS, 3), np.uint64), array("I")


class _WordEncoder:
    """Passes plain words directly to the tokenizer model, as normalization and pre-tokenization cost more than merging.

    Each letter's normalized form comes from the tokenizer. This fast path is enabled only if it matches the full
    tokenizer for every letter at the start, middle and end of a word, every punctuation mark and every added token.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}
        self._ending = lru_cache(maxsize=2**12)(self._in_full)
        probes = [
            f"{letter}n{letter * 2}E{letter}{suffix}"
            for letter in _LETTERS
            for suffix in ("", ".")
        ]
        probes += [
            f"Word{mark * count}" for mark in string.punctuation for count in (1, 3)
        ]
        probes += [
            _LETTERS * 10,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
        can_use_fast_path = all(
            self._by_shortcut(word) == self._in_full(word) for word in probes
        )
        self.encode = self._by_shortcut if can_use_fast_path else self._in_full

    def _by_shortcut(self, word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id for token in self._merge(match[1].translate(self._spelling))
            ] + self._ending(match[2])
        return self._in_full(word)

    def _in_full(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _spelled(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            normalizer.normalize_str(letter) if normalizer is not None else letter
        )
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer is not None
            else normalized
        )


def _load(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = array("I"), [0]
    for ids in id_lists:
        values.fromlist(ids)
        offsets.append(len(values))
    return np.frombuffer(values, np.uint32), np.array(offsets)
