"""Length-limited canonical Huffman coding, vectorized over arrays of ids."""

import numpy as np

from tabgrove.llm import arrays

# The decoding table has one entry per bit pattern of the longest code: id in the high bits, code length in the low.
MAX_CODE_BITS = 24
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0, meaning no code. Ties in count are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS}, and enough for {len(used_ids)} ids"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman codec. Codes are assigned in (length, id) order, so lengths define them. Bits are MSB-first."""

    def __init__(self, lengths: np.ndarray, checkpoint_ids: int):
        self._lengths = lengths
        self._stride = checkpoint_ids
        self._table_bits = max(int(lengths.max(initial=0)), 1)
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        spans = 1 << (self._table_bits - lengths[sorted_ids].astype(np.int64))
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[sorted_ids] = arrays.sizes_to_offsets(spans)[:-1].view(
            np.uint64
        ) << (64 - self._table_bits)
        self._table = np.repeat(
            (sorted_ids << _LENGTH_BITS | lengths[sorted_ids]).astype("<u4"), spans
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids into a payload and checkpoints (the bit offset of every `checkpoint_ids`-th id)."""
        bit_offsets = arrays.sizes_to_offsets(self._lengths.take(ids))
        starts = bit_offsets[:-1]
        shifts = (starts & 31).view(np.uint64)
        shifted_codes = self._top_aligned.take(ids) >> shifts
        # Codes are shorter than 32 bits, so a code starts in every 32-bit word and spans at most two words.
        last_in_word = np.append(np.flatnonzero(shifts[1:] < shifts[:-1]), -1)
        word_pairs = np.diff(
            np.cumsum(shifted_codes, out=shifted_codes).take(last_in_word),
            prepend=np.uint64(0),
        )
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            starts[:: self._stride],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Decode the ids at positions `[start, stop)`. Only overlapping checkpoint blocks are decoded, in lockstep."""
        first_block = start // self._stride
        pos = checkpoints[first_block : -(-stop // self._stride)].astype(np.int64)
        padded = payload + bytes(self._stride * MAX_CODE_BITS // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        entries = np.empty((self._stride, len(pos)), "<u4")
        for step_entries in entries:
            pattern = windows.take(pos >> 3) >> (32 - self._table_bits - (pos & 7)) & (
                2**self._table_bits - 1
            )
            pos += self._table.take(pattern, out=step_entries, mode="clip") & (
                2**_LENGTH_BITS - 1
            )
        return (
            entries.T.ravel()[
                start - first_block * self._stride : stop - first_block * self._stride
            ]
            >> _LENGTH_BITS
        )
