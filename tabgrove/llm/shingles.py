"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020)."""

import numpy as np
import pyarrow as pa

from tabgrove.llm import arrays
from tabgrove.llm.arrays import Words

# Number of low bits in a shingle key that hold the hash. The high bits hold the text's index in the batch.
_HASH_BITS = 48
_ARRIVALS_PER_BATCH = 2**14
_MAX_BURST = 256


class Shingles:
    """The distinct `size`-word shingles of each text in a batch, weighted by their frequency in that text.

    A text with fewer than `size` words, including an empty text, produces a single shingle.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts)
        self.totals = np.maximum(words.counts - size + 1, 1)
        text_idx, positions = arrays.expand_runs(self.totals)
        ngram_hashes = np.append(words.gram_hashes(size), np.uint64(0))
        hashes = (
            ngram_hashes[words.first[text_idx] + positions]
            * (words.counts > 0)[text_idx]
        )
        keys = text_idx.view(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        self.keys, self.weights = np.unique(keys, return_counts=True)
        self.text_of = (self.keys >> _HASH_BITS).view(np.int64)
        self.hashes = self.keys & np.uint64(2**_HASH_BITS - 1)
        self.sizes = np.bincount(self.text_of, minlength=len(texts))
        self.first = arrays.sizes_to_offsets(self.sizes)

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute one signature per text. A register's collision probability is the probability Jaccard similarity.

        Each shingle is a Poisson process with its weight as the rate, seeded by its hash. Every arrival goes to a
        random register, which stores 16 hash bits of its earliest shingle. Sampling stops for a shingle once it
        reaches its text's maximum register time, so a text costs one arrival per shingle plus a fixed overhead.
        """
        min_times = np.full((len(self.sizes), num_registers), np.inf)
        registers = np.zeros(min_times.size, "<u2")
        active = np.arange(len(self.keys))
        last_arrivals = 0.0
        num_drawn = 0
        while len(active):
            burst_size = min(max(_ARRIVALS_PER_BATCH // len(active), 1), _MAX_BURST)
            seeds = self.hashes[active]
            text_idx = self.text_of[active]
            steps = np.arange(
                num_drawn + 1, num_drawn + burst_size + 1, dtype=np.uint64
            )[:, None]
            random_bits = arrays.mix64(seeds + steps * arrays.GOLDEN_GAMMA)
            wait_times = (
                -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
                / self.weights[active]
            )
            wait_times[0] += last_arrivals
            arrivals = np.cumsum(wait_times, axis=0)
            slots = text_idx * num_registers + (
                (random_bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
            )
            np.minimum.at(min_times.ravel(), slots.ravel(), arrivals.ravel())
            step_idx, shingle_idx = np.nonzero(min_times.ravel()[slots] == arrivals)
            registers[slots[step_idx, shingle_idx]] = seeds[shingle_idx] & 0xFFFF
            is_active = arrivals[-1] < min_times.max(axis=1)[text_idx]
            active = active[is_active]
            last_arrivals = arrivals[-1, is_active]
            num_drawn = num_drawn + burst_size
        return registers.reshape(min_times.shape)

    def similarities(self, other: "Shingles") -> np.ndarray:
        """Compute the exact similarity between each text and the text at the same index in `other`."""
        _, self_idx, other_idx = np.intersect1d(
            self.keys, other.keys, assume_unique=True, return_indices=True
        )
        weights = self.weights[self_idx], other.weights[other_idx]
        return probability_jaccard(
            self.text_of[self_idx], *weights, self.totals, other.totals
        )


def probability_jaccard(
    pair_idx: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    x_totals: np.ndarray,
    y_totals: np.ndarray,
) -> np.ndarray:
    """For each text pair, compute the sum over shared shingles i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)).

    `x` and `y` are the two weights of each shared shingle, ordered by `pair_idx`. When sorted by x / y, the maximum
    is the y term before i and the x term from i on. Without repeated shingles, this is the plain Jaccard similarity.
    """
    order = np.argsort(pair_idx + x / (x + y), kind="stable")
    x, y = x[order], y[order]
    pair_offsets = arrays.sizes_to_offsets(
        np.bincount(pair_idx, minlength=len(y_totals))
    )
    x_prefix_sums = arrays.sizes_to_offsets(x)
    y_prefix_sums = arrays.sizes_to_offsets(y)
    x_terms = (x_totals + x_prefix_sums[pair_offsets[:-1]])[pair_idx] - x_prefix_sums[
        :-1
    ]
    y_terms = (y_totals - y_prefix_sums[pair_offsets[1:]])[pair_idx] + y_prefix_sums[
        :-1
    ]
    return np.bincount(pair_idx, 1 / (x_terms / x + y_terms / y), len(y_totals)).astype(
        float
    )
