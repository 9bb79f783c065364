"""Executor-side kernels for tree traversal, histogram aggregation and scoring over Arrow batches.

This module is serialized and shipped to the executors with each job, so it must not import other tabgrove modules.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MISSING_BIN = 0
ABOVE_ALL_BINS = 255

# Maximum size of a group of identical rows. The `lot` column holds the group ID.
LOT_ROWS = 2**15

# A row's bootstrap weight is a Poisson(1) draw. Groups are split into segments, and a hash of the tree, group and
# segment index gives each its offset into a much larger lookup table, so segment totals are differences of prefix sums.
_STRETCH_ROWS = 2**7
_TABLE_BITS = 18

# Blocks are sized to fit in the CPU cache.
_PAIRS_PER_BLOCK = 2**14
_BINS_PER_BLOCK = 2**21

# A task buffers roughly this many groups before aggregating, or fewer if their total bin count exceeds the bin limit.
_LOTS_PER_PILE = 2**18
_BINS_PER_PILE = 2**24

# Source columns share a joint histogram as long as the product of their cardinalities stays within this limit.
_JOINT_LEVELS = 2**9

# Joint histograms are only worthwhile with at least this many groups, and at most this many cells per tree and group.
_MIN_JOINT_LOTS = 2**12
_JOINT_CELLS_PER_LOT = 32

# Joint histograms pack the row count and weight sum into the two halves of an int64. The row limit prevents overflow.
_HALF_BITS = 32
_MAX_JOINT_ROWS = 2**27

# With at least this many rows per possible leaf, bitset traversal is faster than row-wise traversal.
_MIN_ROWS_PER_LEAF = 2**7


def random_bits(*parts: np.ndarray | int) -> np.ndarray:
    """Deterministically hash `parts` to 64 pseudo-random bits per element using the SplitMix64 mixing function."""
    bits = np.zeros(1, np.uint64)
    for part in parts:
        bits = (
            bits ^ np.asarray(part, np.int64).astype(np.uint64)
        ) + 0x9E3779B97F4A7C15
        bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
        bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
        bits ^= bits >> 31
    return bits


def _build_poisson_table() -> np.ndarray:
    """Build a shuffled table of evenly spaced Poisson(1) quantiles, appending the first segment for wraparound."""
    size = 2**_TABLE_BITS
    cdf = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
    draws = np.searchsorted(
        cdf, (random_bits(np.arange(size)).argsort() + 0.5) / size
    ).astype(np.uint8)
    return np.append(draws, draws[:_STRETCH_ROWS])


_DRAWS = _build_poisson_table()


class Binning(NamedTuple):
    """Per-feature metadata: source column index in the encoded row, category (-1 if numeric), and bin count."""

    sources: np.ndarray
    categories: np.ndarray
    widths: np.ndarray


class Trees(NamedTuple):
    """Flat arrays of each tree's root and sampling salt, and each node's split condition and left child.

    A leaf is its own left child. Only the `features` a job needs are binned; `binning` describes those features, and
    split conditions index into it.
    """

    roots: np.ndarray
    salts: np.ndarray
    features: np.ndarray
    binning: Binning
    bin_column: np.ndarray
    last_left_bin: np.ndarray
    left: np.ndarray
    depth: int


class SplitCandidates(NamedTuple):
    """Candidate split features, ordered by node. Later `draws` apply only if earlier ones yield no valid split."""

    nodes: np.ndarray
    features: np.ndarray
    draws: np.ndarray


def bootstrap_weights(
    salts: np.ndarray, group_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the bootstrap weight per tree and row, identifying rows by group ID and position within the group."""
    return _DRAWS.take(
        _poisson_table_offsets(
            salts, random_bits(group_ids, positions // _STRETCH_ROWS)
        )
        + positions % _STRETCH_ROWS
    )


def _poisson_table_offsets(salts: np.ndarray, segment_hashes: np.ndarray) -> np.ndarray:
    """Return the Poisson table offset per tree and segment, using multiply-shift hashing."""
    return ((salts[:, None] * segment_hashes) >> np.uint64(64 - _TABLE_BITS)).view(
        np.int64
    )


def _split_into_segments(
    group_ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's first segment index, and each segment's group index, hash and length."""
    counts = -(-sizes // _STRETCH_ROWS)
    starts = np.cumsum(counts) - counts
    group_idx = np.repeat(np.arange(len(group_ids)), counts)
    segment_idx = np.arange(len(group_idx)) - starts[group_idx]
    return (
        starts,
        group_idx,
        random_bits(group_ids[group_idx], segment_idx),
        np.minimum(sizes[group_idx] - segment_idx * _STRETCH_ROWS, _STRETCH_ROWS),
    )


def _iter_group_sample_counts(
    trees: Trees, group_ids: np.ndarray, sizes: np.ndarray, prefix_sums: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tree block with its distinct sampled row counts and bootstrap weight sums per tree and group."""
    starts, group_idx, hashes, lengths = _split_into_segments(group_ids, sizes)
    for block in _iter_tree_blocks(trees, len(group_idx)):
        offsets = _poisson_table_offsets(trees.salts[block], hashes)
        totals = prefix_sums.take(offsets + lengths, axis=0) - prefix_sums.take(
            offsets, axis=0
        )
        if len(group_idx) > len(group_ids):
            totals = np.add.reduceat(totals, starts, axis=1)
        yield block, totals[..., 0].astype(np.int64), totals[..., 1].astype(np.int64)


def _iter_code_blocks(
    codes: pa.ListArray, binning: Binning
) -> Iterator[tuple[slice, np.ndarray]]:
    step = max(1, _BINS_PER_BLOCK // len(binning.sources))
    for start in range(0, len(codes), step):
        block = codes[start : start + step]
        yield slice(start, start + step), block.flatten().to_numpy().reshape(
            len(block), -1
        )


def _bin_features(codes: np.ndarray, binning: Binning) -> np.ndarray:
    """Return feature bins, followed by a copy with missing values in the top bin for splits that route them right."""
    feature_codes = codes.take(binning.sources, axis=1)
    indicator_bins = np.int32(1) + (feature_codes == binning.categories)
    bins = np.where(binning.categories < 0, feature_codes, indicator_bins).astype(
        np.uint8
    )
    return np.hstack([bins, bins | (bins == MISSING_BIN) * np.uint8(ABOVE_ALL_BINS)])


def _iter_tree_blocks(trees: Trees, rows: int) -> Iterator[slice]:
    step = max(1, _PAIRS_PER_BLOCK // rows)
    return (slice(start, start + step) for start in range(0, len(trees.roots), step))


def _traverse_trees(
    trees: Trees, bins: np.ndarray, row_starts: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    for _ in range(trees.depth):
        goes_right = bins.take(
            row_starts + trees.bin_column.take(nodes)
        ) > trees.last_left_bin.take(nodes)
        nodes = trees.left.take(nodes) + goes_right
    return nodes


class _JointHistograms:
    """Joint histograms over sets of source columns, whose marginals give the bin counts for every feature.

    A numeric source has one level per bin. A categorical source has one per category used as a feature, plus level 0
    for all other categories.
    """

    def __init__(self, binning: Binning):
        self._categories, self._levels = {}, {}
        for source in np.unique(binning.sources):
            source_mask = binning.sources == source
            self._categories[source] = categories = np.unique(
                binning.categories[source_mask]
            )
            self._levels[source] = (
                int(binning.widths[source_mask].max())
                if categories[0] < 0
                else len(categories) + 1
            )

        self._groups, self.sizes = [], []
        for source, levels in sorted(self._levels.items(), key=lambda item: -item[1]):
            idx = next(
                (
                    n
                    for n, size in enumerate(self.sizes)
                    if size * levels <= _JOINT_LEVELS
                ),
                len(self.sizes),
            )
            if idx == len(self.sizes):
                self._groups.append([])
                self.sizes.append(1)
            self._groups[idx].append(source)
            self.sizes[idx] *= levels

        # Map each (feature, bin) to a `margins` row. Indicators are never missing, so that bin maps to the zero row.
        offsets = {}
        total = 0
        self.slots = np.full((len(binning.widths), binning.widths.max()), -1, np.int32)
        for source in (source for group in self._groups for source in group):
            offsets[source], total = total, total + self._levels[source]
        for slots, source, category, width in zip(self.slots, *binning):
            if category < 0:
                slots[:width] = offsets[source] + np.arange(width)
            else:
                slot = offsets[source] + self._level(source, category)
                slots[1:width] = total + slot, slot

    def _level(self, source: int, codes: np.ndarray) -> np.ndarray:
        categories = self._categories[source]
        if categories[0] < 0:
            return codes
        level = np.searchsorted(categories, codes, side="right")
        return level * (categories.take(level - 1) == codes)

    def cells(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return each row's flat cell index in each histogram."""
        return [
            np.ravel_multi_index(
                [self._level(source, codes[:, source]) for source in group],
                self._shape(group),
            )
            for group in self._groups
        ]

    def margins(self, histograms: list[np.ndarray]) -> np.ndarray:
        """Return the marginal count of each level, their complements, and a final zero row, one column per node."""
        sums = []
        for group, histogram in zip(self._groups, histograms):
            for levels in self._shape(group):
                cube = histogram.reshape(levels, -1, histogram.shape[1])
                sums.append(cube.sum(axis=1))
                histogram = cube.sum(axis=0)
        levels = np.vstack(sums)
        total = sums[0].sum(axis=0)
        return np.vstack([levels, total - levels, np.zeros_like(total)])

    def _shape(self, group: list[int]) -> list[int]:
        return [self._levels[source] for source in group]


def _paths(
    trees: Trees, root: int, get_right_mask: Callable[[int, int], np.ndarray], rows: int
) -> tuple[np.ndarray, dict[int, int]]:
    """Traverse a tree using row bitsets and return each row's and leaf's path, with a bit set per right branch."""
    right_masks = np.zeros((trees.depth, -(-rows // 8)), np.uint8)
    leaves = {}
    stack = [(root, 0, 0, np.full(right_masks.shape[1], 255, np.uint8))]
    while stack:
        node, level, path, node_mask = stack.pop()
        if (left := trees.left.item(node)) == node:
            leaves[node] = path
            continue
        right_mask = node_mask & get_right_mask(
            trees.bin_column.item(node), trees.last_left_bin.item(node)
        )
        right_masks[level] |= right_mask
        stack += [
            (left, level + 1, path, node_mask ^ right_mask),
            (left + 1, level + 1, path | 1 << level, right_mask),
        ]
    paths = np.zeros(rows, np.min_scalar_type(2**trees.depth - 1))
    for level_mask in right_masks[::-1]:
        paths += paths
        paths += np.unpackbits(level_mask, count=rows)
    return paths.astype(np.int64), leaves


def _make_right_mask_getter(
    codes: np.ndarray, binning: Binning
) -> Callable[[int, int], np.ndarray]:
    """Return a function mapping a split to the bitset of rows it routes right, cached since trees share most splits."""
    codes_by_source = np.ascontiguousarray(codes.T)

    @cache
    def get_right_mask(bin_column: int, last_left_bin: int) -> np.ndarray:
        missing_right, feature = divmod(bin_column, len(binning.sources))
        source_codes = codes_by_source[binning.sources[feature]]
        category = binning.categories[feature]
        bins = (
            source_codes if category < 0 else np.uint8(1) + (source_codes == category)
        )
        return np.packbits(
            (bins > last_left_bin) | (bins == MISSING_BIN)
            if missing_right
            else bins > last_left_bin
        )

    return get_right_mask


class _HistogramAccumulator:
    """Accumulates sampled row counts and per-label bootstrap weights for each split candidate and bin.

    The joint and per-candidate aggregation strategies produce identical counts.
    """

    def __init__(self, trees: Trees, candidates: SplitCandidates):
        self._trees, self._trials = trees, candidates
        self._columns = np.searchsorted(trees.features, candidates.features)
        self._widths = trees.binning.widths[self._columns]
        self._ends = np.cumsum(self._widths)
        self._starts = self._ends - self._widths
        self._trial_counts = np.bincount(candidates.nodes, minlength=len(trees.left))
        self._first_trials = np.cumsum(self._trial_counts) - self._trial_counts
        self._rows, self._draws = np.zeros(self._ends[-1], np.int64), np.zeros(
            (2, self._ends[-1]), np.int64
        )
        self._running = np.cumsum(
            np.vstack([(0, 0), np.column_stack([_DRAWS > 0, _DRAWS])]),
            axis=0,
            dtype=np.int32,
        )
        self._packed = (
            self._running[:, 0].astype(np.int64) << _HALF_BITS
        ) + self._running[:, 1]
        self._joint = _JointHistograms(trees.binning)

    def add(self, table: pa.Table, held_out: np.ndarray) -> None:
        """Add groups to each tree's histograms, excluding those in the tree's held-out fold."""
        codes = table["codes"].combine_chunks()
        depth = self._trees.depth
        columns = group_ids, sizes, labels, folds = [
            table[name].to_numpy() for name in ("lot", "rows", "label", "fold")
        ]
        min_groups = max(
            _MIN_JOINT_LOTS, sum(self._joint.sizes) * 2**depth / _JOINT_CELLS_PER_LOT
        )
        if len(table) < min_groups or sizes.sum() > _MAX_JOINT_ROWS:
            for chunk, block in _iter_code_blocks(codes, self._trees.binning):
                self._add_by_trial(
                    held_out, block, *(values[chunk] for values in columns)
                )
            return
        codes = codes.flatten().to_numpy().reshape(len(table), -1)
        cells, (_, group_idx, hashes, lengths) = self._joint.cells(
            codes
        ), _split_into_segments(group_ids, sizes)
        for fold, label in product(np.unique(held_out), (0, 1)):
            segment_idx = np.flatnonzero(
                ((folds != fold) & (labels == label)).take(group_idx)
            )
            segment_groups = group_idx.take(segment_idx)
            get_right_mask = _make_right_mask_getter(
                codes.take(segment_groups, axis=0), self._trees.binning
            )
            segments = (
                hashes.take(segment_idx),
                lengths.take(segment_idx),
                [arr.take(segment_groups) << depth for arr in cells],
            )
            for tree in np.flatnonzero(held_out == fold):
                self._add_jointly(tree, label, get_right_mask, *segments)

    def _add_jointly(
        self,
        tree: int,
        label: int,
        get_right_mask: Callable,
        hashes: np.ndarray,
        lengths: np.ndarray,
        cells: list,
    ) -> None:
        """Aggregate segments once per joint histogram, regardless of the number of candidate features."""
        trees, joint = self._trees, self._joint
        paths, leaves = _paths(
            trees, trees.roots.item(tree), get_right_mask, len(hashes)
        )
        nodes = np.array(
            sorted(node for node in leaves if self._trial_counts[node]), np.int64
        )
        offsets = _poisson_table_offsets(trees.salts[[tree]], hashes)[0]
        weights = self._packed.take(offsets + lengths) - self._packed.take(offsets)
        histograms = []
        node_paths = [leaves[node] for node in nodes.tolist()]
        for size, cell_starts in zip(joint.sizes, cells):
            histogram = np.zeros((size, 2**trees.depth), np.int64)
            np.add.at(histogram.ravel(), cell_starts + paths, weights)
            histograms.append(histogram.take(node_paths, axis=1))

        candidate_idx = np.arange(
            *np.searchsorted(self._trials.nodes, [min(leaves), max(leaves) + 1])
        )
        if len(candidate_idx):
            span = slice(self._starts[candidate_idx[0]], self._ends[candidate_idx[-1]])
            node = np.repeat(np.arange(len(nodes)), self._trial_counts[nodes]).repeat(
                self._widths[candidate_idx]
            )
            candidate_idx = candidate_idx.repeat(self._widths[candidate_idx])
            slot = joint.slots[
                self._columns[candidate_idx],
                np.arange(span.start, span.stop) - self._starts[candidate_idx],
            ]
            counts = joint.margins(histograms)[slot, node]
            self._rows[span] += counts >> _HALF_BITS
            self._draws[label, span] += counts & (2**_HALF_BITS - 1)

    def _add_by_trial(
        self, held_out: np.ndarray, codes: np.ndarray, *columns: np.ndarray
    ) -> None:
        """Aggregate each group once per split candidate of the node it reaches, without joint histograms."""
        trees, candidate_counts, (group_ids, sizes, labels, folds) = (
            self._trees,
            self._trial_counts,
            columns,
        )
        bins = _bin_features(codes, trees.binning)
        label_starts = labels * len(self._rows)
        end_slots = set(np.unique(candidate_counts).tolist())
        for block, rows, weights in _iter_group_sample_counts(
            trees, group_ids, sizes, self._running
        ):
            sampled = np.flatnonzero((rows > 0) & (held_out[block, None] != folds))
            tree, group_idx = np.divmod(sampled, len(bins))
            row_starts = group_idx * bins.shape[1]
            nodes = _traverse_trees(
                trees, bins, row_starts, trees.roots[block].take(tree)
            )
            pairs = (
                nodes,
                row_starts,
                label_starts.take(group_idx),
                rows.take(sampled),
                weights.take(sampled),
            )
            for slot in range(max(end_slots)):
                if slot == 0 or slot in end_slots:
                    active = np.flatnonzero(candidate_counts.take(pairs[0]) > slot)
                    pairs = nodes, row_starts, label_start, rows, weights = [
                        arr.take(active) for arr in pairs
                    ]
                    candidate_idx = self._first_trials.take(nodes)
                cells = self._starts[slot:].take(candidate_idx) + bins.take(
                    row_starts + self._columns[slot:].take(candidate_idx)
                )
                np.add.at(self._rows, cells, rows)
                np.add.at(self._draws.ravel(), label_start + cells, weights)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row of counts per split candidate and non-empty bin."""
        nonempty_cells = np.flatnonzero(self._rows)
        for cells in np.array_split(nonempty_cells, 1 + len(nonempty_cells) // 2**18):
            candidate_idx = np.searchsorted(self._ends, cells, side="right")
            yield pa.record_batch(
                {
                    "node": self._trials.nodes[candidate_idx].astype(np.int32),
                    "draw": self._trials.draws[candidate_idx].astype(np.int32),
                    "feature": self._trials.features[candidate_idx].astype(np.int32),
                    "bin": (cells - self._starts[candidate_idx]).astype(np.int32),
                    "rows": self._rows[cells],
                    "negatives": self._draws[0, cells],
                    "positives": self._draws[1, cells],
                }
            )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], binning: Binning
) -> Iterator[pa.Table]:
    buffer, num_groups = [], 0
    for batch in filter(len, batches):
        limit = min(
            _LOTS_PER_PILE,
            1 + _BINS_PER_PILE // (len(binning.sources) + len(batch["codes"][0])),
        )
        for start in range(0, len(batch), limit):
            buffer.append(batch.slice(start, limit))
            if (num_groups := num_groups + len(buffer[-1])) >= limit:
                yield pa.Table.from_batches(buffer)
                buffer, num_groups = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def count_bins(
    batches: Iterator[pa.RecordBatch],
    trees: Trees,
    held_out: np.ndarray,
    candidates: SplitCandidates,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition of groups into one row of counts per split candidate and non-empty bin."""
    accumulator = _HistogramAccumulator(trees, candidates)
    for table in _coalesce_batches(batches, trees.binning):
        accumulator.add(table, held_out)
    yield from accumulator.batches()


def count_node_visits(
    batches: Iterator[pa.RecordBatch], trees: Trees
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition of groups into each internal node's row count and split-feature null count."""
    num_nodes = len(trees.left)
    visits = np.zeros((2, num_nodes), np.int64)
    for batch in batches:
        for chunk, codes in _iter_code_blocks(batch["codes"], trees.binning):
            bins = _bin_features(codes, trees.binning)
            sizes = batch["rows"].to_numpy()[chunk]
            for block in _iter_tree_blocks(trees, len(bins)):
                nodes = trees.roots[block].repeat(len(bins))
                group_idx = np.arange(len(nodes)) % len(bins)
                for _ in range(trees.depth):
                    split_bins = bins[group_idx, trees.bin_column.take(nodes)]
                    is_missing = (split_bins == MISSING_BIN) | (
                        split_bins == ABOVE_ALL_BINS
                    )
                    np.add.at(
                        visits.ravel(),
                        is_missing * num_nodes + nodes,
                        sizes.take(group_idx),
                    )
                    nodes = trees.left.take(nodes) + (
                        split_bins > trees.last_left_bin.take(nodes)
                    )
    internal_nodes = np.flatnonzero(
        (trees.left != np.arange(num_nodes)) & visits.any(axis=0)
    )
    yield pa.record_batch(
        {
            "node": internal_nodes,
            "train_rows": visits[:, internal_nodes].sum(axis=0),
            "null_rows": visits[1, internal_nodes],
        }
    )


def collect_votes(
    trees: Trees,
    leaf_rates: np.ndarray,
    codes: pa.ListArray,
    *group_and_position: pa.Array,
) -> pa.Array:
    """Return each row's mean vote, plus its out-of-bag vote count and sum if its group ID and position are given.

    Consecutive identical rows share a single traversal of each tree.
    """
    total = np.zeros(len(codes))
    oob_votes = np.zeros(len(codes))
    oob_trees = np.zeros(len(codes), np.int32)
    for chunk, chunk_codes in _iter_code_blocks(codes, trees.binning):
        is_run_start = np.append(
            True, (chunk_codes[1:] != chunk_codes[:-1]).any(axis=1)
        )
        bins = _bin_features(chunk_codes[is_run_start], trees.binning)
        run_idx = np.cumsum(is_run_start) - 1
        row_starts = np.arange(len(bins)) * bins.shape[1]
        run_total = np.zeros(len(bins))
        row_keys = [column.to_numpy()[chunk] for column in group_and_position]
        for block in _iter_tree_blocks(
            trees, len(chunk_codes) if row_keys else len(bins)
        ):
            roots = trees.roots[block, None].repeat(len(bins), axis=1)
            votes = leaf_rates.take(_traverse_trees(trees, bins, row_starts, roots))
            run_total += votes.sum(axis=0)
            if row_keys:
                is_oob = bootstrap_weights(trees.salts[block], *row_keys) == 0
                oob_trees[chunk] += is_oob.sum(axis=0, dtype=np.int32)
                oob_votes[chunk] += (votes.take(run_idx, axis=1) * is_oob).sum(axis=0)
        total[chunk] = run_total.take(run_idx)
    fields = {
        "probability": total / len(trees.roots),
        "oob_trees": oob_trees,
        "oob_votes": oob_votes,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_leaf_indices(
    trees: Trees, codes: np.ndarray, pairs_per_tree: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tree block with the leaf index reached per tree and row."""
    if len(codes) < _MIN_ROWS_PER_LEAF * 2**trees.depth:
        bins = _bin_features(codes, trees.binning)
        row_starts = np.arange(len(bins)) * bins.shape[1]
        for block in _iter_tree_blocks(trees, pairs_per_tree):
            yield block, _traverse_trees(
                trees,
                bins,
                row_starts,
                trees.roots[block, None].repeat(len(bins), axis=1),
            )
        return
    get_right_mask = _make_right_mask_getter(codes, trees.binning)
    leaf_by_path = np.zeros(2**trees.depth, np.int64)
    for tree, root in enumerate(trees.roots.tolist()):
        paths, leaves = _paths(trees, root, get_right_mask, len(codes))
        leaf_by_path[list(leaves.values())] = list(leaves)
        yield slice(tree, tree + 1), leaf_by_path.take(paths)[None]


def _score_segments(
    trees: Trees,
    leaf_rates: np.ndarray,
    codes: np.ndarray,
    labels: np.ndarray,
    hashes: np.ndarray,
    lengths: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return each segment's score, row count per label, and total and correct out-of-bag prediction counts."""
    starts = np.cumsum(lengths) - lengths
    segment_idx = np.repeat(np.arange(len(lengths)), lengths)
    row_hashes = hashes.take(segment_idx)
    positions = np.arange(len(segment_idx)) - starts.take(segment_idx)
    total = np.zeros(len(codes))
    oob_votes = np.zeros(len(segment_idx))
    oob_trees = np.zeros(len(segment_idx), np.int32)
    for block, leaves in _iter_leaf_indices(trees, codes, len(segment_idx)):
        votes = leaf_rates.take(leaves)
        is_oob = (
            _DRAWS.take(
                _poisson_table_offsets(trees.salts[block], row_hashes) + positions
            )
            == 0
        )
        total += votes.sum(axis=0)
        oob_trees += is_oob.sum(axis=0, dtype=np.int32)
        oob_votes += (votes.take(segment_idx, axis=1) * is_oob).sum(axis=0)
    is_correct = (oob_trees > 0) & (
        (oob_votes / np.maximum(oob_trees, 1) > 0.5) == labels.take(segment_idx)
    )
    return {
        "threshold": total / len(trees.roots),
        "positives": lengths * labels,
        "negatives": lengths * (1 - labels),
        "oob_rows": np.add.reduceat(oob_trees > 0, starts, dtype=np.int64),
        "oob_hits": np.add.reduceat(is_correct, starts, dtype=np.int64),
    }


def score_groups(
    batches: Iterator[pa.RecordBatch], forests: dict[int, tuple[Trees, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Score a partition of groups with each fold's trees and leaf rates, producing one row per forest and segment."""
    widest_binning = max(
        (trees.binning for trees, _ in forests.values()),
        key=lambda binning: len(binning.sources),
    )
    chunk_size = min(
        _LOTS_PER_PILE, 1 + 2 * _BINS_PER_BLOCK // len(widest_binning.sources)
    )
    for table in _coalesce_batches(batches, widest_binning):
        codes = (
            table["codes"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        group_ids, sizes, labels, folds = (
            table[name].to_numpy() for name in ("lot", "rows", "label", "fold")
        )
        for chunk in _chunk_by_size(sizes, chunk_size):
            _, group_idx, hashes, lengths = _split_into_segments(
                group_ids[chunk], sizes[chunk]
            )
            segments = (
                codes[chunk].take(group_idx, axis=0),
                labels[chunk].take(group_idx),
                hashes,
                lengths,
            )
            for fold, forest in forests.items():
                fold_columns = {
                    "fold": np.full(len(group_idx), fold, np.int32),
                    "held_out": folds[chunk].take(group_idx) == fold,
                }
                yield pa.record_batch(
                    fold_columns | _score_segments(*forest, *segments)
                )


def _chunk_by_size(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_size, prepend=-1)
    )
    return map(slice, starts, [*starts[1:], len(sizes)])
