"""Executor-side operations on blocks of rows for histogram-based gradient boosting.

A block stores tens of thousands of rows as two matrices: ``cells``, each row's bin index for every feature, and
``residuals``, each row's residual under every model being trained. Global bin IDs run consecutively across features.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "cells binary, residuals binary"
HISTOGRAM_SCHEMA = "tally binary"

_BLOCK_ROWS = 2**15
# Features share joint histograms unless that needs more counters than this. The totals are the same either way.
_MAX_PAIRED_COUNTERS = 2**22
# Zeroing and reading a counter costs about as much as accumulating this many rows.
_ROWS_PER_COUNTER = 2
# Trees share a histogram as long as the task has at least this many rows per leaf combination.
_ROWS_PER_COMBINATION = 500
# Minimum node count at which it is worth filtering out nodes that no row in the block reaches.
_MIN_NODES_TO_FILTER = 16

Batches = Iterator[pa.RecordBatch]


class Tree(NamedTuple):
    """A complete binary tree rooted at node 1. A row moves from node n to 2n + 1 if its feature exceeds the threshold.

    ``input`` (split feature) and ``cut`` (threshold) cover the internal nodes. ``value`` and ``rows`` (training row
    count) also cover the leaves.
    """

    input: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @property
    def leaves(self) -> int:
        return len(self.cut)

    @property
    def depth(self) -> int:
        return self.leaves.bit_length() - 1

    def route(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row of a feature matrix."""
        row_offsets = np.arange(0, inputs.size, inputs.shape[1])
        node = np.ones(len(inputs), np.intp)
        for _ in range(self.depth):
            node += node + (
                inputs.take(row_offsets + self.input.take(node)) > self.cut.take(node)
            )
        return node


class BinLayout:
    """The bins of all features, defined by each feature's upper bin edges.

    The first ``categories`` features are categorical, with one bin per listed value and a last bin for all others.
    A split on a category's bin sends only that bin right. Any other split sends the feature's higher bins right.
    """

    def __init__(self, edges: Sequence[np.ndarray], num_categorical: int = 0):
        self.edges = edges
        self.categories = num_categorical
        self.widths = [len(upper_edges) for upper_edges in edges]
        self.firsts = np.cumsum([0, *self.widths])
        self.input = np.repeat(np.arange(len(edges)), self.widths)
        self.rank_type = np.min_scalar_type(max(self.widths))
        bin_ids = np.arange(len(self.input))
        self.to_last = self.firsts[self.input + 1] - 1 - bin_ids
        self.is_value = (self.input < num_categorical) & (self.to_last > 0)
        self._first_right = (bin_ids - self.firsts[self.input] + ~self.is_value).astype(
            self.rank_type
        )
        self._cells_right = np.where(self.is_value, 1, self.to_last).astype(
            self.rank_type
        )

    def ranks(self, inputs: np.ndarray) -> np.ndarray:
        """Convert a feature matrix to per-feature bin indices, with shape (features, rows)."""
        bin_indices = np.empty(inputs.shape[::-1], self.rank_type)
        for i, (upper_edges, values) in enumerate(zip(self.edges, inputs.T)):
            bin_indices[i] = np.searchsorted(upper_edges[:-1], values)
            if i < self.categories:
                bin_indices[i, upper_edges.take(bin_indices[i]) != values] = (
                    len(upper_edges) - 1
                )
        return bin_indices

    def goes_right(self, bin_index: np.ndarray, split: np.ndarray | int) -> np.ndarray:
        # Bin indices are unsigned, so those below the first right-hand bin wrap around and fail the comparison.
        return bin_index - self._first_right.take(split) < self._cells_right.take(split)

    def right_of(self, bin_indices: np.ndarray, split: int) -> np.ndarray:
        """Return a mask of the rows that go right at a single split, given bin indices from `ranks`."""
        return (np.equal if self.is_value[split] else np.greater_equal)(
            bin_indices[self.input[split]], self._first_right[split]
        )


class BinnedRows:
    """The bin indices of a set of rows, as returned by `BinLayout.ranks`."""

    def __init__(self, layout: BinLayout, bin_indices: np.ndarray):
        self.layout = layout
        self.ranks = bin_indices
        self.rows = bin_indices.shape[1]
        self._bits = np.empty((len(layout.input), math.ceil(self.rows / 8)), np.uint8)
        self._has_bits = np.zeros(len(layout.input), bool)

    def go_right(self, splits: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that go right, given one split per row."""
        flat_indices = (self.layout.input * self.rows).take(splits) + np.arange(
            self.rows
        )
        return self.layout.goes_right(self.ranks.take(flat_indices), splits)

    def route(self, splits: Sequence[int]) -> np.ndarray:
        """Return each row's zero-based leaf index under a `Tree`'s splits, tracking each node's rows in a bitmap."""
        splits = np.asarray(splits, np.intp)
        leaf = np.zeros(self.rows, np.min_scalar_type(len(splits) - 1))
        nodes = np.ones(1, np.intp)
        bitmaps = np.empty((len(splits), self._bits.shape[1]), np.uint8)
        bitmaps[0] = 255
        for remaining_levels in reversed(range(len(splits).bit_length() - 1)):
            left = bitmaps[: len(nodes)]
            right = bitmaps[len(nodes) : 2 * len(nodes)]
            self._right_of(splits.take(nodes), right)
            right &= left
            leaf += leaf
            leaf += np.unpackbits(np.bitwise_or.reduce(right), count=self.rows)
            if remaining_levels:
                left ^= right
                nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
                if len(nodes) >= _MIN_NODES_TO_FILTER:
                    non_empty = np.flatnonzero(bitmaps[: len(nodes)].max(axis=1))
                    if 4 * len(non_empty) <= 3 * len(nodes):
                        nodes, bitmaps[: len(non_empty)] = (
                            nodes[non_empty],
                            bitmaps[non_empty],
                        )
        return leaf

    def _right_of(self, splits: np.ndarray, out: np.ndarray) -> None:
        for split in set(splits[~self._has_bits.take(splits)].tolist()):
            self._bits[split], self._has_bits[split] = (
                np.packbits(self.layout.right_of(self.ranks, split)),
                True,
            )
        self._bits.take(splits, axis=0, out=out, mode="wrap")


class FeatureGrouping:
    """Feature groups with one counter per bin combination. Each group's joint histogram takes one pass over the rows."""

    def __init__(self, layout: BinLayout, num_groups: int):
        self.groups = [[] for _ in range(num_groups)]
        self.widths = [[] for _ in range(num_groups)]
        for i in np.argsort(layout.widths, kind="stable")[::-1].tolist():
            smallest = min(
                range(num_groups),
                key=lambda group: (
                    math.prod(self.widths[group]),
                    len(self.widths[group]),
                ),
            )
            self.groups[smallest].insert(0, i)
            self.widths[smallest].insert(0, layout.widths[i])
        self.sizes = list(map(math.prod, self.widths))
        self.firsts = list(accumulate(self.sizes[:-1], initial=0))

    def codes(self, bin_indices: np.ndarray) -> np.ndarray:
        """Encode each row's bin combination as one integer per group, with shape (groups, rows)."""
        codes = np.zeros(
            (len(self.groups), bin_indices.shape[1]),
            np.min_scalar_type(max(self.sizes)),
        )
        for code, group, widths in zip(codes, self.groups, self.widths):
            for i, width in zip(group, widths):
                code *= width
                code += bin_indices[i]
        return codes

    def counters(self, nodes: int, kind: type) -> np.ndarray:
        """Allocate zeroed counters per node and bin combination, with the groups concatenated."""
        return np.zeros((nodes, sum(self.sizes)), kind)

    def add(
        self,
        node: np.ndarray,
        codes: np.ndarray,
        *tallies: tuple[np.ndarray, np.ndarray],
    ) -> None:
        """Accumulate the rows into histograms. Each of ``tallies`` pairs a `counters` array with per-row weights."""
        node_offsets = node.astype(np.intp) * sum(self.sizes)
        for group_offset, code in zip(self.firsts, codes):
            indices = node_offsets + code
            for counters, weights in tallies:
                np.add.at(counters.ravel()[group_offset:], indices, weights)

    def by_cell(self, counters: np.ndarray) -> np.ndarray:
        """Marginalise the joint histograms into totals per node and bin."""
        by_feature = {}
        for group, widths, histogram in zip(
            self.groups, self.widths, np.hsplit(counters, self.firsts[1:])
        ):
            for i, width in zip(group[:-1], widths):
                histogram = histogram.reshape(len(histogram), width, -1)
                by_feature[i], histogram = histogram.sum(axis=2), histogram.sum(axis=1)
            by_feature[group[-1]] = histogram
        return np.hstack([by_feature[i] for i in sorted(by_feature)])


def candidate_groupings(layout: BinLayout) -> list[FeatureGrouping]:
    """Return a grouping for every group count, from one group per feature down to a single group."""
    return [
        FeatureGrouping(layout, num_groups)
        for num_groups in range(len(layout.widths), 0, -1)
    ]


def select_fastest_grouping(
    choices: Sequence[FeatureGrouping], nodes: int, rows: float, tallies: int = 1
) -> FeatureGrouping:
    """Pick the fastest of the `candidate_groupings`, given that ``tallies`` histograms share the counter limit.

    Fewer passes over the rows require more counters.
    """
    feasible = [
        choices[0],
        *(
            grouping
            for grouping in choices
            if tallies * nodes * sum(grouping.sizes) <= _MAX_PAIRED_COUNTERS
        ),
    ]
    return min(
        feasible,
        key=lambda grouping: rows * len(grouping.sizes)
        + _ROWS_PER_COUNTER * nodes * sum(grouping.sizes),
    )


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column of arrays. This is the inverse of `as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def coalesce_batches(rows: Batches) -> Batches:
    """Combine small record batches until they reach the block size."""
    buffer = []
    for batch in rows:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def count_values(rows: Batches) -> Batches:
    """Yield value counts per block: the feature index (``input``), each distinct ``value`` and its count (``rows``)."""
    for batch in coalesce_batches(rows):
        for i, column in enumerate(as_matrix(batch[0]).T):
            values, counts = np.unique(column, return_counts=True)
            yield pa.record_batch(
                {
                    "input": np.full(len(values), i, np.int64),
                    "value": values,
                    "rows": counts,
                }
            )


def _serialize_block(bin_indices: np.ndarray, residuals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"cells": [bin_indices.tobytes()], "residuals": [residuals.tobytes()]}
    )


def _unpack_blocks(
    layout: BinLayout, blocks: Batches, num_models: int
) -> Iterator[tuple[BinnedRows, np.ndarray]]:
    for batch in blocks:
        for bin_bytes, residual_bytes in zip(batch["cells"], batch["residuals"]):
            bin_indices = np.frombuffer(
                bin_bytes.as_buffer(), layout.rank_type
            ).reshape(len(layout.edges), -1)
            yield BinnedRows(layout, bin_indices), np.frombuffer(
                residual_bytes.as_buffer()
            ).reshape(num_models, -1).copy()


def pack_blocks(layout: BinLayout, num_models: int, rows: Batches) -> Batches:
    """Bin rows with ``inputs`` and ``residual`` columns and serialize them into blocks."""
    for batch in coalesce_batches(rows):
        yield _serialize_block(
            layout.ranks(as_matrix(batch["inputs"])),
            np.tile(batch["residual"].to_numpy(), num_models),
        )


def merge(layout: BinLayout, num_models: int, blocks: Batches) -> Batches:
    """Compact small blocks into larger ones."""
    buffer = []

    def serialize_buffer() -> pa.RecordBatch:
        return _serialize_block(*map(np.hstack, zip(*buffer)))

    for binned_rows, residuals in _unpack_blocks(layout, blocks, num_models):
        buffer.append((binned_rows.ranks, residuals))
        if sum(bin_indices.shape[1] for bin_indices, _ in buffer) >= _BLOCK_ROWS:
            yield serialize_buffer()
            buffer.clear()
    if buffer:
        yield serialize_buffer()


def _subtract_tree_predictions(
    trees: Sequence[Tree], cells: BinnedRows, residual: np.ndarray
) -> None:
    for tree in trees:
        residual -= tree.value[tree.leaves :].take(cells.route(tree.cut))


def update_residuals(
    layout: BinLayout, ensembles: Sequence[Sequence[Tree]], blocks: Batches
) -> Batches:
    """Subtract each model's tree predictions from its residuals."""
    for binned_rows, residuals in _unpack_blocks(layout, blocks, len(ensembles)):
        for trees, residual in zip(ensembles, residuals):
            _subtract_tree_predictions(trees, binned_rows, residual)
        yield _serialize_block(binned_rows.ranks, residuals)


def _group_trees(trees: Sequence[Tree], rows: float) -> list[list[Tree]]:
    """Group consecutive trees, keeping each group's number of leaf combinations small relative to the row count."""
    groups = []
    for tree in reversed(trees):
        if (
            not groups
            or _count_leaf_combinations([tree, *groups[0]]) * _ROWS_PER_COMBINATION
            > rows
        ):
            groups.insert(0, [])
        groups[0].insert(0, tree)
    return groups


def _count_leaf_combinations(tree_group: Sequence[Tree]) -> int:
    return math.prod(tree.leaves for tree in tree_group)


class _TreeGroupHistogram:
    """Histograms for consecutive trees, built in one pass over the rows.

    Rows are aggregated by leaf combination, within which each tree subtracts the same value from every residual.
    A counter's real part is the row count, and its imaginary part is the sum of residuals before the first tree.
    """

    def __init__(self, trees: Sequence[Tree], grouping: FeatureGrouping):
        self.trees, self.joint = trees, grouping
        self.counters = grouping.counters(_count_leaf_combinations(trees), complex)
        self.values = reduce(
            np.add.outer, (tree.value[tree.leaves :] for tree in trees)
        )

    def add(self, cells: BinnedRows, codes: np.ndarray, residual: np.ndarray) -> None:
        """Add a block to the histogram and subtract the trees' predictions from its residuals in place."""
        leaf_codes = np.zeros(cells.rows, np.int32)
        weights = np.ones(cells.rows, complex)
        for tree in self.trees:
            leaf_codes *= tree.leaves
            leaf_codes += cells.route(tree.cut)
        weights.imag = residual
        self.joint.add(leaf_codes, codes, (self.counters, weights))
        residual -= self.values.take(leaf_codes)

    def by_tree(self) -> Iterator[np.ndarray]:
        """Yield each tree's totals per leaf and bin."""
        histogram = self.joint.by_cell(self.counters)
        for tree in self.trees:
            histogram = histogram.reshape(tree.leaves, -1, histogram.shape[-1])
            yield histogram.sum(axis=1)
            histogram.imag -= tree.value[tree.leaves :, None, None] * histogram.real
            histogram = histogram.sum(axis=0)


def tally(
    layout: BinLayout,
    ensembles: Sequence[Sequence[Tree]],
    max_depths: Sequence[int],
    shape: tuple,
    blocks: Batches,
    rows: float = _BLOCK_ROWS,
) -> Batches:
    """Build histograms of row counts and residual sums per leaf and bin, for every tree not yet at its maximum depth.

    ``rows`` is the expected row count per task and affects only performance.
    """
    tree_groups = [
        _group_trees([tree for tree in trees if tree.depth < max_depth], rows)
        for trees, max_depth in zip(ensembles, max_depths)
    ]
    select_grouping = partial(
        select_fastest_grouping,
        candidate_groupings(layout),
        rows=rows,
        tallies=sum(map(len, tree_groups)),
    )
    histograms = [
        [
            _TreeGroupHistogram(group, select_grouping(_count_leaf_combinations(group)))
            for group in model_groups
        ]
        for model_groups in tree_groups
    ]
    for binned_rows, residuals in _unpack_blocks(layout, blocks, len(ensembles)):
        codes = {
            grouping: grouping.codes(binned_rows.ranks)
            for grouping in {
                hist.joint for model_hists in histograms for hist in model_hists
            }
        }
        for trees, max_depth, model_hists, residual in zip(
            ensembles, max_depths, histograms, residuals
        ):
            _subtract_tree_predictions(
                [tree for tree in trees if tree.depth == max_depth],
                binned_rows,
                residual,
            )
            for hist in model_hists:
                hist.add(binned_rows, codes[hist.joint], residual)
    totals = np.vstack(
        [
            total
            for model_hists in histograms
            for hist in model_hists
            for total in hist.by_tree()
        ]
    )
    yield _serialize_histogram(np.stack([totals.real, totals.imag]))


def _serialize_histogram(totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"tally": [pa.compress(totals, "lz4", asbytes=True)]})


def decoded(encoded: bytes, shape: tuple) -> np.ndarray:
    """Deserialize the counts and sums produced by `tally` or `merge_histograms`."""
    return np.frombuffer(
        pa.decompress(encoded, 8 * int(np.prod(shape)), "lz4")
    ).reshape(shape)


def merge_histograms(shape: tuple, tallies: Batches) -> Batches:
    """Sum the partial histograms from several tasks."""
    parts = (
        decoded(part.as_buffer(), shape) for batch in tallies for part in batch["tally"]
    )
    yield _serialize_histogram(sum(parts, np.zeros(shape)))


def predict(trees: Sequence[Tree], inputs: pa.Array) -> pa.Array:
    """Return the sum of the trees' predictions for each row."""
    matrix = as_matrix(inputs)
    return pa.array(
        sum(
            (tree.value.take(tree.route(matrix)) for tree in trees),
            np.zeros(len(matrix)),
        )
    )


def squared_errors(ensembles: Sequence[Sequence[Tree]], rows: Batches) -> Batches:
    """Yield the row count and sums of squared errors per batch and model, where ``errors[k]`` uses the first k trees."""
    for batch in rows:
        matrix = as_matrix(batch["inputs"])
        for model_index, trees in enumerate(ensembles):
            residual = batch["residual"].to_numpy().copy()
            errors = [np.square(residual).sum()]
            for tree in trees:
                residual -= tree.value.take(tree.route(matrix))
                errors.append(np.square(residual).sum())
            yield pa.record_batch(
                {"model": [model_index], "rows": [len(matrix)], "errors": [errors]}
            )
