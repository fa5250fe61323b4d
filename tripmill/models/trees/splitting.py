"""Histogram-based split finding for regression trees."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tripmill.models.trees.nodes import LEAF, TreeConstraints, Tree

# Split finding quantizes labels to this step size, so sums do not depend on summation order.
LABEL_UNIT = 2.0**-20
# With only two categories left, both indicators give the same split. Break the tie for the later.
EARLIER_CATEGORY_PENALTY = 1e-7
# Nodes are split in batches of about this many histogram cells, to fit the CPU cache.
RUN_CELLS = 1 << 16


class Splits(NamedTuple):
    """Split conditions for a set of nodes, in the same format as ``Tree``."""

    nodes: np.ndarray
    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray

    def record_in(self, tree: Tree, first_child: int) -> None:
        """Write the splits to ``tree`` in place, numbering child pairs from ``first_child``."""
        left = first_child + 2 * np.arange(len(self.nodes))
        for column, values in zip(
            tree, (self.feature, self.above, self.up_to, left, left + 1)
        ):
            column[self.nodes] = values


def quantize_labels(labels: np.ndarray) -> np.ndarray:
    return np.rint(labels / LABEL_UNIT)


def sum_by_cell(
    cells: np.ndarray, stats: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and one row of per-cell sums for each array in ``stats``."""
    cells, codes = _factorize_cells(cells)
    return cells, np.array([np.bincount(codes, stat) for stat in stats])


def _factorize_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and the index of each input cell among them."""
    # Packing each cell and its position into one sort key is much faster than an argsort.
    index_bits = len(cells).bit_length()
    keys = np.sort(cells << index_bits | np.arange(len(cells)))
    cells = keys >> index_bits
    order = keys & (1 << index_bits) - 1
    is_first = np.diff(cells, prepend=-1) > 0
    codes = np.empty_like(order)
    codes[order] = is_first.cumsum() - 1
    return cells.compress(is_first), codes


def pack_as_complex(first: np.ndarray, second: np.ndarray | float) -> np.ndarray:
    """Pack two inputs as real and imaginary parts so both can be summed in one pass."""
    packed = np.empty(len(first), np.complex128)
    packed.real, packed.imag = first, second
    return packed


class _Run(NamedTuple):
    """A batch of nodes waiting to be split, with their tree indices in ``numbers``.

    ``cells`` and ``sums`` hold their sparse histograms, and ``nodes`` assigns each of the ``rows``
    to a node. Both ``cells`` and ``nodes`` use zero-based node indices local to the batch.
    """

    numbers: np.ndarray
    cells: np.ndarray
    sums: np.ndarray
    rows: np.ndarray
    nodes: np.ndarray

    def halves(self, cells_per_node: int) -> list["_Run"]:
        """Split into two batches with half of the nodes each."""
        mid = len(self.numbers) // 2
        offset = self.cells.searchsorted(mid * cells_per_node)
        low_idx = np.flatnonzero(self.nodes < mid)
        high_idx = np.flatnonzero(self.nodes >= mid)
        first = self.numbers[:mid], self.cells[:offset], self.sums[:offset]
        second = (
            self.numbers[mid:],
            self.cells[offset:] - mid * cells_per_node,
            self.sums[offset:],
        )
        return [
            _Run(*first, self.rows.take(low_idx), self.nodes.take(low_idx)),
            _Run(*second, self.rows.take(high_idx), self.nodes.take(high_idx) - mid),
        ]


class _TrainingSample(NamedTuple):
    """A tree's training rows: binned feature columns, packed statistics and leaf assignments."""

    columns: np.ndarray
    amounts: np.ndarray
    ends: np.ndarray

    def counted(
        self, rows: np.ndarray, nodes: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        """Build histograms of ``rows``, with each feature's bin 0 at ``offsets[node, feature]``."""
        sums = np.zeros(size, np.complex128)
        row_stats = self.amounts.take(rows)
        for column, feature_offsets in zip(self.columns, offsets.T.copy(), strict=True):
            indices = feature_offsets.take(nodes)
            indices += column.take(rows)
            np.add.at(sums, indices, row_stats)
        return sums


@dataclass(frozen=True)
class HistogramGrid:
    """Flat indexing of histogram cells by node, feature and bin. Numeric features come first."""

    n_numeric: int
    n_inputs: int
    n_bins: int

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_bins - 1)

    @property
    def cells_per_node(self) -> int:
        return self.n_inputs * self.n_bins

    def best_splits(
        self, cells: np.ndarray, sums: np.ndarray, constraints: TreeConstraints
    ) -> Splits:
        """Find the split that most reduces each node's squared error, skipping nodes with no gain.

        For each of the non-empty ``cells``, ``sums`` holds the weight and the weighted quantized
        label, packed by ``pack_as_complex``. No node may be empty. Numeric thresholds fall midway
        through the empty bins between the two sides. Categorical splits are one-vs-rest.
        """
        nodes = cells // self.cells_per_node
        hist_ids = cells // self.n_bins
        local_cells = cells - nodes * self.cells_per_node
        prefix_sums = sums.cumsum()
        end_sums = prefix_sums.compress(np.append(hist_ids[1:] != hist_ids[:-1], True))
        right_sums = end_sums.take(hist_ids)
        right_sums -= prefix_sums
        node_sums = end_sums[:: self.n_inputs].copy()
        node_sums[1:] -= end_sums[self.n_inputs - 1 : -1 : self.n_inputs]
        totals = node_sums.take(nodes)
        categorical_idx = np.flatnonzero(local_cells >= self.n_numeric * self.n_bins)
        right_sums[categorical_idx] = sums.take(categorical_idx)

        left_weight = totals.real - right_sums.real
        gains = np.square(right_sums.imag * totals.real - right_sums.real * totals.imag)
        gains /= np.maximum(left_weight * right_sums.real, 1)
        gains[categorical_idx] *= self._preferences(constraints).take(
            local_cells.take(categorical_idx)
        )
        if constraints.min_leaf > 1:
            gains *= np.minimum(left_weight, right_sums.real) >= constraints.min_leaf
        best_gains = np.full(len(node_sums), np.finfo(np.float64).tiny)
        np.maximum.at(best_gains, nodes, gains)
        candidate_idx = np.flatnonzero(gains == best_gains.take(nodes))
        best_idx = candidate_idx.compress(
            np.diff(nodes.take(candidate_idx), prepend=-1) > 0
        )

        feature = local_cells.take(best_idx) // self.n_bins
        low, high = (
            local_cells.take([best_idx, best_idx + 1], mode="clip")
            - feature * self.n_bins
        )
        is_numeric = feature < self.n_numeric
        above = np.where(is_numeric, (low + high) // 2, low - 1)
        return Splits(
            nodes[best_idx], feature, above, np.where(is_numeric, self.n_bins, low)
        )

    def _preferences(self, constraints: TreeConstraints) -> np.ndarray:
        gain_factors = np.ones((self.n_inputs, self.n_bins))
        gain_factors[self.n_numeric :] -= EARLIER_CATEGORY_PENALTY / np.arange(
            1, self.n_bins + 1
        )
        for feature, category in enumerate(constraints.no_indicator, self.n_numeric):
            gain_factors[feature, category] = 0
        return gain_factors.ravel()

    def grow(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        nodes: np.ndarray,
        depths: np.ndarray,
        constraints: TreeConstraints,
    ) -> Tree:
        """Grow subtrees in memory from roots at ``depths``.

        All rows of these roots must be provided. ``nodes`` maps each row to its root.
        """
        max_nodes = int(
            min(2 * len(nodes), np.exp2(constraints.max_depth + 1.0 - depths).sum())
        )
        tree, n_nodes, parents = Tree.leaves(*np.zeros((3, max_nodes))), len(depths), []
        tree.depth[:n_nodes] = depths
        sample = _TrainingSample(
            bins.T.copy(),
            pack_as_complex(weights, weights * quantize_labels(labels)),
            nodes.copy(),
        )
        is_splittable = (depths < constraints.max_depth) & (np.bincount(nodes) > 1)
        pending = (
            [self._first_run(is_splittable, sample)] if is_splittable.any() else []
        )
        while pending:
            batch = pending.pop()
            offsets, size = self._spans(batch.cells)
            if max(len(batch.cells), size // 8) > RUN_CELLS and len(batch.numbers) > 1:
                pending += batch.halves(self.cells_per_node)
                continue
            splits = self.best_splits(batch.cells, batch.sums, constraints)
            parents.append((batch.numbers.take(splits.nodes), n_nodes))
            splits._replace(nodes=parents[-1][0]).record_in(tree, n_nodes)
            n_nodes += 2 * len(splits.nodes)
            pending += self._children(batch, offsets, size, sample, tree, constraints)
        sums = np.zeros(n_nodes, np.complex128)
        np.add.at(sums, sample.ends, pack_as_complex(weights, weights * labels))
        for parent_ids, first_child in reversed(parents):
            child_sums = sums[first_child : first_child + 2 * len(parent_ids)]
            sums[parent_ids] = child_sums[::2] + child_sums[1::2]
        tree.weight[:n_nodes], tree.value[:n_nodes] = sums.real, sums.imag / sums.real
        return Tree(*(column[:n_nodes] for column in tree))

    def _first_run(self, is_splittable: np.ndarray, sample: _TrainingSample) -> _Run:
        node_ids = np.flatnonzero(is_splittable)
        rows = np.flatnonzero(is_splittable.take(sample.ends))
        nodes = (is_splittable.cumsum() - 1).take(sample.ends.take(rows))
        offsets = (
            np.arange(len(node_ids) * self.n_inputs).reshape(len(node_ids), -1)
            * self.n_bins
        )
        if len(node_ids) * self.n_bins <= 2 * len(nodes):
            sums = sample.counted(
                rows, nodes, offsets, len(node_ids) * self.cells_per_node
            )
            cells = np.flatnonzero(sums.real > 0)
            return _Run(node_ids, cells, sums.take(cells), rows, nodes)
        cells, codes = _factorize_cells(
            (offsets.T.take(nodes, 1) + sample.columns.take(rows, 1)).ravel()
        )
        sums = np.zeros(len(cells), np.complex128)
        np.add.at(sums, codes, np.tile(sample.amounts.take(rows), self.n_inputs))
        return _Run(node_ids, cells, sums, rows, nodes)

    def _spans(self, cells: np.ndarray) -> tuple[np.ndarray, int]:
        """Return histogram offsets and total size, trimming leading and trailing empty bins."""
        hist_ids = cells // self.n_bins
        last_idx = np.flatnonzero(np.append(hist_ids[1:] != hist_ids[:-1], True))
        low = cells.take(np.append(0, last_idx[:-1] + 1))
        high = cells.take(last_idx) + 1
        end_offsets = (high - low).cumsum()
        offsets = end_offsets - high + np.arange(len(end_offsets)) * self.n_bins
        return offsets.reshape(-1, self.n_inputs), int(end_offsets[-1])

    def _children(
        self,
        batch: _Run,
        offsets: np.ndarray,
        size: int,
        sample: _TrainingSample,
        tree: Tree,
        constraints: TreeConstraints,
    ) -> list[_Run]:
        """Route a batch's rows to child nodes and return the children that can be split further.

        Uses histogram subtraction: only the smaller child's histogram is built from its rows.
        The larger child's is the parent's minus its sibling's.
        """
        feature, above, up_to, left = (
            column.take(batch.numbers) for column in tree[:4]
        )
        n_nodes = len(batch.numbers)
        is_split = feature != LEAF
        flat_idx = (np.maximum(feature, 0, dtype=np.int64) * len(sample.ends)).take(
            batch.nodes
        )
        flat_idx += batch.rows
        bins = sample.columns.take(flat_idx)
        child_idx = batch.nodes * 2
        child_idx += (bins > above.take(batch.nodes)) & (
            bins <= up_to.take(batch.nodes)
        )

        child_sizes = np.bincount(child_idx, minlength=2 * n_nodes)
        children = (
            np.where(is_split, left, batch.numbers)[:, None] + np.arange(2)
        ).ravel()
        depths = tree.depth.take(batch.numbers).repeat(2) + 1
        child_exists = is_split.repeat(2)
        tree.depth[children.compress(child_exists)] = depths.compress(child_exists)
        is_splittable = (
            child_exists & (child_sizes > 1) & (depths < constraints.max_depth)
        )
        is_active = is_splittable.take(child_idx)
        rows = batch.rows
        active_child_idx = child_idx
        if not is_active.all():
            finished_idx = np.flatnonzero(~is_active)
            active_idx = np.flatnonzero(is_active)
            sample.ends[rows.take(finished_idx)] = children.take(
                child_idx.take(finished_idx)
            )
            rows = rows.take(active_idx)
            active_child_idx = child_idx.take(active_idx)
        if not len(rows):
            return []

        smaller = 2 * np.arange(n_nodes) + (child_sizes[1::2] < child_sizes[::2])
        needs_histogram = np.zeros(2 * n_nodes, bool)
        needs_histogram[smaller] = is_splittable.take(smaller ^ 1)
        scan_idx = np.flatnonzero(needs_histogram.take(child_idx))
        smaller_sums = sample.counted(
            batch.rows.take(scan_idx), batch.nodes.take(scan_idx), offsets, size
        )
        shifts = offsets.ravel() - np.arange(offsets.size) * self.n_bins
        smaller_sums = smaller_sums.take(
            shifts.take(batch.cells // self.n_bins) + batch.cells
        )

        order = np.concatenate([smaller, smaller ^ 1])
        order = order.compress(is_splittable.take(order))
        nodes = np.zeros(2 * n_nodes, np.int64)
        nodes[order] = np.arange(len(order))
        cell_nodes = batch.cells // self.cells_per_node
        parts = []
        for side, sums in (
            (smaller, smaller_sums),
            (smaller ^ 1, batch.sums - smaller_sums),
        ):
            cell_idx = np.flatnonzero(
                (sums.real > 0) & is_splittable.take(side).take(cell_nodes)
            )
            shifts = (nodes.take(side) - np.arange(n_nodes)) * self.cells_per_node
            parts.append(
                (
                    batch.cells.take(cell_idx) + shifts.take(cell_nodes.take(cell_idx)),
                    sums.take(cell_idx),
                )
            )
        histograms = map(np.concatenate, zip(*parts))
        return [
            _Run(children.take(order), *histograms, rows, nodes.take(active_child_idx))
        ]
