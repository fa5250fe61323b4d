"""Grow the top levels of many trees at once, using histograms aggregated by Spark over all rows.

Uses histogram subtraction: only the child with fewer rows is scanned, and its histogram is
subtracted from the parent's to get the sibling's. Parent histograms are checkpointed between levels.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.models.arrays import pack_runs, unpack_runs
from tripmill.models.trees.blocks import (
    BLOCK_ROWS,
    Blocks,
    TreeSpec,
    FoldBlocks,
    read_blocks,
)
from tripmill.models.trees.nodes import LEAF, POINTS_PER_CHUNK, TreeConstraints, Tree
from tripmill.models.trees.splitting import (
    HistogramGrid,
    Splits,
    quantize_labels,
    pack_as_complex,
    sum_by_cell,
)
from tripmill.runtime import checkpointed

NODES_PER_MERGE = 64
# Each scan task shuffles one histogram per node, so coalesce up to about this many blocks per task.
BLOCKS_PER_SCAN = 128

_SUM_FIELDS = ("weight", "units", "total", "rows")
_CELL_DTYPE = np.dtype([("cell", "i8"), ("sums", "f8", (len(_SUM_FIELDS),))])
# A node's best split (``LEAF`` if there is none) and the sums for its left and right children.
_SPLIT_DTYPE = np.dtype(
    [*((name, "i8") for name in Splits._fields), ("sides", "f8", (2, len(_SUM_FIELDS)))]
)


@dataclass(frozen=True)
class TreeTop:
    """The top levels of a tree, with an upper bound on each node's distinct row count."""

    tree: Tree
    rows: np.ndarray

    def unfinished(self, limits: TreeConstraints) -> np.ndarray:
        return (self.tree.feature == LEAF) & (self.tree.depth < limits.max_depth)


class _Level(NamedTuple):
    """A tree's next nodes to split (``large``) and those scanned for their histograms (``counted``)."""

    seedling: TreeSpec
    tree: Tree
    large: np.ndarray
    counted: np.ndarray

    @classmethod
    def at(cls, depth: int, spec: TreeSpec, top: TreeTop, branch_rows: int) -> "_Level":
        is_open = top.unfinished(spec.limits) & (top.tree.depth == depth)
        large_nodes = np.flatnonzero(is_open & (top.rows > branch_rows))
        left = np.unique(np.minimum(large_nodes, _get_siblings(large_nodes)))
        nodes_to_scan = left + (top.rows[_get_siblings(left)] < top.rows[left])
        return cls(spec, top.tree, large_nodes, nodes_to_scan)


def _get_siblings(nodes: np.ndarray) -> np.ndarray:
    """Return each node's sibling. Children are stored in pairs after the root, which maps to itself."""
    return np.maximum(((nodes - 1) ^ 1) + 1, 0)


def grow_tree_tops(blocks: Blocks, specs: Sequence[TreeSpec]) -> list[TreeTop]:
    """Split the roots and all nodes that are too large for a task, with one scan per level."""
    root = Tree.leaves(np.zeros(1), np.zeros(1), np.zeros(1))
    tops = [TreeTop(root, np.array([np.inf]))] * len(specs)
    parents_df = None
    for depth in range(max(spec.limits.max_depth for spec in specs)):
        levels = {
            tree_idx: level
            for tree_idx, spec_and_top in enumerate(zip(specs, tops, strict=True))
            if len((level := _Level.at(depth, *spec_and_top, blocks.branch_rows)).large)
        }
        if not levels:
            break
        partials_df = _compute_partial_histograms(blocks, levels)
        if depth:
            partials_df = partials_df.union(
                parents_df.filter(f"place IN ({', '.join(map(str, levels))})")
            )
        evaluated_df = checkpointed(_evaluate_splits(blocks, levels, partials_df))
        parents_df = evaluated_df.filter("packed IS NOT NULL").drop("choices")
        split_rows = (
            evaluated_df.filter("choices IS NOT NULL")
            .select("place", "choices")
            .collect()
        )
        for tree_idx, tree_rows in groupby(sorted(split_rows), lambda row: row.place):
            splits = np.frombuffer(
                b"".join(row.choices for row in tree_rows), _SPLIT_DTYPE
            )
            tops[tree_idx] = _apply_splits(
                tops[tree_idx], splits.take(splits["nodes"].argsort())
            )
    return tops


def _compute_partial_histograms(blocks: Blocks, levels: dict[int, _Level]) -> DataFrame:
    """Compute per-partition histograms of the scanned nodes, keyed by their parent's ``merge`` key."""
    layout, grid = blocks.layout, blocks.grid

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_blocks = list(read_blocks(batches, layout))
        active_levels = levels.items() if partition_blocks else ()
        for held_out, fold_levels in groupby(
            active_levels, lambda item: item[1].seedling.held_out
        ):
            fold_blocks = FoldBlocks(partition_blocks, held_out)
            for tree_idx, level in fold_levels:
                records = _histograms(grid, fold_blocks, level)
                parents = level.tree.parents().take(
                    records["cell"] // grid.cells_per_node
                )
                yield pa.record_batch(
                    _partition_by_merge_key(tree_idx, parents, records)
                )

    n_cores = blocks.training.spark.sparkContext.defaultParallelism
    n_waves = math.ceil(blocks.training.size / (BLOCK_ROWS * BLOCKS_PER_SCAN * n_cores))
    scan_df = blocks.table.coalesce(n_waves * n_cores)
    return scan_df.mapInArrow(scan_partition, "place long, merge long, packed binary")


def _partition_by_merge_key(
    tree_idx: int, nodes: np.ndarray, records: np.ndarray
) -> dict:
    """Return columns with ``records`` packed by the merge key of ``nodes`` (sorted ascending)."""
    counts = np.bincount(nodes // NODES_PER_MERGE)
    merge_keys = np.flatnonzero(counts)
    packed = pack_runs(records, counts[merge_keys])
    return {
        "place": np.full_like(merge_keys, tree_idx),
        "merge": merge_keys,
        "packed": packed,
    }


def _evaluate_splits(
    blocks: Blocks, levels: dict[int, _Level], partials_df: DataFrame
) -> DataFrame:
    """Return the large nodes' best splits (``choices``) and histograms (``packed``) in separate rows."""
    grid = blocks.grid

    def evaluate_nodes(key: tuple, partials: pa.Table) -> pa.Table:
        tree_idx = key[0].as_py()
        records = _merge_histograms(
            grid, levels[tree_idx], unpack_runs(partials["packed"], _CELL_DTYPE)
        )
        histograms = pa.table(
            _partition_by_merge_key(
                tree_idx, records["cell"] // grid.cells_per_node, records
            )
        )
        if not len(records):
            return histograms.append_column("choices", pa.nulls(0, pa.binary()))
        splits = _find_best_splits(
            grid, records, levels[tree_idx].seedling.limits
        ).tobytes()
        tables = [histograms, pa.table({"place": [tree_idx], "choices": [splits]})]
        return pa.concat_tables(tables, promote_options="default")

    schema = "place long, merge long, packed binary, choices binary"
    return partials_df.groupBy("place", "merge").applyInArrow(evaluate_nodes, schema)


def _merge_histograms(
    grid: HistogramGrid, level: _Level, partials: np.ndarray
) -> np.ndarray:
    """Build the large nodes' histograms from ``partials``, deriving unscanned ones by subtraction."""
    cells, sums = sum_by_cell(partials["cell"], list(partials["sums"].T))
    nodes, slots = np.divmod(cells, grid.cells_per_node)
    unscanned = np.setdiff1d(level.large, level.counted)
    targets, signs = np.zeros((2, len(level.tree.value)), np.int64)
    for sources, sign in (
        (level.tree.parents()[unscanned], 1),
        (_get_siblings(unscanned), -1),
    ):
        targets[sources], signs[sources] = unscanned, sign
    is_large = np.isin(nodes, level.large)
    is_source = signs[nodes] != 0
    cells, sums = sum_by_cell(
        np.concatenate(
            [cells[is_large], (targets[nodes] * grid.cells_per_node + slots)[is_source]]
        ),
        list(np.hstack([sums[:, is_large], (sums * signs[nodes])[:, is_source]])),
    )
    records = np.empty(len(cells), _CELL_DTYPE)
    records["cell"], records["sums"] = cells, sums.T
    return records.compress(sums[-1] > 0)


def _find_best_splits(
    grid: HistogramGrid, histograms: np.ndarray, limits: TreeConstraints
) -> np.ndarray:
    """Return a ``_SPLIT_DTYPE`` record for each node in the fully merged ``histograms``."""
    sums = histograms["sums"].T
    nodes, slots = np.divmod(histograms["cell"], grid.cells_per_node)
    node_ids, nodes = np.unique(nodes, return_inverse=True)
    is_sampled = sums[0] > 0
    cells = (nodes * grid.cells_per_node + slots)[is_sampled]
    splits = grid.best_splits(cells, pack_as_complex(*sums[:2, is_sampled]), limits)
    level = Tree.leaves(*np.zeros((3, len(node_ids))))
    splits.record_in(level, 0)
    # Each feature's bins cover all of a node's rows, so sum only the split feature's for each side.
    feature, bin_no = np.divmod(slots, grid.n_bins)
    is_split_feature = feature == np.maximum(level.feature, 0)[nodes]
    side_sums = np.zeros((2 * len(node_ids), len(_SUM_FIELDS)))
    side_indices = 2 * nodes + level.goes_right(nodes, bin_no)
    np.add.at(side_sums, side_indices[is_split_feature], sums.T[is_split_feature])
    return np.rec.fromarrays(
        [node_ids, *level[:3], side_sums.reshape(len(node_ids), 2, -1)], _SPLIT_DTYPE
    )


def _histograms(
    grid: HistogramGrid, fold_blocks: FoldBlocks, level: _Level
) -> np.ndarray:
    """Compute sparse histograms of the scanned nodes over the rows in ``fold_blocks``."""
    widths, nodes = fold_blocks.widths, level.counted
    slots = np.flatnonzero(np.arange(grid.n_bins) < widths[:, None])
    sums = np.zeros((2, len(nodes) * len(slots)), np.complex128)
    sample_weights, (rows, node_indices) = fold_blocks.weights(
        level.seedling
    ), fold_blocks.rows_in(level.tree, nodes)
    for start in range(0, len(rows), POINTS_PER_CHUNK):
        chunk = rows[start : start + POINTS_PER_CHUNK]
        node_offsets = node_indices[start : start + POINTS_PER_CHUNK] * len(slots)
        weights = sample_weights.take(chunk).astype(np.float64)
        labels = fold_blocks.labels.take(chunk)
        pairs = pack_as_complex(
            weights, weights * quantize_labels(labels)
        ), pack_as_complex(weights * labels, 1)
        for offset, column in zip(
            widths.cumsum() - widths, fold_blocks.bins.take(chunk, 0).T, strict=True
        ):
            cell_indices = node_offsets + column
            for acc, pair in zip(sums, pairs, strict=True):
                np.add.at(acc[offset:], cell_indices, pair)
    occupied = np.flatnonzero(sums[1].imag > 0)
    node_indices = occupied // len(slots)
    records = np.empty(len(occupied), _CELL_DTYPE)
    records["cell"] = (
        nodes[node_indices] * grid.cells_per_node
        + slots[occupied - node_indices * len(slots)]
    )
    records["sums"] = sums.take(occupied, axis=1).T.copy().view(np.float64)
    return records


def _apply_splits(top: TreeTop, results: np.ndarray) -> TreeTop:
    """Return ``top`` with the evaluated nodes' weights and means set, and two new leaves per split."""
    splits = results[results["feature"] != LEAF]
    weight, _, total, rows = splits["sides"].reshape(-1, len(_SUM_FIELDS)).T
    children = Tree.leaves(
        total / weight, weight, top.tree.depth[splits["nodes"]].repeat(2) + 1
    )
    tree = Tree.stacked([top.tree, children])
    weight, _, total, _ = results["sides"].sum(axis=1).T
    tree.weight[results["nodes"]], tree.value[results["nodes"]] = weight, total / weight
    Splits(*(splits[name] for name in Splits._fields)).record_in(tree, len(top.rows))
    return TreeTop(tree, np.concatenate([top.rows, rows]))
