"""Shuffle the rows of open (unfinished) tree-top nodes to the tasks that grow their subtrees.

Trees trained on the same rows have similar top levels. Open nodes in the same region of the feature
space are therefore assigned to one *branch* shared by all trees in a group, so a row is shuffled
once per branch that needs it instead of once per tree.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.models.arrays import pack_runs, unpack_runs
from tripmill.models.trees.blocks import Blocks, TreeSpec, FoldBlocks, read_blocks
from tripmill.models.trees.crowns import TreeTop, grow_tree_tops
from tripmill.models.trees.nodes import LEAF, TreeConstraints, Tree
from tripmill.models.trees.splitting import HistogramGrid
from tripmill.runtime import checkpointed

TREES_PER_GROUP = 20
# Trees are grown in batches with about this many tree-top nodes, and at least one tree per batch.
CROWN_NODES_AT_ONCE = 1 << 20
MAX_TASKS = 1 << 16
BLOCKS_PER_CHUNK = 16


@dataclass(frozen=True)
class TreeGroup:
    """Trees with the same held-out fold. Open nodes of their tops (``crowns``) store branch numbers."""

    seedlings: Sequence[TreeSpec]
    crowns: Sequence[Tree]
    grid: HistogramGrid

    def layout(self, weight_bytes: int) -> np.dtype:
        """Return the dtype of a shuffled row.

        ``place`` is the index of a held-out row within its block, or -1 for a training row. A row
        has weight 0 for trees that route it to another branch. For the remaining trees, a held-out
        row has weight 1.
        """
        scalars = [
            ("label", "f8"),
            ("copies", "i8"),
            ("block_no", "i4"),
            ("place", "i4"),
        ]
        weights = ("weights", f"u{weight_bytes}", (len(self.seedlings),))
        return np.dtype(
            [("bins", self.grid.bin_type, (self.grid.n_inputs,)), *scalars, weights]
        )


@dataclass(frozen=True)
class Branch:
    """Rows routed to a set of open nodes, or to final tree-top leaves if ``number`` is negative."""

    bundle: TreeGroup
    number: int
    rows: np.ndarray

    @cached_property
    def _training(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bins, labels and per-tree weights of the rows that are not held out."""
        rows = self.rows.compress(self.rows["place"] < 0)
        return rows["bins"].copy(), rows["label"].copy(), rows["weights"].T.copy()

    def grow(self, tree_idx: int) -> Tree | None:
        """Grow one tree's subtrees, or return None if it has no open nodes in this branch."""
        top = self.bundle.crowns[tree_idx]
        nodes = top.open_nodes(self.number)
        limits = self.bundle.seedlings[tree_idx].limits
        return self.grow_below(top, nodes, tree_idx, limits) if len(nodes) else None

    def grow_below(
        self, tree: Tree, nodes: np.ndarray, tree_idx: int, limits: TreeConstraints
    ) -> Tree:
        """Grow new subtrees from ``nodes`` (sorted ascending) on the sample of tree ``tree_idx``."""
        roots = np.full(len(tree.value), -1)
        roots[nodes] = np.arange(len(nodes))
        bins, labels, weights = self._training
        sampled = np.flatnonzero(weights[tree_idx] > 0)
        row_roots = roots.take(
            tree.descend(bins.take(sampled, 0), halt=~tree.over(roots >= 0))
        )
        indices = sampled.compress(row_roots >= 0)
        row_roots = row_roots.compress(row_roots >= 0)
        sample = (
            bins.take(indices, 0),
            labels.take(indices),
            weights[tree_idx].take(indices).astype(np.float64),
        )
        return self.bundle.grid.grow(*sample, row_roots, tree.depth[nodes], limits)


def grow_trees(
    blocks: Blocks,
    specs: Sequence[TreeSpec],
    process_branch: Callable[[Branch], pa.Table],
    schema: str,
    process_tree_tops: Callable[[TreeGroup], pa.Table] | None = None,
) -> DataFrame:
    """Grow the tree tops and return the union of the callbacks' results.

    ``process_branch`` runs once per branch, and ``process_tree_tops``, if given, once per group.
    """
    spark = blocks.training.spark
    nodes_per_top = 4 * blocks.training.size // blocks.branch_rows
    spec_batches = list(batched(specs, max(CROWN_NODES_AT_ONCE // nodes_per_top, 1)))
    batch_dfs = []
    for spec_batch in spec_batches:
        groups = _group_trees(blocks, spec_batch, grow_tree_tops(blocks, spec_batch))
        batch_df = _grow_branches(blocks, groups, process_branch, schema)
        if process_tree_tops:
            tops = pa.concat_tables(map(process_tree_tops, groups))
            batch_df = batch_df.union(spark.createDataFrame(tops).coalesce(1))
        # Truncate the lineage so that this batch's tree tops can be released.
        batch_dfs.append(checkpointed(batch_df) if len(spec_batches) > 1 else batch_df)
    return reduce(DataFrame.union, batch_dfs)


def _group_trees(
    blocks: Blocks, specs: Sequence[TreeSpec], crowns: Sequence[TreeTop]
) -> list[TreeGroup]:
    groups = []
    for _, fold_trees in groupby(zip(specs, crowns), lambda pair: pair[0].held_out):
        for members in batched(fold_trees, TREES_PER_GROUP):
            reference_tree = members[0][1].tree
            branch_nos = {}
            for spec, top in members:
                is_open = top.unfinished(spec.limits) & (top.rows <= blocks.branch_rows)
                regions = reference_tree.descend(
                    _compute_node_centers(top.tree, blocks.grid)
                )
                row_counts = {}
                for node, region in zip(
                    np.flatnonzero(is_open), regions[is_open].tolist()
                ):
                    # Split a region into several branches if this tree's rows exceed the task limit.
                    key = region, row_counts.setdefault(region, 0) // blocks.branch_rows
                    top.tree.left[node] = branch_nos.setdefault(key, len(branch_nos))
                    row_counts[region] += top.rows[node]
            group_specs, tops = zip(*members)
            groups.append(
                TreeGroup(group_specs, [top.tree for top in tops], blocks.grid)
            )
    return groups


def _compute_node_centers(tree: Tree, grid: HistogramGrid) -> np.ndarray:
    """Return the midpoint of each node's bin range for every feature."""
    low = np.zeros((len(tree.value), grid.n_inputs), np.int32)
    high = low + np.where(np.arange(grid.n_inputs) < grid.n_numeric, grid.n_bins, 0)
    level = np.zeros(1, np.int64)
    while len(level := level[tree.feature[level] != LEAF]):
        left = tree.left[level]
        right = tree.right[level]
        feature = tree.feature[level]
        for side in (left, right):
            low[side], high[side] = low[level], high[level]
        high[left, feature] = np.minimum(high[left, feature], tree.above[level])
        low[right, feature] = tree.above[level] + 1
        level = np.concatenate([left, right])
    return (low + np.maximum(low, high)) // 2


def _grow_branches(
    blocks: Blocks,
    groups: list[TreeGroup],
    process_branch: Callable[[Branch], pa.Table],
    schema: str,
) -> DataFrame:
    branch_counts = [
        max(top.branches.max() for top in group.crowns) + 1 for group in groups
    ]
    task_offsets = np.cumsum([0, *branch_counts])
    layout = blocks.layout
    n_cores = blocks.training.spark.sparkContext.defaultParallelism
    target_tasks = max(
        8 * n_cores, len(groups) * blocks.training.size // blocks.branch_rows
    )
    n_tasks = int(np.clip(task_offsets[-1], n_cores, min(target_tasks, MAX_TASKS)))

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["task", "bundle_no", "branch", "weight_bytes", "packed"]
        for chunk in batched(read_blocks(batches, layout), BLOCKS_PER_CHUNK):
            for group_no, group in enumerate(groups):
                branches, weight_bytes, packed = _partition_rows_by_branch(chunk, group)
                task = ((task_offsets[group_no] + branches) % n_tasks).astype(np.int32)
                keys = [task, np.full_like(branches, group_no), branches]
                yield pa.record_batch(
                    [*keys, np.full_like(task, weight_bytes), packed], names
                )

    def finish_branch(key: tuple, chunks: pa.Table) -> pa.Table:
        group = groups[key[1].as_py()]
        weight_sizes = chunks["weight_bytes"].to_numpy()
        rows = np.concatenate(
            [
                unpack_runs(
                    chunks["packed"].filter(weight_sizes == size), group.layout(size)
                )
                for size in np.unique(weight_sizes)
            ]
        )
        rows = rows.take(rows["block_no"].argsort(kind="stable"))
        return process_branch(Branch(group, key[2].as_py(), rows))

    shuffle_schema = (
        "task int, bundle_no long, branch long, weight_bytes int, packed binary"
    )
    return (
        blocks.table.mapInArrow(route_rows, shuffle_schema)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "bundle_no", "branch")
        .applyInArrow(finish_branch, schema)
    )


def _partition_rows_by_branch(
    blocks: Sequence[tuple[int, np.ndarray]], group: TreeGroup
) -> tuple[np.ndarray, int, pa.Array]:
    """Return the target branch numbers, the bytes per weight, and each branch's packed rows."""
    fold = group.seedlings[0].held_out
    block_sizes = [len(rows) for _, rows in blocks]
    fold_blocks = FoldBlocks(blocks, fold)
    n_rows = sum(block_sizes)
    block_nos = np.repeat([block_no for block_no, _ in blocks], block_sizes)
    is_held_out = np.concatenate([rows["fold"] == fold for _, rows in blocks])
    weights = []
    targets = np.full((len(group.crowns), n_rows), -1, np.int32)
    for spec, top, target in zip(group.seedlings, group.crowns, targets, strict=True):
        nodes = np.flatnonzero(top.branches >= 0)
        row_indices, leaf_indices = fold_blocks.rows_in(top, nodes)
        target[row_indices] = top.branches.take(nodes).take(leaf_indices)
        weight = fold_blocks.weights(spec) * (target >= 0) + is_held_out
        weights.append(weight.astype(np.min_scalar_type(weight.max())))
    weights = np.array(weights).T.copy()
    targets = targets.T.copy()
    # Offset by 2 to reserve 0 for trees that do not need the row and 1 for a final tree-top leaf.
    codes = np.sort((targets + 2) * (weights > 0), axis=1)
    distinct = np.flatnonzero(np.diff(codes, prepend=np.int32(0)) > 0)
    row_indices = distinct // len(group.crowns)
    branches = codes.take(distinct).astype(np.int64) - 2
    # A tree-top leaf may be huge, so partition its held-out rows by block to avoid skew.
    branches -= (branches < 0) * block_nos.take(row_indices)
    branches, row_indices = np.divmod(np.sort(branches * n_rows + row_indices), n_rows)

    rows = np.empty(n_rows, group.layout(weights.itemsize))
    rows["bins"], rows["label"], rows["block_no"] = (
        fold_blocks.bins,
        fold_blocks.labels,
        block_nos,
    )
    rows["copies"] = np.concatenate([block_rows["copies"] for _, block_rows in blocks])
    rows["place"] = np.where(
        is_held_out, np.concatenate(list(map(np.arange, block_sizes))), -1
    )
    rows = rows.take(row_indices)
    in_branch = (
        targets.take(row_indices, 0)
        == np.maximum(branches, -1).astype(np.int32)[:, None]
    )
    rows["weights"] = weights.take(row_indices, 0) * in_branch
    branches, counts = np.unique(branches, return_counts=True)
    return branches, weights.itemsize, pack_runs(rows, counts)
