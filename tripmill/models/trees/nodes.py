"""Array-based decision tree representation and its serialization to table rows."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1
# Branch number reserved for the tree top: the upper levels that branches (subtrees) attach to.
TREE_TOP = -1
# Large batches traverse a small tree in chunks that fit the CPU cache, a few levels per pass.
POINTS_PER_CHUNK = 1 << 14
LEVELS_PER_PASS = 5

# A deep forest has millions of nodes, so each table row stores a page of ``NODE_DTYPE`` records.
PAGES_SCHEMA = "tree_no long, branch long, page_no long, n_nodes long, packed binary"
PAGE_NODES = 256
NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("above", "<i4"),
        ("up_to", "<i4"),
        ("left", "<i4"),
        ("right", "<i4"),
        ("value", "<f8"),
        ("weight", "<f8"),
        ("depth", "<i4"),
    ]
)


class TreeConstraints(NamedTuple):
    """Limits on tree growth.

    ``no_indicator`` holds the category code excluded from splits for each categorical feature.
    """

    max_depth: int
    min_leaf: int
    no_indicator: Sequence[int]


class Tree(NamedTuple):
    """Parallel arrays with one entry per node, root first.

    A row goes right if ``above < bin <= up_to``. In a leaf of a tree top, ``left`` holds the
    number of the branch that continues from that leaf, if any.
    """

    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    depth: np.ndarray

    @classmethod
    def leaves(cls, value: np.ndarray, weight: np.ndarray, depth: np.ndarray) -> "Tree":
        return cls(
            *np.full((5, len(value)), LEAF, np.int32),
            value,
            weight,
            depth.astype(np.int32),
        )

    @classmethod
    def stacked(cls, trees: Sequence["Tree"]) -> "Tree":
        return cls(*map(np.concatenate, zip(*trees)))

    @property
    def branches(self) -> np.ndarray:
        """The number of the branch attached to each node of a tree top, or -1 if none."""
        return np.where(self.feature == LEAF, self.left, -1)

    def open_nodes(self, branch: int) -> np.ndarray:
        """Return the tree top nodes that correspond to the roots of ``branch``."""
        return np.flatnonzero((self.branches == branch) & (branch >= 0))

    def goes_right(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return (bins > self.above.take(nodes)) & (bins <= self.up_to.take(nodes))

    def child(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return each row's child node, given its current node and its split feature's bin."""
        return self.left.take(nodes).astype(np.int64) + self.goes_right(nodes, bins)

    def descend(
        self,
        points: np.ndarray,
        halt: np.ndarray | None = None,
        roots: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return each point's terminal node: a leaf, or the first node set in the ``halt`` mask."""
        is_internal = (
            self.feature != LEAF if halt is None else (self.feature != LEAF) & ~halt
        )
        flat_bins = points.ravel()
        n_features = points.shape[1]
        end_nodes = np.full(len(points), roots, dtype=np.int64)
        if 64 * len(is_internal) < len(points) and len(is_internal) * int(
            points.max()
        ) < 2 * len(points):
            return self._descend_by_table(points, is_internal, end_nodes)
        active_rows = np.flatnonzero(is_internal.take(end_nodes))
        nodes = end_nodes.take(active_rows)
        while len(active_rows):
            nodes = self.child(
                nodes,
                flat_bins.take(active_rows * n_features + self.feature.take(nodes)),
            )
            is_active = is_internal.take(nodes)
            if not is_active.all():
                end_nodes[active_rows] = nodes
                active_idx = np.flatnonzero(is_active)
                active_rows = active_rows.take(active_idx)
                nodes = nodes.take(active_idx)
        return end_nodes

    def _descend_by_table(
        self, points: np.ndarray, is_internal: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Run ``descend`` with a lookup table of each node's feature and next offset per bin."""
        nodes = np.arange(len(is_internal))[:, None]
        bins = np.arange(int(points.max()) + 1)
        stride = len(bins) + 1
        n_features = points.shape[1]
        next_offsets = (
            np.where(is_internal[:, None], self.child(nodes, bins), nodes) * stride
        )
        table = np.hstack(
            [np.where(is_internal, self.feature, LEAF)[:, None], next_offsets]
        ).ravel()
        n_levels = np.ptp(self.depth[is_internal]) + 1 if is_internal.any() else 0
        end_offsets = roots * stride
        for start in range(0, len(points), POINTS_PER_CHUNK):
            flat_bins, chunk_ends = (
                arr[start : start + POINTS_PER_CHUNK].ravel()
                for arr in (points, end_offsets)
            )
            offsets = chunk_ends.copy()
            row_starts = np.arange(0, len(flat_bins), n_features)
            for level in range(1, n_levels + 1):
                # A point at a terminal node reads an unrelated bin, but every bin maps to that node.
                offsets += flat_bins.take(table.take(offsets) + row_starts, mode="clip")
                offsets = table[1:].take(offsets)
                if level % LEVELS_PER_PASS == 0 and level < n_levels - 1:
                    chunk_ends[row_starts // n_features] = offsets
                    active_idx = np.flatnonzero(table.take(offsets) != LEAF)
                    offsets = offsets.take(active_idx)
                    row_starts = row_starts.take(active_idx)
            chunk_ends[row_starts // n_features] = offsets
        return end_offsets // stride

    def parents(self) -> np.ndarray:
        """Return the parent index of each node, or 0 for a root."""
        # A grafted root leaves a duplicate at a higher index, which must not be used as the parent.
        internal_nodes = np.flatnonzero(self.feature != LEAF)[::-1]
        parent = np.zeros(len(self.value), dtype=np.int64)
        parent[self.left[internal_nodes]] = parent[self.right[internal_nodes]] = (
            internal_nodes
        )
        return parent

    def over(self, mask: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ancestors of the nodes in ``mask``."""
        parent = self.parents()
        is_ancestor = np.zeros_like(mask)
        nodes = np.flatnonzero(mask)
        while len(nodes := parent[nodes[nodes > 0]]):
            nodes = nodes[~is_ancestor[nodes]]
            is_ancestor[nodes] = True
        return is_ancestor

    def topmost(self, mask: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the nodes in ``mask`` that have no ancestor in it."""
        frontier = np.zeros(1, dtype=np.int64)
        matches = []
        should_expand = self.over(mask) & ~mask
        while len(frontier):
            matches.append(frontier[mask[frontier]])
            frontier = frontier[should_expand[frontier]]
            frontier = np.concatenate([self.left[frontier], self.right[frontier]])
        return np.sort(np.concatenate(matches))

    def graft(self, nodes: Sequence[int], subtrees: "Tree") -> "Tree":
        """Replace ``nodes`` with the roots of ``subtrees``, which must be its first entries."""
        offset = len(self.value)
        shifted = subtrees._replace(
            left=subtrees.left + offset, right=subtrees.right + offset
        )
        grafted = Tree.stacked([self, shifted])
        for column in grafted:
            column[nodes] = column[offset : offset + len(nodes)]
        return grafted

    def paths(self) -> np.ndarray:
        """Return the path from the root to each node as a string of L (left) and R (right)."""
        paths = np.full(len(self.value), "", dtype=object)
        frontier = np.zeros(1, dtype=np.int64)
        while len(frontier := frontier[self.feature[frontier] != LEAF]):
            paths[self.left[frontier]] = paths[frontier] + "L"
            paths[self.right[frontier]] = paths[frontier] + "R"
            frontier = np.concatenate([self.left[frontier], self.right[frontier]])
        return paths

    def as_pages(self, tree_no: int, branch: int) -> pa.Table:
        """Serialize the nodes to an Arrow table matching ``PAGES_SCHEMA``."""
        nodes = np.rec.fromarrays(self, dtype=NODE_DTYPE)
        pages = np.split(nodes, range(PAGE_NODES, len(nodes), PAGE_NODES))
        return pa.table(
            {
                "tree_no": [tree_no] * len(pages),
                "branch": [branch] * len(pages),
                "page_no": range(len(pages)),
                "n_nodes": [len(page) for page in pages],
                "packed": [page.tobytes() for page in pages],
            }
        )


def deserialize_trees(pages: pa.Table) -> dict[tuple[int, int], Tree]:
    """Load tree tops and branches from ``PAGES_SCHEMA`` rows, keyed and sorted by tree and branch."""
    sorted_pages = pages.sort_by(
        [(name, "ascending") for name in ("tree_no", "branch", "page_no")]
    )
    trees = {}
    for key, tree_pages in groupby(
        sorted_pages.to_pylist(), itemgetter("tree_no", "branch")
    ):
        nodes = np.frombuffer(
            b"".join(page["packed"] for page in tree_pages), NODE_DTYPE
        )
        trees[key] = Tree(*(nodes[name].copy() for name in Tree._fields))
    return trees
