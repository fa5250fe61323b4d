"""A k-d tree for partitioning space into cells for Spark and for searching a cell within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 32
# Number of points around a query's leaf used to compute its initial search radius.
INITIAL_SEARCH_ROWS = 64
# Soft size limits for the arrays of (query, node) pairs and of candidates.
MAX_PAIRS = 1 << 13
MAX_CANDIDATES = 1 << 20
# Pruning thresholds are widened by this factor so that rounding errors never drop a tie.
TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Metric:
    """The Minkowski distance of order ``p`` after multiplying each dimension by its weight."""

    weights: np.ndarray
    p: int

    def powered(self, differences: np.ndarray) -> np.ndarray:
        """Return the distance raised to the power ``p`` for each row of differences."""
        return (np.abs(differences * self.weights) ** self.p).sum(axis=1)

    def on(self, dimensions: np.ndarray) -> "Metric":
        return Metric(self.weights[dimensions], self.p)


class Matches(NamedTuple):
    """Parallel arrays of query indices (``owners``), point indices (``rows``) and distances."""

    owners: np.ndarray
    rows: np.ndarray
    distances: np.ndarray


NO_MATCHES = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


class KdTree:
    """A k-d tree that bisects ``points`` along their widest dimension, weighted by ``scale``.

    Node i covers ``order[start[i]:end[i]]`` and has the bounding box ``low[i]`` to ``high[i]``. Its
    children are ``child[i]`` and ``child[i] + 1``; leaves have ``child[i] == 0``.
    """

    def __init__(
        self, points: np.ndarray, scale: np.ndarray, leaf_size: int, min_rows: int = 1
    ):
        self.order = np.arange(len(points))
        columns = np.ascontiguousarray(points.T)
        ranks = np.array(
            [np.unique(column, return_inverse=True)[1] for column in columns]
        )
        start = np.array([0])
        end = np.array([len(points)])
        levels = []
        n_nodes = 0
        while len(start):
            n_nodes, sizes = n_nodes + len(start), end - start
            values = columns.take(
                self.order.take(expand_ranges(start, sizes)[1]), axis=1
            )
            low, high = (
                ufunc.reduceat(values, sizes.cumsum() - sizes, axis=1).T
                for ufunc in (np.minimum, np.maximum)
            )
            dimension, child = np.zeros((2, len(start)), np.int64)
            threshold = np.full(len(start), np.inf)
            middle = (start + end) // 2
            unsplit = internal = np.flatnonzero(sizes > leaf_size)
            for widest in np.argsort((low - high) * scale, axis=1).T:
                if len(unsplit):
                    n_left = self._sorted_cuts(
                        ranks, widest[unsplit], start[unsplit], sizes[unsplit]
                    )
                    is_valid = np.minimum(n_left, sizes[unsplit] - n_left) >= min_rows
                    split = unsplit[is_valid]
                    unsplit = unsplit[~is_valid]
                    dimension[split], middle[split] = (
                        widest[split],
                        start[split] + n_left[is_valid],
                    )
                    threshold[split] = columns[
                        dimension[split], self.order[middle[split] - 1]
                    ]
            child[internal] = n_nodes + 2 * np.arange(len(internal))
            levels.append((start, end, dimension, threshold, child, low, high))
            boundaries = np.column_stack([start, middle, end])[internal]
            start = boundaries[:, :2].ravel()
            end = boundaries[:, 1:].ravel()
        (
            self.start,
            self.end,
            self.dimension,
            self.threshold,
            self.child,
            self.low,
            self.high,
        ) = (np.ascontiguousarray(np.concatenate(column)) for column in zip(*levels))

    def _sorted_cuts(
        self,
        ranks: np.ndarray,
        dimensions: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Sort each node along its dimension and count the rows left of its most balanced split."""
        (nodes, positions), bits = (
            expand_ranges(starts, sizes),
            len(self.order).bit_length(),
        )
        rows = self.order.take(positions)
        keys = nodes << bits | ranks.take(
            (dimensions * len(self.order)).take(nodes) + rows
        )
        sort_idx = keys.argsort()
        self.order[positions] = rows.take(sort_idx)
        keys, offsets = keys.take(sort_idx), sizes.cumsum() - sizes
        medians = keys[offsets + sizes // 2]
        before, after = (
            keys.searchsorted(medians, side) - offsets for side in ("left", "right")
        )
        return np.where(before + after >= sizes, before, after)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(active := np.flatnonzero(self.child[nodes])):
            current = nodes[active]
            goes_right = (
                points[active, self.dimension[current]] > self.threshold[current]
            )
            nodes[active] = self.child[current] + goes_right
        return nodes

    def refit_boxes(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Set the bounding boxes of ``leaves`` and update ancestors. Other leaves become empty."""
        self.low[:], self.high[:] = np.nan, np.nan
        self.low[leaves], self.high[leaves] = low, high
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            self.low[node] = np.fmin(*self.low[children])
            self.high[node] = np.fmax(*self.high[children])

    def leaves_within(
        self, points: np.ndarray, metric: Metric, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (point index, leaf) pairs with ``distance ** p`` within ``limits``."""
        weights = metric.weights**metric.p
        stack = [(np.arange(len(points)), np.zeros(len(points), dtype=np.int64))]
        while stack:
            point_idx, nodes = stack.pop()
            if len(point_idx) > MAX_PAIRS:
                stack += zip(np.array_split(point_idx, 2), np.array_split(nodes, 2))
                continue
            coords = points.take(point_idx, axis=0)
            gaps = np.maximum(
                self.low.take(nodes, axis=0) - coords,
                coords - self.high.take(nodes, axis=0),
            )
            hits = np.flatnonzero(
                np.maximum(gaps, 0) ** metric.p @ weights <= limits[point_idx]
            )
            point_idx, nodes = point_idx[hits], nodes[hits]
            children = self.child[nodes]
            is_internal = children > 0
            if not is_internal.all():
                yield point_idx[~is_internal], nodes[~is_internal]
            if is_internal.any():
                left = children[is_internal]
                stack.append(
                    (
                        np.tile(point_idx[is_internal], 2),
                        np.concatenate([left, left + 1]),
                    )
                )


def expand_ranges(
    firsts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) integer ranges into flat arrays of range indices and values."""
    range_idx = np.arange(len(counts)).repeat(counts)
    return range_idx, (firsts - counts.cumsum() + counts)[range_idx] + np.arange(
        counts.sum()
    )


class CellIndex:
    """An index for batched exact nearest-neighbour search over the points of one cell."""

    def __init__(self, points: np.ndarray, scale: np.ndarray):
        self._points = points
        # Most one-hot dimensions are constant within a cell and only add a fixed offset per query.
        self._varying = np.ptp(points, axis=0) > 0
        self._varying[0] = True
        self._reduced = np.ascontiguousarray(points[:, self._varying])
        self._tree = tree = KdTree(self._reduced, scale[self._varying], LEAF_ROWS)
        slots = tree.start[:, None] + np.arange(LEAF_ROWS)
        self._filled = slots < tree.end[:, None]
        self._leaf_rows = tree.order[np.minimum(slots, len(points) - 1)]
        self._leaf_points = np.ascontiguousarray(
            self._reduced[self._leaf_rows].transpose(0, 2, 1)
        )

    def places_near(self, queries: np.ndarray) -> np.ndarray:
        """Return a spatial sort key per query. Queries with similar keys are close together."""
        return self._tree.start[self._tree.leaf_of(queries[:, self._varying])]

    def nearest(
        self,
        queries: np.ndarray,
        metric: Metric,
        k: int,
        radii: np.ndarray,
        mask: np.ndarray,
    ) -> Matches:
        """Return up to ``k`` nearest points within each query's radius, where ``mask`` is true.

        Matches are ordered by query, distance and point index.
        """
        offsets = metric.on(~self._varying).powered(
            (queries - self._points[0])[:, ~self._varying]
        )
        reduced = np.ascontiguousarray(queries[:, self._varying])
        reduced_metric = metric.on(self._varying)
        limits = np.minimum(
            radii**metric.p * TOLERANCE_FACTOR - offsets,
            self._upper_bounds(reduced, reduced_metric, k, mask) * TOLERANCE_FACTOR,
        )
        valid = self._filled & mask[self._leaf_rows]
        candidates, n_candidates = [NO_MATCHES], 0
        for query_idx, leaves in self._tree.leaves_within(
            reduced, reduced_metric, limits
        ):
            groups = self._leaf_points.take(leaves, axis=0)
            dist_pow = _compute_group_distances(
                groups, reduced.take(query_idx, axis=0), reduced_metric
            )
            hits = np.flatnonzero(
                (dist_pow <= limits[query_idx, None]) & valid.take(leaves, axis=0)
            )
            pairs = hits // LEAF_ROWS
            rows = self._leaf_rows.take((leaves.take(pairs) - pairs) * LEAF_ROWS + hits)
            candidates.append(Matches(query_idx.take(pairs), rows, dist_pow.take(hits)))
            n_candidates += len(pairs)
            if n_candidates > MAX_CANDIDATES:
                candidates = [_prune_candidates(candidates, k)]
                n_candidates = 0
        query_idx, rows, _ = _prune_candidates(candidates, k)
        # Recompute over all dimensions so that equal distances from different cells tie exactly.
        distances = metric.powered(queries[query_idx] - self._points[rows]) ** (
            1 / metric.p
        )
        order = argsort_candidates(query_idx, distances, rows)
        sorted_idx = query_idx[order]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(sorted_idx, sorted_idx) < k
        ]
        return Matches(query_idx[top_k], rows[top_k], distances[top_k])

    def _upper_bounds(
        self, queries: np.ndarray, metric: Metric, k: int, mask: np.ndarray
    ) -> np.ndarray:
        """Bound each query's k-th smallest ``distance ** p`` from eligible points near its leaf."""
        tree = self._tree
        positions = np.flatnonzero(mask[tree.order])
        if len(positions) < k:
            return np.full(len(queries), np.inf)
        width = min(max(INITIAL_SEARCH_ROWS, k), len(positions))
        leaves = tree.leaf_of(queries)
        midpoints = np.searchsorted(
            positions, (tree.start[leaves] + tree.end[leaves]) // 2
        )
        starts = np.clip(midpoints - width // 2, 0, len(positions) - width)
        ordered = np.ascontiguousarray(
            self._reduced.take(tree.order[positions], axis=0).T
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            ordered, width, axis=1
        ).transpose(1, 0, 2)
        return np.partition(
            _compute_group_distances(windows[starts], queries, metric), k - 1, axis=1
        )[:, k - 1]


def argsort_candidates(
    query_idx: np.ndarray, distances: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the indices that sort candidates by query, then distance, then row."""
    # A lossy composite key sorts nearly all candidates. Only its ties need the three exact keys.
    keys = query_idx + distances / (2 * distances.max(initial=0) + 1)
    order = (
        keys.argsort()
        if np.isfinite(keys).all()
        else np.lexsort((rows, distances, query_idx))
    )
    is_duplicate = np.diff(keys.take(order), prepend=-1, append=-1) == 0
    tie_positions = np.flatnonzero(is_duplicate[1:] | is_duplicate[:-1])
    tied = order[tie_positions]
    order[tie_positions] = tied[
        np.lexsort((rows[tied], distances[tied], query_idx[tied]))
    ]
    return order


def _compute_group_distances(
    groups: np.ndarray, queries: np.ndarray, metric: Metric
) -> np.ndarray:
    """Return ``distance ** p`` from each query to its group of points. Overwrites ``groups``."""
    groups -= queries[:, :, None]
    if metric.p % 2:
        np.abs(groups, out=groups)
    if metric.p > 1:
        groups **= metric.p
    return np.einsum("d,qdr->qr", metric.weights**metric.p, groups)


def _prune_candidates(candidates: list[Matches], k: int) -> Matches:
    """Keep the ``k`` nearest candidates per query, plus any within tolerance of the k-th."""
    query_idx, rows, dist_pow = map(np.concatenate, zip(*candidates))
    # Sorting on one composite (query, distance) key is much faster than sorting on two keys.
    keys = query_idx + 0.5 * dist_pow / (1 + dist_pow)
    counts = np.bincount(query_idx)
    cutoffs = np.sort(keys)[
        (counts.cumsum() - counts + np.minimum(counts, k) - 1)[query_idx]
    ]
    mask = keys <= cutoffs + 1e-11 + (cutoffs - query_idx) * (TOLERANCE_FACTOR - 1)
    return Matches(query_idx[mask], rows[mask], dist_pow[mask])
