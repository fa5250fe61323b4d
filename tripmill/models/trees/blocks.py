"""Block storage for tree training rows, and per-tree bootstrap sampling."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.models.arrays import to_matrix
from tripmill.models.recipes import Encoding, Scaling, point_sql
from tripmill.models.training_set import TrainingSet
from tripmill.models.trees.nodes import TreeConstraints, Tree
from tripmill.models.trees.splitting import HistogramGrid
from tripmill.operators.quantiles import find_values_at_ranks
from tripmill.operators.subsets import ALL_ROWS, Subsets
from tripmill.runtime import checkpointed

BINS = 256
# Maximum distinct rows in a subtree grown by a single task. Also capped at half of all rows.
BRANCH_ROWS = 1 << 18
BLOCK_ROWS = 1 << 13
BLOCKS_PER_TASK = 32
NO_FOLD = -1
# Up to this many split conditions, intersecting bitmaps is faster than per-row tree traversal.
MAX_SET_TESTS = 1 << 10

# For each numeric feature, the inclusive upper bound of every bin except the last.
Edges = Sequence[Sequence[float]]


def learn_edges(training: TrainingSet, subsets: Subsets = ALL_ROWS) -> list[Edges]:
    """Compute equal-frequency bin edges for each subset."""
    if subsets == ALL_ROWS and training.bin_edges:
        return [training.bin_edges]
    numeric = training.inputs.numeric

    def get_ranks(size: int) -> list[int]:
        return [size * edge // BINS for edge in range(1, BINS)]

    quantiles = find_values_at_ranks(
        training.rows, numeric, get_ranks, subsets, training.likely_brackets
    )
    return [
        [sorted(set(by_column[name].values.values())) for name in numeric]
        for by_column in quantiles
    ]


def bin_points(points: pa.Array | pa.ChunkedArray, edges: Edges) -> np.ndarray:
    """Convert a ``point_sql`` column to a matrix of bin indices. Category codes are used as is."""
    columns = to_matrix(points).T
    return np.array(
        [*map(np.searchsorted, edges, columns), *columns[len(edges) :]], "i4"
    ).T.copy()


def build_histogram_grid(
    n_numeric: int, encodings: Sequence[Encoding]
) -> HistogramGrid:
    n_bins = max([BINS, *(len(encoding.categories) + 1 for encoding in encodings)])
    return HistogramGrid(n_numeric, n_numeric + len(encodings), n_bins)


@dataclass(frozen=True)
class Blocks:
    """A ``table`` of ``block_no`` and ``packed`` rows that tasks can read without deserializing.

    Rows are deduplicated and counted in ``copies``, so repeated trips cannot cause data skew.
    """

    training: TrainingSet
    grid: HistogramGrid
    table: DataFrame
    layout: np.dtype
    branch_rows: int


def pack_blocks(
    training: TrainingSet,
    encodings: Sequence[Encoding],
    binnings: Sequence[Edges],
    fold: str,
    branch_rows: int,
) -> Blocks:
    """Hash-partition the distinct rows into blocks and bin them with each of ``binnings``."""
    scalings = [Scaling(name) for name in training.inputs.numeric]
    grid = build_histogram_grid(len(scalings), encodings)
    bins_field = ("bins", grid.bin_type, (len(binnings), grid.n_inputs))
    layout = np.dtype([bins_field, ("label", "f8"), ("copies", "i8"), ("fold", "i4")])

    def pack_block(key: tuple, distinct: pa.Table) -> pa.Table:
        distinct = distinct.sort_by("first_row_id")
        rows = np.empty(len(distinct), layout)
        rows["bins"] = np.stack(
            [bin_points(distinct["point"], edges) for edges in binnings], axis=1
        )
        for name in ("label", "copies", "fold"):
            rows[name] = distinct[name].to_numpy()
        return pa.table({"block_no": [key[1].as_py()], "packed": [rows.tobytes()]})

    n_blocks = math.ceil(training.size / BLOCK_ROWS)
    n_cores = training.spark.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_blocks / BLOCKS_PER_TASK), min(n_blocks, n_cores))
    blocks_df = (
        training.rows.groupBy(*training.inputs.columns, F.expr(f"{fold} AS fold"))
        .agg(F.expr("count(*) AS copies"), F.expr("min(row_id) AS first_row_id"))
        .selectExpr(
            f"{point_sql(scalings, encodings)} AS point",
            f"{training.inputs.label} AS label",
            "copies",
            "fold",
            "first_row_id",
            f"pmod(xxhash64(first_row_id), {n_blocks}) AS block_no",
        )
        .withColumn("task", F.expr(f"int(block_no % {n_tasks})"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "block_no")
        .applyInArrow(pack_block, "block_no long, packed binary")
    )
    # Cap branch_rows so that even a small or heavily duplicated training set is split at least once.
    blocks_df = checkpointed(blocks_df)
    n_distinct = blocks_df.agg(F.sum(F.length("packed"))).first()[0] // layout.itemsize
    return Blocks(
        training, grid, blocks_df, layout, max(min(branch_rows, n_distinct // 2), 1)
    )


def read_blocks(
    batches: Iterable[pa.RecordBatch], layout: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(block_no, rows)`` for each block in a partition of ``Blocks.table``."""
    for batch in batches:
        for block_no, packed in zip(batch["block_no"], batch["packed"], strict=True):
            yield block_no.as_py(), np.frombuffer(packed.as_buffer(), layout)


@dataclass(frozen=True)
class TreeSpec:
    """Training settings for tree ``tree_no`` of a forest, excluding fold ``held_out``.

    If ``seed`` is set, the tree is trained on a bootstrap sample.
    """

    tree_no: int
    limits: TreeConstraints
    seed: int | None
    held_out: int = NO_FOLD


class FoldBlocks:
    """A columnar view of blocks for the trees that exclude fold ``held_out``."""

    def __init__(self, blocks: Sequence[tuple[int, np.ndarray]], held_out: int):
        # Blocks have either one binning per held-out fold or a single binning.
        self.bins = np.concatenate(
            [rows["bins"][:, max(held_out, 0)] for _, rows in blocks]
        )
        self.labels = np.concatenate([rows["label"] for _, rows in blocks])
        self._urns, self._sets = [], {}
        for block_no, rows in blocks:
            copies = rows["copies"] * (rows["fold"] != held_out)
            # Sampling from one index per copy is faster, unless there are many duplicates.
            population = (
                np.arange(len(rows)).repeat(copies)
                if copies.sum() <= 4 * len(rows)
                else None
            )
            self._urns.append((block_no, copies, population))

    def weights(self, spec: TreeSpec) -> np.ndarray:
        """Return the number of times each row appears in a tree's sample.

        Blocks are random partitions of the rows, and each is resampled to its own size. Sampling
        depends only on the seed, tree and block, so it is deterministic across scans and retries.
        """
        return np.concatenate(
            [_draw_bootstrap_weights(spec, *block_args) for block_args in self._urns]
        )

    @cached_property
    def _columns(self) -> np.ndarray:
        return self.bins.T.copy()

    @cached_property
    def widths(self) -> np.ndarray:
        """The number of bins per feature, up to and including the highest non-empty bin."""
        return self._columns.max(axis=1).astype(np.int64) + 1

    def _above(self, feature: int, bin_no: int) -> np.ndarray:
        """Return a cached bitmap of the rows whose bin for ``feature`` exceeds ``bin_no``."""
        if (feature, bin_no) not in self._sets:
            if len(self._sets) > MAX_SET_TESTS:
                self._sets.popitem()
            self._sets[feature, bin_no] = np.packbits(self._columns[feature] > bin_no)
        return self._sets[feature, bin_no]

    def rows_in(self, tree: Tree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows reaching the given leaves, and of their leaves in ``nodes``."""
        leaf_indices = np.full(len(tree.value), -1)
        leaf_indices[nodes] = np.arange(len(nodes))
        is_ancestor = tree.over(leaf_indices >= 0)
        if not 0 < np.count_nonzero(is_ancestor) <= MAX_SET_TESTS:
            row_leaves = leaf_indices.take(tree.descend(self.bins, halt=~is_ancestor))
            return np.flatnonzero(row_leaves >= 0), row_leaves.compress(row_leaves >= 0)
        rows_by_leaf = [None] * len(nodes)
        stack = [(0, self._above(0, -1))]
        while stack:
            node, bitmap = stack.pop()
            if leaf_indices[node] >= 0:
                rows_by_leaf[leaf_indices[node]] = _find_set_bits(bitmap)
            elif is_ancestor[node]:
                feature, lower_bound, upper_bound = (
                    int(column[node]) for column in tree[:3]
                )
                right = bitmap & self._above(feature, lower_bound)
                if upper_bound < self.widths[feature]:
                    right &= ~self._above(feature, upper_bound)
                stack += [(tree.left[node], bitmap ^ right), (tree.right[node], right)]
        return np.concatenate(rows_by_leaf), np.arange(len(nodes)).repeat(
            list(map(len, rows_by_leaf))
        )


def _find_set_bits(bitmap: np.ndarray) -> np.ndarray:
    byte_indices = np.flatnonzero(bitmap != 0)
    bit_indices = np.flatnonzero(np.unpackbits(bitmap.take(byte_indices)).view(bool))
    return byte_indices.take(bit_indices >> 3) << 3 | bit_indices & 7


def _draw_bootstrap_weights(
    spec: TreeSpec, block_no: int, copies: np.ndarray, population: np.ndarray | None
) -> np.ndarray:
    size = copies.sum() if population is None else len(population)
    if spec.seed is None or not size:
        return copies
    rng = np.random.default_rng([spec.seed, spec.tree_no, block_no])
    if population is not None:
        return np.bincount(
            population.take(rng.integers(size, size=size)), minlength=len(copies)
        )
    weights = np.zeros_like(copies)
    weights[copies > 0] = rng.multinomial(size, copies[copies > 0] / size)
    return weights
