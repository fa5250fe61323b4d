"""Forest training and prediction. A decision tree is a one-tree forest without bootstrapping."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce
from itertools import batched
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.models.arrays import pack_runs, unpack_runs
from tripmill.models.recipes import Recipe, point_sql
from tripmill.models.training_set import TrainingSet
from tripmill.models.trees.blocks import (
    BRANCH_ROWS,
    Edges,
    TreeSpec,
    bin_points,
    build_histogram_grid,
    learn_edges,
    pack_blocks,
)
from tripmill.models.trees.branches import (
    CROWN_NODES_AT_ONCE,
    Branch,
    TreeGroup,
    grow_trees,
)
from tripmill.models.trees.nodes import (
    TREE_TOP,
    PAGES_SCHEMA,
    TreeConstraints,
    Tree,
    deserialize_trees,
)
from tripmill.operators.joins import salt_hot_keys
from tripmill.runtime import checkpointed, run_in_parallel, ensure_min_parallelism
from tripmill.sources.files import Folder

# Effective depth limit when max_depth is 0 (unlimited).
UNLIMITED_DEPTH = 30
# Forests up to this many nodes are broadcast; for larger ones, rows are shuffled to the branches.
BROADCAST_NODES = 1 << 19
# Fixed-point scale for summing per-tree predictions (votes) across tasks.
VOTE_UNITS = 1 << 40
# Maximum numbers of trees and Arrow batches whose votes a task sums at a time.
TREES_PER_VOTE, BATCHES_PER_PACK = 128, 4

_VOTE_DTYPE = np.dtype([("place", "i4"), ("units", "f8")])


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters. ``min_split`` is the minimum weight required to split a node."""

    n_trees: int = 1
    max_depth: int = 0
    min_split: int = 2
    min_leaf: int = 1

    @property
    def depth_limit(self) -> int:
        return self.max_depth or UNLIMITED_DEPTH

    def limits(self, no_indicator: Sequence[int]) -> TreeConstraints:
        return TreeConstraints(self.depth_limit, self.min_leaf, no_indicator)

    def ends(
        self, tree: Tree, points: np.ndarray, roots: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each point's leaf in the tree pruned to ``depth_limit`` and ``min_split``."""
        is_terminal = (tree.depth >= self.depth_limit) | (tree.weight < self.min_split)
        return tree.descend(points, is_terminal, roots)


@dataclass(frozen=True)
class ForestModel:
    """A fitted recipe, bin edges and node table. The table scales with the data, so it stays distributed."""

    kind: ClassVar[str] = "forest"
    recipe: Recipe
    edges: Edges
    shape: ForestParams
    pages: DataFrame
    n_nodes: int

    @classmethod
    def load(cls, folder: Folder) -> "ForestModel":
        metadata = folder.read_json("model")
        recipe = Recipe.from_dict(metadata["recipe"])
        params = ForestParams(**metadata["shape"])
        pages_df = folder.spark.read.schema(PAGES_SCHEMA).parquet(
            (folder / "pages").path
        )
        return cls(recipe, metadata["edges"], params, pages_df, metadata["n_nodes"])

    def save(self, folder: Folder) -> None:
        self.pages.write.parquet((folder / "pages").path)
        metadata = {
            "recipe": asdict(self.recipe),
            "edges": self.edges,
            "shape": asdict(self.shape),
        }
        folder.write_json(
            "model", {"kind": self.kind, **metadata, "n_nodes": self.n_nodes}
        )

    @property
    def feature_names(self) -> list[str]:
        return self.recipe.feature_names

    @cached_property
    def trees(self) -> list[Tree]:
        """The fully assembled trees, collected to the driver. Only available for small forests."""
        if self.n_nodes > BROADCAST_NODES:
            raise ValueError(
                f"a forest of {self.n_nodes} nodes is too large to collect"
            )
        parts = deserialize_trees(self.pages.toArrow())
        trees = {
            tree_no: part
            for (tree_no, branch), part in parts.items()
            if branch == TREE_TOP
        }
        for (tree_no, branch), part in parts.items():
            if branch != TREE_TOP:
                nodes = parts[tree_no, TREE_TOP].open_nodes(branch)
                trees[tree_no] = trees[tree_no].graft(nodes, part)
        return list(trees.values())

    @property
    def _point(self) -> Column:
        return F.expr(point_sql(self.recipe.scalings, self.recipe.encodings))

    def predict(
        self, df: DataFrame, broadcast_nodes: int = BROADCAST_NODES
    ) -> DataFrame:
        if self.n_nodes > broadcast_nodes:
            return df.join(self._predict_at_branches(df), "row_id")
        trees = self.trees
        edges = self.edges
        params = self.shape

        @F.arrow_udf("double")
        def predict_mean(points: pa.Array) -> pa.Array:
            bins = bin_points(points, edges)
            total = sum(tree.value[params.ends(tree, bins)] for tree in trees)
            return pa.array(total / len(trees))

        return df.withColumn("prediction", predict_mean(self._point))

    def with_leaves(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``leaf`` (path from the root) columns. Requires a single tree."""
        [tree], edges, params = self.trees, self.edges, self.shape
        outcomes = pa.StructArray.from_arrays(
            [tree.paths(), tree.value], ["leaf", "prediction"]
        )

        @F.arrow_udf("leaf string, prediction double")
        def predict_leaf(points: pa.Array) -> pa.Array:
            return outcomes.take(params.ends(tree, bin_points(points, edges)))

        scored_df = df.withColumn("_outcome", predict_leaf(self._point))
        return scored_df.select(*df.columns, "_outcome.*")

    @property
    def _bins(self) -> tuple:
        """The structured dtype field for a row's bin indices."""
        grid = build_histogram_grid(len(self.recipe.scalings), self.recipe.encodings)
        return "bins", grid.bin_type, (grid.n_inputs,)

    def _predict_at_branches(self, df: DataFrame) -> DataFrame:
        """Average the predictions of all trees, collecting tree tops in batches of bounded size."""
        edges = self.edges
        layout = np.dtype([("row_id", "i8"), self._bins])

        def pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in map(
                pa.Table.from_batches, batched(filter(len, batches), BATCHES_PER_PACK)
            ):
                records = np.rec.fromarrays(
                    [chunk["row_id"], bin_points(chunk["point"], edges)], layout
                )
                yield pa.record_batch({"points": [records.tobytes()]})

        points_df = ensure_min_parallelism(
            checkpointed(df.select("row_id", self._point.alias("point")))
        )
        packs_df = points_df.mapInArrow(pack_points, "points binary")
        packs_df = checkpointed(
            packs_df.withColumn("pack_no", F.monotonically_increasing_id())
        )
        n_top_nodes = (
            self.pages.filter(F.col("branch") == TREE_TOP)
            .agg(F.sum("n_nodes"))
            .first()[0]
        )
        trees_per_batch = max(
            self.shape.n_trees * CROWN_NODES_AT_ONCE // n_top_nodes, 1
        )
        partial_sums = (
            checkpointed(
                self._votes(
                    packs_df,
                    layout,
                    self.pages.filter(F.col("tree_no").isin(*tree_nos)),
                )
            )
            for tree_nos in batched(
                range(self.shape.n_trees), min(trees_per_batch, TREES_PER_VOTE)
            )
        )
        mean = F.sum("votes") / self.shape.n_trees / VOTE_UNITS
        return (
            reduce(DataFrame.union, partial_sums)
            .groupBy("row_id")
            .agg(mean.alias("prediction"))
        )

    def _votes(
        self, packs_df: DataFrame, layout: np.dtype, pages_df: DataFrame
    ) -> DataFrame:
        """Route every row through each tree top, then shuffle it to its branch for scoring.

        Votes are shuffled back by ``pack_no`` and summed by ``place``, the row's index in its pack.
        """
        tops = deserialize_trees(pages_df.filter(F.col("branch") == TREE_TOP).toArrow())
        params = self.shape
        routed_dtype = np.dtype([("place", "i4"), ("root", "i4"), self._bins])

        def score_branch(
            key: tuple, routed: pa.Table, branch_pages: pa.Table
        ) -> pa.Table:
            rows = unpack_runs(routed["visitors"], routed_dtype)
            # If there is no subtree, ``root`` is a tree-top node and its value is the prediction.
            tree = tops[key[0].as_py(), TREE_TOP]
            leaves = rows["root"]
            for tree in deserialize_trees(branch_pages).values():
                leaves = params.ends(tree, rows["bins"], leaves)
            votes = np.empty(len(rows), _VOTE_DTYPE)
            # Integer sums are order-independent, so identical inputs get identical predictions.
            votes["units"] = np.rint(tree.value[leaves] * VOTE_UNITS)
            votes["place"] = rows["place"]
            packed = pack_runs(votes, routed["n_visitors"].to_numpy())
            return pa.table({"pack_no": routed["pack_no"], "votes": packed})

        def sum_votes(pack: pa.Table, pack_votes: pa.Table) -> pa.Table:
            row_ids = unpack_runs(pack["points"], layout)["row_id"].copy()
            votes = unpack_runs(pack_votes["votes"], _VOTE_DTYPE)
            return pa.table(
                {
                    "row_id": row_ids,
                    "votes": np.bincount(votes["place"], votes["units"]),
                }
            )

        routed_df = packs_df.mapInArrow(
            partial(
                _route_to_branches,
                crowns=tops,
                shape=params,
                layout=layout,
                visitor=routed_dtype,
            ),
            "tree_no long, branch long, pack_no long, n_visitors long, visitors binary",
        )
        join_keys = ["tree_no", "branch"]
        branches_df = pages_df.filter(F.col("branch") != TREE_TOP)
        routed_df, branches_df = salt_hot_keys(
            routed_df, branches_df, join_keys, "pack_no", weight="n_visitors"
        )
        votes_df = (
            routed_df.groupBy(*join_keys, "salt")
            .cogroup(branches_df.groupBy(*join_keys, "salt"))
            .applyInArrow(score_branch, "pack_no long, votes binary")
        )
        # Both sides derive from packs_df, so assign new column IDs to avoid an ambiguous self-join.
        by_pack = (
            packs_df.toDF(*packs_df.columns)
            .groupBy("pack_no")
            .cogroup(votes_df.groupBy("pack_no"))
        )
        return by_pack.applyInArrow(sum_votes, "row_id long, votes double")


def _route_to_branches(
    batches: Iterator[pa.RecordBatch],
    crowns: Mapping[tuple[int, int], Tree],
    shape: ForestParams,
    layout: np.dtype,
    visitor: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """For each pack and tree, yield the rows grouped by branch and tagged with their subtree root."""
    for pack in (pack for batch in batches for pack in batch.to_pylist()):
        bins = np.frombuffer(pack["points"], layout)["bins"].copy()
        rows = np.empty(len(bins), visitor)
        rows["place"], rows["bins"] = np.arange(len(bins)), bins
        for (tree_no, _), top in crowns.items():
            branches, branch_indices, sizes = np.unique(
                top.branches.astype(np.int64), return_inverse=True, return_counts=True
            )
            roots = (
                branch_indices.argsort(kind="stable").argsort()
                - (sizes.cumsum() - sizes)[branch_indices]
            )
            leaves = shape.ends(top, bins)
            rows["root"] = np.where(
                top.branches < 0, np.arange(len(roots)), roots
            ).take(leaves)
            row_branches = branch_indices.astype(
                np.min_scalar_type(len(branches))
            ).take(leaves)
            counts = np.bincount(row_branches, minlength=len(branches))
            branches = branches[counts > 0]
            counts = counts[counts > 0]
            yield pa.record_batch(
                {
                    "tree_no": np.full_like(branches, tree_no),
                    "branch": branches,
                    "pack_no": np.full_like(branches, pack["pack_no"]),
                    "n_visitors": counts,
                    "visitors": pack_runs(
                        rows.take(row_branches.argsort(kind="stable")), counts
                    ),
                }
            )


def fit_forest(
    training: TrainingSet,
    recipe: str,
    bootstrap: bool = True,
    branch_rows: int = BRANCH_ROWS,
    **params: int,
) -> ForestModel:
    """Fit a forest with the given ``ForestParams``, considering every feature at each split."""
    find_edges = partial(training.shared, "edges", partial(learn_edges, training))
    overall_stats, [edges] = run_in_parallel(
        training.spark, lambda: training.whole, find_edges
    )
    fitted_recipe = overall_stats.recipe(recipe)
    forest_params = ForestParams(**params)
    limits = forest_params.limits([0] * len(fitted_recipe.encodings))
    seed = training.seed if bootstrap else None
    specs = [
        TreeSpec(tree_no, limits, seed) for tree_no in range(forest_params.n_trees)
    ]
    build_blocks = partial(
        pack_blocks, training, fitted_recipe.encodings, [edges], "0", branch_rows
    )
    blocks = training.shared(("blocks", recipe, branch_rows), build_blocks)
    pages_df = checkpointed(
        grow_trees(blocks, specs, _serialize_branch, PAGES_SCHEMA, _serialize_tree_tops)
    )
    return ForestModel(
        fitted_recipe,
        edges,
        forest_params,
        pages_df,
        pages_df.agg(F.sum("n_nodes")).first()[0],
    )


def _serialize_tree_tops(bundle: TreeGroup) -> pa.Table:
    pairs = zip(bundle.seedlings, bundle.crowns, strict=True)
    return pa.concat_tables(top.as_pages(spec.tree_no, TREE_TOP) for spec, top in pairs)


def _serialize_branch(branch: Branch) -> pa.Table:
    return pa.concat_tables(
        subtrees.as_pages(spec.tree_no, branch.number)
        for tree_idx, spec in enumerate(branch.bundle.seedlings)
        if (subtrees := branch.grow(tree_idx))
    )
