"""Grid search cross-validation for trees and forests that grows each distinct tree only once.

A shallower tree, or one with a larger ``min_split``, is a pruned version of a deeper one, and a
smaller forest is a prefix of a larger one. Binning is rank-based, so feature scaling has no effect.
Drop-first encoding only affects subtrees rooted at a split on a dropped indicator, so only those
subtrees are regrown.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripmill.models.arrays import pack_runs, unpack_runs
from tripmill.models.base import FoldErrors, Params
from tripmill.models.moments import Moments
from tripmill.models.recipes import RECIPES, Encoding
from tripmill.models.training_set import TrainingSet
from tripmill.models.trees.blocks import (
    BRANCH_ROWS,
    Blocks,
    TreeSpec,
    learn_edges,
    pack_blocks,
)
from tripmill.models.trees.branches import Branch, grow_trees
from tripmill.models.trees.forest import ForestParams
from tripmill.models.trees.nodes import Tree
from tripmill.runtime import run_in_parallel


def forest_fold_errors(
    training: TrainingSet,
    grid: Sequence[Params],
    bootstrap: bool = True,
    branch_rows: int = BRANCH_ROWS,
) -> FoldErrors:
    """Cross-validate every recipe and grid point, fitting each fold's bins on the other folds."""
    shapes = [ForestParams(**params) for params in grid]
    folds = range(training.n_folds)
    subsets = training.folds
    (*fold_edges, training.bin_edges), (*fold_moments, overall_moments) = (
        run_in_parallel(
            training.spark,
            partial(learn_edges, training, subsets),
            partial(training.moments, subsets),
        )
    )
    encodings = overall_moments.encodings()
    blocks = pack_blocks(training, encodings, fold_edges, training.fold, branch_rows)
    first_categories = [
        _get_first_categories(encodings, moments) for moments in fold_moments
    ]
    deepest = max(shapes, key=lambda params: params.depth_limit)
    seed = training.seed if bootstrap else None

    def build_tree_specs(fold: int, no_indicator: Sequence[int]) -> list[TreeSpec]:
        return [
            TreeSpec(
                tree_no,
                replace(deepest, min_leaf=min_leaf).limits(no_indicator),
                seed,
                fold,
            )
            for min_leaf in sorted({params.min_leaf for params in shapes})
            for tree_no in range(max(params.n_trees for params in shapes))
        ]

    full_specs = [
        spec for fold in folds for spec in build_tree_specs(fold, [0] * len(encodings))
    ]
    errors = _compute_held_out_errors(blocks, full_specs, first_categories, shapes)
    # A task cannot replace a split in the tree top, so affected folds are regrown from the root.
    refit_folds = [fold for fold in folds if np.isnan(errors[fold]).any()]
    if refit_folds:
        drop_first_specs = [
            spec
            for fold in refit_folds
            for spec in build_tree_specs(fold, first_categories[fold])
        ]
        for fold, refit_errors in _compute_held_out_errors(
            blocks, drop_first_specs, first_categories, shapes
        ).items():
            errors[fold][1] = refit_errors[1]
    return {
        (recipe, grid_idx): [
            errors[fold][int(steps.drop_first), grid_idx].item() for fold in folds
        ]
        for recipe, steps in RECIPES.items()
        for grid_idx in range(len(shapes))
    }


def _get_first_categories(encodings: Sequence[Encoding], moments: Moments) -> list[int]:
    """Return the code in ``encodings`` of each feature's smallest category seen in ``moments``."""
    pairs = zip(encodings, moments.encodings(), strict=True)
    return [
        overall.categories.index(subset.categories[0]) + 1 for overall, subset in pairs
    ]


def _grow_without_indicators(
    tree: Tree, branch: Branch, tree_idx: int, no_indicator: Sequence[int]
) -> Tree | None:
    """Regrow subtrees that split on a dropped indicator. Return ``None`` if the tree top does."""

    def dropped_split_mask(nodes: Tree) -> np.ndarray:
        mask = np.zeros(len(nodes.value), dtype=bool)
        for feature, category in enumerate(no_indicator, branch.bundle.grid.n_numeric):
            mask |= (nodes.feature == feature) & (nodes.up_to == category)
        return mask

    if dropped_split_mask(branch.bundle.crowns[tree_idx]).any():
        return None
    subtree_roots = tree.topmost(dropped_split_mask(tree))
    if not len(subtree_roots):
        return tree
    constraints = branch.bundle.seedlings[tree_idx].limits._replace(
        no_indicator=no_indicator
    )
    return tree.graft(
        subtree_roots, branch.grow_below(tree, subtree_roots, tree_idx, constraints)
    )


def _build_vote_dtype(shapes: Sequence[ForestParams]) -> np.dtype:
    """Build the dtype for a held-out row and its partial predictions.

    Each grid point has two predictions: one with all indicators and one with drop-first encoding.
    """
    votes_field = ("votes", "f8", (2, len(shapes)))
    return np.dtype([("place", "i4"), ("label", "f8"), ("copies", "i8"), votes_field])


def _votes(
    branch: Branch, firsts: Sequence[Sequence[int]], shapes: Sequence[ForestParams]
) -> pa.Table:
    """Return a branch's held-out rows by block, with predictions pre-aggregated over its trees."""
    bundle = branch.bundle
    fold = branch.bundle.seedlings[0].held_out
    held_out = branch.rows.compress(branch.rows["place"] >= 0)
    bins = held_out["bins"].copy()
    votes = np.zeros((2, len(shapes), len(held_out)))
    for tree_idx, (spec, tree_top) in enumerate(zip(bundle.seedlings, bundle.crowns)):
        row_idx = np.flatnonzero(held_out["weights"][:, tree_idx] > 0)
        if not len(row_idx):
            continue
        subtrees = branch.grow(tree_idx)
        full_tree = (
            tree_top.graft(tree_top.open_nodes(branch.number), subtrees)
            if subtrees
            else tree_top
        )
        variants = (
            full_tree,
            _grow_without_indicators(full_tree, branch, tree_idx, firsts[fold]),
        )
        predictions = {}
        for (variant_idx, tree), (grid_idx, params) in product(
            enumerate(variants), enumerate(shapes)
        ):
            if (
                params.min_leaf == spec.limits.min_leaf
                and spec.tree_no < params.n_trees
            ):
                cache_key = (tree is full_tree, params.max_depth, params.min_split)
                if cache_key not in predictions:
                    predictions[cache_key] = (
                        tree.value[params.ends(tree, bins[row_idx])] if tree else np.nan
                    )
                votes[variant_idx, grid_idx, row_idx] += (
                    predictions[cache_key] / params.n_trees
                )
    records = np.empty(len(held_out), _build_vote_dtype(shapes))
    records["votes"] = votes.transpose(2, 0, 1)
    for name in ("place", "label", "copies"):
        records[name] = held_out[name]
    block_ids, counts = np.unique(held_out["block_no"], return_counts=True)
    keys = {"fold": np.full_like(block_ids, fold), "block_no": block_ids}
    return pa.table(keys | {"packed": pack_runs(records, counts)})


def _compute_held_out_errors(
    blocks: Blocks,
    tree_specs: Sequence[TreeSpec],
    firsts: Sequence[Sequence[int]],
    shapes: Sequence[ForestParams],
) -> dict[int, np.ndarray]:
    """Compute the MAE per fold and grid point, with all indicators and with drop-first encoding.

    Held-out rows are scored in the task that grows their branch, so no tree is ever stored.
    """
    vote_dtype = _build_vote_dtype(shapes)

    def sum_block_errors(key: tuple, partial_votes: pa.Table) -> pa.Table:
        records = unpack_runs(partial_votes["packed"], vote_dtype)
        records = records[records["place"].argsort()]
        _, starts = np.unique(records["place"], return_index=True)
        predictions = np.add.reduceat(
            records["votes"].reshape(len(records), -1), starts
        )
        row_counts = records["copies"][starts]
        abs_error_sums = row_counts @ np.abs(
            predictions - records["label"][starts, None]
        )
        return pa.table(
            {"fold": [key[0]], "n_rows": [row_counts.sum()], "misses": [abs_error_sums]}
        )

    score_branch = partial(_votes, firsts=firsts, shapes=shapes)
    mae_df = (
        grow_trees(
            blocks, tree_specs, score_branch, "fold int, block_no int, packed binary"
        )
        .groupBy("fold", "block_no")
        .applyInArrow(sum_block_errors, "fold int, n_rows long, misses array<double>")
        .select("fold", "n_rows", F.posexplode("misses"))
        .groupBy("fold", "pos")
        .agg(F.sum("col") / F.sum("n_rows"))
    )
    errors = {spec.held_out: np.empty((2, len(shapes))) for spec in tree_specs}
    for fold, flat_idx, mae in mae_df.collect():
        errors[fold].flat[flat_idx] = mae
    return errors
