"""In-memory grouped prefix-filter join over the bounded number of sets in one task."""

import numpy as np
import pyarrow as pa

from tripmill.llm.jaccard.shingles import min_overlap
from tripmill.llm.texts import lengths_to_offsets, ranges, run_sums


class Tile:
    """Prefix index that groups sets by size and prefix, so candidates are filtered per group."""

    def __init__(self, sets: pa.Table, percent: int):
        shared = sets["shared"].combine_chunks()
        self.percent = percent
        self.sizes = sets["size"].to_numpy()
        self.lengths = shared.value_lengths().to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        distinct_shingles, self.shingles = np.unique(
            shared.flatten().to_numpy(), return_inverse=True
        )
        self.n_distinct = len(distinct_shingles)

        prefix_lengths = self.lengths - min_overlap(self.sizes, percent) + 1
        group_ids = {}
        self.groups = np.array(
            [
                group_ids.setdefault(
                    (size, self.shingles[start : start + n].tobytes()), len(group_ids)
                )
                for size, start, n in zip(self.sizes, self.starts, prefix_lengths)
            ]
        )
        _, representatives = np.unique(self.groups, return_index=True)
        positions = ranges(
            self.starts[representatives], prefix_lengths[representatives]
        )
        # One posting per group and prefix shingle, with the shingle count from that position on.
        self.posted_group = np.repeat(
            np.arange(len(representatives)), prefix_lengths[representatives]
        )
        self.posted_shingle = self.shingles[positions]
        self.posted_size = self.sizes[representatives][self.posted_group]
        self.posted_rest = (self.starts + self.lengths)[representatives][
            self.posted_group
        ] - positions
        self.partners: dict[int, np.ndarray] = {}

    def links(
        self, set_index: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlap sizes of the candidates similar to set ``set_index``."""
        group = self.groups[set_index]
        if group not in self.partners:
            self.partners[group] = self._partner_groups(group)
        candidates = np.flatnonzero(self.partners[group][self.groups] & candidate_mask)
        in_probe_set = np.zeros(self.n_distinct, bool)
        in_probe_set[
            self.shingles[self.starts[set_index] :][: self.lengths[set_index]]
        ] = True
        hits = in_probe_set[
            self.shingles[ranges(self.starts[candidates], self.lengths[candidates])]
        ]
        overlaps = run_sums(hits, lengths_to_offsets(self.lengths[candidates]))
        is_match = self._suffices(
            overlaps, self.sizes[set_index] + self.sizes[candidates]
        )
        return candidates[is_match], overlaps[is_match]

    def _partner_groups(self, group: int) -> np.ndarray:
        """Return a mask of the groups that pass the prefix and positional filters for ``group``."""
        in_group = self.posted_group == group
        suffix_lengths = np.zeros(self.n_distinct, np.int64)
        suffix_lengths[self.posted_shingle[in_group]] = self.posted_rest[in_group]
        max_overlap = np.minimum(suffix_lengths[self.posted_shingle], self.posted_rest)
        can_match = self._suffices(
            max_overlap, self.posted_size[in_group][0] + self.posted_size
        )
        return np.bincount(self.posted_group[can_match], minlength=len(self.groups)) > 0

    def _suffices(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)


def find_similar_pairs(sets: pa.Table, percent: int) -> pa.Table:
    """Return every similar pair of sets, smaller id first, with its Jaccard similarity."""
    sets = sets.sort_by("set_id")
    tile = Tile(sets, percent)
    ids = sets["set_id"].to_numpy()
    matches = [
        tile.links(set_index, ids > ids[set_index]) for set_index in range(len(ids))
    ]
    left = np.repeat(np.arange(len(ids)), [len(neighbors) for neighbors, _ in matches])
    right, overlaps = map(np.concatenate, zip(*matches))
    jaccard = overlaps / (tile.sizes[left] + tile.sizes[right] - overlaps)
    return pa.table({"left_id": ids[left], "right_id": ids[right], "jaccard": jaccard})


def merge_component_labels(sets: pa.Table, percent: int) -> pa.Table:
    """Map each ``label`` to the smallest label in its component, omitting unchanged labels.

    Sets with the same label are already connected, so they are not compared. Sets merged into the
    hub's component skip probing: any remaining match is found when the other set is probed.
    """
    tile = Tile(sets, percent)
    labels, label_indices, counts = np.unique(
        sets["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    roots = np.arange(len(labels))
    probe_order = np.lexsort((-tile.lengths / tile.sizes, -counts[label_indices]))
    hub = probe_order[0]
    unprobed = np.ones(len(label_indices), bool)
    for set_index in probe_order:
        root = roots[label_indices[set_index]]
        if set_index == hub or root != roots[label_indices[hub]]:
            unprobed[set_index] = False
            neighbors, _ = tile.links(
                set_index, unprobed & (roots[label_indices] != root)
            )
            if len(neighbors):
                merged_roots = np.append(roots[label_indices[neighbors]], root)
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    is_changed = labels[roots] != labels
    return pa.table({"node": labels[is_changed], "root": labels[roots][is_changed]})
