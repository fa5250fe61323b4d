"""Language-independent DOM node features, vectorized over a batch of pages."""

from collections.abc import Callable, Iterable

import numpy as np

from tripmill.llm.extraction.dom import FLAGS, Page
from tripmill.llm.texts import lengths_to_offsets


def _flag_mask(names: str) -> int:
    return sum(FLAGS[name] for name in names.split())


_BOILERPLATE_MASK = _flag_mask(
    "furniture menu sidebar advert notice signup comments byline colophon hidden"
)
_ANCESTOR_MASKS = [
    _BOILERPLATE_MASK,
    *map(
        _flag_mask,
        ("furniture", "comments", "advert", "header masthead", "form control"),
    ),
    *map(_flag_mask, ("article", "main", "content", "list", "table", "box")),
]
_DESCENDANT_MASKS = [
    _BOILERPLATE_MASK,
    *map(_flag_mask, ("article", "main", "content", "title", "heading", "control")),
]


class DomForest:
    """The DOM trees of several pages, flattened into shared arrays. A root is its own parent."""

    def __init__(self, html_docs: Iterable[str]):
        pages = [Page(html) for html in html_docs]
        self.nodes = [node for page in pages for node in page.nodes]
        self.offsets = lengths_to_offsets([len(page.nodes) for page in pages])
        self.page = np.repeat(np.arange(len(pages)), np.diff(self.offsets))
        self.root = self.offsets[self.page]
        signature_ids = {}
        parent, self.depth, self.flags, self.chars, self.link_chars, self.signature = (
            np.array(
                [
                    (n.parent, n.depth, n.flags, len(n.text), n.link_chars)
                    + (signature_ids.setdefault(n.signature, len(signature_ids)),)
                    for n in self.nodes
                ]
            ).T
        )
        self.parent = parent + self.root
        self.share_of_title = np.array(
            [
                len(n.text) / (len(p.title) + 1) * (n.text in p.title)
                for p in pages
                for n in p.nodes
            ]
        )
        depth_order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(depth_order, np.cumsum(np.bincount(self.depth))[:-1])[1:]

    def upward(self, values: np.ndarray, merge: np.ufunc = np.add) -> np.ndarray:
        """Aggregate bottom-up, merging each node's value with those of all its descendants."""
        values = values.copy()
        for level in reversed(self.levels):
            merge.at(values, self.parent[level], values[level])
        return values

    def downward(self, values: np.ndarray, merge: Callable) -> np.ndarray:
        """Propagate top-down, merging each node's value with those of all its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = merge(values[self.parent[level]], values[level])
        return values

    def labels(self) -> np.ndarray:
        """Return a mask of the nodes whose subtree contains text labelled as main content."""
        return self.upward(
            np.array([node.is_main for node in self.nodes]), np.logical_or
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
        non_link_chars = np.maximum(self.chars - self.link_chars, 0)
        inherited_flags = self.downward(self.flags, np.bitwise_or)
        subtree_flags = self.upward(self.flags, np.bitwise_or)
        headline_path, has_headline = self._path_to_headline(inherited_flags)
        # A class like "with-sidebar" does not imply boilerplate if the element has the headline.
        is_boilerplate = (
            self.downward(self.flags * ~headline_path, np.bitwise_or)
            & _BOILERPLATE_MASK
            > 0
        )
        content_scores = np.bincount(
            self.parent,
            non_link_chars * np.where(is_boilerplate, 0.01, 1),
            len(non_link_chars),
        )
        content_path = self._path_to_best(content_scores)
        anchor_path = np.where(has_headline, headline_path, content_path)
        off_path_flags = self.downward(self.flags * ~anchor_path, np.bitwise_or)

        node_ids = np.arange(len(non_link_chars))
        # Find each node's outermost enclosing element that does not also contain the anchor node.
        branch_roots = self.downward(
            np.where(anchor_path, len(non_link_chars), node_ids), np.minimum
        )
        subtree_features = self._shape(non_link_chars)
        return np.array(
            [
                *subtree_features,
                *subtree_features[:, self.parent],
                *subtree_features[:, np.minimum(branch_roots, node_ids)],
                *(self.flags & flag > 0 for flag in FLAGS.values()),
                *(
                    flags & mask > 0
                    for flags in (inherited_flags, off_path_flags)
                    for mask in _ANCESTOR_MASKS
                ),
                *(subtree_flags & mask > 0 for mask in _DESCENDANT_MASKS),
                *(
                    subtree_flags[self.root] & _flag_mask(name) > 0
                    for name in ("article", "main", "content")
                ),
                *self._relation(anchor_path),
                *self._relation(content_path),
                *(has_headline, self.share_of_title, self.depth, self.chars),
                self.upward(non_link_chars * (off_path_flags & _BOILERPLATE_MASK == 0)),
            ],
            np.float32,
        )

    def _shape(self, non_link_chars: np.ndarray) -> np.ndarray:
        """Compute size, text density and sibling comparison features for each subtree."""
        text_len = self.upward(non_link_chars)
        n_blocks = self.upward((self.chars > 0).astype(np.int64))
        n_nodes = self.upward(np.ones_like(non_link_chars))
        has_text = n_blocks > 0
        is_text_child = has_text & (self.depth > 0)
        n_siblings = np.bincount(self.parent, is_text_child, len(non_link_chars))[
            self.parent
        ]
        max_child_len = np.zeros_like(text_len)
        np.maximum.at(max_child_len, self.parent, text_len * is_text_child)
        _, group_ids = np.unique(
            self.parent << 32 | self.signature, return_inverse=True
        )
        n_same_signature = np.bincount(group_ids, is_text_child)[group_ids]
        char_offsets = np.cumsum(non_link_chars) - non_link_chars
        return np.array(
            [
                *(
                    text_len,
                    n_blocks,
                    text_len / n_nodes,
                    text_len / np.maximum(n_blocks, 1),
                ),
                1 - text_len / np.maximum(self.upward(self.chars), 1),
                self.upward(self.depth, np.maximum) - self.depth,
                self.upward(np.where(self.chars > 0, self.chars, 1 << 30), np.minimum),
                text_len / np.maximum(text_len[self.root], 1),
                text_len / np.maximum(max_child_len[self.parent], 1),
                *(
                    n_siblings,
                    n_same_signature,
                    n_same_signature / np.maximum(n_siblings, 1),
                ),
                (char_offsets - char_offsets[self.parent])
                / np.maximum(text_len[self.parent], 1),
                1
                - (char_offsets - char_offsets[self.root] + text_len)
                / np.maximum(text_len[self.root], 1),
            ],
            np.float32,
        )

    def _path_to_headline(
        self, inherited_flags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the best headline with its ancestors, and nodes whose page has one."""
        is_heading = self.flags & _flag_mask("title heading headline") > 0
        scores = (self.chars > 0) * (
            3 * np.sqrt(self.share_of_title)
            + 2 * (self.flags & FLAGS["title"] > 0)
            + is_heading
            * (1 + 1.5 * (inherited_flags & _flag_mask("article main content") > 0))
            - 1.5 * (self.flags & FLAGS["link"] > 0)
            - 1.0 * (inherited_flags & _BOILERPLATE_MASK > 0)
        )
        has_headline = np.maximum.reduceat(scores, self.offsets[:-1])[self.page] > 2.5
        return self._path_to_best(scores) & has_headline, has_headline

    def _path_to_best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's top-scoring node (the first if tied) and its ancestors."""
        is_best = np.zeros(len(scores), bool)
        is_best[np.lexsort((-scores, self.page))[self.offsets[:-1]]] = True
        return self.upward(is_best, np.logical_or)

    def _relation(self, path: np.ndarray) -> list[np.ndarray]:
        """Compute each node's distance to the target node at the end of ``path``.

        Returns the steps up to their lowest common ancestor, the steps from there down to the
        target, and the signed offset in text blocks.
        """
        target = np.maximum.reduceat(path * np.arange(len(path)), self.offsets[:-1])[
            self.page
        ]
        lca_depth = self.downward(path * self.depth, np.maximum)
        n_blocks = np.cumsum(self.chars > 0)
        return [
            self.depth - lca_depth,
            self.depth[target] - lca_depth,
            n_blocks - n_blocks[target],
        ]
