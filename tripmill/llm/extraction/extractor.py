"""Train the DOM node classifier and decode its scores to extract each page's main content."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.extraction.boosting import BoostedTrees
from tripmill.llm.extraction.features import DomForest
from tripmill.llm.texts import fill_null_texts, iter_text_blocks, with_text_columns

MAX_TRAINING_NODES = 100_000
PAGES_PER_BLOCK = 256


@dataclass(frozen=True)
class Extractor:
    """Main content extractor. ``trees`` predicts the log-odds that a node contains main content."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_nodes: int = MAX_TRAINING_NODES
    ) -> "Extractor":
        """Train on pages whose ``html`` marks the main content with ``data-main="1"``.

        Features are computed in Spark for all nodes, and a hash-based sample of at most
        ``max_nodes`` is collected for training. Raises ``ValueError`` if the pages have no text.
        """
        nodes_df = labelled.select("html").mapInArrow(
            _extract_labelled_nodes, "features binary, label boolean"
        )
        sample = (
            nodes_df.orderBy(F.xxhash64("features"), "label").limit(max_nodes).toArrow()
        )
        if not len(sample):
            raise ValueError("the labelled pages have no text")
        flat_features = np.frombuffer(
            b"".join(sample["features"].to_numpy()), np.float32
        )
        feature_matrix = np.ascontiguousarray(flat_features.reshape(len(sample), -1).T)
        return cls(BoostedTrees.fit(feature_matrix, sample["label"].to_numpy()))

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add ``text`` with the blocks selected from the full ``html``, one per line in page order.

        Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends
        a block. Null, empty or textless HTML yields an empty string. All rows are preserved, and
        any existing ``text`` column is overwritten.
        """
        return with_text_columns(
            pages_df, self._texts, "text string", "html", PAGES_PER_BLOCK
        )

    def _texts(self, html_docs: pa.Array) -> dict:
        forest = DomForest(html_docs.to_pylist())
        selected_ids = np.flatnonzero(
            decode(forest, self.trees.log_odds(forest.features()))
        )
        selected_ids = selected_ids[forest.chars[selected_ids] > 0]
        blocks = [forest.nodes[node_id].text for node_id in selected_ids]
        page_bounds = pairwise(np.searchsorted(selected_ids, forest.offsets))
        return {"text": ["\n".join(blocks[start:end]) for start, end in page_bounds]}


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which all ancestors of a selected node are selected.

    The gain from selecting a node is its own log-odds plus the positive gains of its children.
    """
    gains = np.where(forest.upward(forest.chars) > 0, log_odds, -np.inf)
    for level in reversed(forest.levels):
        np.add.at(gains, forest.parent[level], np.maximum(gains[level], 0))
    return forest.downward(gains > 0, np.logical_and)


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in iter_text_blocks(batches, "html", PAGES_PER_BLOCK):
        forest = DomForest(fill_null_texts(pages["html"]).to_pylist())
        has_text = forest.upward(forest.chars) > 0
        features = pa.array(
            [row.tobytes() for row in forest.features().T[has_text]], pa.binary()
        )
        yield pa.record_batch(
            {"features": features, "label": forest.labels()[has_text]}
        )
