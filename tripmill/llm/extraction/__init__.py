"""Extract the main text of web pages using gradient-boosted trees over DOM node features."""

from tripmill.llm.extraction.extractor import Extractor
from tripmill.llm.extraction.layouts import labelled_layouts

__all__ = ["Extractor", "labelled_layouts"]
