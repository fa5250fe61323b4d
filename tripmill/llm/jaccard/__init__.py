"""An exact self-join of documents by the Jaccard similarity of their word shingles."""

from tripmill.llm.jaccard.join import JaccardJoin, drop_near_duplicates

__all__ = ["JaccardJoin", "drop_near_duplicates"]
