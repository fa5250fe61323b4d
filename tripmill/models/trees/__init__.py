"""Distributed regression trees and random forests for datasets too large for a single task.

Numeric features are binned at exact quantiles of the training data. Nodes of every size use the
same split rule: the best bin edge or category in the node's histogram, whose sums are exact.

The top levels of each tree (the *crown*) are grown breadth-first from histograms that Spark
aggregates over all rows. A node small enough for one task is deferred. The rows of deferred nodes
are then shuffled, once per batch of trees, and tasks grow the subtrees locally. The point at which
training switches to local does not affect the trees. This follows PLANET (Panda et al., VLDB 2009).

MLlib is not used here because it keeps every node in driver memory, which trees without a depth
limit outgrow, and because it cannot share trees between the fits of a grid search.
"""
