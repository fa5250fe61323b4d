"""Nearest-neighbour regression using an exact, spatially partitioned k-NN join in Spark."""
