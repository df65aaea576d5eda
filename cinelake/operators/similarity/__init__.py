"""Exact nearest neighbour search over sets by Jaccard similarity, without comparing all pairs.

`nearest.find_nearest_neighbors` is the entry point. Items with identical members are deduplicated
into one set. Neighbours are then found with separate algorithms for short and long sets.
"""
