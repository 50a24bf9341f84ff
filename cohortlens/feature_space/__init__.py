"""Clustering and cluster evaluation metrics for any number of features.

A *point* is a row with a unique `id` and a `features` array of doubles. As in the 2D case, a *site* is a deduplicated
point: its `id` is the smallest among the duplicates and its `weight` is their count. One table can hold several
*labellings* (sets of cluster assignments). Distances are Euclidean.
"""
