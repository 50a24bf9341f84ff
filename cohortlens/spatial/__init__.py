"""Distance joins in any number of dimensions.

Rows have a bigint `id` and coordinates in `features`, an array of doubles. A k-d tree partitions a table into *tiles*
of bounded size. Each row is first processed in its own tile, then sent as a *query point* to be compared with the
*reference points* of only those other tiles whose bounding boxes could affect its result. Distances are Euclidean.
"""
