"""Customer segmentation: feature scaling, 2D projection, clustering, scoring and profiling.

Terminology: a *point* is one customer projected to 2D, with columns `id`, `x` and `y`. A *site* is a distinct location,
with the minimum `id` of its points and their count as its `weight`. A *labelling* is one assignment of points to a
`cluster`; a DataFrame can hold several, identified by the `labelling` column. Distances are Euclidean.
"""
