"""DataFrame operators: plain DataFrame-to-DataFrame functions that can be chained with `DataFrame.transform`.

Rows have no implicit order, so order-dependent operators take `order_by`, which must uniquely identify each row.
Column names that start with an underscore are reserved for intermediate results.
"""
