"""DataFrame transformations.

Raw inputs may be arbitrarily skewed, so they are first reduced by key using map-side aggregation. After
that, each ticker has at most one row per calendar day, which makes windows partitioned by ticker safe.
"""
