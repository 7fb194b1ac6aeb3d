"""``DataFrame -> DataFrame`` transformations that can be chained with ``df.transform``.

Row-wise operators support both batch and streaming DataFrames.
"""
