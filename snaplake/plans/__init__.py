"""Batch jobs that load data into the lake and rebuild its serving layer.

Functions that take `(spark, folder, root=None)` read the lake or archive in `folder` and write to the lake at
`root`, or to a new temporary lake if `root` is omitted.
"""
