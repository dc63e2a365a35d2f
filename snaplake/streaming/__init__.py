"""Structured Streaming jobs that process loads incrementally.

Each job reads the files added to `folder` since its last run, updates tables in the lake at `root`, and stops.
Rerun it with the same `root` to resume; rows are processed exactly once, even after a failure.
No watermarks are used, because a load may arrive arbitrarily late and must still be included.
"""
