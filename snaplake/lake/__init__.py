"""The lake's three layers and the two Parquet table types they use."""

from snaplake.lake.daily_table import DailyTable
from snaplake.lake.layers import Lake
from snaplake.lake.published_table import PublishedTable

__all__ = ["DailyTable", "Lake", "PublishedTable"]
