"""Filter documents by a table of keys, without shuffling their text when the key table is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators.skew import salted_join
from snaplake.session import checkpoint_to_parquet

_MOST_BROADCAST_KEYS = 2_000_000


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `rows` with a single-column table of 8-byte `keys`.

    The distinct keys are counted first and broadcast if there are few enough. Otherwise a salted join is used.
    """
    keys = checkpoint_to_parquet(keys.distinct())
    if keys.count() <= _MOST_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, how)
    return salted_join(rows, keys, keys.columns, how)
