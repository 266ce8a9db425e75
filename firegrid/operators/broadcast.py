"""Broadcast only behind a size check, with the shuffle join as the way beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for a broadcast side. Rows of the tables broadcast here are a few
# hundred bytes at most, so this keeps a broadcast well under a hundred megabytes.
DEFAULT_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, hashed: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one small job on the candidate side only. Beyond the bound the frame
    is returned unmarked and the planner uses a shuffle join (with adaptive skew-join
    splitting of hot keys). With ``hashed``, that join keeps the rows of ``df`` in a hash table
    and passes the other side by, unsorted. This suits a side with few rows for any key, however
    many rows of the other side share one.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    return df.hint("shuffle_hash") if hashed else df
