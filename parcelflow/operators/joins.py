"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined with a shuffle instead.
DIMENSION_BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(small: DataFrame, max_rows: int = DIMENSION_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast after checking its row count.

    Counting a dimension table is one cheap job; beyond ``max_rows`` the side
    is returned unmarked and the planner (with AQE) picks a shuffle join.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
