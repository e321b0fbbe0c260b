"""Broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension larger than this is joined by shuffle instead of being broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, else leave it to
    the planner (sort-merge join; AQE may still convert it at run time).

    The count is one small job over a dimension table, run before the plan that
    would ship the table to every executor. A local relation (rows already held
    by the driver) is broadcast without a count.
    """
    if df.isLocal():
        return F.broadcast(df)
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
