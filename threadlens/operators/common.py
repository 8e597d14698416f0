"""Small shared helpers for joins against bounded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Row count up to which a dimension table is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Beyond that the join is left to the planner (sort-merge, with AQE's skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union by column name, filling columns a source lacks with null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
