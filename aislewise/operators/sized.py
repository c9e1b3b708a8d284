"""Broadcast joins behind a check of the real size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.session import saved

#: Rows of a few numbers each that every executor can hold.
MOST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """Store ``df`` and mark it for broadcast if it has at most ``most`` rows,
    so that the other side of a join stays where it is.  Spark's own estimates
    can't tell that few rows are left by a filter on counts or an anti join."""
    df = saved(df)
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
