"""Join facts to a set of calendar days, pruning the fact scan first.

Date keys are consecutive day numbers, so any set of days lies within one
key range.  Its bounds are read from the calendar (a fixed table of a few
thousand rows) and applied to the fact's key column as a literal range,
which Spark pushes into the Parquet scan: row groups (and date partitions of
a partitioned table) outside the range are never read.  The join then keeps
exactly the chosen days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_key_bounds(days: DataFrame) -> tuple:
    """(smallest, largest) d_date_sk of a set of calendar days.  Read anew each
    time, so a rewritten calendar counts at once."""
    return tuple(days.agg(F.min("d_date_sk"), F.max("d_date_sk")).first())


def on_dates(key: str, days: DataFrame, how: str = "inner"):
    """``df.transform(on_dates("ss_sold_date_sk", days))``: the rows of df
    whose date key is one of ``days``, with the day's columns for an inner
    join."""

    def apply(df: DataFrame) -> DataFrame:
        lo, hi = date_key_bounds(days)
        narrowed = df.where(F.col(key).between(lo, hi)) if lo is not None else df.where(F.lit(False))
        return narrowed.join(days, F.col(key) == F.col("d_date_sk"), how)

    return apply
