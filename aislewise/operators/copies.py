"""One row for each key, where rows with equal keys are copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.sized import broadcast_if_small


def without_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one of the rows that are equal in ``keys``, which are never null.

    Copies are rare, and only keys are shuffled to find them.  Whole rows are
    compared only where a key was found twice."""
    repeated = broadcast_if_small(df.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    return df.join(repeated, keys, "left_anti").select(df.columns).union(
        df.join(repeated, keys, "left_semi").dropDuplicates(keys).select(df.columns))
