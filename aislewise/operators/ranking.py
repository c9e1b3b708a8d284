"""Row numbers and running totals over a whole table, in parallel.

A window without a partition key sends every row to one task.  Here rows are
sorted into ranges instead, each task counts or sums its own range, and only
one total per range is combined to tell where each range starts.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.session import saved

#: ``monotonically_increasing_id`` keeps the range in the bits above these.
_ROW_BITS = 33


def _ranged(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted and stored, with each row's range and place in it.
    Stored, because sorting again could set the borders elsewhere."""
    sorted_rows = saved(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    return sorted_rows.select(*df.columns, F.shiftright("_id", _ROW_BITS).alias("_range"),
                              F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_place"))


def _with_starts(df: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Add ``_before_<name>``: the total over all earlier ranges."""
    per_range = df.groupBy("_range").agg(*[c.alias(n) for n, c in totals.items()])
    rows = sorted(per_range.collect())  # one row for each sorted range, however many rows it holds
    kinds = {f.name: f.dataType for f in per_range.schema}
    zeros = {n: Decimal(0) if kinds[n].typeName() == "decimal" else 0 for n in totals}
    before = [list(accumulate((r[n] or 0 for r in rows), initial=zeros[n]))[:-1] for n in totals]
    starts = df.sparkSession.createDataFrame(
        [(r["_range"], *b) for r, *b in zip(rows, *before)],
        "_range long, " + ", ".join(f"`_before_{n}` {kinds[n].simpleString()}" for n in totals))
    return df.join(F.broadcast(starts), "_range")


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... over the whole table in the given order.
    Rows equal in ``order`` are numbered in any order among themselves."""
    placed = _with_starts(_ranged(df, order), {"n": F.count("*")})
    return placed.select(*df.columns, (F.col("_before_n") + F.col("_place") + 1).alias(name))


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add one column for each of ``totals`` (name -> summed column): its sum
    over this row and all rows before it.

    For totals that treat equal values alike, aggregate by value first and
    join the result back, as ``customer_value_ranking`` does.
    """
    placed = _with_starts(_ranged(df, order), {n: F.sum(c) for n, c in totals.items()})
    so_far = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(*df.columns, *[
        (F.coalesce(F.sum(c).over(so_far), F.lit(0)) + F.col(f"_before_{n}")).alias(n) for n, c in totals.items()])
