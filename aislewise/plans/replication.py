"""Bring a replica of the warehouse back in line with it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.sized import broadcast_if_small
from aislewise.plans.upkeep import own_store
from aislewise.session import run_concurrently, saved
from aislewise.sources.versions import TableStore
from aislewise.sources.warehouse import Warehouse


def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a whole row, in which NULL differs from any value."""
    columns = [F.col(c) for c in df.columns]
    missing = [F.col(c).isNull() for c in df.columns]
    return [F.xxhash64(*columns, *missing).alias("_h1"), F.xxhash64(F.lit("second"), *missing, *columns).alias("_h2")]


def differing_rows(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Digests whose rows are not equally frequent on both sides, with both
    counts.  Only digests are shuffled, and copies are counted first."""
    sides = [df.select(*row_digest(df), F.lit(a).alias("a"), F.lit(b).alias("b")) for df, a, b in ((ours, 1, 0), (theirs, 0, 1))]
    return (sides[0].union(sides[1]).groupBy("_h1", "_h2")
            .agg(F.sum("a").cast("bigint").alias("ours"), F.sum("b").cast("bigint").alias("theirs")).where("ours <> theirs"))


#: Numbers of 64 bits in the bitmap that preselects rows.
WORDS = 2**20


def marked(df: DataFrame, digests: DataFrame) -> DataFrame:
    """``df`` (with ``_h1``) and whether a row may be among ``digests``.  A
    bitmap of at most a million numbers tells, whatever the size of the tables,
    so most other rows need not be shuffled to find out."""
    word = F.pmod(F.shiftright("_h1", 6), F.lit(WORDS)).alias("_word")
    bit = F.expr("shiftleft(1L, cast(_h1 & 63 as int))")
    bits = digests.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (df.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
            .withColumn("_maybe", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits"))


def repair_replica(warehouse: Warehouse, replica: Warehouse, tables: list[str], store: TableStore | None = None) -> DataFrame:
    """Compare each of ``tables`` as a collection of whole rows, in which
    repeats count and NULL equals NULL, and repair the replica.

    The repaired tables go to ``store`` under their names, all in one step, and
    the differences to ``<table>_differences``: each differing row once, with
    its ``side`` ('missing' in the replica or 'surplus') and the number of
    ``copies``.  Both sides have the same columns.  Returns a row for each
    table: ``table_name``, ``rows_warehouse``, ``rows_replica`` (before the
    repair), ``missing`` and ``surplus``."""
    store = store or own_store(warehouse, "replica")

    def repair(name):
        ours = warehouse.table(name)
        theirs = replica.table(name).select(ours.columns)
        differing = saved(differing_rows(ours, theirs))
        digests, key = broadcast_if_small(differing.select("_h1", "_h2")), ["_h1", "_h2"]
        ours_marked, theirs_marked = (marked(df.withColumns(dict(zip(key, row_digest(df)))), digests) for df in (ours, theirs))
        maybe = lambda df: df.where("_maybe").drop("_maybe")
        right = maybe(ours_marked).join(digests, key, "left_semi").select(ours.columns)
        repaired = (theirs_marked.where("not _maybe").select(ours.columns)
                    .union(maybe(theirs_marked).join(digests, key, "left_anti").select(ours.columns)).union(right))
        side = F.when(F.col("ours") > F.col("theirs"), "missing").otherwise("surplus")
        rows = (maybe(ours_marked).unionByName(maybe(theirs_marked)).join(digests, key, "left_semi")
                .dropDuplicates(key).join(differing, key))
        found = rows.select(*ours.columns, side.alias("side"), F.abs(F.col("ours") - F.col("theirs")).alias("copies"))
        counts = (differing.agg(F.coalesce(F.sum(F.greatest(F.col("ours") - F.col("theirs"), F.lit(0))), F.lit(0)).alias("missing"),
                                F.coalesce(F.sum(F.greatest(F.col("theirs") - F.col("ours"), F.lit(0))), F.lit(0)).alias("surplus"))
                  .join(ours.agg(F.count("*").alias("rows_warehouse"))).join(theirs.agg(F.count("*").alias("rows_replica"))))
        return {name: store.write(repaired, name), f"{name}_differences": store.write(found, f"{name}_differences")}, counts.select(
            F.lit(name).alias("table_name"), "rows_warehouse", "rows_replica", "missing", "surplus")

    done = run_concurrently(repair, tables)
    store.publish({k: v for stored, _ in done for k, v in stored.items()})
    return reduce(DataFrame.union, [counts for _, counts in done])
