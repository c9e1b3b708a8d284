"""Checks of loaded warehouse tables: row counts and stored sizes, replica
comparison, primary keys, NOT NULL columns, over-long text, and orphan
foreign keys.

Each check is one Spark job over all tables.  Primary keys are counted with
one group-by per table; foreign keys are checked per child table in a single
scan that stacks all of the table's reference columns, collapses them to
distinct (column, key) counts and anti-joins those against the parents' keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.schema import FOREIGN_KEYS, TABLES, table
from aislewise.sources.warehouse import analysis


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@analysis
def table_report(wh, names=TABLES):
    """Exact row count and stored size (GB = bytes / 1024^3, each file
    counted once) of every table, with a TOTAL row."""
    per_file = []
    for name in names:
        df = wh.table(name)
        per_file.append(df.select(F.lit(name).alias("table_name"),
                                  F.col("_metadata.file_path").alias("file_path"),
                                  F.col("_metadata.file_size").alias("file_size")))
    files = (_union(per_file).groupBy("table_name", "file_path")
             .agg(F.count(F.lit(1)).alias("rows"), F.first("file_size").alias("bytes")))
    # A table without rows has no file to group by, and still gets its line.
    listed = wh.spark.createDataFrame([(n, 0, 0) for n in names], "table_name string, rows long, bytes long")
    per_table = (files.select("table_name", "rows", "bytes").unionByName(listed)
                 .groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")))
    rolled = (per_table.rollup("table_name").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
              .select(F.coalesce("table_name", F.lit("TOTAL")).alias("table_name"),
                      F.col("rows").cast("bigint").alias("rows"),
                      (F.col("bytes") / F.lit(1024 ** 3)).cast("double").alias("size_gb")))
    return rolled.orderBy(F.col("table_name") == "TOTAL", "table_name")


def compare_replicas(report_a: DataFrame, report_b: DataFrame) -> DataFrame:
    """Per-table row counts of two replicas side by side, flagging every
    difference (a table missing from one side never matches)."""
    a = report_a.where(F.col("table_name") != "TOTAL").select("table_name", F.col("rows").alias("rows_a"))
    b = report_b.where(F.col("table_name") != "TOTAL").select("table_name", F.col("rows").alias("rows_b"))
    return (a.join(b, "table_name", "full")
            .select("table_name", "rows_a", "rows_b",
                    (F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull()
                     & (F.col("rows_a") == F.col("rows_b"))).alias("matches"))
            .orderBy("table_name"))


def row_counts(wh, names=TABLES) -> DataFrame:
    """table_name, rows for the tables a source holds (absent tables skipped)."""
    frames = []
    for name in names:
        try:
            df = wh.table(name)
        except Exception:  # the source does not hold this table
            continue
        frames.append((name, df))
    return _union([df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                   for name, df in frames])


def _key_check(df: DataFrame, name: str) -> DataFrame:
    """One scan of a table: rows are grouped by primary key (with map-side
    partial aggregation), carrying per-group counts of rows with a missing
    required value and of over-long text values; a second, tiny aggregate
    folds the groups into the table's row of the report."""
    t = table(name)
    pk = t.primary_key
    required = t.required
    null_req = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]) if required else F.lit(False)
    overlong = reduce(lambda a, b: a + b, [F.when(F.char_length(F.col(c)) > n, 1).otherwise(0)
                                           for c, n in t.lengths.items()], F.lit(0))
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in pk])
    groups = (df.select(*pk, complete.alias("_complete"), F.when(null_req, 1).otherwise(0).alias("_null"),
                        overlong.alias("_long"))
              .groupBy(*pk, "_complete")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("_null").alias("nulls"), F.sum("_long").alias("longs")))
    repeated = F.col("_complete") & (F.col("n") > 1)
    return (groups.agg(F.count(F.when(repeated, 1)).cast("bigint").alias("duplicate_keys"),
                       F.coalesce(F.sum(F.when(repeated, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("extra_rows"),
                       F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_required"),
                       F.coalesce(F.sum("longs"), F.lit(0)).cast("bigint").alias("overlong"))
            .select(F.lit(name).alias("table_name"), "*"))


@analysis
def check_primary_keys(wh, names=TABLES):
    """Per table: repeated primary keys (values and extra rows), rows with
    NULL in a NOT NULL column, and text values longer than declared."""
    return _union([_key_check(wh.table(n), n) for n in names]).orderBy("table_name")


@analysis
def check_foreign_keys(wh, keys=FOREIGN_KEYS):
    """Per foreign key: child rows with a non-null key (checked) and those
    with no parent row of equal key (orphans)."""
    parents = {}
    for _, _, parent, pcol in keys:
        parents.setdefault((parent, pcol), None)
    parent_keys = _union([wh.table(p).select(F.lit(f"{p}.{c}").alias("parent"),
                                             F.col(c).cast("bigint").alias("key")).distinct()
                          for p, c in parents]).withColumn("present", F.lit(True))
    by_child: dict[str, list] = {}
    for child, ccol, parent, pcol in keys:
        by_child.setdefault(child, []).append((ccol, f"{parent}.{pcol}"))
    stacked = []
    for child, cols in by_child.items():
        refs = F.array(*[F.struct(F.lit(f"{child}.{c}").alias("child"), F.lit(p).alias("parent"),
                                  F.col(c).cast("bigint").alias("key")) for c, p in cols])
        stacked.append(wh.table(child).select(F.explode(refs).alias("r")).select("r.*")
                       .where(F.col("key").isNotNull())
                       .groupBy("child", "parent", "key").agg(F.count(F.lit(1)).alias("n")))
    # One zero row per reference, so a column with no non-null keys still
    # reports checked = orphans = 0.
    seeds = wh.spark.createDataFrame([(f"{c}.{cc}", f"{p}.{pc}", None, 0) for c, cc, p, pc in keys],
                                     "child string, parent string, key bigint, n bigint")
    counts = _union(stacked + [seeds]).join(parent_keys, ["parent", "key"], "left")
    result = (counts.groupBy("child", "parent")
              .agg(F.sum("n").cast("bigint").alias("checked"),
                   F.coalesce(F.sum(F.when(F.col("present").isNull(), F.col("n"))), F.lit(0))
                   .cast("bigint").alias("orphans")))
    return result.select("child", "parent", "checked", "orphans").orderBy("child", "parent")



def _check_primary_keys_sql():
    parts = []
    for name in TABLES:
        t = table(name)
        pk = ", ".join(t.primary_key)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in t.primary_key)
        req = " OR ".join(f"{c} IS NULL" for c in t.required) or "FALSE"
        over = " + ".join(f"(CASE WHEN length({c}) > {n} THEN 1 ELSE 0 END)" for c, n in t.lengths.items()) or "0"
        parts.append(f"""SELECT '{name}' AS table_name,
  (SELECT count(*) FROM (SELECT {pk} FROM {name} WHERE {not_null} GROUP BY {pk} HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM {name} WHERE {not_null} GROUP BY {pk}
     HAVING count(*) > 1)) AS extra_rows,
  (SELECT count(*) FROM {name} WHERE {req}) AS null_required,
  (SELECT coalesce(sum({over}), 0) FROM {name}) AS overlong""")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY table_name"


CHECK_PRIMARY_KEYS_SQL = _check_primary_keys_sql()


def _check_foreign_keys_sql():
    parts = [f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(x.{cc}) AS checked,
  count(x.{cc}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS orphans
FROM {c} x""" for c, cc, p, pc in FOREIGN_KEYS]
    return "\nUNION ALL\n".join(parts) + "\nORDER BY child, parent"


CHECK_FOREIGN_KEYS_SQL = _check_foreign_keys_sql()
