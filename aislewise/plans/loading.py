"""Bulk loads of delimited warehouse files into typed Parquet tables.

* ``load_files``: strict.  A table's files are scanned with its declared
  schema in fail-fast mode and written to a staging folder; only when the
  whole table parsed are the staged files moved into the table.  A bad line
  therefore fails its table, which loads nothing, and the other tables go on.
* ``load_lenient``: every line becomes a row; fields that do not parse are
  NULL; malformed lines also go, raw, with file and line number, to a
  rejects table.
* ``load_and_verify``: strict load, then key and reference checks on what
  was loaded.
* ``resume_load``: a load that can be stopped and restarted.  Each source
  file is staged on its own and committed by one atomic folder rename into
  the table, so a file is in the table fully or not at all and a restart
  skips exactly the committed files.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.quality import check_foreign_keys, check_primary_keys
from aislewise.schema import FACT_DATE_KEYS, TABLES, table
from aislewise.session import run_concurrently
from aislewise.sources import files
from aislewise.sources.chunks import table_files
from aislewise.sources.delimited import parse_rest, placed_lines, read_fields, read_strict, with_line_numbers
from aislewise.sources.warehouse import Warehouse

LOAD_REPORT = "table_name string, status string, files int, rows_loaded bigint, seconds double"


class LoadFailed(RuntimeError):
    """Raised after a load in which a table failed or had no files; the
    per-table report is attached."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def create_tables(spark: SparkSession, target: str, names=TABLES) -> None:
    """Create each table as an empty typed Parquet table if it is absent."""
    for name in names:
        path = f"{target.rstrip('/')}/{name}"
        if not files.exists(spark, path):
            spark.createDataFrame([], table(name).struct).write.mode("ignore").parquet(path)


def _commit_staged(spark: SparkSession, staging: str, dest: str) -> None:
    files.rename_all(spark, [(part, f"{dest}/{part.rsplit('/', 1)[1]}") for part in files.list_files(spark, staging)])
    files.remove_own(spark, staging)


def load_files(spark: SparkSession, root: str, target: str, layout: str = "chunked", names=TABLES,
               raise_on_failure: bool = True, partition_facts: bool = False) -> DataFrame:
    """Strictly load every table's delimited files under ``root`` into
    Parquet tables under ``target``; one report row per table.

    With ``partition_facts`` the fact tables are stored partitioned by their
    date key (one folder per day), which large warehouses want: date-key
    ranges then prune whole folders.  Partitioned tables are written
    directly (each task's files become visible only at job commit) rather
    than moved from a staging folder."""
    target = target.rstrip("/")
    create_tables(spark, target, [n for n in names if not (partition_facts and n in FACT_DATE_KEYS)])

    def one(name):
        start = time.time()
        paths = table_files(spark, root, name, layout)
        if not paths:
            return name, "failed", 0, 0, time.time() - start
        staging = f"{target}/_staging_{name}_{int(start * 1000)}"
        seen = Observation(f"load_{name}_{uuid.uuid4().hex}")
        try:
            rows_df = read_strict(spark, name, paths).observe(seen, F.count(F.lit(1)).alias("rows"))
            if partition_facts and name in FACT_DATE_KEYS:
                key = FACT_DATE_KEYS[name]
                rows_df.repartition(key).write.partitionBy(key).mode("append").parquet(f"{target}/{name}")
                return name, "ok", len(paths), int(seen.get["rows"]), time.time() - start
            rows_df.write.mode("overwrite").parquet(staging)
            rows = int(seen.get["rows"])
            _commit_staged(spark, staging, f"{target}/{name}")
            return name, "ok", len(paths), rows, time.time() - start
        except Exception:  # a malformed line fails this table only
            files.remove_own(spark, staging)
            return name, "failed", len(paths), 0, time.time() - start

    report = run_concurrently(one, names)
    out = spark.createDataFrame(report, LOAD_REPORT)
    failed = [r[0] for r in report if r[1] != "ok"]
    if failed and raise_on_failure:
        raise LoadFailed(f"tables failed to load: {', '.join(failed)}", out)
    return out


LENIENT_REPORT = "table_name string, lines_read bigint, rows_loaded bigint, lines_rejected bigint"


def load_lenient(spark: SparkSession, root: str, target: str, rejects: str, layout: str = "chunked",
                 names=TABLES) -> DataFrame:
    """Load every line of every table's files; quarantine malformed lines.

    Loaded tables go to ``target/<table>`` and rejected lines to
    ``rejects/<table>`` (file_name, line_number, raw_line), both Parquet.
    Lines are parsed where they are read; only malformed ones are shuffled, to
    get their numbers.
    """
    def one(name):
        paths = table_files(spark, root, name, layout)
        if not paths:
            return name, 0, 0, 0
        read = read_fields(placed_lines(spark, paths), table(name)).persist()
        try:
            parsed = parse_rest(read, table(name))
            seen = Observation(f"lenient_{name}_{uuid.uuid4().hex}")
            (parsed.observe(seen, F.count(F.lit(1)).alias("lines"),
                            F.count(F.when(F.col("_malformed"), 1)).alias("bad"))
             .select(*table(name).column_names)
             .write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}"))
            (with_line_numbers(parsed.where("_malformed").select("value", "file_path", "block_start", "pos"), read)
             .select(F.col("file_path").alias("file_name"), "line_number", F.col("value").alias("raw_line"))
             .write.mode("overwrite").parquet(f"{rejects.rstrip('/')}/{name}"))
            lines = int(seen.get["lines"])
            return name, lines, lines, int(seen.get["bad"])
        finally:
            read.unpersist()

    return spark.createDataFrame(run_concurrently(one, names), LENIENT_REPORT)


VERIFY_REPORT = ("table_name string, status string, rows_loaded bigint, duplicate_keys bigint, "
                 "null_required bigint, orphans bigint")


def load_and_verify(spark: SparkSession, root: str, target: str, layout: str = "chunked",
                    names=TABLES) -> DataFrame:
    """Strict load, then key and reference checks on the loaded tables.

    Raises ``LoadFailed`` (with the report) when a table failed to load."""
    loaded = load_files(spark, root, target, layout, names, raise_on_failure=False)
    wh = Warehouse(spark, target, suffix="")
    keys = check_primary_keys(wh, names)
    refs = (check_foreign_keys(wh)
            .withColumn("table_name", F.split("child", r"\.").getItem(0))
            .groupBy("table_name").agg(F.sum("orphans").alias("orphans")))
    out = (loaded.join(keys, "table_name", "left").join(refs, "table_name", "left")
           .select("table_name", "status", "rows_loaded", "duplicate_keys", "null_required",
                   F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))
           .orderBy("table_name"))
    if loaded.where(F.col("status") != "ok").limit(1).count():
        raise LoadFailed("a table failed to load", out)
    return out


RESUME_REPORT = "table_name string, files_loaded int, files_skipped int, rows_in_target bigint"


def _file_key(path: str) -> str:
    """Folder-safe name of a source file, stable across runs."""
    tail = "/".join(path.rstrip("/").split("/")[-2:])
    return re.sub(r"[^A-Za-z0-9_.-]", "_", tail)


def committed_files(spark: SparkSession, target: str, name: str) -> set[str]:
    """Source files already committed to a table: one folder each."""
    base = f"{target.rstrip('/')}/{name}"
    return {d.rsplit("/src=", 1)[1] for d in files.list_dirs(spark, base) if "/src=" in d}


def read_loaded(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table written by ``resume_load``, without its bookkeeping column."""
    base = f"{target.rstrip('/')}/{name}"
    return (spark.read.schema(table(name).struct).option("basePath", base).parquet(f"{base}/src=*")
            .select(*table(name).column_names))


def resume_load(spark: SparkSession, root: str, target: str, layout: str = "chunked", names=TABLES,
                only_files: set[str] | None = None) -> DataFrame:
    """Load, or finish loading, every table's files; safe to run again.

    Pending files of a table are parsed in one Spark job and staged one
    folder per source file; each folder is then renamed into the table as
    ``src=<file>``.  The rename is the commit: a file whose folder is in the
    table is skipped by later runs, and a run stopped before the rename
    leaves only staging output, which no reader looks at.  ``only_files``
    restricts the run to some source file keys (used to load in steps).
    """
    target = target.rstrip("/")
    run = f"{int(time.time() * 1000)}"

    def one(name):
        paths = table_files(spark, root, name, layout)
        done = committed_files(spark, target, name)
        pending = [p for p in paths if _file_key(p) not in done
                   and (only_files is None or _file_key(p) in only_files)]
        if pending:
            staging = f"{target}/_staging/{run}/{name}"
            keyed = F.regexp_replace(F.concat_ws("/", F.slice(F.split(F.col("_metadata.file_path"), "/"), -2, 2)),
                                     r"[^A-Za-z0-9_.-]", "_")
            (read_strict(spark, name, pending).withColumn("src", keyed)
             .write.partitionBy("src").mode("overwrite").parquet(staging))
            files.rename_all(spark, [(folder, f"{target}/{name}/src={folder.rsplit('/src=', 1)[1]}")
                                     for folder in files.list_dirs(spark, staging)])
            files.remove_own(spark, staging)
        rows = read_loaded(spark, target, name).count() if committed_files(spark, target, name) else 0
        return name, len(pending), len(done), rows

    return spark.createDataFrame(run_concurrently(one, names), RESUME_REPORT)
