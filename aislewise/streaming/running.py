"""Daily store revenue and latest stock levels, maintained from streams.

``store_revenue``: store sales lines arrive as files, some up to 90 days
after later-dated lines.  Lines are grouped per (store, sale day); the sale
day is the event time and a 90-day watermark bounds the state: a day's
group stays open for rows up to 90 days late, then leaves the state store.

``stock_levels``: inventory snapshots arrive as files, some late and some
twice.  The state keeps one row per (item, warehouse): the snapshot with the
largest date seen; an older late snapshot never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.schema import table
from aislewise.sources import files
from aislewise.streaming.sinks import ANY_AGE, batch_writer, latest_per_key, run_until_caught_up

# Julian day number of 1970-01-01: date keys minus this are days since epoch.
EPOCH_JULIAN_DAY = 2440588


def day_of_key(date_sk):
    """Event time (midnight UTC) of a Julian-day date key."""
    return F.timestamp_seconds((date_sk - EPOCH_JULIAN_DAY) * 86400)


def read_stream(spark: SparkSession, source_dir: str, name: str, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of one table as a stream, oldest first: all files in
    ``source_dir``, or what matches ``file_glob`` there, be it files or folders
    of files."""
    reader = spark.readStream.schema(table(name).struct).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}" if file_glob else source_dir)


def store_revenue(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str | None = None,
                  files_per_batch: int | None = None, lateness: str = "91 days") -> None:
    """Run (or resume) the daily store revenue stream until caught up.  Rows
    up to 90 days late count; a watermark drops those exactly on it, so it
    stays a day further back."""
    lines = read_stream(spark, source_dir, "store_sales", file_glob, files_per_batch)
    daily = (lines.withColumn("event_time", day_of_key(F.col("ss_sold_date_sk")))
             .withWatermark("event_time", lateness)
             .groupBy("ss_store_sk", "ss_sold_date_sk", "event_time")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("ss_ext_sales_price").alias("revenue"))
             .drop("event_time"))
    writer = daily.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/result"))
    run_until_caught_up(writer, f"{out_dir}/checkpoint")


def read_store_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    current = latest_per_key(spark, f"{out_dir}/result", ["ss_store_sk", "ss_sold_date_sk"])
    return current.select(F.col("ss_store_sk").alias("store_sk"), F.col("ss_sold_date_sk").alias("sold_date_sk"),
                          "lines", F.col("revenue").cast("decimal(17,2)").alias("revenue"))


def streaming_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and line counts per store, kept by a stream over the
    store_sales files of the warehouse at ``root``."""
    out = files.work_dir(spark, "store_revenue")
    store_revenue(spark, root, out, file_glob="store_sales*.parquet")
    return read_store_revenue(spark, out)


STREAMING_STORE_REVENUE_SQL = """
SELECT ss_store_sk AS store_sk, ss_sold_date_sk AS sold_date_sk, count(*) AS lines,
       sum(ss_ext_sales_price) AS revenue
FROM store_sales GROUP BY 1, 2
"""


def stock_levels(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> None:
    """Run (or resume) the latest-stock stream until caught up."""
    rows = read_stream(spark, source_dir, "inventory", file_glob, files_per_batch)
    latest = (rows.groupBy("inv_item_sk", "inv_warehouse_sk")
              .agg(F.max(F.struct("inv_date_sk", "inv_quantity_on_hand")).alias("m"))
              .select("inv_item_sk", "inv_warehouse_sk", "m.inv_date_sk", "m.inv_quantity_on_hand"))
    writer = latest.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/result"))
    run_until_caught_up(writer, f"{out_dir}/checkpoint")


def read_stock_levels(spark: SparkSession, out_dir: str) -> DataFrame:
    current = latest_per_key(spark, f"{out_dir}/result", ["inv_item_sk", "inv_warehouse_sk"])
    return current.select(F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"),
                          F.col("inv_date_sk").alias("as_of_date_sk"),
                          F.col("inv_quantity_on_hand").alias("quantity"))


def streaming_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Latest stock on hand per item and warehouse, kept by a stream over
    the inventory files of the warehouse at ``root``."""
    out = files.work_dir(spark, "stock_levels")
    stock_levels(spark, root, out, file_glob="inventory*.parquet")
    return read_stock_levels(spark, out)


STREAMING_STOCK_LEVELS_SQL = """
SELECT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, inv_date_sk AS as_of_date_sk,
       max(inv_quantity_on_hand) AS quantity
FROM inventory i
WHERE inv_date_sk = (SELECT max(inv_date_sk) FROM inventory j
                     WHERE j.inv_item_sk = i.inv_item_sk AND j.inv_warehouse_sk = i.inv_warehouse_sk)
GROUP BY 1, 2, 3
"""
