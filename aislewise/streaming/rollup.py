"""A rollup of all sales that stays current as sales arrive.

Each batch is reduced to its finest groups and stored.  A group holds counts
and sums, and its customers as bitmaps, each for a range of customer keys.  All
of these can be merged: the groups of all batches into the current state, and
finer levels into coarser ones.  So distinct customers are exact at every level
without a second look at the sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.sales_lines import LINES
from aislewise.sources import files
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.running import read_stream
from aislewise.streaming.sinks import batch_writer, run_until_caught_up

PRODUCT, TIME = ["category", "class"], ["year", "month"]
#: Customer keys in one bitmap.
RANGE = 32_768


def finest_groups(lines: DataFrame) -> DataFrame:
    """Lines (``category``, ``class``, ``year``, ``month``, ``customer``,
    ``amount``) by product class and month, one row for each range of customer
    keys: ``lines``, ``revenue`` and the bitmap ``customers``.  Lines without a
    customer are in the row without a range."""
    at = F.col("customer") + 1  # buckets count from 1 and hold the values from 1 on
    # Repeated customers are merged before bitmaps are made.
    once = lines.groupBy(*PRODUCT, *TIME, "customer").agg(F.count("*").alias("lines"), F.sum("amount").alias("revenue"))
    return once.groupBy(*PRODUCT, *TIME, F.bitmap_bucket_number(at).alias("range")).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("customers"))


def merged(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Merge groups with equal ``keys`` and range."""
    return groups.groupBy(*keys, "range").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                                              F.bitmap_or_agg("customers").alias("customers"))


def update_rollup(wh: Warehouse, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Take in the sales files that have arrived in ``source_dir`` since the
    last call.  Progress is kept in ``out_dir``, so a run that was stopped goes
    on where it was, and no row counts twice."""
    items = wh.table("item").select("i_item_sk", F.col("i_category").alias("category"), F.col("i_class").alias("class"))
    days = wh.table("date_dim").select("d_date_sk", F.col("d_year").alias("year"), F.col("d_moy").alias("month"))
    for table, p, _, customer, *_ in LINES.values():
        save = batch_writer(f"{out_dir}/groups/{table}")

        def reduced(batch: DataFrame, number: int, save=save, p=p, customer=customer) -> None:
            lines = (batch.select(F.col(f"{p}_item_sk").alias("item"), F.col(f"{p}_sold_date_sk").alias("day"),
                                  F.col(customer).alias("customer"), F.col(f"{p}_ext_sales_price").alias("amount"))
                     .join(F.broadcast(items), F.col("item") == F.col("i_item_sk"), "left")
                     .join(F.broadcast(days), F.col("day") == F.col("d_date_sk"), "left"))
            save(finest_groups(lines), number)

        stream = read_stream(wh.spark, source_dir, table, f"{table}*.parquet", files_per_batch)
        run_until_caught_up(stream.writeStream.foreachBatch(reduced), f"{out_dir}/progress/{table}")


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rollup: ``product_level`` (0 all, 1 category, 2 class),
    ``time_level`` (0 all, 1 year, 2 month), the groups' names, ``lines``,
    ``revenue`` and distinct ``customers``.  Columns above a level are NULL."""
    stored = reduce(DataFrame.unionByName, [spark.read.parquet(f"{out_dir}/groups/{table}").drop("batch_id") for table, *_ in LINES.values()])
    state = merged(stored, PRODUCT + TIME)
    levels = []
    for product in (2, 1, 0):
        for time in (2, 1, 0):
            keys = PRODUCT[:product] + TIME[:time]
            level = merged(state, keys).groupBy(*keys).agg(
                F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum(F.bitmap_count("customers")).alias("customers"))
            kinds = dict(state.dtypes)
            names = [F.col(c) if c in keys else F.lit(None).cast(kinds[c]).alias(c) for c in PRODUCT + TIME]
            levels.append(level.where("lines > 0").select(
                F.lit(product).alias("product_level"), F.lit(time).alias("time_level"), *names, "lines",
                F.col("revenue").cast("decimal(17,2)").alias("revenue"), "customers"))
    return reduce(DataFrame.union, levels)


def streaming_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """A rollup of all sales in the warehouse at ``root`` over product and
    time, kept by streams over its three sales tables."""
    out = files.work_dir(spark, "sales_rollup")
    update_rollup(Warehouse(spark, root), root, out)
    return read_rollup(spark, out)


STREAMING_SALES_ROLLUP_SQL = """
WITH lines AS (
  SELECT ss_item_sk AS item, ss_sold_date_sk AS day, ss_customer_sk AS customer, ss_ext_sales_price AS amount FROM store_sales
  UNION ALL SELECT cs_item_sk, cs_sold_date_sk, cs_bill_customer_sk, cs_ext_sales_price FROM catalog_sales
  UNION ALL SELECT ws_item_sk, ws_sold_date_sk, ws_bill_customer_sk, ws_ext_sales_price FROM web_sales)
SELECT 2 - grouping(i_category) - grouping(i_class) AS product_level, 2 - grouping(d_year) - grouping(d_moy) AS time_level,
       i_category AS category, i_class AS class, d_year AS year, d_moy AS month,
       count(*) AS lines, sum(amount) AS revenue, count(DISTINCT customer) AS customers
FROM lines LEFT JOIN item ON item = i_item_sk LEFT JOIN date_dim ON day = d_date_sk
GROUP BY GROUPING SETS ((), (d_year), (d_year, d_moy), (i_category), (i_category, d_year), (i_category, d_year, d_moy),
  (i_category, i_class), (i_category, i_class, d_year), (i_category, i_class, d_year, d_moy))
"""
