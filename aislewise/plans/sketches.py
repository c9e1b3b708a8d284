"""Approximate summaries of the sales lines: distinct customers, price
quantiles and frequent items.

Sketches are mergeable partial aggregates: each task summarises its lines
and only the small sketches are shuffled, whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from aislewise.operators.dates import on_dates
from aislewise.sources.warehouse import analysis


@analysis
def approx_distinct_customers(wh, lg_k=14):
    """Estimated distinct customers per store and month of store sales.

    An HLL sketch with 2^14 registers has a relative standard error near
    0.8%, so estimates stay well inside 5%; at small cardinalities the
    sketch keeps the hashed values themselves and counts exactly.
    """
    dates = wh.dim("date_dim").select("d_date_sk", "d_year", "d_moy")
    lines = (wh.store_sales.select("ss_sold_date_sk", "ss_customer_sk", "ss_store_sk")
             .where(F.col("ss_customer_sk").isNotNull() & F.col("ss_store_sk").isNotNull())
             .transform(on_dates("ss_sold_date_sk", dates)))
    return (lines.groupBy("ss_store_sk", "d_year", "d_moy")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ss_customer_sk", lg_k)).alias("customers"))
            .select(F.col("ss_store_sk").alias("store_sk"), F.col("d_year").alias("year"),
                    F.col("d_moy").alias("moy"), "customers")
            .orderBy("store_sk", "year", "moy"))


APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = """
SELECT ss_store_sk AS store_sk, d_year AS year, d_moy AS moy, count(DISTINCT ss_customer_sk) AS customers
FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk
WHERE ss_customer_sk IS NOT NULL AND ss_store_sk IS NOT NULL
GROUP BY 1, 2, 3
"""


@analysis
def approx_price_quantiles(wh, accuracy=10000):
    """Approximate median and 90th percentile of store sales price per item
    category (rank error about 1 / ``accuracy`` of the lines)."""
    lines = (wh.store_sales.select("ss_item_sk", "ss_sales_price").where(F.col("ss_sales_price").isNotNull())
             .join(wh.dim("item").select("i_item_sk", "i_category"), F.col("ss_item_sk") == F.col("i_item_sk")))
    q = F.percentile_approx("ss_sales_price", [0.5, 0.9], accuracy)
    return (lines.groupBy("i_category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select(F.col("i_category").alias("category"), "lines",
                    F.col("q")[0].cast("decimal(7,2)").alias("p50"), F.col("q")[1].cast("decimal(7,2)").alias("p90"))
            .orderBy("category"))


@analysis
def frequent_items(wh, share=0.01):
    """Items on at least ``share`` of all store sales lines, with their line
    counts.  The product list is bounded, so exact per-item counts (partial
    aggregation in each task, one small shuffle) cost what a frequency sketch
    would, and leave no estimation error."""
    ss = wh.store_sales.select("ss_item_sk")
    total = ss.agg(F.count(F.lit(1))).scalar()
    return (ss.groupBy("ss_item_sk").agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= F.lit(share) * total)
            .select(F.col("ss_item_sk").alias("item_sk"), "lines")
            .orderBy(F.col("lines").desc(), "item_sk"))


FREQUENT_ITEMS_SQL = """
SELECT ss_item_sk AS item_sk, count(*) AS lines FROM store_sales GROUP BY ss_item_sk
HAVING count(*) >= 0.01 * (SELECT count(*) FROM store_sales)
ORDER BY lines DESC, item_sk
"""
