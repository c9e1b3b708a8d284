"""Approximate summaries stay within their stated error of exact answers."""

from pyspark.sql import functions as F

from aislewise.plans.sketches import APPROX_DISTINCT_CUSTOMERS_EXACT_SQL, approx_distinct_customers
from aislewise.plans.sketches import approx_price_quantiles

from tests.oracle import run_sql


def test_distinct_customers_within_five_percent(spark, sf001):
    est = {(r.store_sk, r.year, r.moy): r.customers for r in approx_distinct_customers(spark, sf001).collect()}
    _, exact = run_sql(APPROX_DISTINCT_CUSTOMERS_EXACT_SQL, sf001)
    assert len(est) == len(exact)
    for store, year, moy, n in exact:
        got = est[(store, year, moy)]
        if n <= 100:
            assert got == n
        else:
            assert abs(got - n) <= 0.05 * n


def test_price_quantiles_rank_error(spark, sf001):
    out = approx_price_quantiles(spark, sf001).collect()
    prices = (spark.read.parquet(f"{sf001}/store_sales.parquet").where(F.col("ss_sales_price").isNotNull())
              .join(spark.read.parquet(f"{sf001}/item.parquet"), F.col("ss_item_sk") == F.col("i_item_sk"))
              .select("i_category", "ss_sales_price").collect())
    by_cat = {}
    for cat, p in prices:
        by_cat.setdefault(cat, []).append(p)
    for row in out:
        values = sorted(by_cat[row.category])
        assert row.lines == len(values)
        assert row.p50 <= row.p90
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            below = sum(1 for x in values if x <= v)
            assert abs(below / len(values) - q) <= 0.01 + 1 / len(values)
