"""What customers are worth over all three channels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from aislewise.functions.columns import CHANNELS, channel_col
from aislewise.operators.ranking import running_totals
from aislewise.sources.warehouse import analysis


@analysis
def customer_value_ranking(wh):
    """Every customer's spending in store, by catalog and on the web, with
    rank, running total and share of all revenue.

    Repeated lines count once, lines without a customer not at all.  Equal
    spenders share their rank and running total, so these are worked out for
    each distinct amount, over ranges of amounts in parallel.  Returns
    ``customer_sk``, ``spend``, ``rnk``, ``running_spend``, ``running_share``
    (null if nobody spent anything)."""
    lines = reduce(lambda a, b: a.union(b), [
        wh.table(CHANNELS[c]["table"])
        .groupBy(channel_col(c, "item_sk"), channel_col(c, "order"))
        .agg(F.any_value(channel_col(c, "customer")).alias("customer_sk"),
             F.any_value(channel_col(c, "net_paid")).alias("paid"))
        .select("customer_sk", "paid") for c in CHANNELS])
    customers = (lines.where("customer_sk is not null").groupBy("customer_sk")
                 .agg(F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(17,2)").alias("spend")))
    amounts = customers.groupBy("spend").agg(F.count("*").alias("n"), F.sum("spend").alias("amount"))
    ranked = running_totals(amounts, [F.desc("spend")], {"so_many": F.col("n"), "running_spend": F.col("amount")})
    total = customers.agg(F.sum("spend").alias("total"))
    return (customers.join(ranked, "spend").join(F.broadcast(total))
            .select("customer_sk", "spend", (F.col("so_many") - F.col("n") + 1).alias("rnk"),
                    F.col("running_spend").cast("decimal(27,2)").alias("running_spend"),
                    F.when(F.col("total") != 0, F.col("running_spend").cast("double") / F.col("total").cast("double"))
                    .alias("running_share")))


CUSTOMER_VALUE_RANKING_SQL = """
WITH lines AS (
  SELECT DISTINCT 's', ss_item_sk, ss_ticket_number, ss_customer_sk AS customer_sk, ss_net_paid AS paid FROM store_sales
  UNION ALL SELECT DISTINCT 'c', cs_item_sk, cs_order_number, cs_bill_customer_sk, cs_net_paid FROM catalog_sales
  UNION ALL SELECT DISTINCT 'w', ws_item_sk, ws_order_number, ws_bill_customer_sk, ws_net_paid FROM web_sales),
spent AS (SELECT customer_sk, coalesce(sum(paid), 0) AS spend FROM lines WHERE customer_sk IS NOT NULL GROUP BY 1)
SELECT customer_sk, spend, rank() OVER (ORDER BY spend DESC) AS rnk,
       sum(spend) OVER (ORDER BY spend DESC) AS running_spend,
       sum(spend) OVER (ORDER BY spend DESC)::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE AS running_share
FROM spent
"""
