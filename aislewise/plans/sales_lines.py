"""All sold lines of the three channels in one shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.copies import without_copies
from aislewise.operators.validity import with_valid_version
from aislewise.plans.upkeep import own_store
from aislewise.sources import files
from aislewise.sources.versions import TableStore, part_of
from aislewise.sources.warehouse import analysis

#: For each channel the sales table, its prefix and its columns for order,
#: customer and outlet; then the same for returns, with the amount before tax.
LINES = {
    "store": ("store_sales", "ss", "ss_ticket_number", "ss_customer_sk", "ss_store_sk",
              "store_returns", "sr", "sr_ticket_number", "sr_return_amt"),
    "catalog": ("catalog_sales", "cs", "cs_order_number", "cs_bill_customer_sk", "cs_catalog_page_sk",
                "catalog_returns", "cr", "cr_order_number", "cr_return_amount"),
    "web": ("web_sales", "ws", "ws_order_number", "ws_bill_customer_sk", "ws_web_site_sk",
            "web_returns", "wr", "wr_order_number", "wr_return_amt"),
}
LINE_KEY = ["channel", "item_sk", "order_number"]


def _sold(wh, channel: str, days: DataFrame) -> DataFrame:
    table, p, order, customer, outlet, *_ = LINES[channel]
    rows = wh.table(table).select(
        F.lit(channel).alias("channel"), F.col(f"{p}_item_sk").alias("item_sk"), F.col(order).alias("order_number"),
        F.col(f"{p}_sold_date_sk").alias("day_sk"), F.col(customer).alias("customer_sk"), F.col(outlet).alias("outlet_sk"),
        F.col(f"{p}_quantity").alias("quantity"), F.col(f"{p}_net_paid").alias("net_paid"))
    return rows.join(days.withColumnRenamed("day", "sold_date"), "day_sk", "left").drop("day_sk")


def _returned(wh, channel: str, days: DataFrame) -> DataFrame:
    *_, table, p, order, amount = LINES[channel]
    rows = wh.table(table).select(
        F.lit(channel).alias("channel"), F.col(f"{p}_item_sk").alias("item_sk"), F.col(order).alias("order_number"),
        F.col(f"{p}_returned_date_sk").alias("day_sk"), F.col(f"{p}_return_quantity").alias("returned_quantity"),
        F.col(amount).alias("returned_amount"), F.col(f"{p}_net_loss").alias("net_loss"))
    return rows.join(days.withColumnRenamed("day", "returned_date"), "day_sk", "left").drop("day_sk")


def _one_each(df: DataFrame) -> DataFrame:
    """One row for each line; grouping leaves the lines where the next join or
    bucketed write needs them."""
    values = [c for c in df.columns if c not in LINE_KEY]
    return df.groupBy(*LINE_KEY).agg(F.any_value(F.struct(*values)).alias("v")).select(*LINE_KEY, "v.*")


def store_bucketed(df: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Store lines as the catalog table ``table`` with files in ``path``,
    bucketed and sorted by item and order, so that joins and groupings on
    these need no shuffle.  ``buckets`` defaults to the shuffle partitions."""
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = LINE_KEY[1:]
    (df.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
     .option("path", path).mode("overwrite").saveAsTable(table))
    return df.sparkSession.table(table)


@analysis
def unified_sales_lines(wh, table: str = "sales_lines", path: str | None = None, buckets: int | None = None):
    """Store one table of all sold lines, each with its return, and return it.

    Rows equal in item and ticket or order number are copies and count once.
    A line's return is that of the same channel, item and number.  The table
    is bucketed by item and order number; returns without a sold line go to
    ``<table>_stray_returns``, bucketed alike."""
    days = F.broadcast(wh.table("date_dim").select(F.col("d_date_sk").alias("day_sk"), F.col("d_date").alias("day")))
    path = path or files.work_dir(wh.spark, table)
    every = lambda part: _one_each(reduce(DataFrame.union, [part(wh, c, days) for c in LINES]))
    sold, returned = every(_sold), every(_returned).withColumn("returned", F.lit(True))
    without = lambda c: F.when(F.col("returned"), F.col(c)).otherwise(F.lit(0)).cast(returned.schema[c].dataType).alias(c)
    lines = sold.join(returned, LINE_KEY, "left").select(
        *LINE_KEY, "sold_date", "customer_sk", "outlet_sk", "quantity", "net_paid",
        F.coalesce("returned", F.lit(False)).alias("returned"), "returned_date",
        without("returned_quantity"), without("returned_amount"), without("net_loss"))
    stored = store_bucketed(lines, table, f"{path}/lines", buckets)
    store_bucketed(returned.drop("returned").join(stored.select(LINE_KEY), LINE_KEY, "left_anti"),
                   f"{table}_stray_returns", f"{path}/stray_returns", buckets)
    return stored


def _lines_sql() -> str:
    parts = []
    for channel, (sales, p, order, customer, outlet, returns, r, number, amount) in LINES.items():
        parts.append(f"""SELECT '{channel}' AS channel, {p}_item_sk AS item_sk, {order} AS order_number, sold.d_date AS sold_date,
  {customer} AS customer_sk, {outlet} AS outlet_sk, {p}_quantity AS quantity, {p}_net_paid AS net_paid,
  {r}_item_sk IS NOT NULL AS returned, back.d_date AS returned_date,
  CASE WHEN {r}_item_sk IS NULL THEN 0 ELSE {r}_return_quantity END AS returned_quantity,
  CASE WHEN {r}_item_sk IS NULL THEN 0 ELSE {amount} END AS returned_amount,
  CASE WHEN {r}_item_sk IS NULL THEN 0 ELSE {r}_net_loss END AS net_loss
FROM (SELECT DISTINCT * FROM {sales}) LEFT JOIN (SELECT DISTINCT * FROM {returns}) ON {p}_item_sk = {r}_item_sk AND {order} = {number}
LEFT JOIN date_dim sold ON sold.d_date_sk = {p}_sold_date_sk LEFT JOIN date_dim back ON back.d_date_sk = {r}_returned_date_sk""")
    return "\nUNION ALL\n".join(parts)


UNIFIED_SALES_LINES_SQL = _lines_sql()


def load_staged_sales(wh, delivered: dict[str, DataFrame], store: TableStore | None = None) -> DataFrame:
    """Turn sales ``delivered`` with business ids into warehouse lines.

    For each channel, ``delivered`` has the columns of its sales table, but
    ``sold_date``, ``item_id`` and (in stores) ``store_id`` in place of the
    keys of day, item and store.  A line gets the keys of the versions valid on
    its day; of several, the greatest.  Lines with an item go to the table of
    their channel in ``store``, the others to ``<table>_rejected``; a missing
    store rejects nothing.

    Returns a row for each line: ``channel``, its order number, the columns of
    ``delivered`` named ``source_...``, ``sold_date``, ``item_sk``,
    ``store_sk`` and ``status`` ('loaded' or 'rejected')."""
    store = store or own_store(wh, "staged")
    days = F.broadcast(wh.table("date_dim").select(F.col("d_date").alias("_day"), F.col("d_date_sk").alias("_day_sk")))

    def versions(table, p):
        return wh.table(table).select(F.col(f"{p}_{table}_id").alias("id"), F.col(f"{p}_{table}_sk").alias("key"),
                                      F.col(f"{p}_rec_start_date").alias("valid_from"), F.col(f"{p}_rec_end_date").alias("valid_to"))

    found, tables = [], {}
    for channel, rows in delivered.items():
        table, p, order, *_ = LINES[channel]
        rows = with_valid_version(rows, versions("item", "i"), "item_id", "sold_date", f"{p}_item_sk")
        if channel == "store":
            rows = with_valid_version(rows, versions("store", "s"), "store_id", "sold_date", f"{p}_store_sk")
        rows = rows.join(days, F.col("sold_date") == F.col("_day"), "left").drop("_day").withColumnRenamed("_day_sk", f"{p}_sold_date_sk")
        status = F.when(F.col(f"{p}_item_sk").isNull(), "rejected").otherwise("loaded")
        stored = store.write(rows.withColumn("status", status), table, "status")
        source = [c for c in rows.columns if c.startswith("source_")]
        tables[table] = part_of(stored, "loaded", ("sold_date", "item_id", "store_id", *source))
        tables[f"{table}_rejected"] = part_of(stored, "rejected")
        store_sk = F.col(f"{p}_store_sk") if channel == "store" else F.lit(None).cast("bigint")
        found.append(store.read_stored(stored).select(
            F.lit(channel).alias("channel"), F.col(order).alias("order_number"), *source, "sold_date",
            F.col(f"{p}_item_sk").alias("item_sk"), store_sk.alias("store_sk"), F.col("_part").alias("status")))
    store.publish(tables)
    return reduce(DataFrame.union, found)
