"""Keep the stored warehouse clean and current: repair fact tables, archive
old sales, and merge new versions into the product history.

Each job stores its tables in a ``TableStore``, which readers see change in
one step, and reports what it did.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.copies import without_copies
from aislewise.operators.ranking import number_rows
from aislewise.operators.sized import broadcast_if_small
from aislewise.session import run_concurrently
from aislewise.sources import files
from aislewise.sources.versions import PART, TableStore, part_of
from aislewise.sources.warehouse import analysis

#: Fact tables with the columns that identify a row.
FACT_KEYS = {
    "store_sales": ["ss_item_sk", "ss_ticket_number"],
    "store_returns": ["sr_item_sk", "sr_ticket_number"],
    "catalog_sales": ["cs_item_sk", "cs_order_number"],
    "catalog_returns": ["cr_item_sk", "cr_order_number"],
    "web_sales": ["ws_item_sk", "ws_order_number"],
    "web_returns": ["wr_item_sk", "wr_order_number"],
    "inventory": ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"],
}
#: What a fact table's key column refers to, by the end of its name.
PARENTS = {
    "date_sk": ("date_dim", "d_date_sk"),
    "item_sk": ("item", "i_item_sk"),
    "store_sk": ("store", "s_store_sk"),
    "promo_sk": ("promotion", "p_promo_sk"),
    "hdemo_sk": ("household_demographics", "hd_demo_sk"),
    "cdemo_sk": ("customer_demographics", "cd_demo_sk"),
    "addr_sk": ("customer_address", "ca_address_sk"),
    "customer_sk": ("customer_dim", "c_customer_sk"),
}
#: The columns of each fact table that refer to another table.
REFERENCES = {
    "store_sales": ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_cdemo_sk", "ss_hdemo_sk", "ss_addr_sk",
                    "ss_store_sk", "ss_promo_sk"],
    "store_returns": ["sr_returned_date_sk", "sr_item_sk", "sr_customer_sk", "sr_cdemo_sk", "sr_hdemo_sk", "sr_addr_sk",
                      "sr_store_sk"],
    "catalog_sales": ["cs_sold_date_sk", "cs_ship_date_sk", "cs_bill_customer_sk", "cs_bill_cdemo_sk", "cs_bill_hdemo_sk",
                      "cs_bill_addr_sk", "cs_ship_customer_sk", "cs_ship_cdemo_sk", "cs_ship_hdemo_sk", "cs_ship_addr_sk",
                      "cs_item_sk", "cs_promo_sk"],
    "catalog_returns": ["cr_returned_date_sk", "cr_item_sk", "cr_refunded_customer_sk", "cr_refunded_cdemo_sk",
                        "cr_refunded_hdemo_sk", "cr_refunded_addr_sk", "cr_returning_customer_sk", "cr_returning_cdemo_sk",
                        "cr_returning_hdemo_sk", "cr_returning_addr_sk"],
    "web_sales": ["ws_sold_date_sk", "ws_ship_date_sk", "ws_item_sk", "ws_bill_customer_sk", "ws_bill_cdemo_sk",
                  "ws_bill_hdemo_sk", "ws_bill_addr_sk", "ws_ship_customer_sk", "ws_ship_cdemo_sk", "ws_ship_hdemo_sk",
                  "ws_ship_addr_sk", "ws_promo_sk"],
    "web_returns": ["wr_returned_date_sk", "wr_item_sk", "wr_refunded_customer_sk", "wr_refunded_cdemo_sk",
                    "wr_refunded_hdemo_sk", "wr_refunded_addr_sk", "wr_returning_customer_sk", "wr_returning_cdemo_sk",
                    "wr_returning_hdemo_sk", "wr_returning_addr_sk"],
    "inventory": ["inv_date_sk", "inv_item_sk"],
}
#: Each returns table with the sales table it belongs to.
RETURNS_OF = {"store_returns": "store_sales", "catalog_returns": "catalog_sales", "web_returns": "web_sales"}
DATE_COLUMNS = {
    "store_sales": "ss_sold_date_sk", "catalog_sales": "cs_sold_date_sk", "web_sales": "ws_sold_date_sk",
    "store_returns": "sr_returned_date_sk", "catalog_returns": "cr_returned_date_sk", "web_returns": "wr_returned_date_sk",
    "inventory": "inv_date_sk",
}


def parent_of(column: str) -> tuple[str, str]:
    """The table and key that a column refers to."""
    return next(parent for end, parent in PARENTS.items() if column.endswith(f"_{end}"))


def own_store(wh, job: str) -> TableStore:
    """A new store in the session's shared folder."""
    return TableStore(wh.spark, files.work_dir(wh.spark, job))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def references(df: DataFrame, columns: list[str], *more: str | Column) -> DataFrame:
    """A row for each non-null value of ``columns``: ``column``, ``parent``
    (the table it refers to) and ``key``, after the columns ``more``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(parent_of(c)[0]).alias("parent"), F.col(c).alias("key")) for c in columns])
    return df.select(*more, F.explode(pairs).alias("r")).select("*", "r.*").drop("r").where("key is not null")


def unknown_references(wh) -> DataFrame:
    """The distinct values in fact tables that have no row in the table they
    refer to: ``column``, ``parent``, ``key``."""
    used = _union([references(wh.table(name), columns) for name, columns in REFERENCES.items()]).distinct()
    known = _union([wh.table(t).select(F.lit(t).alias("parent"), F.col(k).alias("key")) for t, k in PARENTS.values()])
    # Some parent tables are tiny as files but hold millions of rows, so their size misleads Spark.
    return used.join(known.hint("merge"), ["parent", "key"], "left_anti")


@analysis
def repair_fact_tables(wh, store: TableStore | None = None):
    """Store every fact table without repeated rows and without rows that
    refer to nothing, and the latter apart in ``<table>_quarantine``, with the
    names of their broken keys.

    Rows equal in a table's key are copies, of which one stays.  Returns a row
    for each fact table: ``table_name``, ``rows_read``, ``repeats_removed``,
    ``rows_quarantined``, ``rows_kept``.  Repairing the repaired tables again
    removes nothing."""
    store = store or own_store(wh, "repaired")
    unknown = broadcast_if_small(unknown_references(wh))

    def repair(name):
        keys = FACT_KEYS[name]
        broken = (references(wh.table(name), REFERENCES[name], *[F.col(k).alias(f"_{k}") for k in keys])
                  .join(unknown, ["column", "parent", "key"]).groupBy(*[f"_{k}" for k in keys])
                  .agg(F.sort_array(F.collect_set("column")).alias("broken_keys")))
        clean = without_copies(wh.table(name), keys).join(
            broadcast_if_small(broken), reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in keys]), "left").drop(*[f"_{k}" for k in keys])
        part = F.when(F.col("broken_keys").isNotNull(), "quarantined").otherwise("kept")
        return name, store.write(clean.withColumn("part", part), name, "part")

    stored = dict(run_concurrently(repair, FACT_KEYS))
    store.publish({n: part_of(s, "kept", ("broken_keys",)) for n, s in stored.items()}
                  | {f"{n}_quarantine": part_of(s, "quarantined") for n, s in stored.items()})
    counts = _union([_union([wh.table(n).select(F.lit("read").alias(PART)), store.read_stored(s).select(PART)])
                     .select(F.lit(n).alias("table_name"), PART) for n, s in stored.items()]).groupBy("table_name").agg(
        *[F.count(F.when(F.col(PART) == p, 1)).alias(p) for p in ("read", "quarantined", "kept")])
    every = wh.spark.createDataFrame([(n,) for n in stored], "table_name string")
    n = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return every.join(counts, "table_name", "left").select(
        "table_name", n("read").alias("rows_read"), (n("read") - n("quarantined") - n("kept")).alias("repeats_removed"),
        n("quarantined").alias("rows_quarantined"), n("kept").alias("rows_kept"))


def _repair_sql() -> str:
    """The report's counts, table by table."""
    parts = []
    for name, keys in FACT_KEYS.items():
        references = ["({0} IS NOT NULL AND {0} NOT IN (SELECT {2} FROM {1}))".format(c, *parent_of(c)) for c in REFERENCES[name]]
        parts.append(f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read,
  (SELECT count(*) FROM {name}) - count(*) AS repeats_removed, count(*) FILTER (WHERE bad) AS rows_quarantined,
  count(*) FILTER (WHERE NOT bad) AS rows_kept
FROM (SELECT {' OR '.join(references)} AS bad FROM (SELECT DISTINCT ON ({', '.join(keys)}) * FROM {name}))""")
    return "\nUNION ALL\n".join(parts)


REPAIR_FACT_TABLES_SQL = _repair_sql()


@analysis
def purge_old_sales(wh, cutoff: datetime.date = datetime.date(1999, 1, 1), store: TableStore | None = None):
    """Move sales before ``cutoff``, their returns and stock of before it to
    ``<table>_archive`` tables, all in one step.

    A return goes with its sold line, whatever its own date.  Rows without a
    known date stay, and so do returns without a sold line; copies share their
    fate.  Returns a row for each fact table: ``table_name``, ``rows_before``,
    ``rows_archived``, ``rows_after``, ``oldest_date`` (the earliest known date
    that is left)."""
    store = store or own_store(wh, "purged")
    days = F.broadcast(wh.table("date_dim").select(F.col("d_date_sk").alias("_day_sk"), F.col("d_date").alias("_day")))

    def dated(name):
        df = wh.table(name)
        return df.join(days, F.col(DATE_COLUMNS[name]) == F.col("_day_sk"), "left").drop("_day_sk")

    def split(name):
        df, old = dated(name), F.coalesce(F.col("_day") < F.lit(cutoff), F.lit(False))
        if name in RETURNS_OF:
            sales, keys = RETURNS_OF[name], FACT_KEYS[name]
            gone = dated(sales).where(old).select(*[F.col(c).alias(f"_{k}") for c, k in zip(FACT_KEYS[sales], keys)]).distinct()
            df = df.join(gone, reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in keys]), "left")
            old = F.col(f"_{keys[0]}").isNotNull()
        parted = df.withColumn("part", F.when(old, "archived").otherwise("kept"))
        return name, store.write(parted.select(*wh.table(name).columns, "_day", "part"), name, "part")

    stored = dict(run_concurrently(split, FACT_KEYS))
    store.publish({n: part_of(s, "kept", ("_day",)) for n, s in stored.items()}
                  | {f"{n}_archive": part_of(s, "archived", ("_day",)) for n, s in stored.items()})
    archived = F.col(PART) == "archived"
    return _union([store.read_stored(s).agg(
        F.count("*").alias("rows_before"), F.count(F.when(archived, 1)).alias("rows_archived"),
        F.count(F.when(~archived, 1)).alias("rows_after"), F.min(F.when(~archived, F.col("_day"))).alias("oldest_date"),
    ).select(F.lit(n).alias("table_name"), "*") for n, s in stored.items()])


def _purge_sql() -> str:
    parts = []
    for name, date in DATE_COLUMNS.items():
        old = f"coalesce({date} IN (SELECT d_date_sk FROM date_dim WHERE d_date < DATE '1999-01-01'), false)"
        if name in RETURNS_OF:
            sales = RETURNS_OF[name]
            own, sold = (", ".join(FACT_KEYS[t]) for t in (name, sales))
            old = f"""({own}) IN (SELECT ({sold}) FROM {sales} JOIN date_dim ON {DATE_COLUMNS[sales]} = d_date_sk
              WHERE d_date < DATE '1999-01-01')"""
        parts.append(f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE old) AS rows_archived,
  count(*) FILTER (WHERE NOT old) AS rows_after, min(d_date) FILTER (WHERE NOT old) AS oldest_date
FROM (SELECT {date} AS day, {old} AS old FROM {name}) LEFT JOIN date_dim ON day = d_date_sk""")
    return "\nUNION ALL\n".join(parts)


PURGE_OLD_SALES_SQL = _purge_sql()


def merge_versions(history: DataFrame, changes: DataFrame, day: datetime.date) -> DataFrame:
    """Merge new prices (``item_id``, ``price``) into the product ``history``.

    A product's current version is its row with the greatest key.  Where its
    price differs from the new one, it ends on the day before ``day``, and a
    new version with the new price starts on ``day``, with a key above all
    others.  All other rows stay, and merging the same changes again alters
    nothing.  Changes to unknown products, without a price, or repeated with
    the same price have no further effect."""
    current = history.groupBy("i_item_id").agg(F.max("i_item_sk").alias("_current"))
    new = changes.where("price is not null").groupBy(F.col("item_id").alias("i_item_id")).agg(F.max("price").alias("_price"))
    merged = history.join(current.join(new, "i_item_id"), "i_item_id", "left").withColumn(
        "_closed", F.coalesce((F.col("i_item_sk") == F.col("_current")) & ~F.col("i_current_price").eqNullSafe(F.col("_price")), F.lit(False)))
    columns = history.columns
    closed = F.when(F.col("_closed"), F.lit(day - datetime.timedelta(days=1))).otherwise(F.col("i_rec_end_date"))
    top = history.agg(F.max("i_item_sk").alias("_top"))
    opened = (number_rows(merged.where("_closed"), [F.col("i_item_id")], "_n").join(F.broadcast(top))
              .withColumns({"i_item_sk": F.col("_top") + F.col("_n"), "i_rec_start_date": F.lit(day),
                            "i_rec_end_date": F.lit(None).cast("date"),
                            "i_current_price": F.col("_price").cast(history.schema["i_current_price"].dataType)}))
    return merged.withColumn("i_rec_end_date", closed).select(columns).union(opened.select(columns))


def merge_item_versions(wh, changes: DataFrame, day: datetime.date, store: TableStore | None = None) -> DataFrame:
    """Merge price ``changes`` into the item table, store it, and return the
    whole history: ``item_id``, ``version`` (1, 2, ... by key), its dates,
    price, brand and name."""
    store = store or own_store(wh, "merged")
    store.publish({"item": store.write(merge_versions(wh.table("item"), changes, day), "item")})
    version = F.row_number().over(Window.partitionBy("i_item_id").orderBy("i_item_sk"))
    return store.read("item").select(
        F.col("i_item_id").alias("item_id"), version.alias("version"), F.col("i_rec_start_date").alias("rec_start_date"),
        F.col("i_rec_end_date").alias("rec_end_date"), F.col("i_current_price").alias("current_price"),
        F.col("i_brand").alias("brand"), F.col("i_product_name").alias("product_name"))
