"""Generate the warehouse at a scale factor, in independent chunks.

The given warehouse is the seed.  At scale ``k`` the growing tables
(customers, addresses, sales, returns, inventory) hold ``k`` copies of the
seed rows; copy ``c`` shifts every customer, address and warehouse key and
every ticket and order number by ``c`` strides, so copies never share a key
and every reference stays inside its copy.  The fixed tables (calendar,
products, stores, household profiles) are produced once, by copy 0.

Chunk ``i`` of ``n`` produces the copies ``c`` with ``c mod n == i``; its
rows depend only on the seed row and the copy number, so the chunks can run
anywhere, in any order, and their union is the same data set whatever ``n``
is.  Copies are made with ``explode`` on each seed row, not by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.schema import FIXED_TABLE_ROWS, TABLES, table
from aislewise.sources import files
from aislewise.sources.warehouse import Warehouse

# Key families shifted per copy: family -> columns holding such keys.
SHIFTED = {
    "customer": ["c_customer_sk", "ss_customer_sk", "sr_customer_sk", "cs_bill_customer_sk", "cs_ship_customer_sk",
                 "ws_bill_customer_sk", "ws_ship_customer_sk", "wr_refunded_customer_sk",
                 "wr_returning_customer_sk"],
    "address": ["ca_address_sk", "c_current_addr_sk", "ss_addr_sk", "sr_addr_sk", "cs_bill_addr_sk",
                "cs_ship_addr_sk", "ws_bill_addr_sk", "ws_ship_addr_sk", "wr_refunded_addr_sk",
                "wr_returning_addr_sk"],
    "warehouse": ["inv_warehouse_sk", "cs_warehouse_sk", "ws_warehouse_sk"],
    "ticket": ["ss_ticket_number", "sr_ticket_number"],
    "order": ["cs_order_number", "ws_order_number", "wr_order_number"],
}
# Business ids made unique per copy by a copy suffix.
RENAMED_IDS = ["c_customer_id", "ca_address_id"]


def strides(wh: Warehouse) -> dict:
    """Per key family, one more than the largest key in the seed (a scalar
    subquery): copy c adds c times this."""
    out = {}
    for family, cols in SHIFTED.items():
        maxima = []
        for name in TABLES:
            present = [c for c in cols if c in table(name).column_names]
            if present:
                top = F.greatest(*[F.col(c) for c in present]) if len(present) > 1 else F.col(present[0])
                maxima.append(wh.table(name).agg(F.max(top)).scalar())
        out[family] = F.coalesce(F.greatest(*maxima) if len(maxima) > 1 else maxima[0], F.lit(0)) + 1
    return out


def generate_chunk(wh: Warehouse, scale: int, chunk: int, chunks: int,
                   stride: dict | None = None) -> dict[str, DataFrame]:
    """Tables of chunk ``chunk`` (0-based) of ``chunks`` at scale ``scale``."""
    stride = stride or strides(wh)
    copies = [c for c in range(scale) if c % chunks == chunk]
    out = {}
    for name in TABLES:
        t = table(name)
        if name in FIXED_TABLE_ROWS:
            if 0 in copies:
                out[name] = wh.table(name).select(*t.column_names)
            continue
        if not copies:
            continue
        rows = wh.table(name).select(*t.column_names, F.explode(F.array(*[F.lit(c) for c in copies])).alias("_copy"))
        cols = []
        for c in t.columns:
            family = next((f for f, members in SHIFTED.items() if c.name in members), None)
            if family:
                col = (F.col(c.name) + F.col("_copy") * stride[family]).cast(c.dtype)
            elif c.name in RENAMED_IDS:
                col = F.when(F.col("_copy") == 0, F.col(c.name)).otherwise(
                    F.concat(F.col(c.name), F.lit("-"), F.col("_copy").cast("string")))
            else:
                col = F.col(c.name)
            cols.append(col.alias(c.name))
        out[name] = rows.select(*cols)
    return out


def chunked_generation(spark: SparkSession, root: str, scale: int = 2, chunks: int = 2,
                       out_root: str | None = None) -> DataFrame:
    """Generate the warehouse at ``root`` scaled ``scale`` times, as
    ``chunks`` chunks written to ``out_root/chunk_<i>/<table>``; report the
    rows of every table in every chunk."""
    wh = Warehouse(spark, root)
    out_root = out_root or files.work_dir(spark, "generate")
    stride = strides(wh)
    for i in range(chunks):
        for name, df in generate_chunk(wh, scale, i, chunks, stride).items():
            df.write.mode("overwrite").parquet(f"{out_root}/chunk_{i}/{name}")
    counts = []
    for i in range(chunks):
        for name in TABLES:
            path = f"{out_root}/chunk_{i}/{name}"
            if files.exists(spark, path):
                counts.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"),
                                                              F.lit(i).alias("chunk")))
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    return rows.groupBy("table_name", "chunk").agg(F.count(F.lit(1)).alias("rows")).orderBy("table_name", "chunk")
