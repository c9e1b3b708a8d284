"""Match store returns to their sale lines as both tables arrive as streams.

Sale lines and returns meet in Spark's stream-stream join on (ticket, item).
Each side carries a watermark on its own date, and the join only pairs a
return dated within ``horizon`` days after its sale (returns come 1 to 150
days after the sale), so Spark drops a sale from the join state once no
return can still reach it, and a return once no sale can.  Every pair is
emitted exactly once, whichever side arrives first.

Some pairs never leave the stream: rows without a date cannot be placed in
time, and a row that comes after its watermark, or a return dated outside the
horizon, is dropped.  Both streams therefore also log their (ticket, item,
date) keys; when the result is read, every pair that the logs hold and the
stream missed is added, as are the returns without any sale.
All outputs are written per micro-batch id, so a replayed batch overwrites
its own output after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources import files
from aislewise.streaming.running import day_of_key, read_stream
from aislewise.streaming.sinks import batch_writer, run_until_caught_up

PAIR_COLUMNS = ["ticket_number", "item_sk", "sold_date_sk", "returned_date_sk"]


def return_matching(spark: SparkSession, source_dir: str, out_dir: str, sales_glob: str | None = None,
                    returns_glob: str | None = None, files_per_batch: int | None = None,
                    horizon: int = 180, lateness: int = 90) -> None:
    """Run (or resume) the return-matching streams until caught up."""
    sales = read_stream(spark, source_dir, "store_sales", sales_glob, files_per_batch).select(
        F.col("ss_ticket_number").alias("s_ticket"), F.col("ss_item_sk").alias("s_item"),
        F.col("ss_sold_date_sk").alias("sold_date_sk"))
    returns = read_stream(spark, source_dir, "store_returns", returns_glob, files_per_batch).select(
        F.col("sr_ticket_number").alias("r_ticket"), F.col("sr_item_sk").alias("r_item"),
        F.col("sr_returned_date_sk").alias("returned_date_sk"))
    dated_sales = (sales.where(F.col("sold_date_sk").isNotNull())
                   .withColumn("sold_time", day_of_key(F.col("sold_date_sk")))
                   .withWatermark("sold_time", f"{lateness} days"))
    dated_returns = (returns.where(F.col("returned_date_sk").isNotNull())
                     .withColumn("returned_time", day_of_key(F.col("returned_date_sk")))
                     .withWatermark("returned_time", f"{lateness} days"))
    pairs = dated_sales.join(dated_returns, F.expr(
        f"s_ticket = r_ticket AND s_item = r_item AND returned_time >= sold_time "
        f"AND returned_time <= sold_time + INTERVAL {horizon} DAYS")).select(
        F.col("s_ticket").alias("ticket_number"), F.col("s_item").alias("item_sk"), "sold_date_sk",
        "returned_date_sk")
    run_until_caught_up(pairs.writeStream.outputMode("append").foreachBatch(batch_writer(f"{out_dir}/pairs")),
                        f"{out_dir}/checkpoint_pairs")
    for name, stream in (("sales", sales), ("returns", returns)):
        run_until_caught_up(stream.writeStream.outputMode("append").foreachBatch(batch_writer(f"{out_dir}/{name}")),
                            f"{out_dir}/checkpoint_{name}")


def _read(spark, path, schema):
    if files.exists(spark, path):
        return spark.read.parquet(path).select(*[c.split()[0] for c in schema.split(", ")])
    return spark.createDataFrame([], schema)


def read_return_matching(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every return with each matching sale; a return without any sale once,
    with no sale date."""
    pairs = _read(spark, f"{out_dir}/pairs",
                  "ticket_number bigint, item_sk bigint, sold_date_sk bigint, returned_date_sk bigint")
    sales = _read(spark, f"{out_dir}/sales", "s_ticket bigint, s_item bigint, sold_date_sk bigint")
    returns = _read(spark, f"{out_dir}/returns", "r_ticket bigint, r_item bigint, returned_date_sk bigint")
    sold = sales.groupBy("s_ticket", "s_item", "sold_date_sk").agg(F.count(F.lit(1)).alias("sold"))
    returned = returns.groupBy(F.col("r_ticket").alias("ticket_number"), F.col("r_item").alias("item_sk"), "returned_date_sk").agg(
        F.count(F.lit(1)).alias("returned"))
    due = returned.join(sold, (F.col("ticket_number") == F.col("s_ticket")) & (F.col("item_sk") == F.col("s_item")), "left")
    # Repeated rows count: n equal returns and m equal sales make n x m pairs.
    found = pairs.select(*PAIR_COLUMNS, F.lit(-1).cast("bigint").alias("n"))
    missed = (due.select(*PAIR_COLUMNS, (F.col("returned") * F.coalesce("sold", F.lit(1))).alias("n")).unionByName(found)
              .groupBy(*PAIR_COLUMNS).agg(F.sum("n").alias("n")).where("n > 0")
              .select(*PAIR_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n")))).drop("col"))
    return (pairs.select(*PAIR_COLUMNS).unionByName(missed)
            .withColumn("lag_days", F.col("returned_date_sk") - F.col("sold_date_sk")))


def streaming_return_matching(spark: SparkSession, root: str) -> DataFrame:
    """Store returns matched to their sale lines by streams over the
    store_sales and store_returns files of the warehouse at ``root``."""
    out = files.work_dir(spark, "return_matching")
    return_matching(spark, root, out, "store_sales*.parquet", "store_returns*.parquet")
    return read_return_matching(spark, out)


STREAMING_RETURN_MATCHING_SQL = """
SELECT sr_ticket_number AS ticket_number, sr_item_sk AS item_sk, ss_sold_date_sk AS sold_date_sk,
       sr_returned_date_sk AS returned_date_sk, sr_returned_date_sk - ss_sold_date_sk AS lag_days
FROM store_returns LEFT JOIN store_sales ON sr_ticket_number = ss_ticket_number AND sr_item_sk = ss_item_sk
"""
