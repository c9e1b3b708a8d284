"""Streams over many files, in a late-arriving order and across a restart,
end with the batch answer."""

import os

from pyspark.sql import functions as F

from aislewise.streaming.matching import read_return_matching, return_matching, streaming_return_matching
from aislewise.streaming.rollup import streaming_sales_rollup
from aislewise.streaming.running import (read_stock_levels, read_store_revenue, stock_levels, store_revenue,
                                         streaming_stock_levels, streaming_store_revenue)


def _write_files(df, folder, scratch, piece, pieces):
    """Write ``df`` as one file per value of ``piece`` (0 .. pieces - 1),
    numbered by that value, so file order is arrival order."""
    for i in range(pieces):
        tmp = f"{scratch}/tmp_{i}"
        df.where(piece == i).coalesce(1).write.mode("overwrite").parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{src}", f"{folder}/part_{i:03d}.parquet")


def _monthly_with_late_neighbours(date_col):
    """File number per row: 30-day blocks of the date key, each pair of
    neighbouring blocks swapped, so a file can arrive up to about 60 days
    after later-dated rows (within the 90 days the stream accepts)."""
    block = F.floor((F.col(date_col) - 2450815) / 30).cast("int")
    swapped = F.when(block % 2 == 0, block + 1).otherwise(block - 1)
    return F.coalesce(swapped, F.lit(0)), 90


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_store_revenue_across_restart(spark, odd_dir, scratch_dir):
    sales = spark.read.parquet(f"{odd_dir}/store_sales.parquet")
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    os.makedirs(src)
    piece, pieces = _monthly_with_late_neighbours("ss_sold_date_sk")
    _write_files(sales, src, scratch_dir, piece, pieces)
    store_revenue(spark, src, out, files_per_batch=8)
    store_revenue(spark, src, out, files_per_batch=8)  # restart: nothing new, nothing doubled
    expected = (sales.groupBy("ss_store_sk", "ss_sold_date_sk")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("ss_ext_sales_price").alias("revenue")))
    assert _same(read_store_revenue(spark, out), expected)


def test_stock_levels_ignore_older_late_rows(spark, odd_dir, scratch_dir):
    inv = spark.read.parquet(f"{odd_dir}/inventory.parquet")
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    os.makedirs(src)
    # Snapshots spread over five files whatever their date, so later files
    # also hold older snapshots.
    _write_files(inv, src, scratch_dir, F.pmod(-F.col("inv_date_sk"), F.lit(5)), 5)
    stock_levels(spark, src, out, files_per_batch=1)
    latest = inv.groupBy("inv_item_sk", "inv_warehouse_sk").agg(F.max("inv_date_sk").alias("d"))
    expected = (inv.join(latest, ["inv_item_sk", "inv_warehouse_sk"])
                .where(F.col("inv_date_sk") == F.col("d"))
                .groupBy("inv_item_sk", "inv_warehouse_sk", "inv_date_sk")
                .agg(F.max("inv_quantity_on_hand").alias("q")))
    assert _same(read_stock_levels(spark, out), expected)


def test_return_matching_equals_batch_left_join(spark, odd_dir, scratch_dir):
    sales = spark.read.parquet(f"{odd_dir}/store_sales.parquet")
    returns = spark.read.parquet(f"{odd_dir}/store_returns.parquet")
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    os.makedirs(f"{src}/sales")
    os.makedirs(f"{src}/returns")
    piece, pieces = _monthly_with_late_neighbours("ss_sold_date_sk")
    _write_files(sales, f"{src}/sales", f"{scratch_dir}/s", piece, pieces)
    piece, pieces = _monthly_with_late_neighbours("sr_returned_date_sk")
    _write_files(returns, f"{src}/returns", f"{scratch_dir}/r", piece, pieces)
    os.rename(f"{src}/returns", f"{src}/r")
    for part in os.listdir(f"{src}/r"):
        os.rename(f"{src}/r/{part}", f"{src}/sales/ret_{part}")
    return_matching(spark, f"{src}/sales", out, "part_*.parquet", "ret_part_*.parquet", files_per_batch=12)
    return_matching(spark, f"{src}/sales", out, "part_*.parquet", "ret_part_*.parquet", files_per_batch=12)
    expected = (returns.join(sales, (returns.sr_ticket_number == sales.ss_ticket_number)
                             & (returns.sr_item_sk == sales.ss_item_sk), "left")
                .select(F.col("sr_ticket_number").alias("ticket_number"), F.col("sr_item_sk").alias("item_sk"),
                        F.col("ss_sold_date_sk").alias("sold_date_sk"),
                        F.col("sr_returned_date_sk").alias("returned_date_sk"))
                .withColumn("lag_days", F.col("returned_date_sk") - F.col("sold_date_sk")))
    assert _same(read_return_matching(spark, out), expected)


def test_pairs_that_the_stream_missed_are_added(spark, scratch_dir):
    """Of two equal returns one pair was streamed; the others were late, outside the horizon, undated or unsold."""
    day = 2451180
    for name, columns, rows in (
            ("pairs", "ticket_number bigint, item_sk bigint, sold_date_sk bigint, returned_date_sk bigint", [(1, 1, day, day + 5)]),
            ("sales", "s_ticket bigint, s_item bigint, sold_date_sk bigint", [(1, 1, day), (2, 1, day), (3, 1, None)]),
            ("returns", "r_ticket bigint, r_item bigint, returned_date_sk bigint",
             [(1, 1, day + 5), (1, 1, day + 5), (2, 1, day + 400), (3, 1, day), (4, 1, day), (None, 1, None)])):
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/{name}")
    got = sorted((tuple(r) for r in read_return_matching(spark, scratch_dir).collect()), key=str)
    assert got == sorted([(1, 1, day, day + 5, 5)] * 2 + [(2, 1, day, day + 400, 400), (3, 1, None, day, None), (4, 1, None, day, None),
                                                          (None, 1, None, None, None)], key=str)


def test_streams_read_tables_stored_as_folders(spark, odd_dir, scratch_dir):
    """A table is one file or a folder of part files; the streams return the same rows for both."""
    for name in ("store_sales", "store_returns", "catalog_sales", "web_sales", "inventory", "item", "date_dim"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for query in (streaming_store_revenue, streaming_stock_levels, streaming_return_matching, streaming_sales_rollup):
        expected = query(spark, odd_dir)
        assert expected.count() > 0
        assert _same(query(spark, scratch_dir), expected)
