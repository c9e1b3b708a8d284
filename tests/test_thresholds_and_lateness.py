"""Amounts exactly on a threshold, very late data, empty tables and a rewritten calendar."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from aislewise.functions.columns import versus_average
from aislewise.operators.dates import date_key_bounds
from aislewise.plans.catalog import ANALYSES
from aislewise.plans.quality import row_counts, table_report
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.running import read_store_revenue, store_revenue


def test_amount_on_the_threshold_is_not_above_it(spark):
    rows = [("3.60", "9.00", 3), ("1.00", "2.50", 3), ("3.61", "9.00", 3), ("3.59", "9.00", 3)]
    df = spark.createDataFrame([(Decimal(v), Decimal(t), n) for v, t, n in rows], "v decimal(17,2), t decimal(27,2), n long")
    got = df.select(versus_average(F.col("v"), 1.2, F.col("t"), F.col("n")).alias("s")).collect()
    assert [r.s for r in got] == [0, 0, 1, -1]


def test_rewritten_calendar_counts_at_once(spark, scratch_dir):
    for first in (10, 500):
        spark.range(first, first + 5).toDF("d_date_sk").write.mode("overwrite").parquet(scratch_dir + "/days")
        assert date_key_bounds(spark.read.parquet(scratch_dir + "/days")) == (first, first + 4)


def test_empty_table_is_reported(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/store.parquet").limit(0).write.parquet(f"{scratch_dir}/store.parquet")
    wh = Warehouse(spark, scratch_dir)
    assert {r.table_name: r.rows for r in table_report(wh, names=["store"]).collect()} == {"store": 0, "TOTAL": 0}
    assert [tuple(r) for r in row_counts(wh, ["store"]).collect()] == [("store", 0)]


def test_old_files_and_rows_90_days_late_count(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/store_sales.parquet").where("ss_store_sk is not null").limit(2)
    for k, day in enumerate((2451600, 2451510, 2451511)):
        lines.withColumn("ss_sold_date_sk", F.lit(day).cast("long")).coalesce(1).write.mode("append").parquet(scratch_dir + "/in")
        if k:  # as if copied from an archive
            for name in os.listdir(scratch_dir + "/in"):
                if name.endswith(".parquet") and name not in seen:
                    os.utime(f"{scratch_dir}/in/{name}", (1_500_000_000 + k, 1_500_000_000 + k))
        seen = set(os.listdir(scratch_dir + "/in"))
        store_revenue(spark, scratch_dir + "/in", scratch_dir + "/out")
    assert read_store_revenue(spark, scratch_dir + "/out").agg(F.sum("lines")).first()[0] == 6


def test_every_analysis_runs_on_odd_rows(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    for name, (fn, sql) in ANALYSES.items():
        if not sql:
            df = fn(wh)
            assert len(set(df.columns)) == len(df.columns), name
            df.collect()


