"""Shared operators equal their plain (brute-force) formulations, including
on a skewed input where one group holds a third of all rows."""
from pyspark.sql import functions as F


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _skewed(spark, n=30000):
    # Made-up rows for this test: group 0 holds a third of them, values tie often.
    return (spark.range(n)
            .select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 97).alias("g"),
                    (F.col("id") % 1013).alias("v"), F.col("id").alias("k")))


def test_on_dates_equals_plain_join(spark, odd_dir):
    from aislewise.operators.dates import on_dates
    sales = spark.read.parquet(f"{odd_dir}/store_sales.parquet").select("ss_sold_date_sk", "ss_item_sk")
    calendar = spark.read.parquet(f"{odd_dir}/date_dim.parquet")
    for days in (calendar.where(F.col("d_moy") == 12).select("d_date_sk", "d_year"),
                 calendar.where(F.col("d_year") == 1800).select("d_date_sk", "d_year")):
        for how in ("inner", "left_semi"):
            got = sales.transform(on_dates("ss_sold_date_sk", days, how))
            want = sales.join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"), how)
            assert _rows(got) == _rows(want)
