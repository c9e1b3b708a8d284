"""The stored sales rollup equals a full rollup after each arrival of files."""

import os

import pyarrow.parquet as pq
import pytest

from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.rollup import STREAMING_SALES_ROLLUP_SQL, read_rollup, streaming_sales_rollup, update_rollup

from tests.oracle import assert_same, data_dir, run_sql


def assert_rollup(df, root):
    columns, expected = run_sql(STREAMING_SALES_ROLLUP_SQL, root)
    assert_same([tuple(r) for r in df.collect()], df.columns, expected, columns)


def test_odd_rows(spark, odd_dir):
    assert_rollup(streaming_sales_rollup(spark, odd_dir), odd_dir)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_files_that_arrive_later_are_merged_in(spark, scratch_dir, files_per_batch):
    """Customers of the first files return in the second, and count once."""
    full, landing = data_dir("sf0.001"), f"{scratch_dir}/landing"
    os.mkdir(landing)
    wh = Warehouse(spark, full)
    for step, (first, last) in enumerate([(0, 0.4), (0.4, 1)]):
        seen = f"{scratch_dir}/seen{step}"
        os.mkdir(seen)
        for name in ("item", "date_dim"):
            os.symlink(f"{full}/{name}.parquet", f"{seen}/{name}.parquet")
        for name in ("store_sales", "catalog_sales", "web_sales"):
            rows = pq.read_table(f"{full}/{name}.parquet")
            a, b = int(first * len(rows)), int(last * len(rows))
            middle = (a + b) // 2
            pq.write_table(rows.slice(a, middle - a), f"{landing}/{name}_{step}a.parquet")
            pq.write_table(rows.slice(middle, b - middle), f"{landing}/{name}_{step}b.parquet")
            pq.write_table(rows.slice(0, b), f"{seen}/{name}.parquet")
        for _ in range(2):  # the second run finds nothing new
            update_rollup(wh, landing, f"{scratch_dir}/rollup", files_per_batch)
        assert_rollup(read_rollup(spark, f"{scratch_dir}/rollup"), seen)
