"""Table report and benchmark runs against direct counts."""

import os
import shutil

from aislewise.plans.benchmark import benchmark_power_run, benchmark_throughput_run
from aislewise.plans.quality import table_report
from aislewise.schema import TABLES


def test_table_report_counts_rows_and_bytes(spark, sf001):
    report = {r.table_name: r for r in table_report(spark, sf001).collect()}
    assert set(report) == set(TABLES) | {"TOTAL"}
    for name in TABLES:
        path = f"{sf001}/{name}.parquet"
        assert report[name].rows == spark.read.parquet(path).count()
        size = os.path.getsize(path) if os.path.isfile(path) else sum(
            os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
        assert abs(report[name].size_gb * 1024 ** 3 - size) < 1
    assert report["TOTAL"].rows == sum(report[n].rows for n in TABLES)
