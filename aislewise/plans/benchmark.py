"""Timed runs of every analysis: one power run in name order, and several
concurrent streams each in its own seeded order.  Each analysis is run in
full (every result row computed) with Spark's cache cleared first."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.warehouse import Warehouse


def _analyses():
    from aislewise.plans.catalog import ANALYSES
    return ANALYSES


def _timed(wh: Warehouse, name: str) -> tuple[int | None, float]:
    """Write every column of the result to Spark's no-op sink, so that no part
    of the analysis is optimised away, and count the rows on their way."""
    start, seen = time.time(), Observation()
    try:
        result = _analyses()[name][0](wh)
        result.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
        rows = seen.get["rows"]
    except Exception:  # a failing analysis is recorded, the run goes on
        rows = None
    return rows, time.time() - start


def benchmark_power_run(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Run every analysis once, in name order, uncached, and record its row
    count and elapsed seconds (rows NULL when it fails; the run goes on)."""
    wh = Warehouse(spark, root)
    out = []
    for name in sorted(names or _analyses()):
        spark.catalog.clearCache()
        rows, seconds = _timed(wh, name)
        out.append((name, rows, seconds))
    return spark.createDataFrame(out, "query_name string, rows bigint, seconds double")


def benchmark_throughput_run(spark: SparkSession, root: str, streams: int = 4, seed: int = 0,
                             names: list[str] | None = None) -> DataFrame:
    """Run ``streams`` concurrent streams, each running every analysis once
    in its own seeded order, and record rows and seconds per stream and
    analysis."""
    names = sorted(names or _analyses())
    spark.catalog.clearCache()

    def run(stream: int):
        order = list(names)
        random.Random(seed * 1000 + stream).shuffle(order)
        wh = Warehouse(spark, root)
        return [(stream, name, *_timed(wh, name)) for name in order]

    with ThreadPoolExecutor(max_workers=streams) as pool:
        results = [row for rows in pool.map(run, range(1, streams + 1)) for row in rows]
    return spark.createDataFrame(results, "stream int, query_name string, rows bigint, seconds double")
