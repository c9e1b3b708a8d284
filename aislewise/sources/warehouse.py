"""Table resolver: one object that hands out the warehouse's tables.

Analyses never open files themselves.  They ask a ``Warehouse`` for a table
by name, so the same analysis runs over a Parquet folder, over tables built
in memory for a test, or over tables spread across several replicas.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.schema import FIXED_TABLE_ROWS


class Warehouse:
    """Resolve table names to DataFrames.

    ``root`` is a folder holding ``<table>.parquet`` (file or folder) per
    table; ``frames`` maps names to ready DataFrames and wins over ``root``;
    ``resolver`` is any callable name -> DataFrame and wins over both.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 resolver: Callable[[str], DataFrame] | None = None,
                 suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.frames = dict(frames or {})
        self.resolver = resolver
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no root folder to find table {name!r}")
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.resolver is not None:
                df = self.resolver(name)
            elif name in self.frames:
                df = self.frames[name]
            else:
                df = self.spark.read.parquet(self.path(name))
            self._cache[name] = df
        return self._cache[name]

    def dim(self, name: str) -> DataFrame:
        """A dimension table, marked for broadcast when its size is bounded.

        Only tables whose row count is fixed whatever the scale (calendar,
        products, stores, household profiles) carry the hint; growing tables
        such as customers and addresses are left to Spark's size checks.
        """
        df = self.table(name)
        return F.broadcast(df) if name in FIXED_TABLE_ROWS else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def analysis(fn):
    """Let an analysis take either a ``Warehouse`` or ``(spark, root)``.

    ``brand_sales(warehouse, month=11)`` and ``brand_sales(spark, "/data")``
    both work; the second form opens a Parquet warehouse at ``root``.
    """

    @functools.wraps(fn)
    def run(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            root, *args = args
            source = Warehouse(source, root)
        return fn(source, *args, **kwargs)

    run.analysis = fn
    return run
