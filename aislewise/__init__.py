"""Retail warehouse analytics on Spark.

The package answers decision-support questions over a store / catalog / web
retail warehouse, loads and checks the warehouse's delimited chunk files, and
keeps a few running aggregates current from streams.  Every job is a lazy
Spark DataFrame plan; nothing passes whole through the Spark driver.
"""

from aislewise.session import build_session
from aislewise.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
