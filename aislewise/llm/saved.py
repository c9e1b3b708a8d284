"""Intermediate results kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the shared folder, so that later
    steps neither repeat the work nor depend on the executors that did it.
    Spark removes the files once nothing refers to them (with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``)."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
