"""Find the version of a record that was valid on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days in one time bucket of the join.
BUCKET_DAYS = 366


def with_valid_version(rows: DataFrame, versions: DataFrame, id_col: str, day_col: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``key`` of the ``versions`` (``id``, ``key``,
    ``valid_from``, ``valid_to``) of the row's id that are valid on its day,
    both bounds included.  A null bound is open.  Null if no version is valid,
    or if the row has no id or day.

    Each id and day is looked up once, however many rows share it, and only
    against versions that are valid in the same year or so.
    """
    wanted = rows.select(F.col(id_col).alias("id"), F.col(day_col).alias("day")).where(
        "id is not null and day is not null").distinct()
    span = wanted.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    bucket = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    start, end = F.greatest("valid_from", "first"), F.least("valid_to", "last")  # these skip nulls
    listed = (versions.join(F.broadcast(span)).where(start <= end)
              .select("id", "key", "valid_from", "valid_to", F.explode(F.sequence(bucket(start), bucket(end))).alias("bucket")))
    valid = (F.coalesce(F.col("valid_from") <= F.col("day"), F.lit(True))
             & F.coalesce(F.col("day") <= F.col("valid_to"), F.lit(True)))
    found = (wanted.withColumn("bucket", bucket(F.col("day"))).join(listed, ["id", "bucket"]).where(valid)
             .groupBy(F.col("id").alias("_id"), F.col("day").alias("_day")).agg(F.max("key").alias(name)))
    return rows.join(found, (F.col(id_col) == F.col("_id")) & (F.col(day_col) == F.col("_day")), "left").drop("_id", "_day")
