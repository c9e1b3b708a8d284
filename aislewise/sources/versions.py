"""Tables that are replaced in one step.

A writer first stores new files beside the old ones, where no reader looks.
Then it publishes a small numbered list that says which files belong to which
table.  Readers follow the highest complete list.  So a job that is stopped at
any point leaves every table as it was, and several tables change together or
not at all.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.sources import files

#: Column that tells the parts of a table apart which were written together.
PART = "_part"


class TableStore:
    """The tables in the folder ``root``, as of the moment it is opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.number, self.tables = 0, {}
        numbers = sorted((int(p.rsplit("/", 1)[1]) for p in files.list_files(spark, f"{self.root}/_lists", "")), reverse=True)
        for number in numbers:
            self.number = max(self.number, number)
            try:
                self.tables = json.loads(files.read_text(spark, self._list(number)))
                break
            except ValueError:  # its writer was stopped; the list before holds
                continue

    def _list(self, number: int) -> str:
        return f"{self.root}/_lists/{number:010}"

    def write(self, df: DataFrame, name: str, part: str | None = None) -> dict:
        """Store rows for later publication.  With the column ``part``, rows
        of different values can be published as different tables."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df = df if part is None else df.withColumnRenamed(part, PART)
        (df.write if part is None else df.write.partitionBy(PART)).parquet(path)
        return {"path": path, "schema": df.schema.json()}

    def publish(self, tables: dict[str, dict]) -> None:
        """Make stored rows visible as tables, all at once; other tables stay.
        Fails, changing nothing, if somebody else has published meanwhile."""
        new = self.tables | tables
        files.create_text(self.spark, self._list(self.number + 1), json.dumps(new))
        self.number, self.tables = self.number + 1, new

    def read_stored(self, stored: dict) -> DataFrame:
        df = self.spark.read.schema(T.StructType.fromJson(json.loads(stored["schema"]))).parquet(stored["path"])
        if "part" in stored:
            df = df.where(F.col(PART) == stored["part"]).drop(PART, *stored.get("without", []))
        return df

    def read(self, name: str) -> DataFrame:
        return self.read_stored(self.tables[name])


def part_of(stored: dict, part: str, without: tuple[str, ...] = ()) -> dict:
    """The rows with one value of the part column, without some columns."""
    return stored | {"part": part, "without": list(without)}
