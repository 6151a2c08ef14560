"""A warehouse whose three tables are replaced in one move.

Each load writes its tables into a folder that no reader uses. One small row, appended
when the load is complete, makes that folder the current one. So a load that stops
anywhere leaves readers with the old tables, whole, and nobody sees old and new mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.sources.warehouse import Warehouse, path_exists

# Loads take turns in so many folders: the tables before the current ones stay readable until the next load.
FOLDERS = 2


class Releases:
    """The loads of a warehouse under ``root``. One load may run at a time; readers may come at any time."""

    def __init__(self, spark: SparkSession, root: str, variant: str = "pipeline"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.variant = variant

    def _log(self) -> str:
        return f"{self.root}/releases"

    def last(self) -> int:
        """Number of the current load; 0 before the first."""
        if not path_exists(self.spark, self._log()):
            return 0
        return self.spark.read.parquet(self._log()).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]

    def _tables(self, number: int) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/load-{number % FOLDERS}", variant=self.variant)

    def current(self) -> Warehouse:
        """The tables as readers find them. Keep the result for a report that must see one load only."""
        number = self.last()
        if not number:
            raise LookupError(f"no finished load under {self.root}")
        return self._tables(number)

    def upcoming(self) -> Warehouse:
        """Where the next load writes. Tables that a stopped load left there are overwritten."""
        return self._tables(self.last() + 1)

    def release(self) -> None:
        """Make the upcoming tables the current ones: a single file appears, or none."""
        row = self.spark.range(1).select(F.lit(self.last() + 1).cast("long").alias("number"), F.current_timestamp().alias("released_at"))
        row.coalesce(1).write.mode("append").parquet(self._log())

    def table_counts(self) -> DataFrame:
        """``(table_name, rows)`` of the current tables."""
        return self.current().table_counts()
