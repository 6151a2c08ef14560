"""The shipment warehouse: three Parquet tables under one root path.

Each table is a directory ``<root>/<table>`` (or an explicit path per table).
Parquet has no constraints, so keys are assigned by the load and audited by
``operators.checks``; nothing here enforces them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harborlens.schemas import WAREHOUSE_SCHEMAS

TABLES = ("ports", "shipments", "costs")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table (possibly with no rows)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


class Warehouse:
    """Ports, shipments and costs stored as Parquet.

    ``paths`` maps a table to its location; by default ``<root>/<table>``.
    ``variant`` picks the schema used when a table has to be created:
    ``pipeline`` (built from the feed) or ``standalone`` (kept upstream).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        variant: str = "pipeline",
        paths: Mapping[str, str] | None = None,
    ):
        if root is None and paths is None:
            raise ValueError("give a root path or a path per table")
        self.spark = spark
        self.variant = variant
        self.schemas: dict[str, StructType] = WAREHOUSE_SCHEMAS[variant]
        self.paths = {t: (paths or {}).get(t) or f"{root.rstrip('/')}/{t}" for t in TABLES}

    def path(self, table: str) -> str:
        return self.paths[table]

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.paths[table])

    def table(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[table]).parquet(self.paths[table])

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return tuple(self.table(t) for t in TABLES)

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[table])

    def ensure(self) -> list[str]:
        """Create each missing table empty; never touch one that exists. Returns the created ones."""
        created = []
        for t in TABLES:
            if not self.exists(t):
                self._empty(t).write.mode("errorifexists").parquet(self.paths[t])
                created.append(t)
        return created

    def reset(self) -> None:
        """Replace all three tables by empty ones: the start of a full refresh."""
        for t in TABLES:
            self._empty(t).write.mode("overwrite").parquet(self.paths[t])

    def overwrite(self, table: str, rows: DataFrame) -> None:
        """Replace a table's rows in one write job."""
        self._typed(table, rows).write.mode("overwrite").parquet(self.paths[table])

    def append(self, table: str, rows: DataFrame) -> None:
        """Bulk-append rows, keeping what the table already holds."""
        self._typed(table, rows).write.mode("append").parquet(self.paths[table])

    def _typed(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the table's columns and types; missing columns are null, unknown ones raise."""
        fields = self.schemas[table].fields
        unknown = set(rows.columns) - {f.name for f in fields}
        if unknown:
            raise ValueError(f"{table} has no columns {sorted(unknown)}")
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])

    def table_counts(self) -> DataFrame:
        """``(table_name, rows)`` of the three tables."""
        counts = [self.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in TABLES]
        return reduce(DataFrame.unionByName, counts)

    def sql(self, statement: str) -> DataFrame:
        """Run SQL over the stored tables, visible as ``ports``, ``shipments`` and ``costs``."""
        for t in TABLES:
            self.table(t).createOrReplaceTempView(t)
        return self.spark.sql(statement)
