"""The warehouse as tables of a catalog database, shipments and costs bucketed by shipment.

Rows of one shipment lie in the same bucket of both tables, so the join that most
reports need, and the grouping of costs by shipment, read them without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harborlens.schemas import WAREHOUSE_SCHEMAS
from harborlens.sources.warehouse import TABLES

# Rows of the larger table in one bucket. One task folds and joins a whole bucket of both
# tables, in about 800 bytes of memory a row. Larger tables get more buckets, not larger ones.
BUCKET_ROWS = 500_000
BUCKETED = ("shipments", "costs")
# Number of the feed line: of use to loads only.
INTERNAL = ("seq",)


class CatalogWarehouse:
    """Tables ``ports``, ``shipments`` and ``costs`` in ``database``, which is created where missing."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None, variant: str = "pipeline"):
        self.spark = spark
        self.database = database
        self.schemas = WAREHOUSE_SCHEMAS[variant]
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return tuple(self.table(t) for t in TABLES)

    def publish(self, ports: DataFrame, shipments: DataFrame, costs: DataFrame, buckets: int | None = None) -> None:
        """Replace the three tables. ``buckets`` follows from the number of rows unless given."""
        buckets = buckets or max(1, -(-max(shipments.count(), costs.count()) // BUCKET_ROWS))
        for table, rows in zip(TABLES, (ports, shipments, costs), strict=True):
            self._replace(table, rows.drop(*INTERNAL), buckets)

    def _replace(self, table: str, rows: DataFrame, buckets: int) -> None:
        if table in BUCKETED:
            # Dealt like the buckets, so each bucket is one file.
            writer = rows.repartition(buckets, "shipment_id").write.bucketBy(buckets, "shipment_id").sortBy("shipment_id")
        else:
            writer = rows.write
        writer.mode("overwrite").format("parquet").saveAsTable(self.name(table))

    def reset(self) -> DataFrame:
        """Drop the three tables and create them anew, empty; other tables of the database stay.

        Returns ``(table_name, dropped_rows, rows, column_names)``; a table that did not exist dropped 0 rows.
        """
        report = []
        for table in TABLES:
            dropped = self.table(table).count() if self.spark.catalog.tableExists(self.name(table)) else 0
            self._replace(table, self.spark.createDataFrame([], self.schemas[table]).drop(*INTERNAL), 1)
            empty = self.table(table)
            report.append((table, dropped, empty.count(), empty.columns))
        return self.spark.createDataFrame(report, "table_name string, dropped_rows long, rows long, column_names array<string>")
