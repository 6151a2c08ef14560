"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the tables in a shipment data folder, by warehouse role.
WAREHOUSE_TABLES = {"ports": "port_registry", "shipments": "shipment_ledger", "costs": "shipment_costs"}
FEED_TABLE = "shipment_feed"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def warehouse_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(ports, shipments, costs)`` of the standalone warehouse stored in ``folder``."""
    return tuple(read_table(spark, folder, WAREHOUSE_TABLES[role]) for role in ("ports", "shipments", "costs"))


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: later steps start from files of known size."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
