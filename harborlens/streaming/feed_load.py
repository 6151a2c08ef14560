"""Continuous load: arriving feed lines become shipments, new names become ports.

Each micro-batch writes its own partition ``batch_id=N`` of three tables
(``quarantine``, ``ports``, ``shipments``) with overwrite. A batch that is
replayed after a failure rewrites exactly its own partition, and port ids of
batch N are computed only from partitions before N, so the stored rows are
the same however often the query stops and restarts: none lost, none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.operators.cleansing import drop_incomplete, quarantine_feed
from harborlens.operators.ports import first_mentions, number_ports
from harborlens.operators.shipments import resolve_ports
from harborlens.schemas import PIPELINE_PORTS
from harborlens.sources.feed import normalize_feed
from harborlens.sources.warehouse import path_exists


def _ports_before(spark: SparkSession, path: str, batch_id: int, inclusive: bool) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], PIPELINE_PORTS)
    stored = spark.read.parquet(path)
    keep = F.col("batch_id") <= batch_id if inclusive else F.col("batch_id") < batch_id
    return stored.filter(keep).select("port_id", "port_name")


def load_batch(spark: SparkSession, root: str):
    """The ``foreachBatch`` function that loads one micro-batch of raw feed rows under ``root``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        quarantine_feed(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        complete = drop_incomplete(normalize_feed(batch))

        known = _ports_before(spark, f"{root}/ports", batch_id, inclusive=False)
        new_names = first_mentions(complete).join(known.select("port_name"), "port_name", "left_anti")
        start = known.agg(F.coalesce(F.max("port_id"), F.lit(0))).scalar()
        number_ports(new_names, start).write.mode("overwrite").parquet(f"{root}/ports/batch_id={batch_id}")

        ports = _ports_before(spark, f"{root}/ports", batch_id, inclusive=True)
        resolve_ports(complete, ports).select(
            "seq",
            F.col("Shipment_ID").alias("tracking_number"),
            "origin_port_id",
            "dest_port_id",
            F.col("Date").alias("departure_date"),
            F.col("Predicted_ETA_Date").alias("arrival_date"),
        ).write.mode("overwrite").parquet(f"{root}/shipments/batch_id={batch_id}")

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store(batch, batch_id)
        finally:
            batch.unpersist()

    return load


def run_feed_load(raw_lines: DataFrame, root: str, checkpoint: str, once: bool = True):
    """Start the continuous load of a raw feed stream into the tables under ``root``."""
    writer = raw_lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        load_batch(raw_lines.sparkSession, root)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def loaded_shipments(spark: SparkSession, root: str) -> DataFrame:
    """The stored shipments with both port names (none before the first batch)."""
    if not path_exists(spark, f"{root}/shipments"):
        return spark.createDataFrame(
            [],
            "seq bigint, tracking_number string, origin_port string, destination_port string, "
            "departure_date string, arrival_date string",
        )
    ports = spark.read.parquet(f"{root}/ports").select("port_id", "port_name")
    shipments = spark.read.parquet(f"{root}/shipments")
    origin = ports.select(F.col("port_id").alias("origin_port_id"), F.col("port_name").alias("origin_port"))
    dest = ports.select(F.col("port_id").alias("dest_port_id"), F.col("port_name").alias("destination_port"))
    return shipments.join(origin, "origin_port_id").join(dest, "dest_port_id").select(
        "seq", "tracking_number", "origin_port", "destination_port", "departure_date", "arrival_date"
    )
