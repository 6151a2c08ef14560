"""Jobs over the raw shipment feed of a data folder.

Each job takes a session and a folder holding ``shipment_feed.parquet`` (and,
where named, ``port_registry.parquet``) and returns a DataFrame. Jobs that
store tables write under the shared work folder unless given a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.functions import text
from harborlens.operators import cleansing, costs, ports, shipments, sketches, volumes
from harborlens.operators.aggregates import lead_cost_kpis
from harborlens.operators.keys import assign_ids as number_by_seq
from harborlens.operators.ranking import top_k
from harborlens.plans import pipeline
from harborlens.session import work_dir
from harborlens.sources.reports import read_report
from harborlens.sources.feed import read_feed as read_feed_at
from harborlens.sources.tables import FEED_TABLE, read_table, stored, table_path
from harborlens.sources.warehouse import Warehouse


def feed(spark: SparkSession, folder: str, extra: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """The normalised feed of a folder: seq and the five fields (plus ``extra``), missing tokens as null.

    ``keep`` names columns carried with their own type, such as ``received_at``.
    """
    return read_feed_at(spark, table_path(folder, FEED_TABLE), extra=extra, keep=keep)


def complete_lines(
    spark: SparkSession, folder: str, extra: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    return cleansing.drop_incomplete(feed(spark, folder, extra, keep))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed fields by name as text, missing-value tokens turned into null."""
    return feed(spark, folder)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with origin, destination, departure and predicted arrival all present."""
    return complete_lines(spark, folder)


def port_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and destination mentions of complete lines, stacked."""
    return ports.port_mentions(complete_lines(spark, folder))


def distinct_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct exact port names of complete lines."""
    return ports.distinct_ports(ports.port_mentions(complete_lines(spark, folder)))


def build_ports(spark: SparkSession, folder: str) -> DataFrame:
    """The port dimension numbered by first mention, origins before destinations."""
    return ports.build_ports(complete_lines(spark, folder))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense shipment ids of complete lines in feed order."""
    return number_by_seq(complete_lines(spark, folder).select("seq"), "shipment_id", "seq")


def resolve_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Both port ids of each complete line.

    The ports are stored first, so Spark knows their size and does not shuffle the feed by port name.
    """
    complete = complete_lines(spark, folder)
    known = stored(ports.build_ports(complete), work_dir(spark, "ports", fresh=True))
    return shipments.resolve_ports(complete, known).select("seq", "origin_port_id", "dest_port_id")


def build_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """The shipment fact of complete lines, with surrogate keys and port ids."""
    complete = complete_lines(spark, folder)
    return shipments.build_shipments(complete, ports.build_ports(complete)).drop("seq")


def synthesize_costs(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """One repeatable synthetic cost row per shipment."""
    ids = number_by_seq(complete_lines(spark, folder).select("seq"), "shipment_id", "seq").select("shipment_id")
    return costs.synthesize_costs(ids, seed)


def as_text(spark: SparkSession, folder: str) -> DataFrame:
    """The tracking number of each complete line, carried as text."""
    return complete_lines(spark, folder).select("seq", text.as_text("Shipment_ID").alias("tracking_number"))


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unparseable counts of the five feed fields over all lines."""
    return cleansing.feed_quality_profile(read_table(spark, folder, FEED_TABLE))


def feed_busiest_destinations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Report 3 straight from the feed: destinations with the most complete lines."""
    counts = complete_lines(spark, folder).groupBy("Destination_Port").agg(F.count(F.lit(1)).alias("Inbound_Shipments"))
    return top_k(counts, "Inbound_Shipments", "Destination_Port", k)


def feed_top_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Report 4 straight from the feed: the most used route labels of complete lines."""
    counts = (
        complete_lines(spark, folder)
        .groupBy(text.route_label("Origin_Port", "Destination_Port").alias("Route"))
        .agg(F.count(F.lit(1)).alias("Total_Shipments"))
    )
    return top_k(counts, "Total_Shipments", "Route", k)


def feed_origin_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin name of complete lines: lines and mean absolute lead days (1 decimal)."""
    lines = complete_lines(spark, folder).select(
        "Origin_Port", F.col("Date").alias("departure_date"), F.col("Predicted_ETA_Date").alias("arrival_date")
    )
    return lead_cost_kpis(lines, ["Origin_Port"], True, 1, None)


def duplicate_tracking_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking numbers on two or more complete lines."""
    return cleansing.duplicate_tracking_numbers(complete_lines(spark, folder))


def port_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Port names that differ only by case, outer white space or Unicode form."""
    return ports.port_name_variants(complete_lines(spark, folder))


def approx_distinct_tracking_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin: complete lines and the estimated number of distinct tracking numbers."""
    return sketches.approx_distinct_tracking_numbers(complete_lines(spark, folder))


def approx_route_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Route labels carrying at least 1% of complete lines."""
    return sketches.approx_route_heavy_hitters(complete_lines(spark, folder))


def quarantine_feed(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Lines that cleansing drops, with the missing fields; also stored as their own table."""
    path = quarantine_path or work_dir(spark, "quarantine", fresh=True)
    pipeline.split_quarantine(read_table(spark, folder, FEED_TABLE), path)
    return spark.read.parquet(path).select("seq", "reasons")


def upsert_ports(spark: SparkSession, folder: str, ports_path: str | None = None) -> DataFrame:
    """The port registry with the feed's new names added after the largest id; stored as a table."""
    merged = ports.upsert_ports(complete_lines(spark, folder), read_table(spark, folder, "port_registry"))
    path = ports_path or work_dir(spark, "merged_ports", fresh=True)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full refresh of a warehouse from the feed; returns the stored shipments."""
    warehouse = Warehouse(spark, root or work_dir(spark, "warehouse", fresh=True))
    return pipeline.load_warehouse(feed(spark, folder), warehouse).drop("seq")


def feed_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Feed to warehouse to the five written reports; returns the three that costs cannot change."""
    base = root or work_dir(spark, "feed_reports", fresh=True)
    warehouse = Warehouse(spark, f"{base}/warehouse")
    pipeline.run_pipeline(spark, feed(spark, folder), warehouse, f"{base}/reports")
    reports = {name: read_report(spark, f"{base}/reports", name).withColumn("report", F.lit(name)) for name in pipeline.REPORTS}
    return pipeline.stack_reports(reports, ("origin_time", "destination_density", "popular_routes")).drop("share_pct")


def invoiced_feed_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Feed and freight invoices to warehouse to the five written reports, all with real costs."""
    base = root or work_dir(spark, "invoiced_reports", fresh=True)
    invoices = read_table(spark, folder, "freight_invoices")
    pipeline.run_pipeline(spark, feed(spark, folder), Warehouse(spark, f"{base}/warehouse"), f"{base}/reports", invoices=invoices)
    reports = {name: read_report(spark, f"{base}/reports", name).withColumn("report", F.lit(name)) for name in pipeline.REPORTS}
    return pipeline.stack_reports(reports)


def route_teu_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per route label of complete lines: lines, lines with a readable TEU, and their total TEU."""
    return volumes.route_teu_volume(complete_lines(spark, folder, ("TEU",)))


def carrier_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier of complete lines: lines, mean absolute predicted lead days, early arrivals."""
    return volumes.carrier_lead_times(complete_lines(spark, folder, ("Carrier",)))


def late_lines_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per departure month of complete lines: lines that landed after their predicted arrival."""
    return volumes.late_lines_by_month(complete_lines(spark, folder, keep=("received_at",)))
