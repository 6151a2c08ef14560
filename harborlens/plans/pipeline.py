"""Feed to warehouse to dashboard reports.

Loads write each table and read it back before the next step uses it, so
every step starts from stored files: lineage stays short, a lost executor
recomputes at most one step, and Spark sizes joins from real file sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.operators.aggregates import cost_shares, destination_counts, origin_kpis, route_counts
from harborlens.operators.cleansing import drop_incomplete, quarantine_feed
from harborlens.operators.costs import lacking_costs, synthesize_costs
from harborlens.operators.keys import number_by_content
from harborlens.operators.ports import first_mentions, number_ports
from harborlens.operators.ranking import busiest_destinations, slowest_origins, top_cost_origins, top_routes, with_rank
from harborlens.operators.shipments import build_shipments
from harborlens.schemas import FEED_FIELDS
from harborlens.sources.feed import in_landing_order, normalize_feed, read_feed
from harborlens.sources.releases import Releases
from harborlens.sources.reports import write_reports
from harborlens.sources.warehouse import Warehouse, path_exists

REPORTS = ("origin_cost", "origin_time", "destination_density", "popular_routes", "cost_breakdown")


def _write_numbered_ports(warehouse: Warehouse, firsts: DataFrame, start, overwrite: bool) -> None:
    """Number first mentions and store them as ports.

    The first mentions (one row per distinct name) feed both the bucket counts
    and the numbering; keeping them for the one write spares a second scan of
    the feed.
    """
    firsts = firsts.persist()
    try:
        numbered = number_ports(firsts, start)
        if overwrite:
            warehouse.overwrite("ports", numbered)
        else:
            warehouse.append("ports", numbered)
    finally:
        firsts.unpersist()


@contextmanager
def _numbered_once(lines: DataFrame) -> Iterator[DataFrame]:
    """``lines``, kept on the executors' disks meanwhile if their numbers come from a sort of the whole feed.

    Numbers that came with the feed cost nothing, so such lines are read again instead.
    """
    if in_landing_order(lines):
        yield lines
        return
    kept = lines.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def _record_load(warehouse: Warehouse, overwrite: bool) -> None:
    """Note in the ``loads`` log how far the stored tables are complete, costs included."""
    stored = warehouse.table("shipments").agg(F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("shipments"))
    log = stored.withColumn("loaded_at", F.current_timestamp())
    log.write.mode("overwrite" if overwrite else "append").parquet(_loads(warehouse))


def _loads(warehouse: Warehouse) -> str:
    return f"{warehouse.path('shipments').rstrip('/')}_loads"


@contextmanager
def invoiced_costs(shipments: DataFrame, invoices: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Cost rows of ``invoices(invoice_id, feed_seq, <amounts>)`` for stored shipments, and the invoices that match none.

    Both come from one join, which stays on the executors' disks while they are in use.
    """
    lines = shipments.select(F.col("seq").alias("feed_seq"), "shipment_id")
    joined = invoices.join(lines, "feed_seq", "left").persist(StorageLevel.DISK_ONLY)
    try:
        matched = joined.where(F.col("shipment_id").isNotNull()).select(
            F.col("invoice_id").alias("cost_id"), "shipment_id", "freight_cost", "custom_fee", "inland_transport"
        )
        yield matched, joined.where(F.col("shipment_id").isNull()).drop("shipment_id")
    finally:
        joined.unpersist()


def load_warehouse(feed: DataFrame, warehouse: Warehouse, seed: int = 42, invoices: DataFrame | None = None) -> DataFrame:
    """Full refresh: ports, shipments and costs replace the stored tables.

    Costs come from ``invoices`` (``invoice_id``, ``feed_seq`` and the three amounts);
    those of no stored shipment are set aside in ``<costs>_unmatched``. Only without
    ``invoices`` every shipment gets synthetic costs.

    ``feed`` is a normalised feed; reading it fails on a missing path before
    anything is replaced. Keys follow feed order, so a rerun on the same feed
    writes identical tables. Returns the stored shipments.
    """
    with _numbered_once(drop_incomplete(feed)) as complete:
        _write_numbered_ports(warehouse, first_mentions(complete), 0, overwrite=True)
        ports = warehouse.table("ports")
        warehouse.overwrite("shipments", build_shipments(complete, ports))
    shipments = warehouse.table("shipments")
    if invoices is None:
        warehouse.overwrite("costs", synthesize_costs(shipments, seed))
    else:
        with invoiced_costs(shipments, invoices) as (matched, unmatched):
            warehouse.overwrite("costs", matched)
            unmatched.write.mode("overwrite").parquet(f"{warehouse.path('costs').rstrip('/')}_unmatched")
    _record_load(warehouse, overwrite=True)
    return warehouse.table("shipments")


def refresh_warehouse(feed: DataFrame, releases: Releases, seed: int = 42, invoices: DataFrame | None = None) -> Warehouse:
    """Full refresh that readers see in one move, when all three tables are complete; returns the new tables.

    A refresh that stops leaves the old tables current; the next one overwrites what it left.
    """
    load_warehouse(feed, releases.upcoming(), seed, invoices)
    releases.release()
    return releases.current()


def load_feed_csv(spark: SparkSession, path: str, root: str, reports_dir: str, seed: int = 42) -> DataFrame:
    """The whole run from a plain CSV feed with a header: warehouse under ``root``, five reports in ``reports_dir``.

    Lines need no number: shipment ids follow from their content, so a rerun on the same
    file gives the same ids. Returns the stored shipments with their port names.
    """
    warehouse = Warehouse(spark, root)
    run_pipeline(spark, read_feed(spark, path, fmt="csv"), warehouse, reports_dir, seed)
    return named_shipments(warehouse)


def named_shipments(warehouse: Warehouse) -> DataFrame:
    """The stored shipments with the names of their ports in place of the ids."""
    ports = warehouse.table("ports")
    origin = ports.select(F.col("port_id").alias("origin_port_id"), F.col("port_name").alias("origin_port"))
    dest = ports.select(F.col("port_id").alias("dest_port_id"), F.col("port_name").alias("destination_port"))
    named = warehouse.table("shipments").join(origin, "origin_port_id").join(dest, "dest_port_id")
    return named.select("shipment_id", "tracking_number", "origin_port", "destination_port", "departure_date", "arrival_date")


def _lines_not_stored(complete: DataFrame, warehouse: Warehouse, mark: int) -> DataFrame:
    """Complete lines that the warehouse does not hold yet, numbered from ``mark + 1``.

    A line that the feed repeats more often than the warehouse is new as often as it is missing.
    """
    ports = warehouse.table("ports")
    origin = ports.select(F.col("port_id").alias("origin_port_id"), F.col("port_name").alias("Origin_Port"))
    dest = ports.select(F.col("port_id").alias("dest_port_id"), F.col("port_name").alias("Destination_Port"))
    held = warehouse.table("shipments").join(origin, "origin_port_id").join(dest, "dest_port_id")
    held = held.select(
        F.col("tracking_number").alias("Shipment_ID"),
        "Origin_Port",
        "Destination_Port",
        F.col("departure_date").alias("Date"),
        F.col("arrival_date").alias("Predicted_ETA_Date"),
    )
    return number_by_content(complete.select(*FEED_FIELDS).exceptAll(held), start=mark)


def incremental_load(feed: DataFrame, warehouse: Warehouse, seed: int = 42, new_lines_only: bool = False) -> DataFrame:
    """Append feed lines newer than the last loaded ``seq`` to an existing warehouse.

    A feed without a ``seq`` column may come in two forms. A whole feed holds the
    loaded lines too: its new lines are those whose content the warehouse does not
    hold yet. With ``new_lines_only`` every line is new, also one equal to a stored
    line; such a load adds its lines again when it is repeated after its end.

    Steps, each safe to repeat, so a failed run resumes without duplicates:
    new port names get the ids after the largest one (origins by seq before
    destinations); new complete lines get shipment ids after the largest one
    by seq; shipments above the last completed load that have no cost row get
    synthetic costs; the new high-water mark is appended to the ``loads`` log. A
    rerun with no new lines changes nothing. Returns the stored shipments.
    """
    stored = warehouse.table("shipments")
    # The high-water mark is fetched as a literal so the filter reaches the
    # Parquet scan: row groups (and files) holding only loaded lines are skipped.
    mark = stored.agg(F.max("seq")).first()[0]
    complete = drop_incomplete(feed)
    if not in_landing_order(feed):
        lines = complete.select(*FEED_FIELDS)
        new_lines = number_by_content(lines, start=mark or 0) if new_lines_only else _lines_not_stored(complete, warehouse, mark or 0)
    else:
        new_lines = complete if mark is None else complete.filter(F.col("seq") > F.lit(mark))

    ports = warehouse.table("ports")
    new_names = first_mentions(new_lines).join(ports.select("port_name"), "port_name", "left_anti")
    start_port = ports.agg(F.coalesce(F.max("port_id"), F.lit(0))).scalar()
    _write_numbered_ports(warehouse, new_names, start_port, overwrite=False)

    ports = warehouse.table("ports")
    start_id = stored.agg(F.coalesce(F.max("shipment_id"), F.lit(0))).first()[0]
    # Ids are dense, so the number of shipments at the end of a load is its last id.
    # A load that stopped before its end left later shipments, which may lack costs.
    logged = path_exists(warehouse.spark, _loads(warehouse))
    done = warehouse.spark.read.parquet(_loads(warehouse)).agg(F.max("shipments")).first()[0] if logged else start_id
    warehouse.append("shipments", build_shipments(new_lines, ports, F.lit(start_id)))

    # Literal bounds reach the scans, so tables of earlier loads are skipped.
    recent = F.col("shipment_id") > F.lit(done)
    shipments = warehouse.table("shipments").where(recent)
    if shipments.isEmpty():
        return warehouse.table("shipments")
    unbilled = lacking_costs(shipments, warehouse.table("costs").where(recent))
    warehouse.append("costs", synthesize_costs(unbilled, seed))
    _record_load(warehouse, overwrite=False)
    return warehouse.table("shipments")


def split_quarantine(raw_feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every incomplete line, with all its fields and its reasons, to ``quarantine_path``.

    Returns the complete lines, normalised, for the load to continue with.
    """
    quarantine_feed(raw_feed).write.mode("overwrite").parquet(quarantine_path)
    return drop_incomplete(normalize_feed(raw_feed))


def _report_rows(df: DataFrame, name: str, label: str, shipments: str | None, value: str | None, share: str | None) -> DataFrame:
    return df.select(
        F.lit(name).alias("report"),
        F.col("rank").cast("int").alias("rank"),
        F.col(label).alias("label"),
        (F.col(shipments) if shipments else F.lit(None)).cast("long").alias("shipments"),
        (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
        (F.col(share) if share else F.lit(None)).cast("double").alias("share_pct"),
    )


def dashboard_reports(
    ports: DataFrame, shipments: DataFrame, costs: DataFrame, k: int = 10, kpis: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The five dashboard reports, each with a ``rank`` column, in the common row shape.

    Shape: ``report, rank, label, shipments, value, share_pct``. ``kpis`` may give the
    measures per origin, which two reports rank, where they are at hand.
    """
    kpis = kpis or origin_kpis(shipments, ports, costs)
    cost_top = with_rank(top_cost_origins(kpis, k), "Avg_Total_Cost_USD", "Origin_Port")
    time_top = with_rank(slowest_origins(kpis, k), "Avg_Lead_Time_Days", "Origin_Port")
    dest_top = with_rank(busiest_destinations(destination_counts(shipments, ports), k), "Inbound_Shipments", "Destination_Port")
    route_top = with_rank(top_routes(route_counts(shipments, ports), k), "Total_Shipments", "Route")
    split = cost_shares(costs).withColumn(
        "rank",
        F.when(F.col("Component") == "Freight Cost", 1).when(F.col("Component") == "Customs Fee", 2).otherwise(3),
    )
    return {
        "origin_cost": _report_rows(cost_top, "origin_cost", "Origin_Port", "Total_Shipments", "Avg_Total_Cost_USD", None),
        "origin_time": _report_rows(time_top, "origin_time", "Origin_Port", "Total_Shipments", "Avg_Lead_Time_Days", None),
        "destination_density": _report_rows(dest_top, "destination_density", "Destination_Port", "Inbound_Shipments", None, None),
        "popular_routes": _report_rows(route_top, "popular_routes", "Route", "Total_Shipments", None, None),
        "cost_breakdown": _report_rows(split, "cost_breakdown", "Component", None, "Avg_Cost_USD", "Share_Pct"),
    }


def stack_reports(reports: dict[str, DataFrame], names: tuple[str, ...] = REPORTS) -> DataFrame:
    """The named reports in one frame, in the common row shape."""
    columns = ["report", "rank", "label", "shipments", "value", "share_pct"]
    return reduce(DataFrame.unionByName, [reports[n].select(*columns) for n in names])


def write_dashboard(ports: DataFrame, shipments: DataFrame, costs: DataFrame, reports_dir: str) -> dict[str, int]:
    """Write the five reports; the measures per origin, one row each, are computed once for both of their reports."""
    kpis = origin_kpis(shipments, ports, costs).persist()
    try:
        return write_reports(dashboard_reports(ports, shipments, costs, kpis=kpis), reports_dir)
    finally:
        kpis.unpersist()


def run_pipeline(
    spark: SparkSession,
    feed: DataFrame,
    warehouse: Warehouse,
    reports_dir: str,
    seed: int = 42,
    invoices: DataFrame | None = None,
) -> dict[str, int]:
    """The whole run: full refresh of the warehouse, then the five reports written as datasets.

    Costs are those of ``invoices``, and synthetic only without them.
    """
    load_warehouse(feed, warehouse, seed, invoices)
    return write_dashboard(*warehouse.tables(), reports_dir)


__all__ = [
    "REPORTS",
    "dashboard_reports",
    "incremental_load",
    "load_feed_csv",
    "load_warehouse",
    "named_shipments",
    "refresh_warehouse",
    "run_pipeline",
    "split_quarantine",
    "write_dashboard",
    "stack_reports",
]
