"""Jobs over a stored standalone warehouse: ports, shipments and costs of a data folder.

The folder holds ``port_registry.parquet`` (ports), ``shipment_ledger.parquet``
(shipments) and ``shipment_costs.parquet`` (costs). Each job returns a
DataFrame; jobs that store tables write under the shared work folder unless
given a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.functions import dates, numbers
from harborlens.operators import aggregates, checks, joins, ranking, sketches
from harborlens.operators import costs as cost_ops
from harborlens.plans import pipeline
from harborlens.session import work_dir
from harborlens.sources.reports import read_report
from harborlens.sources.tables import WAREHOUSE_TABLES, read_table, table_path, warehouse_tables
from harborlens.sources.warehouse import TABLES, Warehouse


def _ports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WAREHOUSE_TABLES["ports"])


def _shipments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WAREHOUSE_TABLES["shipments"])


def _costs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WAREHOUSE_TABLES["costs"])


def standalone_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The folder's three tables seen as a standalone warehouse."""
    paths = {role: table_path(folder, name) for role, name in WAREHOUSE_TABLES.items()}
    return Warehouse(spark, variant="standalone", paths=paths)


# Per-row functions


def uniform_amount(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A repeatable customs-fee draw in whole cents for every stored shipment."""
    return _shipments(spark, folder).select(
        "shipment_id", numbers.uniform_amount("shipment_id", "custom_fee", 150.00, 800.00, seed).alias("amount")
    )


def lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Signed fractional lead days of every stored shipment."""
    return _shipments(spark, folder).select(
        "shipment_id", dates.lead_time("departure_date", "arrival_date").alias("lead_days")
    )


def abs_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute lead days of every stored shipment."""
    return _shipments(spark, folder).select(
        "shipment_id", dates.abs_lead_time("departure_date", "arrival_date").alias("abs_lead_days")
    )


def total_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Freight plus customs plus inland transport of every cost row."""
    return _costs(spark, folder).select(
        "cost_id", numbers.total_cost("freight_cost", "custom_fee", "inland_transport").alias("total_cost")
    )


def rounded_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean freight cost rounded half away from zero to 0, 1 and 2 decimals."""
    sums = _costs(spark, folder).agg(F.sum("freight_cost").alias("_sum"), F.count("freight_cost").alias("_n"))
    rows = [
        F.struct(F.lit(d).alias("digits"), numbers.rounded_mean("_sum", "_n", d).alias("mean_freight")) for d in (0, 1, 2)
    ]
    return sums.select(F.inline(F.array(*rows)))


def route_label(spark: SparkSession, folder: str) -> DataFrame:
    """The route label of every shipment with both ports known."""
    return aggregates.routed(_shipments(spark, folder), _ports(spark, folder)).select("shipment_id", "Route")


# Joins


def with_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment with a known origin, and that origin's name."""
    return joins.with_origin(_shipments(spark, folder), _ports(spark, folder)).select("shipment_id", "Origin_Port")


def with_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment with a known destination, and that destination's name."""
    return joins.with_destination(_shipments(spark, folder), _ports(spark, folder)).select(
        "shipment_id", "Destination_Port"
    )


def with_route_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment with both ports known, and both names."""
    return joins.with_route_ports(_shipments(spark, folder), _ports(spark, folder)).select(
        "shipment_id", "Origin_Port", "Destination_Port"
    )


def with_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Cost rows of known shipments."""
    return joins.with_costs(_shipments(spark, folder).select("shipment_id"), _costs(spark, folder)).select(
        "cost_id", "shipment_id", "freight_cost", "custom_fee", "inland_transport"
    )


# Aggregations and reports


def origin_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin name: joined rows, mean absolute lead days (1 decimal), mean total cost (whole dollars)."""
    return aggregates.origin_kpis(*_kpi_inputs(spark, folder))


def _kpi_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ports, shipments, costs = warehouse_tables(spark, folder)
    return shipments, ports, costs


def origin_kpis_signed(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin name: joined rows, mean signed lead days and mean total cost, 2 decimals."""
    return aggregates.origin_kpis_signed(*_kpi_inputs(spark, folder))


def filter_by_volume(spark: SparkSession, folder: str, more_than: int = 0) -> DataFrame:
    """Origin KPIs with more than ``more_than`` shipments."""
    return aggregates.filter_by_volume(origin_kpis(spark, folder), more_than)


def top_cost_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1: the ten costliest origins."""
    return ranking.top_cost_origins(origin_kpis(spark, folder))


def slowest_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2: the ten slowest origins."""
    return ranking.slowest_origins(origin_kpis(spark, folder))


def destination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound shipments per destination name."""
    return aggregates.destination_counts(_shipments(spark, folder), _ports(spark, folder))


def busiest_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Report 3: the ten busiest destinations."""
    return ranking.busiest_destinations(destination_counts(spark, folder))


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments per route label."""
    return aggregates.route_counts(_shipments(spark, folder), _ports(spark, folder))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4: the ten most used routes."""
    return ranking.top_routes(route_counts(spark, folder))


def origins_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every origin with the signed KPIs, costliest first."""
    return ranking.origins_by_cost(origin_kpis_signed(spark, folder))


def cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Report 5: global mean of each cost component; one row."""
    return aggregates.cost_breakdown(_costs(spark, folder))


def cost_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each component's mean and share of the average total cost."""
    return aggregates.cost_shares(_costs(spark, folder))


def chronology_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin name: shipments, reversed ones and ones with unreadable dates."""
    return aggregates.chronology_by_origin(_shipments(spark, folder), _ports(spark, folder))


def slowest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten routes with the longest mean absolute lead time."""
    return ranking.slowest_routes(aggregates.route_lead_times(_shipments(spark, folder), _ports(spark, folder)))


def country_origin_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The signed origin KPIs per country of the origin port."""
    return aggregates.country_origin_kpis(*_kpi_inputs(spark, folder))


def customer_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer name: cost rows and mean total cost."""
    return aggregates.customer_cost_summary(_shipments(spark, folder), _costs(spark, folder))


# Checks


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each key, not-null and reference constraint."""
    return checks.check_integrity(*warehouse_tables(spark, folder))


def check_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment labelled ok, reversed or unparseable."""
    return checks.check_chronology(_shipments(spark, folder))


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Key, not-null, uniqueness, reference and date-order violations."""
    return checks.audit_warehouse(*warehouse_tables(spark, folder))


def orphan_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Cost rows that belong to no stored shipment."""
    return checks.orphan_costs(_shipments(spark, folder), _costs(spark, folder))


def repeated_cost_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments with several cost rows and how many repeat identical amounts."""
    return checks.repeated_cost_rows(_costs(spark, folder))


# Sketches


def approx_origin_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin name: approximate median and 90th percentile of absolute lead days."""
    return sketches.approx_origin_lead_time_quantiles(_shipments(spark, folder), _ports(spark, folder))


def approx_total_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of total cost per cost row."""
    return sketches.approx_total_cost_quantiles(_costs(spark, folder))


# Storage


def ensure_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing standalone tables empty, leave existing ones; then count each table."""
    warehouse = standalone_warehouse(spark, folder)
    warehouse.ensure()
    return warehouse.table_counts()


def load_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bulk-append the three tables into an empty warehouse and count what is stored."""
    warehouse = Warehouse(spark, root or work_dir(spark, "appended", fresh=True), variant="standalone")
    warehouse.ensure()
    for table, source in zip(TABLES, warehouse_tables(spark, folder)):
        warehouse.append(table, source)
    return warehouse.table_counts()


# A statement a user might run over the stored tables: what freight to each country costs.
DEFAULT_STATEMENT = """
SELECT country, COUNT(*) AS cost_rows, SUM(freight_cost) AS freight
FROM costs JOIN shipments USING (shipment_id) JOIN ports ON port_id = dest_port_id
GROUP BY country
"""


def query_warehouse(spark: SparkSession, folder: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Run a caller's SQL over the stored tables, visible as ports, shipments and costs."""
    return standalone_warehouse(spark, folder).sql(statement)


def write_reports(spark: SparkSession, folder: str, reports_dir: str | None = None) -> DataFrame:
    """Write the five reports as datasets, replacing earlier ones; rows written per report."""
    out = reports_dir or work_dir(spark, "reports", fresh=True)
    written = pipeline.write_dashboard(*warehouse_tables(spark, folder), out)
    return spark.createDataFrame(list(written.items()), "report string, rows bigint")


def warehouse_reports(spark: SparkSession, folder: str, reports_dir: str | None = None) -> DataFrame:
    """The five dashboard reports, each written as its own dataset, stacked in one frame."""
    out = reports_dir or work_dir(spark, "warehouse_reports", fresh=True)
    pipeline.write_dashboard(*warehouse_tables(spark, folder), out)
    parts = {name: read_report(spark, out, name).withColumn("report", F.lit(name)) for name in pipeline.REPORTS}
    return pipeline.stack_reports(parts)


def standalone_origin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure the standalone tables exist, then every origin by mean total cost."""
    warehouse = standalone_warehouse(spark, folder)
    warehouse.ensure()
    ports, shipments, costs = warehouse.tables()
    return ranking.origins_by_cost(aggregates.origin_kpis_signed(shipments, ports, costs))


def fill_missing_costs(spark: SparkSession, folder: str, costs_path: str | None = None, seed: int = 42) -> DataFrame:
    """Synthetic cost rows for shipments without any; writes the merged costs table, returns the added rows."""
    shipments, costs = _shipments(spark, folder), _costs(spark, folder)
    path = costs_path or work_dir(spark, "merged_costs", fresh=True)
    added_path = f"{path}_added"
    cost_ops.fill_missing_costs(shipments, costs, seed).write.mode("overwrite").parquet(added_path)
    added = spark.read.parquet(added_path)
    costs.unionByName(added).write.mode("overwrite").parquet(path)
    return added

