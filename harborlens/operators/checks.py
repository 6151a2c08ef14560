"""Data checks of the warehouse: keys, not-null, references and date order.

Parquet enforces no constraint, so these audits count violations instead.
They only read: no table changes. Checks that need the same grouping share it,
so shipments and costs are read twice each, however many checks there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlens.functions.dates import arrives_before


def _listed(counts: DataFrame, checks: dict[str, tuple[str, Column]], column: str) -> DataFrame:
    """One row per check, from a single aggregation: ``checks`` maps a check to its table and its count of violations."""
    names = list(checks)
    totals = counts.agg(*[F.coalesce(checks[n][1], F.lit(0)).cast("long").alias(n) for n in names])
    rows = [F.struct(F.lit(checks[n][0]).alias("table_name"), F.lit(n).alias(column), F.col(n).alias("violations")) for n in names]
    return totals.select(F.inline(F.array(*rows)))


def _rows_where(condition: Column, rows: str = "_rows") -> Column:
    return F.sum(F.when(condition, F.col(rows)))


def _key_check(df: DataFrame, table: str, key: str, column: str) -> DataFrame:
    """Rows whose key is null or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return _listed(per_key, {"primary_key": (table, _rows_where(F.col(key).isNull() | (F.col("_rows") > 1)))}, column)


def _port_checks(ports: DataFrame, column: str, unique_names: bool) -> DataFrame:
    """Missing names and countries and, if asked for, rows whose name another row shares."""
    country = F.col("country").isNull() if "country" in ports.columns else F.lit(False)
    per_name = ports.groupBy("port_name").agg(F.count(F.lit(1)).alias("_rows"), F.count(F.when(country, 1)).alias("_no_country"))
    checks = {"not_null_port_name": ("ports", _rows_where(F.col("port_name").isNull()))}
    if "country" in ports.columns:
        checks["not_null_country"] = ("ports", F.sum("_no_country"))
    if unique_names:
        checks["unique_port_name"] = ("ports", _rows_where(F.col("port_name").isNotNull() & (F.col("_rows") > 1)))
    return _listed(per_name, checks, column)


def _route_checks(ports: DataFrame, shipments: DataFrame, column: str, dates: bool) -> DataFrame:
    """References to ports and, if asked for, date order.

    Shipments are first counted per pair of ports (and date order), so only those counts meet the ports.
    """
    keys = ["origin_port_id", "dest_port_id"]
    checks = {}
    for check, key in (("fk_origin_port", keys[0]), ("fk_dest_port", keys[1])):
        checks[check] = ("shipments", _rows_where(F.col(key).isNotNull() & F.col(f"_{key}").isNull()))
    if dates:
        shipments = shipments.withColumn("_order", chronology("departure_date", "arrival_date"))
        keys.append("_order")
        for label in ("reversed", "unparseable"):
            checks[f"chronology_{label}"] = ("shipments", _rows_where(F.col("_order") == label))
    routes = shipments.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    known = ports.select("port_id").distinct()
    for key in keys[:2]:
        found = known.select(F.col("port_id").alias(f"_{key}"))
        routes = routes.join(found, F.col(key) == F.col(f"_{key}"), "left")
    return _listed(routes, checks, column)


def _shipment_id_checks(shipments: DataFrame, costs: DataFrame, column: str) -> DataFrame:
    """Shipment keys and the cost rows' references to them, from one grouping of both tables' ids."""
    ids = shipments.select("shipment_id", F.lit(1).alias("_shipment"))
    ids = ids.unionByName(costs.select("shipment_id", F.lit(0).alias("_shipment")))
    per_id = ids.groupBy("shipment_id").agg(F.sum("_shipment").alias("_shipments"), F.count(F.lit(1)).alias("_all"))
    per_id = per_id.withColumn("_costs", F.col("_all") - F.col("_shipments"))
    missing = F.col("shipment_id").isNull()
    checks = {
        "primary_key": ("shipments", _rows_where(missing | (F.col("_shipments") > 1), "_shipments")),
        "fk_shipment": ("costs", _rows_where(~missing & (F.col("_shipments") == 0), "_costs")),
    }
    return _listed(per_id, checks, column)


def _checks(ports: DataFrame, shipments: DataFrame, costs: DataFrame, column: str, audit: bool) -> DataFrame:
    parts = [
        _key_check(ports, "ports", "port_id", column),
        _port_checks(ports, column, unique_names=audit),
        _shipment_id_checks(shipments, costs, column),
        _route_checks(ports, shipments, column, dates=audit),
        _key_check(costs, "costs", "cost_id", column),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_integrity(ports: DataFrame, shipments: DataFrame, costs: DataFrame, column: str = "constraint_name") -> DataFrame:
    """Violations of every declared key, not-null and reference constraint; 0 when clean.

    A port table without ``country`` (built from the feed) has no country check.
    """
    return _checks(ports, shipments, costs, column, audit=False)


def chronology(departure: Column | str, arrival: Column | str) -> Column:
    """``unparseable`` where a date is null or unreadable, ``reversed`` where arrival is earlier, else ``ok``."""
    early = arrives_before(departure, arrival)
    return F.when(early.isNull(), F.lit("unparseable")).when(early, F.lit("reversed")).otherwise(F.lit("ok"))


def check_chronology(shipments: DataFrame) -> DataFrame:
    """Each shipment labelled ``ok``, ``reversed`` or ``unparseable``."""
    return shipments.select("shipment_id", chronology("departure_date", "arrival_date").alias("chronology"))


def audit_warehouse(ports: DataFrame, shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """The integrity checks plus unique port names and the two date-order checks."""
    return _checks(ports, shipments, costs, "check_name", audit=True)


def orphan_costs(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost rows that belong to no stored shipment, with ``null_shipment`` or ``unknown_shipment``.

    Rows without a shipment id never enter the join: however many there are,
    they would otherwise all hash to one task of the shuffle.
    """
    known = shipments.select("shipment_id")
    unbilled = costs.filter(F.col("shipment_id").isNull()).select(
        "cost_id", "shipment_id", F.lit("null_shipment").alias("reason")
    )
    unknown = (
        costs.filter(F.col("shipment_id").isNotNull())
        .join(known, "shipment_id", "left_anti")
        .select("cost_id", "shipment_id", F.lit("unknown_shipment").alias("reason"))
    )
    return unbilled.unionByName(unknown)


def repeated_cost_rows(costs: DataFrame) -> DataFrame:
    """Shipments billed by two or more cost rows, and how many of those repeat identical amounts.

    Two aggregations, each combined map-side: identical amount triples collapse
    first (nulls equal), then the triples are counted per shipment.
    """
    amounts = ["freight_cost", "custom_fee", "inland_transport"]
    triples = (
        costs.filter(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id", *amounts)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_shipment = triples.groupBy("shipment_id").agg(
        F.sum("_rows").alias("Cost_Rows"), F.count(F.lit(1)).alias("Distinct_Amounts")
    )
    return per_shipment.filter(F.col("Cost_Rows") >= 2).select(
        "shipment_id",
        F.col("Cost_Rows").cast("long"),
        F.col("Distinct_Amounts").cast("long"),
        (F.col("Cost_Rows") - F.col("Distinct_Amounts")).cast("long").alias("Repeated_Rows"),
    )
