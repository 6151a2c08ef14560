"""Inner equi-joins of the warehouse: port names in two roles, and costs.

Ports are a small dimension: Spark broadcasts them when their measured size
is below the broadcast threshold. Shipments to costs is a fact-to-fact join
and is left to a shuffle (sort-merge) join, with adaptive execution splitting
a skewed key. Measures over that join first fold the cost rows of each
shipment into one row (combined map-side), so a shipment with many cost rows
never multiplies rows in the join, and the join reuses that aggregation's
partitioning by shipment id instead of shuffling the costs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlens.functions.numbers import total_cost


def ports_as(ports: DataFrame, id_col: str, name_col: str, *extra: str) -> DataFrame:
    """The port table renamed for one role, e.g. ``origin_port_id`` / ``Origin_Port``."""
    return ports.select(F.col("port_id").alias(id_col), F.col("port_name").alias(name_col), *extra)


def with_origin(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Add ``Origin_Port``; shipments with a null or unknown origin id drop out."""
    return shipments.join(ports_as(ports, "origin_port_id", "Origin_Port"), "origin_port_id")


def with_destination(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Add ``Destination_Port``; shipments with a null or unknown destination id drop out."""
    return shipments.join(ports_as(ports, "dest_port_id", "Destination_Port"), "dest_port_id")


def with_route_ports(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Add both names, using the one port table in two roles."""
    return with_destination(with_origin(shipments, ports), ports)


def with_costs(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per cost row of a known shipment: no cost, no row; three costs, three rows."""
    return shipments.join(costs, "shipment_id")


def cost_totals(costs: DataFrame) -> DataFrame:
    """Per shipment id: its cost rows, and the exact sum and count of their non-null totals."""
    total = total_cost("freight_cost", "custom_fee", "inland_transport")
    return costs.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("_cost_rows"),
        F.sum(total).alias("_cost_sum"),
        F.count(total).alias("_cost_n"),
    )


def with_cost_totals(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Shipments having cost rows, each once, with :func:`cost_totals`.

    Weighting each shipment by ``_cost_rows`` gives exactly the measures of
    :func:`with_costs`: no cost, no weight; three cost rows, weight three.
    """
    return shipments.join(cost_totals(costs), "shipment_id")
