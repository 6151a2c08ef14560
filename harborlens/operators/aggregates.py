"""Grouped measures of the warehouse: per origin, destination, route, country, customer.

Counts and sums are combined map-side (partial aggregation) before the
shuffle, so a port holding a large share of all shipments costs one row per
task, not one row per shipment. Means are exact: sums are decimals and
rounding is integer arithmetic (``functions.numbers``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlens.functions.dates import MICROS_PER_DAY, arrives_before, lead_micros
from harborlens.functions.numbers import (
    EXACT,
    exact_sum,
    round_half_away,
    round_half_away_units,
    rounded_mean,
    total_cost,
)
from harborlens.functions.text import route_label
from harborlens.operators.joins import with_cost_totals, with_destination, with_origin, with_route_ports

COST_COMPONENTS = (
    ("Freight Cost", "freight_cost", "Avg_Freight_Cost"),
    ("Customs Fee", "custom_fee", "Avg_Customs_Fee"),
    ("Inland Transport", "inland_transport", "Avg_Inland_Transport"),
)


def _lead(absolute: bool) -> Column:
    lead = lead_micros("departure_date", "arrival_date")
    return F.abs(lead) if absolute else lead


def lead_cost_kpis(
    joined: DataFrame,
    group_by: Sequence[Column | str],
    absolute: bool,
    lead_digits: int | None,
    cost_digits: int | None,
) -> DataFrame:
    """Per group: joined rows, mean lead days and mean total cost, each rounded or left out.

    A digits argument of ``None`` leaves that measure out. ``joined`` holds
    either one row per shipment and cost row, or one row per shipment with
    the folded costs of :func:`~harborlens.operators.joins.with_cost_totals`;
    each shipment then counts as many times as it has cost rows.
    """
    folded = "_cost_rows" in joined.columns
    weight = F.col("_cost_rows") if folded else F.lit(1)
    rows = joined
    if lead_digits is not None:
        rows = rows.withColumn("_lead", _lead(absolute))
    if cost_digits is not None and not folded:
        rows = rows.withColumn("_cost", total_cost("freight_cost", "custom_fee", "inland_transport"))
    aggs = [(F.sum(weight) if folded else F.count(F.lit(1))).alias("Total_Shipments")]
    if lead_digits is not None:
        lead = F.col("_lead")
        if folded:
            aggs += [
                F.sum(lead.cast(EXACT) * weight).alias("_lead_sum"),
                F.sum(F.when(lead.isNotNull(), weight)).alias("_lead_n"),
            ]
        else:
            aggs += [exact_sum(lead).alias("_lead_sum"), F.count(lead).alias("_lead_n")]
    if cost_digits is not None:
        if folded:
            aggs += [F.sum("_cost_sum").alias("_cost_sum"), F.sum("_cost_n").alias("_cost_n")]
        else:
            aggs += [F.sum("_cost").alias("_cost_sum"), F.count("_cost").alias("_cost_n")]
    grouped = rows.groupBy(*group_by).agg(*aggs)
    out = [c for c in grouped.columns if not c.startswith("_")]
    if lead_digits is not None:
        out.append(rounded_mean("_lead_sum", "_lead_n", lead_digits, MICROS_PER_DAY).alias("Avg_Lead_Time_Days"))
    if cost_digits is not None:
        out.append(rounded_mean("_cost_sum", "_cost_n", cost_digits).alias("Avg_Total_Cost_USD"))
    return grouped.select(*out)


def _origin_cost_rows(shipments: DataFrame, ports: DataFrame, costs: DataFrame) -> DataFrame:
    slim = shipments.select("shipment_id", "origin_port_id", "departure_date", "arrival_date")
    return with_cost_totals(with_origin(slim, ports), costs)


def origin_kpis(shipments: DataFrame, ports: DataFrame, costs: DataFrame) -> DataFrame:
    """Per origin name: joined rows, mean absolute lead days (1 decimal), mean total cost (0 decimals).

    Both joins are inner, so a shipment counts once per cost row and not at all without one.
    """
    return lead_cost_kpis(_origin_cost_rows(shipments, ports, costs), ["Origin_Port"], True, 1, 0)


def origin_kpis_signed(shipments: DataFrame, ports: DataFrame, costs: DataFrame) -> DataFrame:
    """Per origin name: joined rows, mean signed lead days and mean total cost, both to 2 decimals."""
    return lead_cost_kpis(_origin_cost_rows(shipments, ports, costs), ["Origin_Port"], False, 2, 2)


def country_origin_kpis(shipments: DataFrame, ports: DataFrame, costs: DataFrame) -> DataFrame:
    """The signed origin KPIs rolled up to the country of the origin port."""
    slim = shipments.select("shipment_id", "origin_port_id", "departure_date", "arrival_date")
    joined = with_cost_totals(
        slim.join(ports.select(F.col("port_id").alias("origin_port_id"), "country"), "origin_port_id"), costs
    )
    return lead_cost_kpis(joined, ["country"], False, 2, 2)


def customer_cost_summary(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Per exact customer name (nulls form one group): cost rows and mean total cost, 2 decimals."""
    joined = with_cost_totals(shipments.select("shipment_id", "customer_name"), costs)
    return lead_cost_kpis(joined, ["customer_name"], True, None, 2)


def filter_by_volume(kpis: DataFrame, more_than: int = 0) -> DataFrame:
    """Groups with more than ``more_than`` shipments; at 0 every group stays."""
    return kpis.filter(F.col("Total_Shipments") > more_than)


def destination_counts(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Inbound shipments per destination name; no cost join."""
    return (
        with_destination(shipments.select("shipment_id", "dest_port_id"), ports)
        .groupBy("Destination_Port")
        .agg(F.count("shipment_id").alias("Inbound_Shipments"))
    )


def routed(shipments: DataFrame, ports: DataFrame, *cols: str) -> DataFrame:
    """Shipments with both ports known, labelled ``origin ➔ destination``."""
    slim = shipments.select("shipment_id", "origin_port_id", "dest_port_id", *cols)
    return with_route_ports(slim, ports).withColumn("Route", route_label("Origin_Port", "Destination_Port"))


def route_counts(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Shipments per route label; equal labels from different id pairs merge, self routes count."""
    return routed(shipments, ports).groupBy("Route").agg(F.count("shipment_id").alias("Total_Shipments"))


def route_lead_times(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Per route label: shipments and mean absolute lead days (1 decimal); no cost join."""
    rows = routed(shipments, ports, "departure_date", "arrival_date")
    return lead_cost_kpis(rows, ["Route"], True, 1, None).withColumnRenamed("Total_Shipments", "shipments")


def chronology_by_origin(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Per origin name: shipments, those arriving before departure, those with an unreadable date."""
    rows = with_origin(shipments.select("shipment_id", "origin_port_id", "departure_date", "arrival_date"), ports)
    early = F.col("_early")
    return (
        rows.withColumn("_early", arrives_before("departure_date", "arrival_date"))
        .groupBy("Origin_Port")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count(F.when(early, 1)).alias("reversed"),
            F.count(F.when(early.isNull(), 1)).alias("unparseable"),
        )
    )


def _component_sums(costs: DataFrame) -> DataFrame:
    aggs = []
    for _, column, _ in COST_COMPONENTS:
        aggs += [F.sum(column).alias(f"_sum_{column}"), F.count(column).alias(f"_n_{column}")]
    return costs.agg(*aggs)


def _cents(column: str) -> Column:
    return F.when(F.col(f"_n_{column}") > 0, round_half_away_units(f"_sum_{column}", f"_n_{column}", 2))


def cost_breakdown(costs: DataFrame) -> DataFrame:
    """Global mean of each component over all cost rows, 2 decimals; exactly one row."""
    return _component_sums(costs).select(
        *[rounded_mean(f"_sum_{column}", f"_n_{column}", 2).alias(alias) for _, column, alias in COST_COMPONENTS]
    )


def cost_shares(costs: DataFrame) -> DataFrame:
    """Each component's rounded mean and its share of their sum, in percent to 1 decimal.

    Shares are computed from the rounded means in whole cents, so they match
    what the breakdown shows; null when a mean is null or the sum is zero.
    """
    cents = _component_sums(costs).select(*[_cents(column).alias(column) for _, column, _ in COST_COMPONENTS])
    whole = cents.withColumn("_whole", sum((F.col(column) for _, column, _ in COST_COMPONENTS), F.lit(0)))
    rows = [
        F.struct(F.lit(label).alias("Component"), F.col(column).alias("_cents")) for label, column, _ in COST_COMPONENTS
    ]
    return whole.select(F.inline(F.array(*rows)), "_whole").select(
        "Component",
        (F.col("_cents").cast("double") / F.lit(100.0)).alias("Avg_Cost_USD"),
        round_half_away(F.col("_cents") * F.lit(100), "_whole", 1).alias("Share_Pct"),
    )


__all__ = [
    "chronology_by_origin",
    "cost_breakdown",
    "cost_shares",
    "country_origin_kpis",
    "customer_cost_summary",
    "destination_counts",
    "filter_by_volume",
    "lead_cost_kpis",
    "origin_kpis",
    "origin_kpis_signed",
    "route_counts",
    "route_lead_times",
    "routed",
]
