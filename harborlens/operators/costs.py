"""Synthetic cost rows for shipments that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlens.functions.numbers import uniform_amount
from harborlens.operators.keys import assign_ids

# Uniform ranges of the synthetic amounts, in USD: (column, low, high).
COST_RANGES = (
    ("freight_cost", 2500.00, 7500.00),
    ("custom_fee", 150.00, 800.00),
    ("inland_transport", 400.00, 1200.00),
)


def cost_amounts(key: str = "shipment_id", seed: int = 42) -> list:
    """The three synthetic amounts of a shipment, each salted by its column name."""
    return [uniform_amount(key, name, low, high, seed).alias(name) for name, low, high in COST_RANGES]


def synthesize_costs(shipments: DataFrame, seed: int = 42) -> DataFrame:
    """One cost row per shipment, ``cost_id = shipment_id``, repeatable under ``seed``."""
    return shipments.select(F.col("shipment_id").alias("cost_id"), "shipment_id", *cost_amounts("shipment_id", seed))


def lacking_costs(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Shipment ids with no cost row; a cost row with null amounts still counts."""
    billed = costs.select("shipment_id").filter(F.col("shipment_id").isNotNull())
    return shipments.select("shipment_id").join(billed, "shipment_id", "left_anti").distinct()


def fill_missing_costs(shipments: DataFrame, costs: DataFrame, seed: int = 42) -> DataFrame:
    """Synthetic rows for shipments without costs; ``cost_id`` continues after the largest one.

    Returns only the added rows, numbered by ``shipment_id``. After appending
    them every shipment has a cost row, so a second run adds nothing.
    """
    start = costs.agg(F.coalesce(F.max("cost_id"), F.lit(0))).scalar()
    numbered = assign_ids(lacking_costs(shipments, costs), "cost_id", "shipment_id", start)
    return numbered.select("cost_id", "shipment_id", *cost_amounts("shipment_id", seed))
