"""Rows that break a declared reference, set apart from those that keep all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column that lists the references a row breaks.
BROKEN = "broken_constraints"


def _marked(rows: DataFrame, keys: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """``rows`` with the names of the constraints whose non-null key finds no partner; ``keys`` maps a name to column and targets."""
    broken = []
    for i, (constraint, (column, targets)) in enumerate(keys.items()):
        found = targets.distinct().toDF(f"_key{i}").withColumn(f"_found{i}", F.lit(True))
        rows = rows.join(found, F.col(column) == F.col(f"_key{i}"), "left")
        broken.append(F.when(F.col(column).isNotNull() & F.col(f"_found{i}").isNull(), F.lit(constraint)))
    helpers = [c for i in range(len(keys)) for c in (f"_key{i}", f"_found{i}")]
    return rows.withColumn(BROKEN, F.array_compact(F.array(*broken))).drop(*helpers)


def check_shipments(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Shipments with the port references each one breaks; a missing port id breaks none."""
    ids = ports.select("port_id")
    return _marked(shipments, {"fk_origin_port": ("origin_port_id", ids), "fk_dest_port": ("dest_port_id", ids)})


def check_costs(costs: DataFrame, kept_shipments: DataFrame) -> DataFrame:
    """Cost rows with the shipment reference each one breaks, so costs of rejected shipments break it too.

    Rows without a shipment id break none and stay out of the join.
    """
    billed = costs.where("shipment_id IS NOT NULL")
    marked = _marked(billed, {"fk_shipment": ("shipment_id", kept_shipments.select("shipment_id"))})
    rest = costs.where("shipment_id IS NULL").withColumn(BROKEN, F.array().cast("array<string>"))
    return marked.unionByName(rest)
