"""Fixed schemas of the feed fields and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(12, 2)


def columns(**kinds: str) -> StructType:
    """A schema from column names and type names, usable before a session exists."""
    schema = StructType()
    for name, kind in kinds.items():
        schema.add(name, kind)
    return schema


# Feed fields the load uses, read by header name; all text.
FEED_FIELDS = ("Shipment_ID", "Origin_Port", "Destination_Port", "Date", "Predicted_ETA_Date")
# A line is complete when none of these is missing.
REQUIRED_FIELDS = ("Origin_Port", "Destination_Port", "Date", "Predicted_ETA_Date")

FEED = StructType(
    [StructField("seq", LongType())] + [StructField(name, StringType()) for name in FEED_FIELDS]
)

# Warehouse built from the feed ("pipeline" variant). ``seq`` is kept on
# shipments so an incremental load knows which feed lines it already holds.
PIPELINE_PORTS = StructType(
    [StructField("port_id", LongType()), StructField("port_name", StringType())]
)
PIPELINE_SHIPMENTS = StructType(
    [
        StructField("shipment_id", LongType()),
        StructField("seq", LongType()),
        StructField("tracking_number", StringType()),
        StructField("origin_port_id", LongType()),
        StructField("dest_port_id", LongType()),
        StructField("departure_date", StringType()),
        StructField("arrival_date", StringType()),
    ]
)

# Warehouse kept by an upstream system ("standalone" variant).
STANDALONE_PORTS = StructType(
    [
        StructField("port_id", LongType()),
        StructField("port_name", StringType()),
        StructField("country", StringType()),
    ]
)
STANDALONE_SHIPMENTS = StructType(
    [
        StructField("shipment_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("origin_port_id", LongType()),
        StructField("dest_port_id", LongType()),
        StructField("departure_date", StringType()),
        StructField("arrival_date", StringType()),
        StructField("status", StringType()),
    ]
)

COSTS = StructType(
    [
        StructField("cost_id", LongType()),
        StructField("shipment_id", LongType()),
        StructField("freight_cost", MONEY),
        StructField("custom_fee", MONEY),
        StructField("inland_transport", MONEY),
    ]
)

WAREHOUSE_SCHEMAS = {
    "pipeline": {"ports": PIPELINE_PORTS, "shipments": PIPELINE_SHIPMENTS, "costs": COSTS},
    "standalone": {"ports": STANDALONE_PORTS, "shipments": STANDALONE_SHIPMENTS, "costs": COSTS},
}
