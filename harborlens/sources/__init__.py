"""Sources and sinks: the shipment feed, table folders, the warehouse, report datasets."""

from harborlens.sources.feed import read_feed
from harborlens.sources.tables import read_table, warehouse_tables
from harborlens.sources.warehouse import Warehouse, path_exists

__all__ = [
    "Warehouse",
    "path_exists",
    "read_feed",
    "read_table",
    "warehouse_tables",
]
