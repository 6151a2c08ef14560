"""Checks and queries of a warehouse, on rows worked out by hand."""

from __future__ import annotations

from harborlens.operators.checks import audit_warehouse, check_integrity
from harborlens.operators.volumes import carrier_lead_times
from harborlens.schemas import COSTS, STANDALONE_PORTS, STANDALONE_SHIPMENTS
from harborlens.sources.warehouse import Warehouse


def broken_tables(spark):
    ports = [(1, "Alpha", "X"), (2, "Beta", None), (2, "Beta", "Y"), (None, None, "Y")]
    shipments = [
        (1, "a", 1, 2, "2024-01-01", "2024-01-02", "open"),
        (1, "a", 1, 9, "2024-01-03", "2024-01-02", "open"),
        (2, "b", 8, 9, "2024-01-01", "later", "open"),
        (None, "c", None, 1, None, "2024-01-02", "done"),
    ]
    costs = [(1, 1, 1, 1, 1), (1, 2, 1, 1, 1), (2, 7, 1, 1, 1), (3, 7, 1, 1, 1), (None, None, 1, 1, 1)]
    return (
        spark.createDataFrame(ports, "port_id long, port_name string, country string"),
        spark.createDataFrame(
            shipments,
            "shipment_id long, customer_name string, origin_port_id long, dest_port_id long, "
            "departure_date string, arrival_date string, status string",
        ),
        spark.createDataFrame(costs, "cost_id long, shipment_id long, freight_cost int, custom_fee int, inland_transport int"),
    )


INTEGRITY = {
    ("ports", "primary_key"): 3,
    ("ports", "not_null_port_name"): 1,
    ("ports", "not_null_country"): 1,
    ("shipments", "primary_key"): 3,
    ("shipments", "fk_origin_port"): 1,
    ("shipments", "fk_dest_port"): 2,
    ("costs", "primary_key"): 3,
    ("costs", "fk_shipment"): 2,
}


def test_every_violation_is_counted(spark):
    tables = broken_tables(spark)
    assert {(t, c): n for t, c, n in check_integrity(*tables).collect()} == INTEGRITY
    more = {("ports", "unique_port_name"): 2, ("shipments", "chronology_reversed"): 1, ("shipments", "chronology_unparseable"): 2}
    assert {(t, c): n for t, c, n in audit_warehouse(*tables).collect()} == INTEGRITY | more


def test_empty_tables_have_no_violations(spark):
    tables = [spark.createDataFrame([], schema) for schema in (STANDALONE_PORTS, STANDALONE_SHIPMENTS, COSTS)]
    found = audit_warehouse(*tables).collect()
    assert len(found) == 11 and all(r.violations == 0 for r in found)


def test_sql_over_the_stored_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), variant="standalone")
    for table, rows in zip(("ports", "shipments", "costs"), broken_tables(spark), strict=True):
        warehouse.append(table, rows)
    rows = warehouse.sql(
        "SELECT port_name, COUNT(*) AS n FROM costs JOIN shipments USING (shipment_id) JOIN ports ON port_id = origin_port_id GROUP BY port_name"
    )
    assert [tuple(r) for r in rows.collect()] == [("Alpha", 2)]


def test_carriers(spark):
    lines = [
        ("A", "2024-01-01", "2024-01-02"),
        ("A", "2024-01-03", "2024-01-01 12:00"),
        ("A", "2024-01-03", "?"),
        (None, "2024-01-01", "2024-01-01"),
    ]
    found = carrier_lead_times(spark.createDataFrame(lines, "Carrier string, Date string, Predicted_ETA_Date string"))
    # A: 1 day and 1.5 days back, so 1.25 on average, rounded to 1.3.
    assert {tuple(r) for r in found.collect()} == {("A", 3, 1.3, 1), (None, 1, 0.0, 0)}
