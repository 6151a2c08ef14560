"""The twelve-line golden feed: every report worked out by hand.

The feed and costs are made up for the test. Lines 1-8 are complete; line 7
repeats line 1; line 8 has no tracking number; lines 9-12 each miss a field.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harborlens.operators import aggregates, checks
from harborlens.operators.cleansing import drop_incomplete, quarantine_feed
from harborlens.plans import pipeline
from harborlens.schemas import COSTS
from harborlens.sources.feed import read_feed
from harborlens.sources.warehouse import Warehouse

FEED_CSV = """seq,Shipment_ID,Date,Origin_Port,Destination_Port,Predicted_ETA_Date,note
1,T01,2024-01-01,Busan,Hamburg,2024-01-31,"a ""quoted"", field"
2,T02,2024-02-20,Busan,Hamburg,2024-03-01,spans a leap day
3,T03,2024-03-12,Busan,Santos,2024-03-07,arrival first; spans a US clock change
4,T04,2024-01-01 00:00:00,Santos,Hamburg,2024-01-02 12:00:00,fractional days
5,T05,2024-04-01,Santos,Santos,2024-04-01,self route; zero days
6,T06,04/01/2024,Durban,Busan,2024-04-20,date is not ISO
7,T01,2024-01-01,Busan,Hamburg,2024-01-31,duplicate of row 1
8,,2024-05-01,Hamburg,Izmir,2024-05-08,no tracking number
9,T09,2024-05-01,,Oslo,2024-05-08,dropped: no origin
10,T10,2024-05-01,Oslo,NA,2024-05-08,dropped: missing-value token
11,T11,,Busan,Oslo,2024-05-08,dropped: no departure
12,T12,2024-05-01,Busan,Oslo,,dropped: no ETA
"""

COST_ROWS = [
    (1, 1, "3000.00", "200.00", "500.00"),
    (2, 2, "4000.00", "300.00", "600.00"),
    (3, 3, "5000.00", "400.00", "700.00"),
    (4, 4, "2500.00", "150.00", "400.00"),
    (5, 5, "7500.00", "800.00", "1200.00"),
    (6, 6, "5275.00", "400.00", "600.00"),
    (7, 7, "3001.25", "200.50", "500.25"),
    (8, 8, "6000.10", "500.20", "900.30"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    (base / "feed.csv").write_text(FEED_CSV, encoding="utf-8")
    feed = read_feed(spark, str(base / "feed.csv"), fmt="csv")
    warehouse = Warehouse(spark, str(base / "warehouse"))
    pipeline.load_warehouse(feed, warehouse)
    from decimal import Decimal

    costs = spark.createDataFrame([(a, b, Decimal(c), Decimal(d), Decimal(e)) for a, b, c, d, e in COST_ROWS], COSTS)
    warehouse.overwrite("costs", costs)
    return {"feed": feed, "warehouse": warehouse, "base": base}


def tables(golden):
    ports, shipments, costs = golden["warehouse"].tables()
    return shipments, ports, costs


def test_cleansing_keeps_eight_lines(golden):
    kept = drop_incomplete(golden["feed"]).orderBy("seq").collect()
    assert [r.seq for r in kept] == list(range(1, 9))
    assert kept[7].Shipment_ID is None
    dropped = {r.seq: r.reasons for r in quarantine_feed(golden["feed"]).collect()}
    assert dropped == {9: ["origin"], 10: ["destination"], 11: ["departure"], 12: ["arrival"]}


def test_ports_follow_first_mention(golden):
    ports = golden["warehouse"].table("ports").orderBy("port_id").collect()
    assert [(r.port_id, r.port_name) for r in ports] == [
        (1, "Busan"), (2, "Santos"), (3, "Durban"), (4, "Hamburg"), (5, "Izmir")
    ]


def test_shipments_keep_text(golden):
    rows = golden["warehouse"].table("shipments").orderBy("shipment_id").collect()
    assert [r.shipment_id for r in rows] == list(range(1, 9))
    assert rows[0].tracking_number == "T01" and rows[7].tracking_number is None
    assert rows[5].departure_date == "04/01/2024"


def test_origin_kpis(golden):
    got = {r.Origin_Port: tuple(r)[1:] for r in aggregates.origin_kpis(*tables(golden)).collect()}
    assert got == {
        "Hamburg": (1, 7.0, 7401.0),
        "Durban": (1, None, 6275.0),
        "Santos": (2, 0.8, 6275.0),
        "Busan": (4, 18.8, 4601.0),
    }


def test_origin_kpis_signed(golden):
    got = {r.Origin_Port: tuple(r)[1:] for r in aggregates.origin_kpis_signed(*tables(golden)).collect()}
    assert got == {
        "Hamburg": (1, 7.0, 7400.6),
        "Durban": (1, None, 6275.0),
        "Santos": (2, 0.75, 6275.0),
        "Busan": (4, 16.25, 4600.5),
    }


def test_cost_breakdown_and_shares(golden):
    _, _, costs = tables(golden)
    assert tuple(aggregates.cost_breakdown(costs).first()) == (4534.54, 368.84, 675.07)
    shares = {r.Component: (r.Avg_Cost_USD, r.Share_Pct) for r in aggregates.cost_shares(costs).collect()}
    assert shares == {
        "Freight Cost": (4534.54, 81.3),
        "Customs Fee": (368.84, 6.6),
        "Inland Transport": (675.07, 12.1),
    }


def test_checks(golden):
    shipments, ports, costs = tables(golden)
    assert all(r.violations == 0 for r in checks.check_integrity(ports, shipments, costs).collect())
    labels = {r.shipment_id: r.chronology for r in checks.check_chronology(shipments).collect()}
    assert labels == {1: "ok", 2: "ok", 3: "reversed", 4: "ok", 5: "ok", 6: "unparseable", 7: "ok", 8: "ok"}


def test_second_cost_row_counts_twice(spark, golden):
    shipments, ports, costs = tables(golden)
    extra = costs.filter("cost_id = 1").withColumn("cost_id", F.lit(9).cast("long"))
    kpis = {r.Origin_Port: r.Total_Shipments for r in aggregates.origin_kpis(shipments, ports, costs.unionByName(extra)).collect()}
    assert kpis["Busan"] == 5


def test_missing_cost_row_removes_origin(golden):
    shipments, ports, costs = tables(golden)
    kpis = aggregates.origin_kpis(shipments, ports, costs.filter("shipment_id <> 8"))
    assert "Hamburg" not in [r.Origin_Port for r in kpis.collect()]
    dest = dict(aggregates.destination_counts(shipments, ports).collect())
    assert dest["Izmir"] == 1


def test_orphan_cost_found(spark, golden):
    shipments, ports, costs = tables(golden)
    extra = costs.filter("cost_id = 1").select(F.lit(99).cast("long").alias("cost_id"), F.lit(99).cast("long").alias("shipment_id"), "freight_cost", "custom_fee", "inland_transport")
    result = {(r.table_name, r.constraint_name): r.violations for r in checks.check_integrity(ports, shipments, costs.unionByName(extra)).collect()}
    assert result[("costs", "fk_shipment")] == 1


def test_missing_feed_fails_before_any_write(spark, tmp_path):
    with pytest.raises(Exception):
        read_feed(spark, str(tmp_path / "absent.csv"), fmt="csv")
