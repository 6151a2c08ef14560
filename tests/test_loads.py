"""Loading: plain CSV feeds, real costs, stopped and repeated loads, reports and appends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harborlens.__main__ import main
from harborlens.functions.dates import abs_lead_time
from harborlens.operators.checks import check_chronology
from harborlens.operators.cleansing import drop_incomplete
from harborlens.operators.volumes import route_teu_volume
from harborlens.plans import pipeline
from harborlens.sources.feed import read_feed
from harborlens.sources.warehouse import Warehouse

FEED = "seq long, Shipment_ID string, Origin_Port string, Destination_Port string, Date string, Predicted_ETA_Date string"
LINES = [
    (1, "T1", "Alpha", "Beta", "2024-01-01", "2024-01-11"),
    (2, "T2", "Alpha", "Gamma", "2024-01-01", "2024-01-21"),
    (3, "T3", "Beta", "Alpha", "2024-01-05", "2024-01-06"),
]


def costs_of(warehouse):
    return sorted(tuple(r) for r in warehouse.table("costs").collect())


def test_invoices_meet_shipments_in_one_join(spark):
    """Repeated invoices, and shipments with a repeated or missing line number, count as often as they match."""
    invoices = spark.createDataFrame(
        [(1, 1, 5), (1, 1, 5), (2, 2, None), (None, 2, 5), (3, None, 5), (4, 9, None), (4, 9, None)],
        "invoice_id long, feed_seq long, freight_cost long",
    ).select("*", F.lit(0).alias("custom_fee"), F.lit(0).alias("inland_transport"), F.lit("x").alias("note"))
    shipments = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (None, 30)], "seq long, shipment_id long")
    with pipeline.invoiced_costs(shipments, invoices) as (matched, unmatched):
        rows = sorted((tuple(r)[:3] for r in matched.collect()), key=str)
        assert rows == sorted([(1, 10, 5), (1, 10, 5), (2, 20, None), (2, 21, None), (None, 20, 5), (None, 21, 5)], key=str)
        assert unmatched.columns == ["feed_seq", "invoice_id", "freight_cost", "custom_fee", "inland_transport", "note"]
        assert sorted(r.invoice_id for r in unmatched.collect()) == [3, 4, 4]
        for part in (matched, unmatched):
            plan = part._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
            assert plan.count("InMemoryRelation") == 1


def test_incremental_load_bills_new_shipments_only_and_repeats_cleanly(spark, tmp_path, monkeypatch):
    feed = spark.createDataFrame(LINES, FEED)
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    no_costs = spark.createDataFrame([], "invoice_id long, feed_seq long, freight_cost double, custom_fee double, inland_transport double")
    pipeline.load_warehouse(feed.where("seq = 1"), warehouse, invoices=no_costs)
    assert costs_of(warehouse) == []

    with monkeypatch.context() as stopped:
        stopped.setattr(pipeline, "synthesize_costs", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.incremental_load(feed, warehouse)
    pipeline.incremental_load(feed, warehouse)
    assert [c[1] for c in costs_of(warehouse)] == [2, 3]

    log = spark.read.parquet(str(tmp_path / "w" / "shipments_loads")).count()
    pipeline.incremental_load(feed, warehouse)
    assert spark.read.parquet(str(tmp_path / "w" / "shipments_loads")).count() == log == 2
    assert len(costs_of(warehouse)) == 2


def test_incremental_load_finds_new_lines_without_line_numbers(spark, tmp_path, capsys):
    """A file of new lines only, then the whole feed with a repeated line, then the same again."""
    header = "Shipment_ID,Origin_Port,Destination_Port,Date,Predicted_ETA_Date\n"
    first, second, third = (",".join(line[1:]) + "\n" for line in LINES)
    fourth = ",Delta,Alpha,2024-02-01,2024-02-03\n"
    feed, root = tmp_path / "feed.csv", str(tmp_path / "w")
    options = ["--feed", str(feed), "--format", "csv", "--warehouse", root]
    feed.write_text(header + first + second)
    main(["run", *options, "--reports", str(tmp_path / "r")])
    capsys.readouterr()
    for lines, stored in ((third, 3), (first + second + third + fourth + first, 5), (first + second + third + fourth + first, 5)):
        feed.write_text(header + lines)
        main(["incremental", *options])
        assert capsys.readouterr().out.strip() == f"shipments\t{stored}"
    shipments = Warehouse(spark, root).table("shipments").collect()
    assert sorted(r.tracking_number or "" for r in shipments) == ["", "T1", "T1", "T2", "T3"]
    assert sorted(r.shipment_id for r in shipments) == sorted(r.seq for r in shipments) == [1, 2, 3, 4, 5]
    assert [c[1] for c in costs_of(Warehouse(spark, root))] == [1, 2, 3, 4, 5]


def test_reports_without_any_costs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    pipeline.load_warehouse(spark.createDataFrame(LINES, FEED), warehouse)
    ports, shipments, costs = warehouse.tables()
    written = pipeline.write_dashboard(ports, shipments, costs.limit(0), str(tmp_path / "r"))
    assert (written["origin_cost"], written["destination_density"], written["popular_routes"]) == (0, 3, 3)


def test_appends_keep_columns_and_types(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"), variant="standalone")
    warehouse.ensure()
    warehouse.append("ports", spark.createDataFrame([(1, "Alpha", "A")], "port_id long, port_name string, country string"))
    for i in range(2, 7):
        warehouse.append("ports", spark.createDataFrame([(i, "Beta")], "port_id int, port_name string"))
    rows = warehouse.table("ports")
    assert rows.columns == ["port_id", "port_name", "country"] and rows.where(F.col("country") == "A").count() == 1
    with pytest.raises(ValueError, match="harbour"):
        warehouse.append("ports", spark.createDataFrame([(1, "x")], "port_id long, harbour string"))
    assert warehouse.sql("SELECT country, count(*) AS n FROM ports GROUP BY country ORDER BY n").collect()[0].n == 1


def test_teu_of_any_length_counts(spark):
    rows = [("A", "B", t) for t in ("0.3333", "1234567", "2", "x", None, "-1")]
    row = route_teu_volume(spark.createDataFrame(rows, "Origin_Port string, Destination_Port string, TEU string")).first()
    assert (row.Total_Shipments, row.TEU_Lines, row.Total_TEU) == (6, 3, 1234569.3333)


def test_dates_differ_below_a_microsecond(spark):
    early, late = "2024-01-01 00:00:00.0000001", "2024-01-01 00:00:00.0000009"
    rows = spark.createDataFrame([(1, late, early), (2, early, late), (3, early, early + "00")], "shipment_id long, departure_date string, arrival_date string")
    assert [r.chronology for r in check_chronology(rows).orderBy("shipment_id").collect()] == ["reversed", "ok", "ok"]
    days = rows.select(abs_lead_time("departure_date", "arrival_date").alias("d")).first().d
    assert days == pytest.approx(0.8e-6 / 86_400)


def test_port_numbering_needs_no_sort_of_mentions(spark):
    from harborlens.operators.ports import first_mentions

    plan = first_mentions(spark.createDataFrame(LINES, FEED))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan
