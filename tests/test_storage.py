"""Stored warehouses: refreshes that stop, bucketed catalog tables, plain CSV feeds, and files of new lines."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from harborlens.__main__ import main
from harborlens.operators.aggregates import origin_kpis
from harborlens.plans import pipeline
from harborlens.sources.catalog import CatalogWarehouse
from harborlens.sources.releases import Releases
from harborlens.sources.tables import warehouse_tables
from harborlens.sources.warehouse import Warehouse
from tests.test_loads import FEED, LINES


def counts(releases):
    return {r.table_name: r.rows for r in releases.table_counts().collect()}


@pytest.mark.parametrize("step", ["first_mentions", "build_shipments", "synthesize_costs", "_record_load"])
def test_a_stopped_refresh_changes_nothing(spark, tmp_path, monkeypatch, step):
    feed, releases = spark.createDataFrame(LINES, FEED), Releases(spark, str(tmp_path / "w"))
    with pytest.raises(LookupError):
        releases.current()
    pipeline.refresh_warehouse(feed.where("seq = 1"), releases)
    reader = releases.current()
    with monkeypatch.context() as stopped:
        stopped.setattr(pipeline, step, lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.refresh_warehouse(feed, releases)
    assert counts(releases) == {"ports": 2, "shipments": 1, "costs": 1}
    pipeline.refresh_warehouse(feed, releases)
    assert counts(releases) == {"ports": 3, "shipments": 3, "costs": 3}
    # A reader that began before the refresh still sees its own load.
    assert [t.count() for t in reader.tables()] == [2, 1, 1]
    pipeline.refresh_warehouse(feed.where("seq > 1"), releases)
    assert counts(releases) == {"ports": 3, "shipments": 2, "costs": 2}


@pytest.fixture
def database(spark, tmp_path):
    return CatalogWarehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "db"), variant="standalone")


def test_costs_meet_their_shipments_without_a_shuffle(spark, data_root, database):
    tables = warehouse_tables(spark, f"{data_root}/sf0.001")
    database.publish(*tables, buckets=3)
    ports, shipments, costs = database.tables()
    kpis = origin_kpis(shipments, ports, costs)
    plan = kpis._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == 2 and "hashpartitioning(shipment_id" not in plan
    assert sorted(kpis.collect()) == sorted(origin_kpis(tables[1], tables[0], tables[2]).collect())


def test_large_tables_get_more_buckets_not_larger_ones(spark, database):
    shipments = spark.range(1_200_000).withColumnRenamed("id", "shipment_id")
    costs = shipments.select(F.col("shipment_id").alias("cost_id"), "shipment_id")
    database.publish(spark.range(1).withColumnRenamed("id", "port_id"), shipments, costs)
    for table in database.tables()[1:]:
        buckets = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
        assert sum(buckets) == 1_200_000 and max(buckets) < 600_000


def test_reset_leaves_other_tables(spark, data_root, database):
    spark.range(3).write.saveAsTable(database.name("notes"))
    database.publish(*warehouse_tables(spark, f"{data_root}/sf0.001"))
    first = {r.table_name: r for r in database.reset().collect()}
    assert first["shipments"].dropped_rows == 1000 and first["ports"].column_names == ["port_id", "port_name", "country"]
    again = database.reset().collect()
    assert [(r.dropped_rows, r.rows) for r in again] == [(0, 0)] * 3 and spark.table(database.name("notes")).count() == 3


def test_csv_fields_may_hold_commas_quotes_and_line_breaks(spark, tmp_path):
    """Remarks made up for the test."""
    path, base = tmp_path / "feed.csv", str(tmp_path)
    path.write_text(
        "Notes,Shipment_ID,Date,Origin_Port,Destination_Port,Predicted_ETA_Date\n"
        '"two\nlines, ""quoted""",007,2024-01-01, Alpha ,"B, C",2024-02-01\n'
        ",NA,TBD,Alpha,n/a,2024-02-01\n" + 2 * ",NA,TBD,Alpha,B,2024-02-01\n"
    )

    def load():
        return {tuple(r) for r in pipeline.load_feed_csv(spark, str(path), f"{base}/w", f"{base}/r").collect()}

    first = load()
    assert {r[1:] for r in first} == {("007", " Alpha ", "B, C", "2024-01-01", "2024-02-01"), (None, "Alpha", "B", "TBD", "2024-02-01")}
    assert first == load()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        pipeline.load_feed_csv(spark, f"{base}/none.csv", f"{base}/w", f"{base}/r")
    assert Warehouse(spark, f"{base}/w").table("shipments").count() == len(first)


def test_a_file_of_new_lines_keeps_repeated_ones(spark, tmp_path, capsys):
    header = "Shipment_ID,Origin_Port,Destination_Port,Date,Predicted_ETA_Date\n"
    first, second, third = (",".join(line[1:]) + "\n" for line in LINES)
    feed, root = tmp_path / "feed.csv", str(tmp_path / "w")
    options = ["--feed", str(feed), "--format", "csv", "--warehouse", root]
    feed.write_text(header + first + second)
    main(["run", *options, "--reports", str(tmp_path / "r")])
    feed.write_text(header + first + third)
    main(["incremental", *options, "--new-lines"])
    assert capsys.readouterr().out.splitlines()[-1] == "shipments\t4"
    assert sorted(r.tracking_number for r in Warehouse(spark, root).table("shipments").collect()) == ["T1", "T1", "T2", "T3"]
