"""Laws of the jobs that have no single right answer, checked by brute force."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harborlens.operators import costs as cost_ops
from harborlens.operators import ports as port_ops
from harborlens.operators.cleansing import drop_incomplete
from harborlens.operators.keys import assign_ids
from harborlens.plans import feed_jobs, pipeline, warehouse_jobs
from harborlens.sources.warehouse import Warehouse
from tests.conftest import duck_views


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_synthetic_costs_ranges_and_uniformity(spark, small):
    rows = feed_jobs.synthesize_costs(spark, small)
    n = rows.count()
    assert n >= 10_000
    assert rows.filter(F.col("cost_id") != F.col("shipment_id")).count() == 0
    for name, low, high in cost_ops.COST_RANGES:
        stats = rows.agg(F.min(name), F.max(name), F.count(name)).first()
        assert float(stats[0]) >= low and float(stats[1]) <= high and stats[2] == n
        width = (high - low) / 10
        tenths = rows.groupBy(F.least(F.floor((F.col(name) - low) / width), F.lit(9)).alias("t")).count().collect()
        assert len(tenths) == 10
        assert all(0.08 <= r["count"] / n <= 0.12 for r in tenths)


def test_costs_and_ids_do_not_depend_on_partitioning(spark, small):
    complete = drop_incomplete(feed_jobs.feed(spark, small)).select("seq")
    a = assign_ids(complete, "shipment_id")
    b = assign_ids(complete.repartition(13), "shipment_id")
    assert sorted(a.collect()) == sorted(b.collect())
    ids = [r.shipment_id for r in a.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    c1 = cost_ops.synthesize_costs(a).collect()
    c2 = cost_ops.synthesize_costs(b.repartition(3)).collect()
    assert sorted(c1) == sorted(c2)


def test_uniform_amount_job(spark, small):
    rows = warehouse_jobs.uniform_amount(spark, small)
    assert rows.count() == spark.read.parquet(f"{small}/shipment_ledger.parquet").count()
    stats = rows.agg(F.min("amount"), F.max("amount")).first()
    assert 150 <= float(stats[0]) and float(stats[1]) <= 800


def test_fill_missing_costs_law(spark, small, tmp_path):
    added = warehouse_jobs.fill_missing_costs(spark, small, str(tmp_path / "costs"))
    merged = spark.read.parquet(str(tmp_path / "costs"))
    shipments = spark.read.parquet(f"{small}/shipment_ledger.parquet")
    assert cost_ops.lacking_costs(shipments, merged).count() == 0
    assert cost_ops.fill_missing_costs(shipments, merged).count() == 0
    existing = spark.read.parquet(f"{small}/shipment_costs.parquet")
    top = existing.agg(F.max("cost_id")).first()[0]
    got = sorted((r.cost_id, r.shipment_id) for r in added.collect())
    lacking = sorted(r.shipment_id for r in cost_ops.lacking_costs(shipments, existing).collect())
    assert got == [(top + i + 1, s) for i, s in enumerate(lacking)]
    assert merged.count() == existing.count() + len(lacking)


def test_approx_quantiles_within_rank_error(spark, small):
    con = duck_views(small)
    exact = con.sql(
        """SELECT list_sort(list(freight_cost + custom_fee + inland_transport)) FROM shipment_costs
           WHERE freight_cost IS NOT NULL AND custom_fee IS NOT NULL AND inland_transport IS NOT NULL"""
    ).fetchall()[0][0]
    values = [float(v) for v in exact]
    n = len(values)
    row = warehouse_jobs.approx_total_cost_quantiles(spark, small).first()
    assert row.Rows == n
    slack = max(1, int(0.005 * n))
    for q, got in ((0.5, row.P50_Total_Cost), (0.9, row.P90_Total_Cost), (0.99, row.P99_Total_Cost)):
        target = math.ceil(q * n)
        window = values[max(0, target - 1 - slack) : target + slack]
        assert got in window
    assert row.P50_Total_Cost <= row.P90_Total_Cost <= row.P99_Total_Cost


def test_approx_origin_quantiles_within_rank_error(spark, small):
    from harborlens.plans.warehouse_jobs import abs_lead_time, with_origin

    leads = with_origin(spark, small).join(abs_lead_time(spark, small), "shipment_id").collect()
    groups = {}
    for r in leads:
        groups.setdefault(r.Origin_Port, []).append(r.abs_lead_days)
    for row in warehouse_jobs.approx_origin_lead_time_quantiles(spark, small).collect():
        values = sorted(v for v in groups[row.Origin_Port] if v is not None)
        assert row.Total_Shipments == len(groups[row.Origin_Port])
        if not values:
            assert row.Median_Lead_Days is None and row.P90_Lead_Days is None
            continue
        n = len(values)
        slack = max(1, int(0.01 * n))
        for q, got in ((0.5, row.Median_Lead_Days), (0.9, row.P90_Lead_Days)):
            target = math.ceil(q * n)
            assert got in values[max(0, target - 1 - slack) : target + slack]
        assert row.Median_Lead_Days <= row.P90_Lead_Days


def test_approx_distinct_tracking_numbers(spark, small):
    complete = drop_incomplete(feed_jobs.feed(spark, small)).collect()
    lines, distinct = Counter(), {}
    for r in complete:
        lines[r.Origin_Port] += 1
        if r.Shipment_ID is not None:
            distinct.setdefault(r.Origin_Port, set()).add(r.Shipment_ID)
    for row in feed_jobs.approx_distinct_tracking_numbers(spark, small).collect():
        true = len(distinct.get(row.Origin_Port, ()))
        assert row.Lines == lines[row.Origin_Port]
        if true < 100:
            assert row.Distinct_Tracking_Numbers == true
        else:
            assert abs(row.Distinct_Tracking_Numbers - true) <= 0.05 * true


def test_route_heavy_hitters(spark, data_root):
    folder = f"{data_root}/sf0.001"
    complete = drop_incomplete(feed_jobs.feed(spark, folder)).collect()
    counts = Counter(f"{r.Origin_Port} ➔ {r.Destination_Port}" for r in complete)
    n = len(complete)
    got = dict(feed_jobs.approx_route_heavy_hitters(spark, folder).collect())
    for label, count in counts.items():
        if count >= 0.01 * n:
            assert label in got
        if count < 0.005 * n:
            assert label not in got
    for label, count in got.items():
        assert abs(count - counts[label]) <= 0.001 * n


def test_route_heavy_hitters_finds_a_hot_route(spark):
    rows = [(i, "A", "B" if i % 3 else f"P{i}", "2024-01-01", "2024-01-02") for i in range(1, 601)]
    complete = spark.createDataFrame(rows, "seq long, Origin_Port string, Destination_Port string, Date string, Predicted_ETA_Date string")
    from harborlens.operators.sketches import approx_route_heavy_hitters

    assert dict(approx_route_heavy_hitters(complete).collect()) == {"A ➔ B": 400}


def test_port_name_variants_brute_force(spark, small):
    complete = drop_incomplete(feed_jobs.feed(spark, small)).collect()
    mentions = Counter()
    for r in complete:
        mentions[r.Origin_Port] += 1
        mentions[r.Destination_Port] += 1

    def key(s):
        return unicodedata.normalize("NFC", s).strip().casefold()

    by_key = {}
    for name in mentions:
        by_key.setdefault(key(name), set()).add(name)
    want = {(n, key(n), mentions[n]) for names in by_key.values() if len(names) > 1 for n in names}
    got = {tuple(r) for r in feed_jobs.port_name_variants(spark, small).collect()}
    assert got == want and want


def test_upsert_ports_is_idempotent(spark, small, tmp_path):
    merged = feed_jobs.upsert_ports(spark, small, str(tmp_path / "ports"))
    complete = drop_incomplete(feed_jobs.feed(spark, small))
    again = port_ops.upsert_ports(complete, merged)
    assert sorted(again.collect()) == sorted(merged.collect())
    registry = spark.read.parquet(f"{small}/port_registry.parquet").select("port_id", "port_name")
    assert registry.subtract(merged).count() == 0


def test_full_refresh_twice_is_identical(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    feed = feed_jobs.feed(spark, folder)
    pipeline.load_warehouse(feed, warehouse)
    first = [sorted(t.collect()) for t in warehouse.tables()]
    pipeline.load_warehouse(feed.repartition(5), warehouse)
    second = [sorted(t.collect()) for t in warehouse.tables()]
    assert first == second


def test_incremental_load_equals_full_load(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    feed = feed_jobs.feed(spark, folder)
    full = Warehouse(spark, str(tmp_path / "full"))
    pipeline.load_warehouse(feed, full)
    for mark in (0, 700, 1800):
        part = Warehouse(spark, str(tmp_path / f"part{mark}"))
        pipeline.load_warehouse(feed.filter(F.col("seq") <= mark), part)
        pipeline.incremental_load(feed, part)
        pipeline.incremental_load(feed, part)

        def named(w):
            ports = w.table("ports")
            o = ports.select(F.col("port_id").alias("origin_port_id"), F.col("port_name").alias("o"))
            d = ports.select(F.col("port_id").alias("dest_port_id"), F.col("port_name").alias("d"))
            return sorted(
                w.table("shipments").join(o, "origin_port_id").join(d, "dest_port_id")
                .select("shipment_id", "seq", "tracking_number", "o", "d", "departure_date", "arrival_date")
                .collect()
            )

        assert named(part) == named(full)
        assert sorted(part.table("costs").collect()) == sorted(full.table("costs").collect())
        ids = [r.port_id for r in part.table("ports").collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))


def test_ensure_warehouse_creates_only_missing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"), variant="standalone")
    spark.createDataFrame([(1, "Busan", "Korea")], "port_id long, port_name string, country string").write.parquet(
        warehouse.path("ports")
    )
    assert warehouse.ensure() == ["shipments", "costs"]
    assert warehouse.ensure() == []
    assert warehouse.table("ports").count() == 1
    assert warehouse.table("costs").count() == 0


def test_load_table_appends(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"), variant="standalone")
    warehouse.ensure()
    rows = spark.createDataFrame([(1, "A", "X"), (1, "A", "X"), (None, None, None)], "port_id long, port_name string, country string")
    warehouse.append("ports", rows)
    warehouse.append("ports", rows)
    assert warehouse.table("ports").count() == 6


def test_quarantine_keeps_every_field(spark, small, tmp_path):
    path = str(tmp_path / "quarantine")
    reasons = feed_jobs.quarantine_feed(spark, small, path)
    stored = spark.read.parquet(path)
    raw = spark.read.parquet(f"{small}/shipment_feed.parquet")
    assert set(raw.columns) | {"reasons"} == set(stored.columns)
    complete = feed_jobs.complete_lines(spark, small).count()
    assert stored.count() == reasons.count() == raw.count() - complete
    assert stored.join(raw, "seq", "left_anti").count() == 0


def test_folded_costs_equal_row_by_row_join_under_a_hot_shipment(spark, small):
    from harborlens.operators.aggregates import lead_cost_kpis
    from harborlens.operators.joins import with_cost_totals, with_costs, with_origin

    shipments = spark.read.parquet(f"{small}/shipment_ledger.parquet")
    ports = spark.read.parquet(f"{small}/port_registry.parquet")
    costs = spark.read.parquet(f"{small}/shipment_costs.parquet")
    hot = shipments.agg(F.min("shipment_id")).scalar()
    # One shipment repeats a cost row 300 times, and one of its copies lacks an amount.
    extra = (
        costs.filter(F.col("shipment_id") == hot)
        .limit(1)
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(299))))
        .withColumn("custom_fee", F.when(F.col("_copy") == 0, F.lit(None)).otherwise(F.col("custom_fee")))
        .drop("_copy")
    )
    assert extra.count() == 300
    skewed = costs.unionByName(extra)
    slim = with_origin(shipments.select("shipment_id", "origin_port_id", "departure_date", "arrival_date"), ports)
    for absolute, lead_digits, cost_digits in ((True, 1, 0), (False, 2, 2)):
        row_by_row = lead_cost_kpis(with_costs(slim, skewed), ["Origin_Port"], absolute, lead_digits, cost_digits)
        folded = lead_cost_kpis(with_cost_totals(slim, skewed), ["Origin_Port"], absolute, lead_digits, cost_digits)
        assert sorted(folded.collect()) == sorted(row_by_row.collect())
