"""Physical plans keep the properties the jobs are designed for at scale."""

from __future__ import annotations

from collections import Counter

import pytest

from harborlens.operators.keys import number_by_content
from harborlens.plans import feed_jobs, warehouse_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


WAREHOUSE_JOBS = [
    "origin_kpis",
    "origin_kpis_signed",
    "top_cost_origins",
    "busiest_destinations",
    "top_routes",
    "cost_breakdown",
    "cost_shares",
    "country_origin_kpis",
    "check_integrity",
    "audit_warehouse",
    "repeated_cost_rows",
    "approx_origin_lead_time_quantiles",
]
FEED_JOBS = ["build_ports", "build_shipments", "feed_origin_lead_times", "feed_quality_profile", "feed_top_routes"]


@pytest.mark.parametrize("name", WAREHOUSE_JOBS + FEED_JOBS)
def test_no_python_no_cartesian(spark, data_root, name):
    module = warehouse_jobs if name in WAREHOUSE_JOBS else feed_jobs
    text = plan_text(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, forbidden


def test_scan_reads_only_needed_columns(spark, data_root):
    df = warehouse_jobs.origin_kpis(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "customer_name" not in text and "status" not in text
    assert "PushedFilters: [IsNotNull(origin_port_id)" in text or "IsNotNull(origin_port_id)" in text


def test_origin_aggregation_is_combined_map_side(spark, data_root):
    text = plan_text(warehouse_jobs.origin_kpis(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in text and "partial_sum" in text


def test_top_k_keeps_k_per_task(spark, data_root):
    text = plan_text(warehouse_jobs.top_routes(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_keys_use_no_global_window_over_rows(spark, data_root):
    df = feed_jobs.assign_ids(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    # The only single-partition window runs over per-bucket counts, after an aggregate.
    windows = text.count("Window [")
    assert windows == 2
    assert "row_number() windowspecdefinition(_bucket" in text


def test_distinct_sketch_scans_the_feed_once(spark, data_root):
    df = feed_jobs.approx_distinct_tracking_numbers(spark, f"{data_root}/sf0.001")
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1 and "Join" not in final


def test_numbering_by_content_reads_the_lines_once(spark, tmp_path):
    lines = [("A", "B"), ("A", "B"), (None, "B"), (None, None), ("", "C")]
    spark.createDataFrame(lines, "Origin_Port string, Destination_Port string").write.parquet(str(tmp_path / "lines"))
    df = number_by_content(spark.read.parquet(str(tmp_path / "lines")))
    rows = df.collect()
    assert sorted(r.seq for r in rows) == [1, 2, 3, 4, 5]
    assert Counter((r.Origin_Port, r.Destination_Port) for r in rows) == Counter(lines)
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final and final.count("Scan parquet") == 1


def test_audit_reads_each_large_table_twice(spark, data_root):
    df = warehouse_jobs.audit_warehouse(spark, f"{data_root}/sf0.001")
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").splitlines()
    assert sum("departure_date" in x for x in leaves) == 2
    assert sum("freight_cost" in x for x in leaves) == 2


def test_name_variants_fold_each_name_once(spark, data_root):
    text = plan_text(feed_jobs.port_name_variants(spark, f"{data_root}/sf0.001"))
    assert text.count("ArrowEvalPython") == 1
    assert "Join" not in text
