"""Approximate answers with stated error bounds, from mergeable sketches.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary,
merged across tasks): with ``accuracy`` A the rank error is at most n/A and
every answer is a value of the input. Distinct counts use HyperLogLog
sketches, which are exact for small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlens.functions.dates import MICROS_PER_DAY, lead_micros
from harborlens.functions.numbers import total_cost
from harborlens.functions.text import route_label
from harborlens.operators.joins import with_origin

# Rank error 1/10,000 of n: well inside the 0.5% and 1% the reports allow.
QUANTILE_ACCURACY = 10_000
# The distinct-count sketch has 2 ** 14 registers: a relative error of about 0.6%.
SKETCH_BITS = 14


def _days(micros_col) -> "F.Column":
    return micros_col.cast("double") / F.lit(float(MICROS_PER_DAY))


def approx_origin_lead_time_quantiles(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Per origin name: shipments (exact), approximate median and 90th percentile of absolute lead days."""
    rows = with_origin(shipments.select("origin_port_id", "departure_date", "arrival_date"), ports).select(
        "Origin_Port", F.abs(lead_micros("departure_date", "arrival_date")).alias("_lead")
    )
    grouped = rows.groupBy("Origin_Port").agg(
        F.count(F.lit(1)).alias("Total_Shipments"),
        F.percentile_approx("_lead", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return grouped.select(
        "Origin_Port",
        "Total_Shipments",
        _days(F.col("_q")[0]).alias("Median_Lead_Days"),
        _days(F.col("_q")[1]).alias("P90_Lead_Days"),
    )


def approx_total_cost_quantiles(costs: DataFrame) -> DataFrame:
    """Rows with all three amounts, and the approximate 50th, 90th and 99th percentile of their total."""
    total = total_cost("freight_cost", "custom_fee", "inland_transport")
    agg = costs.select(total.alias("_total")).filter(F.col("_total").isNotNull()).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.percentile_approx("_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "Rows",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["P50_Total_Cost", "P90_Total_Cost", "P99_Total_Cost"])],
    )


def approx_distinct_tracking_numbers(complete: DataFrame) -> DataFrame:
    """Per origin name: complete lines (exact) and an estimate of distinct tracking numbers.

    One pass builds a mergeable sketch per origin. It keeps single hashes as long as
    they are few, so small groups come out exact but for a clash of hashes.
    """
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg("Shipment_ID", SKETCH_BITS))
    return complete.groupBy("Origin_Port").agg(
        F.count(F.lit(1)).alias("Lines"), F.coalesce(distinct, F.lit(0)).cast("long").alias("Distinct_Tracking_Numbers")
    )


def approx_route_heavy_hitters(complete: DataFrame, share: float = 0.01) -> DataFrame:
    """Route labels carrying at least ``share`` of complete lines, with their counts.

    Labels are port pairs, so their number is bounded by the square of the
    port count however long the feed is; counts combined map-side are exact
    at the cost of one small shuffle, which meets any error bound a sketch
    would. The total N comes from a scalar subquery, not from the driver.
    """
    counts = complete.groupBy(route_label("Origin_Port", "Destination_Port").alias("Route")).agg(
        F.count(F.lit(1)).alias("Total_Shipments")
    )
    n = counts.agg(F.sum("Total_Shipments")).scalar()
    return counts.filter(F.col("Total_Shipments").cast("double") >= F.lit(share) * n)
