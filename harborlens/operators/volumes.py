"""Feed fields the dashboard reports leave out: container volume, carrier and landing time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlens.functions.dates import MICROS_PER_DAY, arrives_before, instant_micros, lead_micros, wall_clock_micros
from harborlens.functions.numbers import exact_sum, round_half_away, rounded_mean
from harborlens.functions.text import route_label

# A readable TEU is a plain non-negative decimal such as 2, 1.0 or 0.5.
TEU_TEXT = r"^\d+(\.\d+)?\z"
TEU = "decimal(38,12)"


def teu_value(text: str = "TEU") -> "F.Column":
    """TEU as an exact decimal, or null when the text is missing or not a plain decimal.

    A number beyond 26 whole digits fails the job rather than leaving the total.
    """
    return F.when(F.col(text).rlike(TEU_TEXT), F.col(text).cast(TEU))


def route_teu_volume(complete: DataFrame) -> DataFrame:
    """Per route label: complete lines, lines whose TEU reads, and the exact total TEU."""
    rows = complete.select(route_label("Origin_Port", "Destination_Port").alias("Route"), teu_value().alias("_teu"))
    return rows.groupBy("Route").agg(
        F.count(F.lit(1)).alias("Total_Shipments"),
        F.count("_teu").alias("TEU_Lines"),
        F.coalesce(F.sum("_teu"), F.lit(0).cast(TEU)).cast("double").alias("Total_TEU"),
    )


def carrier_lead_times(complete: DataFrame) -> DataFrame:
    """Per exact carrier text (nulls one group): lines, mean absolute lead days, lines arriving early."""
    dates = ("Date", "Predicted_ETA_Date")
    rows = complete.select("Carrier", lead_micros(*dates).alias("_lead"), arrives_before(*dates).alias("_early"))
    grouped = rows.groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("Total_Shipments"),
        exact_sum(F.abs("_lead")).alias("_sum"),
        F.count("_lead").alias("_n"),
        F.count(F.when(F.col("_early"), 1)).alias("Early_Arrivals"),
    )
    return grouped.select(
        "Carrier",
        "Total_Shipments",
        rounded_mean("_sum", "_n", 1, MICROS_PER_DAY).alias("Avg_Lead_Time_Days"),
        "Early_Arrivals",
    )


def late_lines_by_month(complete: DataFrame) -> DataFrame:
    """How stale the feed is: per departure month, lines that landed after their predicted arrival.

    The month is the ``YYYY-MM`` the departure date text was written with;
    lines whose departure does not parse form the null month. ``received_at`` is
    an instant if it is a timestamp with a zone; a zone-less timestamp, or its text
    as a CSV feed gives it, is read as UTC wall-clock time. A line is late when it landed strictly
    after its predicted arrival instant; ``Late_Pct`` is the late share of the
    lines whose arrival parses, and ``Avg_Days_Late`` the mean delay of the
    late ones, both rounded half away from zero to one decimal.
    """
    eta = instant_micros("Predicted_ETA_Date")
    landed = F.col("received_at")
    zoned = dict(complete.dtypes)["received_at"] == "timestamp"
    delay = (F.unix_micros(landed) if zoned else wall_clock_micros(landed.cast("timestamp_ntz"))) - eta
    rows = complete.select(
        F.when(instant_micros("Date").isNotNull(), F.substring("Date", 1, 7)).alias("Departure_Month"),
        eta.isNotNull().alias("_dated"),
        F.when(delay > 0, delay).alias("_late"),
    )
    grouped = rows.groupBy("Departure_Month").agg(
        F.count(F.lit(1)).alias("Total_Shipments"),
        F.count(F.when(F.col("_dated"), 1)).alias("Dated_Arrivals"),
        F.count("_late").alias("Late_Lines"),
        exact_sum(F.col("_late")).alias("_sum"),
    )
    return grouped.select(
        "Departure_Month",
        "Total_Shipments",
        "Dated_Arrivals",
        "Late_Lines",
        round_half_away(F.col("Late_Lines") * F.lit(100), F.col("Dated_Arrivals"), 1).alias("Late_Pct"),
        rounded_mean("_sum", "Late_Lines", 1, MICROS_PER_DAY).alias("Avg_Days_Late"),
    )
