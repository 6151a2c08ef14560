"""Models of delays and of costs, learned from past lines and applied to later ones.

A model is a small table that can be stored and used again. Its figures are medians,
so a few wild dates or bills change little. Values are rounded before the medians are
taken (minutes, whole dollars), so that a task counts few distinct ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlens.functions.dates import MICROS_PER_DAY, instant_micros
from harborlens.functions.numbers import total_cost
from harborlens.operators.arrivals import with_arrivals
from harborlens.schemas import MONEY

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 24 * 60
# A group's median counts in full only well beyond so many lines; below, it leans on what is known without it.
LEAN = 3
# Invoices from which on a number of lead days, or a week of them, has prices of its own.
ENOUGH = 30
AMOUNTS = ("freight_cost", "custom_fee", "inland_transport")


def _leaning(value: Column) -> Column:
    n = F.count(F.lit(1))
    return F.median(value) * n / (n + LEAN)


def fit_delays(complete: DataFrame, notices: DataFrame) -> DataFrame:
    """``(kind, name, days)``: the usual delay (``base``), what each ``carrier`` adds to it, and what each ``port`` adds to both.

    Learned from the lines of ``complete`` (with ``Carrier``) that ``notices`` report as
    arrived; to learn from the past only, pass only past notices. Missing carriers are
    one carrier. Without arrivals the base is 0.
    """
    lines = with_arrivals(complete, notices, "Carrier", "Destination_Port")
    minutes = F.call_function("div", F.col("arrival") - F.col("promise"), F.lit(MICROS_PER_MINUTE))
    delays = lines.select("Carrier", F.col("Destination_Port").alias("port"), minutes.alias("delay")).where("delay IS NOT NULL")
    base = delays.agg(F.coalesce(F.median("delay"), F.lit(0.0)).alias("base"))
    above = delays.withColumn("delay", F.col("delay") - F.round(base.scalar()).cast("long"))
    carriers = above.groupBy("Carrier").agg(_leaning(F.col("delay")).alias("carrier_delay"))
    same = F.col("c.Carrier").eqNullSafe(F.col("d.Carrier"))
    rest = above.alias("d").join(F.broadcast(carriers.alias("c")), same).select("port", (F.col("delay") - F.round("carrier_delay").cast("long")).alias("delay"))
    ports = rest.groupBy("port").agg(_leaning(F.col("delay")).alias("port_delay"))

    def rows(table: DataFrame, kind: str, name: Column, value: str) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), name.cast("string").alias("name"), (F.col(value) / MINUTES_PER_DAY).alias("days"))

    parts = rows(base, "base", F.lit(None), "base").unionByName(rows(carriers, "carrier", F.col("Carrier"), "carrier_delay"))
    return parts.unionByName(rows(ports, "port", F.col("port"), "port_delay"))


def forecast_delays(complete: DataFrame, model: DataFrame) -> DataFrame:
    """``(seq, delay_days)`` per line: days from the predicted to the expected arrival, negative when early.

    Carriers and ports that the model does not know add nothing.
    """

    def part(kind: str) -> DataFrame:
        return model.where(F.col("kind") == kind).select(F.col("name").alias(f"_{kind}"), F.col("days").alias(f"_{kind}_days"))

    known = complete.join(part("carrier"), F.col("Carrier").eqNullSafe(F.col("_carrier")), "left")
    known = known.join(part("port"), F.col("Destination_Port") == F.col("_port"), "left")
    base = part("base").agg(F.max("_base_days")).scalar()
    added = F.coalesce("_carrier_days", F.lit(0.0)) + F.coalesce("_port_days", F.lit(0.0))
    return known.select("seq", (base + added).alias("delay_days"))


def _lead_days(level: str) -> Column:
    """Whole predicted lead days, or weeks; null where a date cannot be read."""
    lead = instant_micros("Predicted_ETA_Date") - instant_micros("Date")
    return F.round(lead / MICROS_PER_DAY / (7 if level == "week" else 1)).cast("long")


def fit_costs(complete: DataFrame, invoices: DataFrame) -> DataFrame:
    """``(level, lead, freight_cost, custom_fee, inland_transport)``: usual amounts by predicted lead time.

    A longer voyage costs more. ``level`` is ``day`` or ``week`` for leads with enough
    invoices, and ``all`` (with a null lead) for the rest. Learned from the complete
    invoices of ``complete``'s lines. Without any, the amounts are 0.
    """
    lines = complete.select("seq", _lead_days("day").alias("day"), _lead_days("week").alias("week"))
    billed = invoices.where(total_cost(*AMOUNTS).isNotNull()).select(F.col("feed_seq").alias("seq"), *[F.round(c).cast("long").alias(c) for c in AMOUNTS])
    billed = billed.join(lines, "seq")
    # One row per level, so that all medians come from one grouping.
    levels = F.array(*[F.struct(F.lit(level).alias("level"), lead.alias("lead")) for level, lead in (("day", F.col("day")), ("week", F.col("week")), ("all", F.lit(None).cast("long")))])
    rows = billed.select(F.inline(levels), *AMOUNTS).where("level = 'all' OR lead IS NOT NULL")
    usual = rows.groupBy("level", "lead").agg(F.count(F.lit(1)).alias("n"), *[F.median(c).alias(c) for c in AMOUNTS])
    usual = usual.where((F.col("level") == "all") | (F.col("n") >= ENOUGH)).drop("n")
    nothing = complete.sparkSession.range(1).select(F.lit("none").alias("level"), F.lit(None).cast("long").alias("lead"), *[F.lit(0.0).alias(c) for c in AMOUNTS])
    return usual.unionByName(nothing)


def estimate_costs(complete: DataFrame, model: DataFrame) -> DataFrame:
    """``(seq, freight_cost, custom_fee, inland_transport)`` per line, from the narrowest level that knows its lead time."""

    def level(name: str) -> DataFrame:
        return model.where(F.col("level") == name).select(F.col("lead").alias(f"_{name}"), F.struct(*AMOUNTS).alias(f"_{name}_cost"))

    lines = complete.select("seq", _lead_days("day").alias("_day"), _lead_days("week").alias("_week"))
    priced = lines.join(F.broadcast(level("day")), "_day", "left").join(F.broadcast(level("week")), "_week", "left")
    general = model.where("level IN ('all', 'none')").agg(F.min_by(F.struct(*AMOUNTS), "level")).scalar()
    priced = priced.withColumn("_cost", F.coalesce("_day_cost", "_week_cost", general))
    return priced.select("seq", *[F.col("_cost")[c].cast(MONEY).alias(c) for c in AMOUNTS])
