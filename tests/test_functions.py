"""Column functions against hand-worked values and brute-force Python."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harborlens.functions import dates, numbers, text

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros(y, mo, d, h=0, mi=0, s=0, us=0, offset_minutes=0):
    t = datetime(y, mo, d, h, mi, s, us, tzinfo=timezone.utc)
    return (t - EPOCH) // timedelta(microseconds=1) - offset_minutes * 60_000_000


DATE_CASES = [
    ("2024-01-01", micros(2024, 1, 1)),
    ("2024-02-29", micros(2024, 2, 29)),
    ("2024-01-02 12:00:00", micros(2024, 1, 2, 12)),
    ("2024-01-02T12:30", micros(2024, 1, 2, 12, 30)),
    ("2024-01-02T12:30Z", micros(2024, 1, 2, 12, 30)),
    ("2024-01-02T12:30+05:30", micros(2024, 1, 2, 12, 30, offset_minutes=330)),
    ("2024-01-02T00:00-03:00", micros(2024, 1, 2, offset_minutes=-180)),
    ("2024-01-02 12:30:45.5", micros(2024, 1, 2, 12, 30, 45, 500000)),
    ("2024-01-02 12:30:45.1234567-05:00", micros(2024, 1, 2, 12, 30, 45, 123456, offset_minutes=-300)),
    ("2024-01-02+01:00", micros(2024, 1, 2, offset_minutes=60)),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024-01-01 24:00", None),
    ("2024-01-01 12:60", None),
    (" 2024-01-01", None),
    ("2024-01-01 ", None),
    ("2024-01-01\n", None),
    ("04/01/2024", None),
    ("2024/01/01", None),
    ("2024-1-5", None),
    ("2024", None),
    ("TBD", None),
    ("", None),
    (None, None),
]


def test_instant_micros_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r[0] for r in df.select(dates.instant_micros("t")).collect()]
    assert got == [m for _, m in DATE_CASES]


def test_instants_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(dates.instant_micros("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [m for _, m in DATE_CASES]


def test_lead_times_signed_and_absolute(spark):
    df = spark.createDataFrame(
        [("2024-03-12", "2024-03-07"), ("2024-01-01 00:00:00", "2024-01-02 12:00:00"), ("04/01/2024", "2024-04-20")],
        "d string, a string",
    )
    rows = df.select(dates.lead_time("d", "a"), dates.abs_lead_time("d", "a")).collect()
    assert [tuple(r) for r in rows] == [(-5.0, 5.0), (1.5, 1.5), (None, None)]


def test_missing_tokens_are_exact(spark):
    values = ["NA", "na", " NA", "", " ", "None", "nan", "#N/A N/A", "Busan", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.null_if_missing("v")).collect()]
    assert got == [None, "na", " NA", None, " ", None, None, None, "Busan", None]


def test_route_label_keeps_text_and_nulls(spark):
    df = spark.createDataFrame([("Busan ", "hamburg"), ("A ➔ B", "C"), (None, "X")], "o string, d string")
    got = [r[0] for r in df.select(text.route_label("o", "d")).collect()]
    assert got == ["Busan  ➔ hamburg", "A ➔ B ➔ C", None]


def test_round_half_away_ties(spark):
    df = spark.createDataFrame(
        [(18402, 4), (-18402, 4), (1005, 1000), (25, 10), (-25, 10), (0, 3)], "s long, n long"
    )
    got = [
        tuple(r)
        for r in df.select(
            numbers.round_half_away("s", "n", 0), numbers.round_half_away("s", "n", 2), numbers.round_half_away("s", "n", 0)
        ).collect()
    ]
    assert [g[0] for g in got] == [4601.0, -4601.0, 1.0, 3.0, -3.0, 0.0]
    assert [g[1] for g in got] == [4600.5, -4600.5, 1.01, 2.5, -2.5, 0.0]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40),
    st.integers(min_value=0, max_value=2),
)
def test_rounded_mean_matches_exact_arithmetic(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = (
        df.agg(numbers.exact_sum("v").alias("s"), F.count("v").alias("n"))
        .select(numbers.rounded_mean("s", "n", digits, 100))
        .first()[0]
    )
    mean = Fraction(sum(values), len(values) * 100)
    scaled = mean * 10**digits
    magnitude = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    expected = (1 if scaled > 0 else -1 if scaled < 0 else 0) * magnitude / 10**digits
    assert got == float(expected)


def test_uniform_amount_range_and_repeatability(spark):
    ids = spark.range(1, 20001).withColumnRenamed("id", "shipment_id")
    draw = numbers.uniform_amount("shipment_id", "custom_fee", 150.00, 800.00, 42)
    first = ids.select("shipment_id", draw.alias("a"))
    second = ids.repartition(7).select("shipment_id", draw.alias("a"))
    assert sorted(first.collect()) == sorted(second.collect())
    stats = first.agg(F.min("a"), F.max("a"), F.count("a")).first()
    assert Decimal("150.00") <= stats[0] and stats[1] <= Decimal("800.00") and stats[2] == 20000
    tenths = first.groupBy(F.floor((F.col("a") - 150) / 65.0001).alias("t")).count().collect()
    assert len(tenths) == 10
    assert all(0.08 <= r["count"] / 20000 <= 0.12 for r in tenths)
    other = ids.select(numbers.uniform_amount("shipment_id", "freight_cost", 150.00, 800.00, 42).alias("b"))
    assert first.select("a").collect() != other.collect()
