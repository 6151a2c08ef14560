"""Landing-time staleness per departure month, on hand-built feed lines."""

from __future__ import annotations

import datetime as dt

from harborlens.operators.cleansing import drop_incomplete
from harborlens.operators.volumes import late_lines_by_month
from harborlens.sources.feed import normalize_feed


def feed_lines(spark, rows):
    schema = (
        "seq long, Shipment_ID string, Origin_Port string, Destination_Port string, "
        "Date string, Predicted_ETA_Date string, received_at timestamp_ntz"
    )
    return normalize_feed(spark.createDataFrame(rows, schema), keep=("received_at",))


def test_late_lines_by_month(spark):
    landed = dt.datetime(2024, 1, 10, 12, 0, 0)
    rows = [
        # Landed two days after the predicted arrival: late by 2.0 days.
        (1, "A1", "Alpha", "Beta", "2024-01-01", "2024-01-08 12:00", landed),
        # Landed exactly at the predicted arrival: not late.
        (2, "A2", "Alpha", "Beta", "2024-01-02", "2024-01-10T12:00:00", landed),
        # Arrival 12:00+01:00 is 11:00 UTC, one hour before landing: late by 1/24 day.
        (3, "A3", "Alpha", "Beta", "2024-01-31T23:00-05:00", "2024-01-10T12:00+01:00", landed),
        # The arrival does not parse: counted, but neither dated nor late.
        (4, "A4", "Alpha", "Beta", "2024-02-01", "next week", landed),
        # Landed before the arrival: dated, not late.
        (5, "A5", "Alpha", "Beta", "2024-02-03", "2024-03-01", landed),
        # Departure does not parse: the null month.
        (6, "A6", "Alpha", "Beta", "31/01/2024", "2024-01-09", landed),
        # Incomplete (no destination): dropped before counting.
        (7, "A7", "Alpha", "N/A", "2024-01-01", "2024-01-02", landed),
    ]
    got = {
        r["Departure_Month"]: r.asDict()
        for r in late_lines_by_month(drop_incomplete(feed_lines(spark, rows))).collect()
    }
    assert set(got) == {"2024-01", "2024-02", None}
    jan = got["2024-01"]
    assert (jan["Total_Shipments"], jan["Dated_Arrivals"], jan["Late_Lines"]) == (3, 3, 2)
    assert jan["Late_Pct"] == 66.7
    # (2 days + 1 hour) / 2 = 1.0208... days.
    assert jan["Avg_Days_Late"] == 1.0
    feb = got["2024-02"]
    assert (feb["Total_Shipments"], feb["Dated_Arrivals"], feb["Late_Lines"]) == (2, 1, 0)
    assert feb["Late_Pct"] == 0.0
    assert feb["Avg_Days_Late"] is None
    undated = got[None]
    assert (undated["Total_Shipments"], undated["Late_Lines"], undated["Late_Pct"]) == (1, 1, 100.0)
    assert undated["Avg_Days_Late"] == 1.5


def test_late_lines_ignore_session_zone(spark):
    rows = [(1, "B1", "Alpha", "Beta", "2024-05-01", "2024-05-20", dt.datetime(2024, 5, 20, 0, 0, 1))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(late_lines_by_month(feed_lines(spark, rows)).collect()[0].asDict())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r == results[0] for r in results)
    assert results[0]["Late_Lines"] == 1
