"""The command line, run in-process against the small tables."""

from __future__ import annotations

from harborlens.__main__ import main
from harborlens.plans import feed_jobs


def test_staleness_command_writes_the_monthly_report(spark, data_root, tmp_path, capsys):
    folder = f"{data_root}/sf0.001"
    reports = str(tmp_path / "reports")
    main(["staleness", "--feed", f"{folder}/shipment_feed.parquet", "--reports", reports])
    written = spark.read.parquet(f"{reports}/late_lines_by_month")
    expected = feed_jobs.late_lines_by_month(spark, folder)
    assert sorted(written.collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert capsys.readouterr().out.strip() == f"late_lines_by_month\t{expected.count()}"


def test_staleness_reads_received_at_from_csv_text(spark, tmp_path):
    from harborlens.operators.cleansing import drop_incomplete
    from harborlens.operators.volumes import late_lines_by_month
    from harborlens.sources.feed import read_feed

    path = tmp_path / "feed.csv"
    path.write_text(
        "Shipment_ID,Date,Origin_Port,Destination_Port,Predicted_ETA_Date,received_at\n"
        "T1,2024-03-01,Alpha,Beta,2024-03-10,2024-03-12 06:00:00\n"
        "T2,2024-03-02,Alpha,Beta,2024-03-20,2024-03-12 06:00:00\n"
    )
    feed = read_feed(spark, str(path), fmt="csv", seq=None, keep=("received_at",))
    row = late_lines_by_month(drop_incomplete(feed)).collect()[0]
    # T1 landed 2 days 6 hours after its predicted arrival: 2.25 days, rounded half away to 2.3.
    assert (row.Departure_Month, row.Total_Shipments, row.Late_Lines, row.Avg_Days_Late) == ("2024-03", 2, 1, 2.3)
