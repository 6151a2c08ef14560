"""Command line: ``spark-submit -m harborlens <command> ...`` or ``python -m harborlens``.

Commands:
  run          feed -> full refresh of the warehouse -> five reports
  incremental  append the feed lines newer than the warehouse's last load; without a seq column, those it does not hold (--new-lines: all)
  reports      five reports from a stored warehouse
  audit        key, reference and date-order violations of a stored warehouse
  staleness    per departure month, feed lines that landed after their predicted arrival
"""

from __future__ import annotations

import argparse

from harborlens.operators.checks import audit_warehouse
from harborlens.operators.cleansing import drop_incomplete
from harborlens.operators.volumes import late_lines_by_month
from harborlens.plans import pipeline
from harborlens.session import build_session
from harborlens.sources.feed import read_feed
from harborlens.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="harborlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["run", "incremental", "reports", "audit", "staleness"])
    parser.add_argument("--feed", help="path of the shipment feed")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the feed")
    parser.add_argument("--single-lines", action="store_true", help="no CSV field holds a line break, so tasks may share a large file")
    parser.add_argument("--new-lines", action="store_true", help="incremental: a feed without seq holds new lines only, not the loaded ones too")
    parser.add_argument("--invoices", help="Parquet table of real costs by feed line; without it costs are synthetic")
    parser.add_argument("--warehouse", help="root path of the warehouse tables")
    parser.add_argument("--variant", default="pipeline", choices=["pipeline", "standalone"])
    parser.add_argument("--reports", help="folder for the report datasets")
    parser.add_argument("--seed", type=int, default=42, help="seed of the synthetic costs")
    args = parser.parse_args(argv)

    if args.command != "staleness" and not args.warehouse:
        parser.error("--warehouse is required")
    spark = build_session()
    if args.command == "staleness":
        if not args.feed or not args.reports:
            parser.error("--feed and --reports are required")
        feed = read_feed(spark, args.feed, fmt=args.format, seq=None, keep=("received_at",))
        target = f"{args.reports.rstrip('/')}/late_lines_by_month"
        late_lines_by_month(drop_incomplete(feed)).write.mode("overwrite").parquet(target)
        print(f"late_lines_by_month\t{spark.read.parquet(target).count()}")
        return
    warehouse = Warehouse(spark, args.warehouse, variant=args.variant)
    if args.command in ("run", "incremental"):
        if not args.feed:
            parser.error("--feed is required")
        feed = read_feed(spark, args.feed, fmt=args.format, multiline=not args.single_lines)
        if args.command == "run":
            if not args.reports:
                parser.error("--reports is required")
            invoices = spark.read.parquet(args.invoices) if args.invoices else None
            written = pipeline.run_pipeline(spark, feed, warehouse, args.reports, args.seed, invoices)
            for name, rows in written.items():
                print(f"{name}\t{rows}")
        else:
            stored = pipeline.incremental_load(feed, warehouse, args.seed, args.new_lines)
            print(f"shipments\t{stored.count()}")
    elif args.command == "reports":
        if not args.reports:
            parser.error("--reports is required")
        for name, rows in pipeline.write_dashboard(*warehouse.tables(), args.reports).items():
            print(f"{name}\t{rows}")
    else:
        for row in audit_warehouse(*warehouse.tables()).collect():
            print(f"{row.table_name}\t{row.check_name}\t{row.violations}")


if __name__ == "__main__":
    main()
