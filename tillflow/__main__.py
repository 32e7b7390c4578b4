"""Command line: load landing folders into a warehouse folder and print reports.

    python -m tillflow setup  --warehouse WH
    python -m tillflow register --warehouse WH NAME_PATTERN COLUMN,COLUMN,... [--description TEXT]
    python -m tillflow load   --warehouse WH LANDING_DIR [LANDING_DIR ...]
    python -m tillflow stream --warehouse WH --checkpoint CK LANDING_DIR [LANDING_DIR ...]
    python -m tillflow report --warehouse WH {store_daily_summary,daily_revenue_totals,
                                              reconciliation,file_reconciliation,errors_by_reason}
"""

from __future__ import annotations

import argparse

from tillflow.operators import reports
from tillflow.plans.feed import run_clock
from tillflow.plans.warehouse import Warehouse, load
from tillflow.schemas import FEED_REGISTRY
from tillflow.session import build_session, utc_session
from tillflow.sources.landing import lines_of, list_landing

REPORTS = {
    "store_daily_summary": lambda wh: reports.store_daily_summary(wh.fact()),
    "daily_revenue_totals": lambda wh: reports.daily_revenue_totals(wh.fact()).orderBy("business_date"),
    "reconciliation": lambda wh: reports.reconciliation_totals(wh.run_counts(), wh.fact()),
    "file_reconciliation": lambda wh: reports.file_reconciliation(wh.run_counts()),
    "errors_by_reason": lambda wh: reports.errors_by_reason(wh.quarantine()).orderBy("error_reason"),
}


def print_rows(report) -> None:
    """Print every row of a report, tab-separated under a header, without holding them all."""
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*("" if v is None else v for v in row), sep="\t")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("setup", help="create the tables of a warehouse").add_argument("--warehouse", required=True)
    p_register = sub.add_parser("register", help="accept files of a further feed from now on")
    p_register.add_argument("--warehouse", required=True)
    p_register.add_argument("pattern", help="regular expression for the start of its file names")
    p_register.add_argument("columns", help="the header its files must have")
    p_register.add_argument("--description")
    p_load = sub.add_parser("load", help="load new files from landing folders")
    p_load.add_argument("--warehouse", required=True)
    p_load.add_argument("landing", nargs="+")
    p_stream = sub.add_parser("stream", help="load files as they arrive in a landing folder")
    p_stream.add_argument("--warehouse", required=True)
    p_stream.add_argument("--checkpoint", required=True)
    p_stream.add_argument("landing", nargs="+")
    p_report = sub.add_parser("report", help="print a report of the warehouse")
    p_report.add_argument("--warehouse", required=True)
    p_report.add_argument("--output", help="write the report to this new folder as CSV instead")
    p_report.add_argument("name", choices=sorted(REPORTS))
    args = parser.parse_args(argv)

    spark = utc_session(build_session())
    wh = Warehouse(spark, args.warehouse)
    if args.command == "setup":
        wh.setup()
    elif args.command == "register":
        wh.register(spark.createDataFrame([(args.pattern, args.columns, args.description)], FEED_REGISTRY))
    elif args.command == "load":
        result = load(wh, list_landing(spark, *args.landing), lines_of(spark), run_clock())
        result.outcomes.groupBy("outcome").count().orderBy("outcome").show(truncate=False)
    elif args.command == "stream":
        from tillflow.streaming.folder_stream import watch_landing

        q = watch_landing(wh, args.landing, args.checkpoint)
        q.awaitTermination()
    else:
        report = REPORTS[args.name](wh)
        if args.output:
            report.write.option("header", True).csv(args.output)
        else:
            print_rows(report)


if __name__ == "__main__":
    main()
