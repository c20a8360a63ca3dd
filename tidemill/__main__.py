"""Command line: run a job over a lake folder and write its result.

    python -m tidemill price-report LAKE OUT --start 2024-01-01 --end 2024-01-31 [--feeds Online Offline]
    python -m tidemill price-monthly LAKE OUT
    python -m tidemill baskets LAKE OUT [--k 1000]       (OUT/top as JSON records, OUT/master_conflicts)
    python -m tidemill tidy-reports LAKE OUT [--workbooks FOLDER]   (OUT/rows, OUT/rejected_sheets)
    python -m tidemill sun-create TARGET                 (the empty table that sun-load needs)
    python -m tidemill sun-load LAKE TARGET
    python -m tidemill places LAKE OUT
    python -m tidemill job NAME LAKE OUT

``OUT`` folders are written by Spark (CSV for the price report, JSON records for baskets,
Parquet otherwise). ``job`` writes any ``<NAME>_job`` of the plans as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from tidemill.session import build_session

PLAN_MODULES = ("pricing", "baskets", "ledger", "reports", "sun", "places", "workbooks", "forecast")


def _job(name: str):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"tidemill.plans.{mod}")
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tidemill")
    ap.add_argument("--master", default=None, help="Spark master; default: taken from the environment")
    sub = ap.add_subparsers(dest="cmd", required=True)
    p = sub.add_parser("price-report")
    p.add_argument("lake"), p.add_argument("out")
    p.add_argument("--start"), p.add_argument("--end"), p.add_argument("--as-of")
    p.add_argument("--feeds", nargs="*"), p.add_argument("--divisions", nargs="*")
    for name in ("price-monthly", "tidy-reports", "places"):
        q = sub.add_parser(name)
        q.add_argument("lake"), q.add_argument("out")
        if name == "price-monthly":
            q.add_argument("--month", help="load only the calendar month of this date")
        if name == "tidy-reports":
            q.add_argument("--workbooks", help="read .xlsx workbooks from this folder instead of the cell table")
    b = sub.add_parser("baskets")
    b.add_argument("lake"), b.add_argument("out"), b.add_argument("--k", type=int, default=1000)
    sub.add_parser("sun-create").add_argument("target")
    s = sub.add_parser("sun-load")
    s.add_argument("lake"), s.add_argument("target")
    j = sub.add_parser("job")
    j.add_argument("name"), j.add_argument("lake"), j.add_argument("out")
    args = ap.parse_args(argv)

    spark = build_session(args.master)
    if args.cmd == "price-report":
        from tidemill.functions.dates import report_window
        from tidemill.plans import pricing

        start, end = pricing.whole_window(args.start, args.end) or report_window(args.as_of)
        report = pricing.price_structure_report(pricing.load_feed_tables(spark, args.lake), start, end,
                                                args.feeds, args.divisions)
        print(pricing.write_price_report(report, args.out, args.feeds, start, end))
    elif args.cmd == "price-monthly":
        from tidemill.plans import pricing

        pricing.load_months(pricing.load_feed_tables(spark, args.lake), args.out, args.month)
    elif args.cmd == "baskets":
        from tidemill.plans import baskets

        lines, master = baskets.load_basket_tables(spark, args.lake)
        baskets.write_json_records(baskets.basket_combinations(lines, master, k=args.k), f"{args.out}/top")
        conflicts = baskets.material_master_conflicts(master).where("conflicting")
        baskets.write_json_records(conflicts, f"{args.out}/master_conflicts")
    elif args.cmd == "tidy-reports":
        from tidemill.plans import reports
        from tidemill.sources.workbooks import scan_workbook_files

        cells = scan_workbook_files(spark, args.workbooks) if args.workbooks else reports.load_cells(spark, args.lake)
        reports.load_reports(cells, args.out)
    elif args.cmd == "sun-create":
        from tidemill.plans import sun
        from tidemill.sources.snapshots import SnapshotTable

        SnapshotTable(spark, args.target, sun.TARGET_KEYS).create(sun.TARGET_SCHEMA, ["station_code"])
    elif args.cmd == "sun-load":
        from tidemill.plans import sun
        from tidemill.sources.snapshots import SnapshotTable

        print(sun.sun_times_load(sun.load_pages(spark, args.lake), SnapshotTable(spark, args.target, sun.TARGET_KEYS)))
    elif args.cmd == "places":
        from tidemill.plans import places

        places.extract_places(places.load_pages(spark, args.lake)).write.mode("overwrite").parquet(args.out)
    elif args.cmd == "job":
        _job(args.name)(spark, args.lake).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
