"""Command line: run a pipeline over a folder of raw tables.

    python -m taxilake star     --data DIR --out DIR [--env dev]
    python -m taxilake window   --data DIR --out DIR --start 2020-01-01 --end 2020-04-01
    python -m taxilake backfill --data DIR --out DIR --start 2020-01-01 --end 2020-04-01
    python -m taxilake stream   --landing DIR --data DIR --out DIR

``--data`` holds the raw and lookup tables as ``{name}.parquet``. ``window``
lands the raw monthly files the closed range touches, then stages, checks and
merges the half-open window; ``backfill`` runs one window per month over the
landing table; ``stream`` stages landed files as they arrive (until none are
left). Pass Spark settings through ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse

from taxilake.operators.tables import append, read_table
from taxilake.plans import star, windowed
from taxilake.session import build_session, configure
from taxilake.sources.tables import read
from taxilake.streaming import staging


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="taxilake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ["star", "window", "backfill", "stream"]:
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
        if name in ("window", "backfill"):
            p.add_argument("--start", required=True)
            p.add_argument("--end", required=True)
            p.add_argument("--load-time", default=None)
        if name == "star":
            p.add_argument("--env", default="prod")
        if name == "stream":
            p.add_argument("--landing", required=True)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    spark = configure(active) if active is not None else build_session()
    out = args.out.rstrip("/")

    if args.command == "star":
        paths = star.build_star(*star.raw_inputs(spark, args.data), out_dir=out, env=args.env)
        print(paths)
    elif args.command == "window":
        import datetime as dt
        load_time = args.load_time or dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
        raw = {"yellow": read(spark, args.data, "yellow_tripdata"), "green": read(spark, args.data, "green_tripdata")}
        rows, missing = windowed.land_months(raw, args.start, args.end, load_time)
        if missing:
            print(f"missing monthly files skipped: {missing}")
        append(rows, f"{out}/trip_extracts")
        paths = windowed.run_window(read_table(spark, f"{out}/trip_extracts"), read(spark, args.data, "payment_lookup"),
                                    f"{args.start} 00:00:00", f"{args.end} 00:00:00", out)
        print(paths)
    elif args.command == "backfill":
        landed, names = read(spark, args.data, "trip_extracts"), read(spark, args.data, "payment_lookup")
        for lo, hi in windowed.month_windows(args.start, args.end):
            print(windowed.run_window(landed, names, lo, hi, out))
    else:
        query, paths = staging.start_staging_stream(spark, args.landing, read(spark, args.data, "payment_lookup"), out)
        query.awaitTermination()
        print(paths)


if __name__ == "__main__":
    main()
