"""Command line: ``python -m ridegap.jobs JOB --data DIR --out PATH``.

Runs one output job of ``ridegap.plans.outputs.JOBS`` on the current Spark session
(``spark-submit`` settings apply; without a cluster a local session is started).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ridegap.plans.outputs import JOBS, OPTIONS
from ridegap.session import ensure_checkpoint_dir, remove_materialized


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridegap.jobs", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", help="folder of input tables (<name>.parquet)")
    parser.add_argument("--feeds", nargs="+", help="raw timetable folders to read")
    parser.add_argument("--out", required=True, help="output path (overwritten)")
    parser.add_argument("--hub", type=int, help="zone that trips leave from")
    parser.add_argument("--outlier-pct", type=float, help="percent of trips cut at each end (0: none)")
    args = parser.parse_args(argv)
    given = {"hub_id": args.hub, "outlier_pct": args.outlier_pct, "feeds": args.feeds}
    options = {name: value for name, value in given.items() if value is not None}
    if other := options.keys() - OPTIONS.get(args.job, set()):
        parser.error(f"{args.job} does not take {', '.join(sorted(other))}")
    if args.job == "feed_files" and not args.feeds:
        parser.error("--feeds is required")
    if not args.data and not (args.feeds and args.job in ("feed_files", "gtfs_tables")):
        parser.error("--data is required")
    if args.outlier_pct is not None and not 0 <= args.outlier_pct < 50:
        parser.error("--outlier-pct must be at least 0 and below 50")
    own_session = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"ridegap-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    JOBS[args.job](spark, args.data, args.out, **options)
    if own_session:
        remove_materialized(spark)
        spark.stop()


if __name__ == "__main__":
    main()
