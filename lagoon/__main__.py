"""Command line: list the jobs, or run one over a folder of Parquet tables.

    python -m lagoon list
    python -m lagoon run seller_commission /data/shop [--out /lake/reports/commission] [--show 20]
    python -m lagoon lake /landing /lake --database film_lake [--snapshot-root /lake/snapshot]
    python -m lagoon stream /landing /lake [--once]

``run`` uses the active Spark configuration (for example from spark-submit);
with ``--out`` the result is written as Parquet, otherwise the first rows are
shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lagoon.jobs import all_jobs, describe


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lagoon")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    lake = sub.add_parser("lake", help="trust, refine and register the film lake from landed files")
    lake.add_argument("raw_root", help="folder holding raw/local/csv/movies and raw/api/json/movies")
    lake.add_argument("lake_root", help="folder for the trusted and refined zones")
    lake.add_argument("--database", default="film_lake")
    lake.add_argument("--snapshot-root", help="refine from the newest version kept by the snapshot stream")
    stream = sub.add_parser("stream", help="trust landed film files and keep the film snapshot current")
    stream.add_argument("raw_root")
    stream.add_argument("lake_root")
    stream.add_argument("--once", action="store_true", help="process the files present now, then stop")
    args = parser.parse_args(argv)

    if args.command == "stream":
        from lagoon.streaming.snapshot_stream import start_snapshot_upserts
        from lagoon.streaming.trust_files import few_listing_tasks, run_until_caught_up, start_trusting

        spark = SparkSession.builder.appName("lagoon-film-stream").getOrCreate()
        root = args.lake_root.rstrip("/")
        with few_listing_tasks(spark):
            queries = start_trusting(
                spark, args.raw_root, f"{root}/trusted/films_api", f"{root}/trusted/films_api_rejected",
                f"{root}/_streams", available_now=args.once,
            )
            queries.append(
                start_snapshot_upserts(spark, args.raw_root, f"{root}/snapshot", f"{root}/_streams/snapshot", available_now=args.once)
            )
            run_until_caught_up(queries)
        return

    if args.command == "lake":
        from lagoon.plans.film.pipeline import run_film_lake

        spark = SparkSession.builder.appName("lagoon-film-lake").getOrCreate()
        run_film_lake(spark, args.raw_root, args.lake_root, args.database, args.snapshot_root).show(truncate=False)
        return

    jobs = all_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:32s} {describe(jobs[name])}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m lagoon list'")
    spark = SparkSession.builder.appName(f"lagoon-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
