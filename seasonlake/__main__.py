"""Command line: backfills, single-dataset loads, the queue worker, the in-play stream and lake reports.

    python -m seasonlake backfill --tables /data/feeds --root s3a://lake/bronze \\
        --ledger s3a://lake/_ledger --current-season 2027 --seasons 2019,2020,2021
    python -m seasonlake load --tables /data/feeds --root s3a://lake/bronze --dataset injuries --seasons 2024
    python -m seasonlake drain --tables /data/feeds --root s3a://lake/bronze --ledger s3a://lake/_ledger
    python -m seasonlake in-play --feed /landing/injuries --root s3a://lake/bronze --dataset injuries \\
        --season 2026 --checkpoint s3a://lake/_checkpoints/injuries
    python -m seasonlake report inventory --root s3a://lake/bronze --bucket lake --out s3a://lake/_reports/inventory
    python -m seasonlake status --ledger s3a://lake/_ledger --job-id 5f0c...   # or without --job-id: the latest run

``--tables`` is a folder with one Parquet table per source (see
``seasonlake.sources.registry.DEFAULT_TABLES``). The same file can be given
to ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from seasonlake.operators.ledger import Ledger, get_run, latest_run
from seasonlake.operators.listing import lake_inventory, lake_listing, purge_plan, unmanaged_objects
from seasonlake.operators.run_queue import RunQueue
from seasonlake.plans.backfill import load_dataset, run_backfill
from seasonlake.plans.queue import carry_out_waiting
from seasonlake.sources.registry import table_registry
from seasonlake.streaming.ingest import start_in_play_stream


def _seasons(text: str) -> list[int]:
    return [int(s) for s in text.split(",") if s.strip()]


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="seasonlake", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("backfill", help="full historical reset for a list of seasons")
    b.add_argument("--tables", required=True)
    b.add_argument("--root", required=True)
    b.add_argument("--ledger", required=True)
    b.add_argument("--seasons", required=True, type=_seasons)
    b.add_argument("--current-season", type=int, default=dt.datetime.now(dt.timezone.utc).year)

    ld = sub.add_parser("load", help="replace some seasons of one dataset")
    ld.add_argument("--tables", required=True)
    ld.add_argument("--root", required=True)
    ld.add_argument("--dataset", required=True)
    ld.add_argument("--seasons", required=True, type=_seasons)

    d = sub.add_parser("drain", help="carry out the runs that wait in a queue")
    d.add_argument("--tables", required=True)
    d.add_argument("--root", required=True)
    d.add_argument("--ledger", required=True)
    d.add_argument("--queue", required=True)

    s = sub.add_parser("in-play", help="stream new files of a feed into the in-play season")
    s.add_argument("--feed", required=True)
    s.add_argument("--root", required=True)
    s.add_argument("--dataset", required=True)
    s.add_argument("--season", required=True, type=int)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--glob")
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    st = sub.add_parser("status", help="the current record of one run, or of the latest run")
    st.add_argument("--ledger", required=True)
    st.add_argument("--job-id")

    r = sub.add_parser("report", help="inventory, purge plan or unmanaged objects of a lake folder")
    r.add_argument("kind", choices=["inventory", "purge-plan", "unmanaged"])
    r.add_argument("--root", required=True)
    r.add_argument("--bucket", default="lake", help="label for the bucket column")
    r.add_argument("--current-season", type=int, default=dt.datetime.now(dt.timezone.utc).year)
    r.add_argument("--out", help="write the report as Parquet here instead of printing it")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"seasonlake-{args.command}").getOrCreate()
    if args.command == "backfill":
        result = run_backfill(
            spark, table_registry(args.tables), args.seasons, args.root, args.current_season,
            Ledger(spark, args.ledger),
        )
        print(json.dumps({"job_id": result.job_id, "status": result.status, "message": result.message,
                          "written": result.written, "errors": result.errors}))
        return 0 if result.status == "success" else 1
    if args.command == "load":
        got = load_dataset(spark, table_registry(args.tables)[args.dataset], args.seasons, args.root, args.dataset)
        print(json.dumps({str(s): {"n_rows": n, "error": e} for s, (n, e) in got.items()}))
        return 0 if all(e is None for _, e in got.values()) else 1
    if args.command == "status":
        events = Ledger(spark, args.ledger).events()
        rows = (get_run(events, args.job_id) if args.job_id else latest_run(events)).collect()
        print(json.dumps(rows[0].asDict() if rows else None))
        return 0 if rows else 1
    if args.command == "report":
        listing = lake_listing(spark, args.root, args.bucket)
        if args.kind == "inventory":
            report = lake_inventory(listing)
        elif args.kind == "purge-plan":
            report = purge_plan(listing, args.current_season)
        else:
            report = unmanaged_objects(listing)
        if args.out:
            report.write.mode("overwrite").parquet(args.out)
        else:
            report.orderBy(*report.columns[:3]).show(max(report.count(), 1), truncate=False)
        return 0
    if args.command == "drain":
        n = carry_out_waiting(spark, RunQueue(spark, args.queue), Ledger(spark, args.ledger), table_registry(args.tables), args.root)
        print(json.dumps({"carried_out": n}))
        return 0
    query = start_in_play_stream(
        spark, args.feed, args.root, args.dataset, args.season, args.checkpoint,
        file_glob=args.glob, available_now=not args.continuous,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
