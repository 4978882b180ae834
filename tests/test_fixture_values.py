"""The library against the expected values worked out for the stand-in sources.

Stand-ins: rosters = orders by order year, weekly_stats = lineitem by ship
year, depth_charts = customer and draft_picks = part by key modulo 7 from
1995, injuries = events by event year (all after the requested seasons).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import tables_dir
from seasonlake.operators.lake import read_dataset, write_partitions
from seasonlake.operators.ledger import LEDGER_SCHEMA, latest_run, run_state
from seasonlake.plans.backfill import run_backfill
from seasonlake.sources.registry import parquet_source, scan_seasons

REQUEST = [1994, 1997, 1998, 1999, 2000]


def stand_ins(folder: str):
    def path(table: str) -> str:
        return os.path.join(folder, f"{table}.parquet")

    return {
        "rosters": parquet_source("rosters", path("orders"), F.year("o_orderdate")),
        "weekly_stats": parquet_source("weekly_stats", path("lineitem"), F.year("l_shipdate")),
        "depth_charts": parquet_source("depth_charts", path("customer"), F.lit(1995) + F.col("c_custkey") % 7),
        "draft_picks": parquet_source("draft_picks", path("part"), F.lit(1995) + F.col("p_partkey") % 7),
        "injuries": parquet_source("injuries", path("events"), F.year("ts")),
    }


SLICE = {
    "sf0.001": {1997: (219, 150816), 1998: (246, 184076), 1999: (236, 177565), 2000: (217, 171673), 2001: (122, 94604)},
    "sf0.01": {1997: (2279, 17181540), 1998: (2220, 16746324), 1999: (2306, 17283547), 2000: (2366, 17200808),
               2001: (1308, 9858468)},
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_minimum_slice(spark, tmp_path, scale):
    sources = stand_ins(tables_dir(scale))
    root = str(tmp_path / "bronze")
    seed = [1995, 1997, 2001]
    write_partitions(scan_seasons(spark, sources["rosters"], seed), root, "rosters", seed)
    result = run_backfill(spark, sources, REQUEST, root, 2001)
    stored = read_dataset(spark, root, "rosters").groupBy("season").agg(
        F.count(F.lit(1)).alias("n"), F.sum("o_orderkey").alias("k")
    )
    assert {r.season: (r.n, r.k) for r in stored.collect()} == SLICE[scale]
    assert result.status == "success"


def test_outcome_grid(spark, tmp_path):
    result = run_backfill(spark, stand_ins(tables_dir("sf0.01")), REQUEST, str(tmp_path / "bronze"), 2001)
    grid = {(o.dataset, o.season): o.n_rows for o in result.outcomes if o.phase == "load"}
    assert len(grid) == 25 and sum(1 for n in grid.values() if n) == 16 and sum(grid.values()) == 46_136
    assert [grid[("rosters", s)] for s in REQUEST] == [0, 2279, 2220, 2306, 2366]
    assert [grid[("weekly_stats", s)] for s in REQUEST] == [0, 8715, 8900, 8589, 8762]
    assert [grid[("depth_charts", s)] for s in REQUEST] == [0, 214, 214, 214, 214]
    assert [grid[("draft_picks", s)] for s in REQUEST] == [0, 286, 286, 286, 285]
    assert [grid[("injuries", s)] for s in REQUEST] == [0, 0, 0, 0, 0]


def test_run_log_fold(spark):
    events = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "events.parquet"))
    secs = F.unix_seconds(F.col("ts").cast("timestamp"))
    start = events.select(
        (F.col("event_id") * 2).alias("event_id"), F.concat(F.lit("job-"), F.col("event_id")).alias("job_id"),
        F.lit("put").alias("op"), F.lit("running").alias("status"), F.lit("started").alias("message"),
        F.array().cast("array<string>").alias("written"), F.array().cast("array<string>").alias("errors"),
        F.array().cast("array<int>").alias("seasons"), secs.alias("created_at"), secs.alias("updated_at"),
    )
    finish = events.where(F.col("event_type") != "view").select(
        (F.col("event_id") * 2 + 1).alias("event_id"), F.concat(F.lit("job-"), F.col("event_id")).alias("job_id"),
        F.lit("update").alias("op"),
        F.when(F.col("event_type") == "error", "failed").otherwise("success").alias("status"),
        F.lit("finished").alias("message"), F.array().cast("array<string>").alias("written"),
        F.array().cast("array<string>").alias("errors"), F.lit(None).cast("array<int>").alias("seasons"),
        F.lit(None).cast("bigint").alias("created_at"), (secs + 60).alias("updated_at"),
    )
    log = start.unionByName(finish).select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
    assert log.count() == 18_018
    by_status = {r.status: r["count"] for r in run_state(log).groupBy("status").count().collect()}
    assert by_status == {"success": 6_004, "failed": 2_014, "running": 1_982}
    top = latest_run(log).collect()[0]
    assert (top.job_id, top.created_at) == ("job-9999", 1706659032)
