"""Partitioned writes, purge, drift-tolerant reads and backfill rules on small hand-made tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seasonlake.operators.fs import LakeFS
from seasonlake.operators.lake import purge_history, read_dataset, stored_counts, write_partitions
from seasonlake.operators.ledger import Ledger, run_state
from seasonlake.plans.backfill import run_backfill
from seasonlake.sources.registry import Source

SCHEMA = "season int, name string, n int"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def counts(spark, root, dataset):
    return {r.season: r.n_rows for r in stored_counts(spark, root, dataset).collect()}


def source(spark, name, rows):
    df = frame(spark, rows)
    return Source(name, lambda s, seasons=None: df if seasons is None else df.where(F.col("season").isin(list(seasons))))


def test_write_replace_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "lake")
    write_partitions(frame(spark, [(2000, "a", 1), (2001, "b", 2), (2001, "b", 2)]), root, "ds")
    new = frame(spark, [(2001, "c", 3), (2002, " Ünï ", None), (2002, " Ünï ", None)])
    for _ in range(2):
        res = write_partitions(new, root, "ds", [2001, 2002, 2003])
    assert res.per_season == {2001: 1, 2002: 2, 2003: 0}
    assert counts(spark, root, "ds") == {2000: 1, 2001: 1, 2002: 2}
    back = sorted(tuple(r) for r in read_dataset(spark, root, "ds").where("season = 2002").collect())
    assert back == [(2002, " Ünï ", None), (2002, " Ünï ", None)]
    assert not os.path.exists(os.path.join(root, "ds", "season=2003"))


def test_null_seasons_are_refused(spark, tmp_path):
    root = str(tmp_path / "lake")
    res = write_partitions(frame(spark, [(None, "x", 1), (2000, "a", 1), (None, "y", 2)]), root, "ds")
    assert (res.n_rows, res.refused) == (1, 2)
    assert counts(spark, root, "ds") == {2000: 1}
    assert not any("HIVE_DEFAULT" in n for n in os.listdir(os.path.join(root, "ds")))


def test_purge_keeps_current_future_and_unparsed(spark, tmp_path):
    root = tmp_path / "lake"
    for rel in ["rosters/season=2000", "rosters/season=02000", "rosters/season=1999/week=3", "rosters/season=2001", "rosters/season=2024",
                "rosters/season=abc", "rosters/preseason=1999", "rosters/old/season=1999", "other/season=1999"]:
        (root / rel).mkdir(parents=True)
        (root / rel / "p.parquet").write_text("x")
    (root / "rosters" / "notes.txt").write_text("x")
    removed = purge_history(spark, str(root), ["rosters", "weekly_stats"], 2001)
    assert removed == {"rosters": [1999, 2000], "weekly_stats": []}
    left = sorted(str(p.relative_to(root)) for p in root.rglob("p.parquet"))
    assert left == ["other/season=1999/p.parquet", "rosters/old/season=1999/p.parquet",
                    "rosters/preseason=1999/p.parquet", "rosters/season=2001/p.parquet",
                    "rosters/season=2024/p.parquet", "rosters/season=abc/p.parquet"]
    assert (root / "rosters" / "notes.txt").exists()


def test_read_dataset_reconciles_drift(spark, tmp_path):
    root = str(tmp_path / "lake")
    write_partitions(spark.createDataFrame([(1999, 1)], "season int, x int"), root, "ds")
    write_partitions(spark.createDataFrame([(2000, 2**40, "y")], "season int, x bigint, y string"), root, "ds")
    df = read_dataset(spark, root, "ds")
    assert df.dtypes == [("season", "int"), ("x", "bigint"), ("y", "string")]
    assert sorted(tuple(r) for r in df.collect()) == [(1999, 1, None), (2000, 2**40, "y")]


def test_backfill_rules(spark, tmp_path):
    """S1 purge ignores the request, S2 current kept, S3/S4 failures isolated, S7-S9 summary."""
    root = str(tmp_path / "lake")
    ledger = Ledger(spark, str(tmp_path / "ledger"), clock=lambda: 1_000)
    old = [(1995, "old", 0), (2001, "cur", 0)]
    write_partitions(frame(spark, old), root, "a")
    write_partitions(frame(spark, old), root, "b")
    rows = [(1997, "x", 1), (1998, "y", 2), (1999, "z", 3), (1999, "z", 3)]
    bad = frame(spark, rows).withColumn(
        "name", F.when(F.col("season") == 1998, F.raise_error(F.lit("boom"))).otherwise(F.col("name"))
    )
    sources = {"a": source(spark, "a", rows), "b": Source("b", lambda s, seasons=None: bad.where(F.col("season").isin(list(seasons))))}

    class RefuseB(LakeFS):
        def season_dirs(self, path):
            if path.endswith("/b"):
                raise PermissionError("no listing")
            return super().season_dirs(path)

    result = run_backfill(spark, sources, [1999, 1994, 1998, 1997, 1999], root, 2001, ledger, fs=RefuseB(spark))
    assert result.seasons == [1999, 1994, 1998, 1997]
    assert counts(spark, root, "a") == {1997: 1, 1998: 1, 1999: 2, 2001: 1}
    assert counts(spark, root, "b") == {1995: 1, 1997: 1, 1999: 2, 2001: 1}
    assert result.written == ["bronze/a/season=1999", "bronze/a/season=1998", "bronze/a/season=1997",
                              "bronze/b/season=1999", "bronze/b/season=1997"]
    assert [e.split(":")[0] for e in result.errors] == ["purge b", "b season=1998"]
    assert result.status == "failed"
    assert result.message == "Bronze backfill complete: 5 partitions written, 2 errors."
    state = run_state(ledger.events()).collect()[0]
    assert (state.status, state.seasons, state.created_at, list(state.errors)) == ("failed", [1999, 1994, 1998, 1997], 1_000, result.errors)


def test_rejected_request_touches_nothing(spark, tmp_path):
    root = str(tmp_path / "lake")
    write_partitions(frame(spark, [(1995, "old", 0)]), root, "a")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    with pytest.raises(ValueError):
        run_backfill(spark, {"a": source(spark, "a", [])}, [2000, 2001], root, 2001, ledger)
    assert counts(spark, root, "a") == {1995: 1}
    assert ledger.events().count() == 0


def test_all_empty_run_is_success_and_clears_history(spark, tmp_path):
    root = str(tmp_path / "lake")
    write_partitions(frame(spark, [(1995, "old", 0)]), root, "a")
    result = run_backfill(spark, {"a": source(spark, "a", [(1997, "x", 1)])}, [1990], root, 2001)
    assert (result.status, result.written, result.errors) == ("success", [], [])
    assert result.message == "Bronze backfill complete: 0 partitions written."
    assert counts(spark, root, "a") == {}


def test_crash_is_recorded(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))

    class Lost(dict):
        def __getitem__(self, k):
            raise RuntimeError("registry lost")

    with pytest.raises(RuntimeError):
        run_backfill(spark, Lost({"a": None}), [1999], str(tmp_path / "lake"), 2001, ledger)
    st = run_state(ledger.events()).collect()[0]
    assert (st.status, st.message, st.written, st.errors, st.seasons) == ("failed", "registry lost", [], ["registry lost"], [1999])


def test_rerun_gives_same_lake(spark, tmp_path):
    root = str(tmp_path / "lake")
    srcs = {"a": source(spark, "a", [(1997, "x", 1), (1999, "z", 3), (1999, "z", 3), (2005, "f", 0)])}
    first = run_backfill(spark, srcs, [1997, 1999], root, 2001)
    snap = sorted(tuple(r) for r in read_dataset(spark, root, "a").collect())
    second = run_backfill(spark, srcs, [1997, 1999], root, 2001)
    assert sorted(tuple(r) for r in read_dataset(spark, root, "a").collect()) == snap
    assert first.outcomes == second.outcomes


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_is_pruned_and_pushed_down(spark, data_dir, tmp_path):
    from seasonlake.sources.registry import scan_seasons, table_registry

    scan = scan_seasons(spark, table_registry(data_dir)["injuries"], [2010, 2012])
    plan = formatted_plan(scan)
    assert "PushedFilters: [In(season, [2010,2012])]" in plan
    root = str(tmp_path / "lake")
    write_partitions(scan, root, "injuries")
    back = read_dataset(spark, root, "injuries").where("season = 2012").select("team")
    plan = formatted_plan(back)
    assert "PartitionFilters: [isnotnull(season" in plan and "ReadSchema: struct<team:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_listing_a_real_lake(spark, tmp_path):
    from seasonlake.operators.listing import lake_listing, list_partitions, purge_plan

    root = str(tmp_path / "bronze")
    write_partitions(frame(spark, [(1999, "a", 1), (2001, "b", 2)]), root, "rosters")
    write_partitions(frame(spark, [(1999, "a", 1)]), root, "unlisted")
    listing = lake_listing(spark, root, "local")
    parts = {(r.dataset, r.season) for r in list_partitions(listing).collect()}
    assert parts == {("rosters", 1999), ("rosters", 2001)}
    plan = [(r.bucket, r.dataset, r.season, r.n_objects) for r in purge_plan(listing, 2001).collect()]
    assert [p[:3] for p in plan] == [("local", "rosters", 1999)] and plan[0][3] >= 1
    assert lake_listing(spark, str(tmp_path / "missing"), "local").count() == 0


def test_source_inside_the_lake_is_refused(spark, tmp_path):
    from seasonlake.sources.registry import parquet_source

    root = str(tmp_path / "bronze")
    write_partitions(frame(spark, [(1995, "old", 0), (1999, "x", 1)]), root, "a")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    inside = {"a": parquet_source("a", root + "/a")}
    with pytest.raises(ValueError, match="overlaps the lake root"):
        run_backfill(spark, inside, [1999], root, 2001, ledger)
    assert counts(spark, root, "a") == {1995: 1, 1999: 1}
    assert ledger.events().count() == 0


def test_write_without_adaptive_execution_spreads_a_large_season(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows = [(2000, f"n{i}", i) for i in range(400)] + [(2001, "x", 1)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        res = write_partitions(frame(spark, rows), root, "ds", [2000, 2001], salt_buckets=4)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert res.per_season == {2000: 400, 2001: 1}
    files = [f for f in os.listdir(os.path.join(root, "ds", "season=2000")) if f.endswith(".parquet")]
    assert len(files) > 1
    assert counts(spark, root, "ds") == {2000: 400, 2001: 1}


def test_source_that_cannot_open_is_a_load_error(spark, tmp_path):
    from seasonlake.sources.registry import parquet_source

    root = str(tmp_path / "bronze")
    sources = {
        "a": source(spark, "a", [(1997, "x", 1), (1999, "z", 3)]),
        "b": parquet_source("b", str(tmp_path / "no-such-table.parquet")),
    }
    result = run_backfill(spark, sources, [1997, 1999], root, 2001)
    outcomes = {(o.dataset, o.season): o.outcome for o in result.outcomes}
    assert outcomes == {("a", 1997): "written", ("a", 1999): "written", ("b", 1997): "failed", ("b", 1999): "failed"}
    assert result.status == "failed" and [e.split(":")[0] for e in result.errors] == ["b season=1997", "b season=1999"]
    assert counts(spark, root, "a") == {1997: 1, 1999: 1}


def test_adaptive_execution_splits_a_large_season(spark, tmp_path):
    root = str(tmp_path / "lake")
    big = spark.range(200_000).selectExpr("2000 AS season", "CAST(id AS STRING) AS name", "CAST(id AS INT) AS n")
    small = frame(spark, [(2001, "x", 1)])
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        res = write_partitions(big.unionByName(small).repartition(8), root, "ds", [2000, 2001])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert res.per_season == {2000: 200_000, 2001: 1}
    files = [f for f in os.listdir(os.path.join(root, "ds", "season=2000")) if f.endswith(".parquet")]
    assert len(files) >= 4
