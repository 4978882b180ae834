"""Every ready-to-run job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import re

import pytest
from sqlcheck import  tables_dir
from pyspark.sql import functions as F

from seasonlake.jobs import ingest, lake, ledger


def test_duration_quantiles_are_within_one_percent_rank(spark, duck, data_dir):
    got = {r.status: r for r in ledger.run_duration_quantiles_report(spark, data_dir).collect()}
    durations = duck.execute(
        f"SELECT status, updated_at - created_at AS d FROM ({ledger.RUN_STATE_SQL}) "
        "WHERE status IN ('success', 'failed') AND created_at IS NOT NULL"
    ).df()
    for status, group in durations.groupby("status"):
        values = sorted(group["d"].tolist())
        n = len(values)
        assert got[status].n_runs == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = next(i for i, _ in enumerate(values) if (i + 1) / n >= q)
            v = getattr(got[status], name)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_reconcile_flags(spark, data_dir):
    out = lake.ledger_lake_reconcile_report(spark, data_dir)
    assert out.where(~F.col("in_ledger") & ~F.col("in_lake")).count() == 0
    assert out.where(F.col("in_ledger") & F.col("last_written_at").isNull()).count() == 0
    assert out.count() == out.select("dataset", "season").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_report_against_brute_force(spark, scale):
    import pandas as pd

    folder = tables_dir(scale)
    table = pd.read_parquet(f"{folder}/depth_charts.parquet")
    table = table[table["season"].notna()]
    want, previous = {}, None
    for season in sorted(table["season"].unique()):
        rows = table[table["season"] == season]
        filled = sorted(c for c in table.columns if c != "season" and rows[c].notna().any())
        want[int(season)] = (filled, previous is not None and filled != previous)
        previous = filled
    got = {r.season: (list(r.filled_columns), r.changed) for r in ingest.schema_drift_depth_charts(spark, folder).collect()}
    assert got == want


def test_drift_report_marks_the_layout_change(spark, data_dir):
    rows = {r.season: r for r in ingest.schema_drift_depth_charts(spark, data_dir).collect()}
    assert "dt" in rows[2025].filled_columns and "week" not in rows[2025].filled_columns
    assert rows[2025].changed
    assert not rows[min(rows)].changed
