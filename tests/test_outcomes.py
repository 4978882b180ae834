"""Outcome classification and run summaries on hand-made rows."""

from __future__ import annotations


def test_partition_last_written_ties_and_repeats(spark):
    from seasonlake.operators.ledger import LEDGER_SCHEMA, partition_last_written

    # Made-up finished runs writing overlapping partitions.
    rows = [
        (1, "r1", "update", "success", "m", ["bronze/rosters/season=2019/x.parquet", "bronze/rosters/season=2019"], [], None, None, 50),
        (2, "r2", "update", "success", "m", ["bronze/rosters/season=2019", "bronze/scouting/season=2019/x"], [], None, None, 50),
        (3, "r0", "update", "success", "m", ["bronze/injuries/season=2020/", "bronze/injuries/season=20x"], [], None, None, 10),
    ]
    got = sorted(tuple(r) for r in partition_last_written(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect())
    assert got == [("injuries", 2020, "r0", 10, 1), ("rosters", 2019, "r2", 50, 2)]


def test_source_season_coverage_gaps(spark):
    from pyspark.sql import functions as F

    from seasonlake.sources.registry import Source
    from seasonlake.sources.seasons import source_season_coverage

    def src(name, seasons):
        df = spark.createDataFrame([(s,) for s in seasons], "season int")
        return Source(name, lambda s, wanted=None: df if wanted is None else df.where(F.col("season").isin(list(wanted))))

    sources = {"a": src("a", [2001, 2001, 2004, 2006, None]), "b": src("b", [1999]), "c": src("c", [])}
    got = {r.dataset: tuple(r)[1:] for r in source_season_coverage(spark, sources).collect()}
    assert got == {"a": (2001, 2006, 3, [2002, 2003, 2005], 4), "b": (1999, 1999, 1, [], 1)}
