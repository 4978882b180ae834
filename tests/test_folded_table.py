"""Stored tables that fold batches, and comparing and repairing lakes, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from test_lake import frame, source
from test_versions import Stopping

from seasonlake.operators import folded_table
from seasonlake.operators.availability import player_availability
from seasonlake.operators.folded_table import FoldedTable, newest_rows
from seasonlake.operators.lake import write_partitions
from seasonlake.operators.verify import verify_dataset

SCHEMA = "id string, at int, x double"


def newest(rows):
    best = {}
    for key, at, _ in rows:
        if key is not None:
            best[key] = max(best.get(key, -1), -1 if at is None else at)
    return sorted({r for r in rows if r[0] is None or (-1 if r[1] is None else r[1]) == best[r[0]]}, key=repr)


def table(spark, path):
    return FoldedTable(spark, path, spark.createDataFrame([], SCHEMA).schema, lambda rows: newest_rows(rows, "id", "at"), "id")


def test_any_order_and_repeats_give_the_same_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folded_table, "MERGE_AFTER", 3)
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([None, 1, 2, 3]), rng.choice([1.0, 2.0, None])) for _ in range(40)]
    for trial in range(2):
        rng.shuffle(rows)
        kept = table(spark, str(tmp_path / f"t{trial}"))
        for k in range(8):
            batch = spark.createDataFrame(rows[k * 5 : k * 5 + 5], SCHEMA)
            kept.add(batch, "feed", k)
            if k % 3 == 0:
                kept.add(batch, "feed", k)  # delivered again
            if k == 4:
                kept.add(batch)
        assert sorted(map(tuple, kept.rows().collect()), key=repr) == newest(rows)
        assert sorted(map(tuple, kept.rows(F.col("id") == "a").collect()), key=repr) == [r for r in newest(rows) if r[0] == "a"]
    assert table(spark, str(tmp_path / "none")).rows().count() == 0


def test_a_stopped_merge_loses_nothing(spark, tmp_path):
    rows = [("a", 1, 1.0), ("b", 5, 1.0), ("a", 3, 2.0), (None, 1, 1.0)]
    stopped, changes = True, 0
    while stopped:
        kept = table(spark, str(tmp_path / f"t{changes}"))
        for k, row in enumerate(rows):
            kept.add(spark.createDataFrame([row], SCHEMA), "feed", k)
        kept.folder.fs = Stopping(spark, changes)
        try:
            kept.merge()
            stopped = False
        except KeyboardInterrupt:
            pass
        again = table(spark, kept.path)
        assert sorted(map(tuple, again.rows().collect()), key=repr) == newest(rows)
        again.add(spark.createDataFrame([rows[-1]], SCHEMA), "feed", 3)
        again.merge()
        assert sorted(map(tuple, again.rows().collect()), key=repr) == newest(rows)
        changes += 2


def test_lakes_are_compared_as_bags_of_rows(spark, tmp_path):
    names = frame(spark, []).columns
    rows = [(2000, "a", 1), (2000, "a", 1), (2000, "a", 1), (2000, None, 2), (2001, "b", None), (2002, "c", 1), (2004, "e", 3)]
    stored = [(2000, "a", 1), (2000, None, 2), (2000, None, 2), (2001, "b", None), (2002, "C", 1), (2003, "d", 1)]
    write_partitions(frame(spark, stored), str(tmp_path), "a")
    found = verify_dataset(spark, source(spark, "a", rows), str(tmp_path), "a")
    assert names[0] == "season"
    assert sorted(map(tuple, found.collect())) == [
        (2000, 4, 3, 2, 1, True),
        (2001, 1, 1, 0, 0, False),
        (2002, 1, 1, 1, 1, True),
        (2003, 0, 1, 0, 1, True),
        (2004, 1, 0, 1, 0, True),
    ]
    nan = spark.createDataFrame([(2000, float("nan"), None), (2000, None, float("nan"))], "season int, x double, y double")
    write_partitions(nan, str(tmp_path), "b")
    swapped = nan.select("season", F.col("y").alias("x"), F.col("y").alias("y"))
    from seasonlake.sources.registry import Source

    assert not verify_dataset(spark, Source("b", lambda s, seasons=None: nan), str(tmp_path), "b").first().needs_load
    assert verify_dataset(spark, Source("b", lambda s, seasons=None: swapped), str(tmp_path), "b").first().n_missing == 2
    assert verify_dataset(spark, source(spark, "c", []), str(tmp_path), "missing").count() == 0


@pytest.mark.parametrize("status, out", [("Out", 1), ("Doubtful", 0), (None, 0)])
def test_availability_follows_the_latest_report(spark, status, out):
    import datetime as dt

    rosters = spark.createDataFrame([("p", 2020, 1), ("p", 2020, 1), ("p", 2020, None), ("q", 2001, None)], "player_id string, season int, week int")
    stats = spark.createDataFrame([("p", 2020, 2), ("p", 2020, 2), ("00-0000000", 2020, 1)], "player_id string, season int, week int")
    day = dt.datetime(2020, 1, 1)
    reports = [("p", 2020, 1, "Out" if status is None else None, day), ("p", 2020, 1, status, day.replace(day=2)), ("p", 2020, 2, "Out", day), (None, 2020, 1, "Out", day)]
    injuries = spark.createDataFrame(reports, "gsis_id string, season int, week int, report_status string, date_modified timestamp_ntz")
    found = player_availability(rosters, stats, injuries)
    assert sorted(map(tuple, found.collect())) == [("p", 2020, 1, 1, 1 + out, out), ("q", 2001, 0, 0, 0, 0)]
