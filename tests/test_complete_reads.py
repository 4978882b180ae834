"""Reads and checks that must not lose anything, on small rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from seasonlake.jobs import ingest, ledger
from seasonlake.operators.fs import LakeFS
from seasonlake.operators.lake import compact_dataset, read_dataset


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    for table in ("job_events", "injuries"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert ledger.run_state_stream_report(spark, str(tmp_path)).count() == ledger.run_state_report(spark, data_dir).count()
    assert ingest.midseason_injuries_stream(spark, str(tmp_path)).count() == ingest.midseason_injuries_stream(spark, data_dir).count()


def test_column_that_appears_during_a_season_is_read(spark, tmp_path):
    season = f"{tmp_path}/injuries/season=2026"
    spark.createDataFrame([("a",)], "team string").write.parquet(f"{season}/stream-0")
    spark.createDataFrame([("b", 1)], "team string, late int").write.parquet(f"{season}/stream-1")
    rows = read_dataset(spark, str(tmp_path), "injuries").select("team", "late").collect()
    assert sorted(map(tuple, rows)) == [("a", None), ("b", 1)]


@pytest.mark.parametrize("kinds", [("bigint", "double"), ("float", "bigint"), ("int", "double"), ("smallint", "float"), ("bigint", "int")])
def test_number_types_that_differ_between_seasons(spark, tmp_path, kinds):
    """Across seasons and, once a season's files are merged, within one."""
    for k, kind in enumerate(kinds):
        rows = spark.createDataFrame([(k + 3,), (None,)], "yards int").select(F.col("yards").cast(kind), F.lit("x").alias(f"only_{k}"))
        rows.write.parquet(f"{tmp_path}/injuries/season={2020 + k}")
        rows.write.parquet(f"{tmp_path}/injuries/season=2026/stream-a-batch-{k:012d}")
    expected = sorted([(2020, 3, "x"), (2020, None, "x"), (2021, 4, None), (2021, None, None), *[(2026, n, o) for n, o in ((3, "x"), (None, "x"), (4, None), (None, None))]], key=str)

    def stored():
        return sorted(map(tuple, read_dataset(spark, str(tmp_path), "injuries").select("season", "yards", "only_0").collect()), key=lambda r: str((r[0], r[1] and int(r[1]), r[2])))

    assert stored() == expected
    assert 2026 in compact_dataset(spark, str(tmp_path), "injuries")
    assert stored() == expected


def test_refused_delete_is_an_error(spark, tmp_path):
    class Refusing:
        """Stands for a store that doesn't let go of a folder."""

        delete = staticmethod(lambda *_: False)
        exists = staticmethod(lambda _: True)

    fs = LakeFS(spark)
    fs.delete_dir(os.path.join(tmp_path, "missing"))
    fs._resolve = lambda path: (Refusing, path)
    with pytest.raises(OSError):
        fs.delete_dir("season=2001")
