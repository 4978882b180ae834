"""Writing a whole source table and reading it back returns exactly its rows."""

from __future__ import annotations

import pytest
from sqlcheck import tables_dir

from seasonlake.operators.lake import read_dataset, write_partitions
from seasonlake.sources.registry import scan_seasons, table_registry


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("dataset", ["rosters", "weekly_stats", "depth_charts", "draft_picks", "injuries"])
def test_round_trip_is_exact(spark, tmp_path, scale, dataset):
    source = scan_seasons(spark, table_registry(tables_dir(scale))[dataset], None)
    root = str(tmp_path / "bronze")
    result = write_partitions(source, root, dataset)
    back = read_dataset(spark, root, dataset).select(*source.columns)
    assert result.n_rows == source.count() == back.count()
    assert source.exceptAll(back).count() == 0
    assert back.exceptAll(source).count() == 0
    assert back.dtypes == source.dtypes
