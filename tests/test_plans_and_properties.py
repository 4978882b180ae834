"""Plan shape of the reports, and properties of backfills over random requests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonlake.jobs import lake, ledger
from seasonlake.operators.lake import read_dataset, write_partitions
from seasonlake.plans.backfill import run_backfill
from seasonlake.sources.registry import Source

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


ROWS = [(s, f"p{i}", i) for s in (1996, 1997, 1999, 2000, 2003) for i in range(s % 4)]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1994, 2001), min_size=1, max_size=6))
def test_backfill_properties(spark, tmp_path_factory, seasons):
    root = str(tmp_path_factory.mktemp("lake"))
    df = spark.createDataFrame(ROWS, "season int, name string, n int")
    src = {"a": Source("a", lambda s, wanted=None: df if wanted is None else df.where(F.col("season").isin(list(wanted))))}
    first = run_backfill(spark, src, seasons, root, 2002)
    stored = sorted(tuple(r) for r in read_dataset(spark, root, "a").collect())
    second = run_backfill(spark, src, seasons, root, 2002)
    assert sorted(tuple(r) for r in read_dataset(spark, root, "a").collect()) == stored
    assert first.outcomes == second.outcomes
    unique = list(dict.fromkeys(seasons))
    assert len([o for o in first.outcomes if o.phase == "load"]) == len(unique)
    expected = sorted(r for r in ROWS if r[0] in unique)
    assert stored == sorted((s, name, n) for s, name, n in expected)


SEEDS = [(s, "seed", 0) for s in (1990, 1996, 2001, 2002, 2005)]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.sampled_from([1990, 1996, 2001, 2002, 2005]), max_size=5),
    st.lists(st.integers(1994, 2001), min_size=1, max_size=5),
)
def test_stored_seasons_after_a_reset(spark, tmp_path_factory, seeded, seasons):
    from seasonlake.operators.lake import stored_seasons

    root = str(tmp_path_factory.mktemp("lake"))
    if seeded:
        write_partitions(spark.createDataFrame([r for r in SEEDS if r[0] in seeded], "season int, name string, n int"), root, "a")
    df = spark.createDataFrame(ROWS, "season int, name string, n int")
    src = {"a": Source("a", lambda s, wanted=None: df if wanted is None else df.where(F.col("season").isin(list(wanted))))}
    result = run_backfill(spark, src, seasons, root, 2002)
    with_rows = {r[0] for r in ROWS}
    assert set(stored_seasons(spark, root, "a")) == {s for s in seasons if s in with_rows} | {s for s in seeded if s >= 2002}
    kinds = [o.outcome for o in result.outcomes if o.phase == "load"]
    assert len(kinds) == len(set(seasons)) and set(kinds) <= {"written", "skipped"}
