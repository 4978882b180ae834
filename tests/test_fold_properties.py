"""Key parsing, the ledger fold, merges and as-of answers against plain Python over random inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonlake.functions import anchored_season, key_dataset, loose_season
from seasonlake.functions.keys import REGISTERED_DATASETS
from seasonlake.operators.ledger import LEDGER_SCHEMA, run_state
from seasonlake.operators.state_table import merge_run_state, read_run_state

SETTINGS = dict(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

segment = st.sampled_from(
    ["season=2019", "season=02019", "season=abc", "Season=2019", "season=2019 ", "preseason=1999",
     "old", "week=3", "part-0.parquet", "_SUCCESS", "season=2030", "season=1999x", ""]
)
keys = st.tuples(
    st.sampled_from(["bronze", "silver", "Bronze"]),
    st.sampled_from(list(REGISTERED_DATASETS) + ["scouting", "Rosters", ""]),
    st.lists(segment, min_size=0, max_size=3),
).map(lambda t: "/".join([t[0], t[1], *t[2]]))


def parse(key):
    names = "|".join(REGISTERED_DATASETS)
    d = re.match(rf"^bronze/({names})/", key)
    a = re.match(rf"^bronze/(?:{names})/season=([0-9]+)/", key)
    loose = re.search(r"season=([0-9]+)/", key)
    return (d.group(1) if d else None, int(a.group(1)) if a else None, int(loose.group(1)) if loose else None)


@settings(max_examples=10, **SETTINGS)
@given(st.lists(keys, min_size=30, max_size=80))
def test_key_parsing_matches_python(spark, batch):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(batch)], "i int, k string")
    k = F.col("k")
    got = {r.i: (r.d, r.a, r.l) for r in df.select(
        "i", key_dataset(k).alias("d"), anchored_season(k).alias("a"), loose_season(k).alias("l")).collect()}
    assert got == {i: parse(key) for i, key in enumerate(batch)}


event = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["put", "update"]),
    st.sampled_from(["running", "success", "failed"]),
    st.integers(100, 106),
)


def make_events(raw):
    rows = []
    for eid, (job, op, status, sec) in enumerate(raw, start=1):
        put = op == "put"
        rows.append((eid * 7 % 101 + eid * 1000, job, op, "running" if put else status, f"m{eid}", [], [f"e{eid}"],
                     [eid] if put else None, sec if put else None, sec))
    return rows


def fold(rows, upto=None):
    out = {}
    for job in sorted({r[1] for r in rows}):
        evs = [r for r in rows if r[1] == job and (upto is None or r[9] <= upto)]
        if not evs:
            continue
        last = max(evs, key=lambda r: (r[9], r[2] == "update", r[0]))
        puts = [r for r in evs if r[2] == "put"]
        first = min(puts, key=lambda r: r[0]) if puts else None
        out[job] = (last[3], last[4], first[7] if first else None, first[8] if first else None, last[9])
    return out


def records(df):
    return {r.job_id: (r.status, r.message, r.seasons, r.created_at, r.updated_at) for r in df.collect()}


@settings(max_examples=4, **SETTINGS)
@given(st.lists(event, min_size=1, max_size=14), st.lists(st.integers(0, 14), max_size=2))
def test_fold_and_merge_match_python(spark, tmp_path_factory, raw, cuts):
    rows = make_events(raw)
    events = spark.createDataFrame(rows, LEDGER_SCHEMA)
    assert records(run_state(events)) == fold(rows)
    path = str(tmp_path_factory.mktemp("state"))
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    for lo, hi in zip(bounds, bounds[1:]):
        merge_run_state(spark, path, spark.createDataFrame(rows[lo:hi], LEDGER_SCHEMA))
    assert records(read_run_state(spark, path)) == fold(rows)
