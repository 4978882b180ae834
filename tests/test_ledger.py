"""Ledger fold, lookups and the stored state table on small hand-made event lists."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from seasonlake.operators.ledger import (
    LEDGER_SCHEMA,
    Ledger,
    get_run,
    latest_run,
    ledger_anomalies,
    run_errors,
    run_state,
)
from seasonlake.operators.state_table import merge_run_state, read_run_state

# Made-up ledger events covering the irregular histories a ledger can hold.
EVENTS = [
    (1, "a", "put", "running", "m", [], [], [2001, 2000], 100, 100),
    (2, "a", "update", "success", "done", ["bronze/x/season=2001"], [], None, None, 160),
    (3, "b", "put", "running", "m", [], [], [1999], 200, 200),
    (4, "c", "update", "failed", "late", [], ["purge x: e"], None, None, 300),
    (5, "d", "put", "running", "m", [], [], [1998], 400, 400),
    (6, "d", "update", "success", "same second", [], [], None, None, 400),
    (7, "e", "put", "running", "first", [], [], [1997], 500, 500),
    (8, "e", "put", "running", "again", [], [], [1996], 501, 501),
    (9, "f", "update", "failed", "before put", [], ["x season=1: y", "weird"], None, None, 650),
    (10, "f", "put", "running", "m", [], [], [1995], 600, 600),
    (11, "g", "put", "running", "m", [], [], [1994], 600, 600),
]


def events(spark, rows=EVENTS):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def states(df):
    return {r.job_id: (r.status, r.message, r.seasons, r.created_at, r.updated_at) for r in df.collect()}


EXPECTED = {
    "a": ("success", "done", [2001, 2000], 100, 160),
    "b": ("running", "m", [1999], 200, 200),
    "c": ("failed", "late", None, None, 300),
    "d": ("success", "same second", [1998], 400, 400),
    "e": ("running", "again", [1997], 500, 501),
    "f": ("failed", "before put", [1995], 600, 650),
    "g": ("running", "m", [1994], 600, 600),
}


def test_run_state_fold(spark):
    assert states(run_state(events(spark))) == EXPECTED
    shuffled = random.Random(7).sample(EVENTS, len(EVENTS))
    assert states(run_state(events(spark, shuffled))) == EXPECTED


def test_get_and_latest(spark):
    assert states(get_run(events(spark), "b")) == {"b": EXPECTED["b"]}
    assert get_run(events(spark), "B").count() == 0
    assert get_run(events(spark), " b").count() == 0
    assert [r.job_id for r in latest_run(events(spark)).collect()] == ["g"]
    assert latest_run(events(spark, [e for e in EVENTS if e[2] == "update"])).count() == 0


def test_anomalies(spark):
    got = {r.job_id: tuple(r)[1:] for r in ledger_anomalies(events(spark)).collect()}
    assert got == {
        "b": (False, True, False, False, False),
        "c": (True, False, False, False, False),
        "d": (False, False, False, False, True),
        "e": (False, True, True, False, False),
        "f": (False, False, False, True, False),
        "g": (False, True, False, False, False),
    }


def test_run_errors(spark):
    rows = [
        (1, "r", "update", "failed", "m", [], [
            "purge rosters: AccessDenied: no",
            "weekly_stats season=2019: Conn\nreset",
            "unknown season=2019: x",
            "boom",
        ], None, None, 10),
    ]
    got = [tuple(r) for r in run_errors(events(spark, rows)).orderBy("position").collect()]
    assert got == [
        ("r", 1, "purge", "rosters", None, "AccessDenied: no"),
        ("r", 2, "load", "weekly_stats", 2019, "Conn\nreset"),
        ("r", 3, "crash", None, None, "unknown season=2019: x"),
        ("r", 4, "crash", None, None, "boom"),
    ]


BULK = "job_id string, op string, status string, message string, written array<string>, errors array<string>, seasons array<int>, created_at long, updated_at long"


def test_ledger_appends_only(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"), clock=lambda: 42)
    ledger.append(events(spark))
    before = sorted(tuple(r) for r in ledger.events().collect())
    ledger.record_start("z", [2000, 2001])
    ledger.record_finish("z", "success", "ok", ["w"], [])
    after = sorted(tuple(r) for r in ledger.events().collect())
    assert [r for r in after if r[1] != "z"] == before
    new = [r for r in after if r[1] == "z"]
    assert [(r[2], r[4]) for r in new] == [("put", "Bronze backfill running for 2 season(s)."), ("update", "ok")]
    assert max(r[0] for r in before) < new[0][0] < new[1][0]


def test_writers_share_a_ledger(spark, tmp_path):
    """Several writers append at once, single events and many together; nothing is lost and each one's ids grow."""
    path = str(tmp_path / "ledger")

    def write(writer: int) -> None:
        ledger = Ledger(spark, path, clock=lambda: 7)
        for k in range(3):
            ledger.record_start(f"{writer}-single-{k}", [2000 + k])
            rows = [(None, f"{writer}-bulk-{k}-{i:03}", "update", "success", "ok", [], [], None, None, i) for i in range(50)]
            ledger.add(spark.createDataFrame(rows, "event_id long, " + BULK).repartition(7), ["job_id"])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    found = Ledger(spark, path).events().orderBy("event_id").collect()
    assert len({r.event_id for r in found}) == len(found) == 4 * 3 * 51
    for writer in range(4):
        mine = [r.job_id for r in found if r.job_id.startswith(f"{writer}-")]
        assert mine == [job for k in range(3) for job in (f"{writer}-single-{k}", *(f"{writer}-bulk-{k}-{i:03}" for i in range(50)))]


def test_no_two_writers_get_the_same_ids(spark, tmp_path):
    """A writer that finds another one's file for its block leaves the block unused."""
    log = Ledger(spark, str(tmp_path / "ledger")).log
    names, touch = log.fs.names, log.fs.touch

    def contested(path: str) -> None:
        touch(path)
        if len(names(path.rsplit("/", 1)[0])) < 3:
            touch(path.rsplit("-", 1)[0] + "-another")

    log.fs.touch = contested
    first = log.take_ids(5)
    claimed = {int(name.split("-")[0]) for name in names(f"{log.path}/_ids") if name.endswith("another")}
    assert claimed and first // (1 << 32) not in claimed
    assert log.take_ids(1) == first + 5


def test_merge_matches_full_fold_for_any_cut(spark, tmp_path):
    rng = random.Random(3)
    for trial in range(2):
        path = str(tmp_path / f"state{trial}")
        cuts = sorted(rng.sample(range(1, len(EVENTS)), 3))
        bounds = [0, *cuts, len(EVENTS)]
        for lo, hi in zip(bounds, bounds[1:]):
            batch = events(spark, EVENTS[lo:hi])
            merge_run_state(spark, path, batch)
            merge_run_state(spark, path, batch)
        assert states(read_run_state(spark, path)) == EXPECTED


def test_lookup_pushes_the_id_down(spark, tmp_path):
    from seasonlake.operators.state_table import lookup_run

    path = str(tmp_path / "state")
    merge_run_state(spark, path, events(spark))
    for job in EXPECTED:
        assert states(lookup_run(spark, path, job)) == {job: EXPECTED[job]}
    assert lookup_run(spark, path, "missing").count() == 0
    df = lookup_run(spark, path, "a")
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(job_id,a)" in plan
