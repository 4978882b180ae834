"""Streaming jobs: stop, restart and replay never lose or double rows."""

from __future__ import annotations

import os
import shutil


from seasonlake.operators.lake import read_dataset
from seasonlake.operators.ledger import LEDGER_SCHEMA, Ledger
from seasonlake.operators.state_table import read_run_state
from seasonlake.plans.handover import hand_over_season, stored_row_counts
from seasonlake.streaming.ingest import start_in_play_stream, start_run_state_stream


def _feed(spark, folder, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, "season int, name string").coalesce(1).write.parquet(f"{folder}/part{i}")


def test_in_play_stream_survives_restarts_and_replays(spark, tmp_path):
    feed, root, ckpt = str(tmp_path / "feed"), str(tmp_path / "lake"), str(tmp_path / "ckpt")
    parts = [[(2026, "a"), (2026, "a"), (2025, "old")], [(2026, "b")], [(2024, "x")], [(2026, "c"), (2026, None)]]
    _feed(spark, feed, parts[:2])
    q = start_in_play_stream(spark, feed + "/*", root, "inj", 2026, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    # A stop after the last batch was written but before it was committed: it is replayed.
    last = max(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    os.remove(os.path.join(ckpt, "commits", str(last)))
    os.remove(os.path.join(ckpt, "commits", f".{last}.crc"))
    _feed(spark, feed + "2", parts[2:])
    for _ in range(2):
        q = start_in_play_stream(spark, feed + "/*", root, "inj", 2026, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    got = sorted((r.season, r.name) for r in read_dataset(spark, root, "inj").collect())
    assert got == [(2026, "a"), (2026, "a"), (2026, "b")]
    # Files arriving later in a second folder of the feed are picked up by a new source path.
    q = start_in_play_stream(spark, feed + "2/*", root, "inj", 2026, str(tmp_path / "ckpt2"))
    q.awaitTermination()
    got = sorted((r.season, r.name or "") for r in read_dataset(spark, root, "inj").collect())
    assert got == [(2026, ""), (2026, "a"), (2026, "a"), (2026, "b"), (2026, "c")]
    assert sorted(os.listdir(root + "/inj")) == ["season=2026"]


def test_run_state_stream(spark, tmp_path):
    feed, state, ckpt = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    rows = [
        (1, "a", "put", "running", "m", [], [], [2001], 100, 100),
        (3, "a", "update", "success", "done", [], [], None, None, 100),
        (2, "b", "update", "failed", "early", [], ["e"], None, None, 90),
        (4, "b", "put", "running", "m", [], [], [1999], 80, 80),
    ]
    for i, r in enumerate(rows):
        spark.createDataFrame([r], LEDGER_SCHEMA).coalesce(1).write.parquet(f"{feed}/b{i}")
    for _ in range(2):
        q = start_run_state_stream(spark, feed + "/*", state, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    want = {"a": ("success", [2001], 100, 100), "b": ("failed", [1999], 80, 90)}
    got = {r.job_id: (r.status, r.seasons, r.created_at, r.updated_at) for r in read_run_state(spark, state).collect()}
    assert got == want


def test_backfill_takes_over_a_season_in_play(spark, tmp_path):
    feed, root, ckpt = str(tmp_path / "feed"), str(tmp_path / "lake"), str(tmp_path / "ckpt")
    ledger = Ledger(spark, str(tmp_path / "ledger"))

    def deliver(*rows):
        spark.createDataFrame(rows, "season int, name string").coalesce(1).write.mode("append").parquet(feed)

    def stream():
        start_in_play_stream(spark, feed, root, "inj", 2026, ckpt, max_files_per_trigger=1).awaitTermination()

    deliver((2026, "a"), (2026, "a"), (2025, "old"))
    stream()
    last = os.path.join(ckpt, "commits", "0")
    os.remove(last)  # a stop before the batch was committed: it is repeated after the backfill
    os.remove(os.path.join(ckpt, "commits", ".0.crc"))
    deliver((2026, "b"), (2026, None))
    assert hand_over_season(spark, {"inj": feed}, root, 2026, ledger).status == "success"
    deliver((2026, "b"), (2027, "new"))
    stream()
    stream()
    got = sorted((r.season, r.name or "") for r in read_dataset(spark, root, "inj").collect())
    assert got == [(2026, ""), (2026, "a"), (2026, "a"), (2026, "b"), (2026, "b")]
    assert [tuple(r) for r in stored_row_counts(spark, root, ["inj"]).collect()] == [("inj", 2026, 5, 3)]
    assert [r.op for r in ledger.events().orderBy("event_id").collect()] == ["put", "update"]
