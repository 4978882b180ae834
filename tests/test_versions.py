"""Replacing and merging stored seasons, with stops at every step."""

from __future__ import annotations

import pytest
from test_lake import counts, frame

from seasonlake.operators.fs import LakeFS
from seasonlake.operators.lake import compact_dataset, read_dataset, replace_seasons, season_path, stored_file_counts, write_partitions
from seasonlake.operators.versions import VersionedFolder
from seasonlake.streaming.ingest import start_in_play_stream

OLD = [(season, f"old{i}", i) for season in (1999, 2000, 2001) for i in range(3)]
NEW = [(season, f"new{i}", i) for season in (1999, 2000, 2001) for i in range(2)]


class Stopping(LakeFS):
    """A file system on which the process dies at its n-th change."""

    def __init__(self, spark, changes: int):
        super().__init__(spark)
        self.left = changes

    def _change(self) -> None:
        self.left -= 1
        if self.left < 0:
            raise KeyboardInterrupt

    def touch(self, path):
        self._change()
        super().touch(path)

    def rename(self, old, new):
        self._change()
        super().rename(old, new)

    def delete_dir(self, path):
        self._change()
        super().delete_dir(path)


def stored(spark, root) -> dict[int, list[str]]:
    rows = read_dataset(spark, root, "a").collect()
    return {season: sorted(r[1] for r in rows if r.season == season) for season in sorted({r.season for r in rows})}


def test_a_stop_leaves_every_season_whole(spark, tmp_path):
    old, new = ([[name for s, name, _ in rows if s == season] for season in (1999, 2000, 2001)] for rows in (OLD, NEW))
    stopped, changes = True, 0
    while stopped:
        root = str(tmp_path / f"lake{changes}")
        write_partitions(frame(spark, OLD), root, "a")
        try:
            replace_seasons(spark, frame(spark, NEW), root, "a", Stopping(spark, changes))
            stopped = False
        except KeyboardInterrupt:
            found = list(stored(spark, root).values())
            replaced = sum(f == n for f, n in zip(found, new))
            assert found == new[:replaced] + old[replaced:]
            replace_seasons(spark, frame(spark, NEW), root, "a")
        assert list(stored(spark, root).values()) == new
        assert counts(spark, root, "a") == {1999: 2, 2000: 2, 2001: 2}
        assert spark.read.parquet(f"{root}/a").count() == 6  # other readers find no leftovers either
        changes += 3
    write_partitions(frame(spark, OLD[:3]), root, "a")
    assert counts(spark, root, "a") == {1999: 3, 2000: 2, 2001: 2}


@pytest.mark.parametrize("changed_since", [False, True])
def test_a_named_replacement_goes_on_where_it_stopped(spark, tmp_path, changed_since):
    root = str(tmp_path / "lake")
    write_partitions(frame(spark, OLD), root, "a")
    with pytest.raises(KeyboardInterrupt):  # 1999 is in place, 2000 is there but doesn't count yet
        replace_seasons(spark, frame(spark, NEW), root, "a", Stopping(spark, 5), run="fix-1")
    assert stored(spark, root) == {1999: ["new0", "new1"], 2000: ["old0", "old1", "old2"], 2001: ["old0", "old1", "old2"]}
    if changed_since:
        replace_seasons(spark, frame(spark, OLD[:3]), root, "a")
    first = VersionedFolder(spark, season_path(root, "a", 1999))
    before = first.parts()
    assert replace_seasons(spark, frame(spark, NEW), root, "a", run="fix-1") == [1999, 2000, 2001]
    assert (first.parts() != before) == changed_since
    assert stored(spark, root) == {season: ["new0", "new1"] for season in (1999, 2000, 2001)}
    assert spark.read.parquet(f"{root}/a").count() == 6  # what was replaced is gone, also where the first start left it


def feed(spark, folder, k, rows, columns="season int, name string, n int"):
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{folder}/{k}")


@pytest.mark.parametrize("lost_commit", [False, True])
def test_streams_go_on_after_their_files_were_merged(spark, tmp_path, lost_commit):
    files, root, checkpoint = str(tmp_path / "feed"), str(tmp_path / "lake"), str(tmp_path / "checkpoint")

    def stream():
        start_in_play_stream(spark, f"{files}/*", root, "a", 2026, checkpoint, max_files_per_trigger=1, schema=frame(spark, NEW).schema).awaitTermination()

    names = frame(spark, NEW).columns
    columns = f"{names[0]} int, {names[1]} string, {names[2]} int"
    for k in range(4):
        feed(spark, files, k, [(2026, f"x{k}", k), (2026, "same", 0), (2025, "other", 1)], columns)
    stream()
    write_partitions(frame(spark, OLD), root, "a")
    assert compact_dataset(spark, root, "a") == [2026]
    assert {r.season: r.n_files for r in stored_file_counts(spark, root, "a").collect()}[2026] == 1
    if lost_commit:  # the last batch was written, but the stream stopped before it took note
        last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
        last.rename(tmp_path / "lost")
        (last.parent / f".{last.name}.crc").rename(tmp_path / "lost.crc")
    feed(spark, files, 4, [(2026, "x4", 4)], columns)
    stream()
    want = sorted(["same"] * 4 + [f"x{k}" for k in range(5)])
    assert stored(spark, root)[2026] == want
    assert compact_dataset(spark, root, "a") == [2026]
    assert compact_dataset(spark, root, "a") == []
    assert stored(spark, root)[2026] == want


def test_merging_keeps_rows_and_adds_missing_columns(spark, tmp_path):
    root = str(tmp_path / "lake")
    season = season_path(root, "a", 2020)
    for k in range(5):
        rows = spark.createDataFrame([(k, float("nan") if k else None)] * 2, "n int, late double")
        (rows if k > 2 else rows.drop("late")).coalesce(1).write.parquet(f"{season}/stream-abc-batch-{k:012d}")
    spark.createDataFrame([(9,)], "n long").write.parquet(f"{season}/stream-abc-batch-{5:012d}/_temporary/0")  # cut off
    before = sorted(map(repr, read_dataset(spark, root, "a").collect()))
    assert compact_dataset(spark, root, "a") == [2020]
    assert sorted(map(repr, read_dataset(spark, root, "a").collect())) == before and len(before) == 10
    assert VersionedFolder(spark, season).held() == {"abc": 4}
    assert compact_dataset(spark, root, "a", target_bytes=1) == []
    assert compact_dataset(spark, root, "missing") == []
