"""Folders whose whole content is replaced in one step.

New content is written beside the old into ``version-<n>``. An empty file
``_current-<n>`` then makes it count: it appears at once in any store, so every
reader finds the old content or the new, never both or half. What was replaced
is removed afterwards; a stop before or during that leaves files that nobody
reads.

Streams add folders named by stream and batch. A version that took some in has
an empty file for each stream that names the last one, so a stream that
repeats its last batch after a restart knows that its rows are there already.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from seasonlake.operators.fs import LakeFS

BATCH_FOLDER = "stream-{}-batch-{:012d}"
_BATCH = re.compile(r"stream-([0-9a-z]+)-batch-([0-9]+)")
_VERSION = re.compile(r"version-([0-9]+)")
_CURRENT = re.compile(r"_current-([0-9]+)")
_HELD = re.compile(r"_holds-([0-9a-z]+)-([0-9]+)")
#: Spark leaves this file in a folder that was written to the end.
COMPLETE = "_SUCCESS"


def _found(pattern: re.Pattern, names: Iterable[str]) -> list[tuple]:
    return [m.groups() for m in map(pattern.fullmatch, names) if m]


class VersionedFolder:
    """One folder of data files with versions; one writer at a time besides streams."""

    def __init__(self, spark: SparkSession, path: str, fs: LakeFS | None = None):
        self.fs = fs or LakeFS(spark)
        self.path = path

    def _current(self, names: list[str]) -> str | None:
        numbers = [int(n) for (n,) in _found(_CURRENT, names)]
        return f"version-{max(numbers)}" if numbers else None

    def held(self) -> dict[str, int]:
        """For each stream, the last batch whose rows the current version has."""
        current = self._current(self.fs.names(self.path))
        return {tag: int(n) for tag, n in _found(_HELD, self.fs.names(f"{self.path}/{current}"))} if current else {}

    def holds(self, tag: str, batch: int) -> bool:
        return batch <= self.held().get(tag, -1)

    def batches(self) -> dict[str, int]:
        """Folders that streams have written to the end since the current version, with their batches' numbers."""
        held = self.held()
        new = {name: int(n) for name in self.fs.names(self.path) for tag, n in _found(_BATCH, [name]) if int(n) > held.get(tag, -1)}
        return {name: n for name, n in new.items() if COMPLETE in self.fs.names(f"{self.path}/{name}")}

    def parts(self) -> list[str]:
        """The paths that hold the present content: the folder itself as long as it has no versions."""
        names = self.fs.names(self.path)
        if not _found(_VERSION, names):
            return [self.path] if names else []
        current = self._current(names)
        if current is None:  # the first version isn't whole yet
            return [f"{self.path}/{n}" for n in names if not _VERSION.fullmatch(n) and not n.startswith(("_", "."))]
        held = self.held()
        added = [n for n in names for tag, number in _found(_BATCH, [n]) if int(number) > held.get(tag, -1)]
        return [f"{self.path}/{n}" for n in [current, *added]]

    def _next(self) -> str:
        numbers = [int(n) for pattern in (_VERSION, _CURRENT) for (n,) in _found(pattern, self.fs.names(self.path))]
        return f"version-{max(numbers, default=0) + 1}"

    def _switch(self, version: str, batches: Iterable[str]) -> None:
        held = self.held()
        for tag, n in _found(_BATCH, batches):
            held[tag] = max(int(n), held.get(tag, -1))
        for tag, n in held.items():
            self.fs.touch(f"{self.path}/{version}/_holds-{tag}-{n}")
        self.fs.touch(f"{self.path}/_current-{version.removeprefix('version-')}")

    def replace(self, rows: DataFrame, batches: Iterable[str] = (), partition_by: str | None = None) -> None:
        """Make ``rows`` the content. ``batches`` names the stream folders they stand for; later ones stay."""
        version = self._next()
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(f"{self.path}/{version}")
        self._switch(version, batches)

    def adopt(self, folder: str) -> None:
        """Make a written folder the content, in place of all there is."""
        version, batches = self._next(), self.batches()
        self.fs.make_dir(self.path)
        self.fs.rename(folder, f"{self.path}/{version}")
        self._switch(version, batches)

    def remove_replaced(self) -> None:
        """Remove what the current version replaced, and versions that were never finished."""
        names = self.fs.names(self.path)
        current = self._current(names)
        if current is None:
            return
        mark, held = f"_current-{current.removeprefix('version-')}", self.held()
        for name in names:
            batch = _found(_BATCH, [name])
            if name not in (current, mark) and not (batch and int(batch[0][1]) > held.get(batch[0][0], -1)):
                self.fs.delete_dir(f"{self.path}/{name}")
