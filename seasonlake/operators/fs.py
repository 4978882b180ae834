"""Directory operations on the lake through Hadoop's FileSystem API.

Path-based Parquet tables have no delete API, so the purge lists season
folders and removes them here. Listing one dataset folder is one call that
returns one entry per season folder, however many files those hold; nothing
per file passes through the driver. Works for any Hadoop-supported scheme
(local, HDFS, object stores) through the session's Hadoop configuration.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# A season folder name: exactly "season=" and ASCII digits.
SEASON_DIR = re.compile(r"season=([0-9]+)")


class LakeFS:
    """Small set of folder operations; subclass to add auditing or to refuse deletes."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def qualify(self, path: str) -> str:
        """The fully qualified URI of ``path`` (scheme, authority, absolute path)."""
        fs, p = self._resolve(path)
        return str(fs.makeQualified(p).toString()).rstrip("/")

    def is_within(self, path: str, folder: str) -> bool:
        """Whether ``path`` is ``folder`` or lies below it."""
        inner, outer = self.qualify(path), self.qualify(folder)
        return inner == outer or inner.startswith(outer + "/")

    def exists(self, path: str) -> bool:
        fs, p = self._resolve(path)
        return bool(fs.exists(p))

    def child_dirs(self, path: str) -> list[str]:
        """Names of the folders directly under ``path``; empty when it does not exist."""
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]

    def names(self, path: str) -> list[str]:
        """Names of the files and folders directly under ``path``, hidden ones too; empty when it does not exist."""
        fs, p = self._resolve(path)
        return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []

    def touch(self, path: str) -> None:
        """Make an empty file, and the folders above it."""
        fs, p = self._resolve(path)
        fs.create(p, True).close()

    def make_dir(self, path: str) -> None:
        fs, p = self._resolve(path)
        fs.mkdirs(p)

    def rename(self, old: str, new: str) -> None:
        """Give a folder another name, which must be free."""
        fs, p = self._resolve(old)
        if not fs.rename(p, self._jvm.org.apache.hadoop.fs.Path(new)):
            raise OSError(f"{old} could not be renamed to {new}")

    def data_files(self, path: str) -> list[tuple[str, int]]:
        """Path and size of the visible data files below ``path``; those under hidden folders don't count."""
        fs, p = self._resolve(path)
        found, files = [], fs.listFiles(p, True)
        top = len(self.qualify(path)) + 1
        while files.hasNext():
            status = files.next()
            name = status.getPath().toString()
            if status.getLen() > 0 and not any(part.startswith(("_", ".")) for part in name[top:].split("/")):
                found.append((name, status.getLen()))
        return found

    def season_dirs(self, dataset_path: str) -> list[tuple[int, str]]:
        """``(season, folder name)`` of every ``season=<digits>`` folder of one dataset, by season.

        Different names can hold the same season (``season=2019`` and
        ``season=02019``); each is listed.
        """
        found = []
        for name in self.child_dirs(dataset_path):
            m = SEASON_DIR.fullmatch(name)
            if m:
                found.append((int(m.group(1)), name))
        return sorted(found)

    def first_data_file(self, path: str) -> str | None:
        """Any visible data file below ``path`` (searched recursively), or None."""
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return None
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            name = status.getPath().getName()
            if not name.startswith(("_", ".")) and status.getLen() > 0:
                return status.getPath().toString()
        return None

    def delete_dir(self, path: str) -> None:
        """Remove one folder and everything below it; a refused delete is an error, a missing folder isn't."""
        fs, p = self._resolve(path)
        if not fs.delete(p, True) and fs.exists(p):
            raise OSError(f"{path} could not be deleted")
