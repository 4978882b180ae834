"""Season-partitioned Parquet datasets: write, replace, read back and purge.

Layout: ``{root}/{dataset}/season={N}/part-*.parquet``. The season lives in
the folder name and Spark restores it as an ``int`` column on read.

Writes use dynamic partition overwrite, so each season present in the input
is replaced whole and every other season is left alone; running the same
write twice gives the same lake. A season with no rows creates no folder.
Rows are rebalanced by season before the write: adaptive execution splits a
large season into several tasks and merges small ones, so files stay near
the advisory size instead of one file per input split and season (without
adaptive execution, a deterministic salt spreads each season instead). Per-season
row counts are taken while writing (``observe``), never by reading back.
"""

from __future__ import annotations

import logging
import math
import os
import re
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlake.operators.fs import LakeFS
from seasonlake.operators.versions import VersionedFolder
from seasonlake.sources.registry import SEASON

log = logging.getLogger(__name__)

_INT_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def dataset_path(root: str, dataset: str) -> str:
    if not dataset or "/" in dataset or dataset in (".", "..") or dataset.startswith(("_", ".")):
        raise ValueError(f"dataset name {dataset!r} cannot be a lake folder")
    return f"{root.rstrip('/')}/{dataset}"


def season_path(root: str, dataset: str, season: int) -> str:
    return f"{dataset_path(root, dataset)}/season={int(season)}"


@dataclass
class WriteResult:
    """Rows written in total, per season when seasons were named, and rows refused for a null season."""

    n_rows: int
    per_season: dict[int, int] = field(default_factory=dict)
    refused: int = 0


SALT_BUCKETS = 16
#: Marks a version that was made by merging files.
MERGED = "_merged"


def _spread_by_season(df: DataFrame, salt_buckets: int) -> DataFrame:
    """Group rows by season for the write without putting a large season in one task.

    With adaptive execution on, a rebalance by season lets Spark split large
    seasons and merge small ones at run time. Without it, rows are spread over
    ``salt_buckets`` partitions per season by a hash of their values, which is
    the same on every retry.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", SEASON)
    hashable = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in hashable]), F.lit(salt_buckets))
    return df.repartition(F.col(SEASON), salt)


def write_partitions(
    df: DataFrame,
    root: str,
    dataset: str,
    seasons: Sequence[int] | None = None,
    rebalance: bool = True,
    salt_buckets: int = SALT_BUCKETS,
) -> WriteResult:
    """Store ``df`` unchanged under ``{root}/{dataset}``, one folder per season present.

    Each season present replaces that season's folder whole; other seasons are
    untouched. Rows with a null season are refused (not stored). When
    ``seasons`` is given only those seasons are written and their row counts
    are returned; these counts are observed during the write itself.
    """
    path = dataset_path(root, dataset)
    season = F.col(SEASON)
    out = df
    wanted = list(dict.fromkeys(seasons)) if seasons is not None else []
    if seasons is not None:
        out = out.where(season.isin(wanted))
    if rebalance:
        out = _spread_by_season(out, salt_buckets)
    obs = Observation(f"write-{dataset}-{uuid.uuid4().hex}")
    metrics = [F.count(season).alias("n_rows"), F.count_if(season.isNull()).alias("refused")]
    metrics += [F.count_if(season == s).alias(f"season_{i}") for i, s in enumerate(wanted)]
    # Counted in the same pass as the write; the null filter stays above the metrics.
    out = out.observe(obs, *metrics).where(season.isNotNull())
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SEASON)
        .parquet(path)
    )
    got = obs.get
    per_season = {s: int(got.get(f"season_{i}", 0) or 0) for i, s in enumerate(wanted)}
    result = WriteResult(int(got.get("n_rows", 0) or 0), per_season, int(got.get("refused", 0) or 0))
    if result.refused:
        log.warning("refused %s rows without a season for %s", f"{result.refused:,}", path)
    log.info("wrote %s rows to %s", f"{result.n_rows:,}", path)
    return result


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if type(a) in _INT_WIDTH and type(b) in _INT_WIDTH:
        return a if _INT_WIDTH[type(a)] >= _INT_WIDTH[type(b)] else b
    if {type(a), type(b)} <= {T.FloatType, T.DoubleType} | set(_INT_WIDTH):
        return T.DoubleType()
    raise TypeError(f"column types {a.simpleString()} and {b.simpleString()} cannot be reconciled")


def _season_parts(spark: SparkSession, path: str, fs: LakeFS) -> dict[str, list[str]]:
    """For each season folder of a dataset, the paths with its present content."""
    names = [name for _, name in fs.season_dirs(path)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return dict(zip(names, pool.map(lambda name: VersionedFolder(spark, f"{path}/{name}", fs).parts(), names)))


def _written_schemas(spark: SparkSession, parts: Sequence[str], fs: LakeFS) -> dict[str, T.StructType]:
    """The schema of every folder with data under ``parts``.

    Files written together share a schema, so one footer of each folder is
    enough: a folder's own files are one write, every folder inside it another.
    """
    folders = [f for part in parts for f in (part, *(f"{part}/{d}" for d in sorted(fs.child_dirs(part)) if not d.startswith(("_", "."))))]

    def written_schema(folder: str) -> T.StructType | None:
        sample = fs.first_data_file(folder)
        return None if sample is None else spark.read.parquet(sample).schema

    with ThreadPoolExecutor(max_workers=8) as pool:
        return {folder: schema for folder, schema in zip(folders, pool.map(written_schema, folders)) if schema is not None}


def _common_fields(schemas: Iterable[T.StructType]) -> list[T.StructField]:
    """All columns in order of appearance, of the widest type each has."""
    fields: dict[str, T.DataType] = {}
    for schema in schemas:
        for f in schema.fields:
            fields[f.name] = _wider(fields[f.name], f.dataType) if f.name in fields else f.dataType
    return [T.StructField(n, t, True) for n, t in fields.items() if n != SEASON]


def _read_as(
    spark: SparkSession, parts: Sequence[str], schema: T.StructType, written: dict[str, T.StructType], fs: LakeFS, base: str | None = None
) -> DataFrame:
    """All rows under ``parts`` with the columns of ``schema``.

    Parquet files can be read with any wider type, except that bigint can't be
    read as double. Files where that is asked for are read as they are, then cast.
    """
    reader = spark.read if base is None else spark.read.option("basePath", base)
    doubles = {f.name for f in schema.fields if f.dataType == T.DoubleType()}
    whole = {fs.qualify(folder): frozenset(f.name for f in found if f.name in doubles and f.dataType == T.LongType()) for folder, found in written.items()}
    if not any(whole.values()):
        return reader.schema(schema).parquet(*parts)
    alike: dict[frozenset[str], list[str]] = {}
    for file, _ in _stored_files(parts, fs):
        folder = file.rpartition("/")[0]
        while folder not in whole:
            folder = folder.rpartition("/")[0]
        alike.setdefault(whole[folder], []).append(file)

    def cast(longs: frozenset[str], files: list[str]) -> DataFrame:
        stored = T.StructType([T.StructField(f.name, T.LongType() if f.name in longs else f.dataType, True) for f in schema.fields])
        return reader.schema(stored).parquet(*files).select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))

    return reduce(DataFrame.unionAll, (cast(longs, files) for longs, files in alike.items()))


def dataset_schema(spark: SparkSession, root: str, dataset: str, fs: LakeFS | None = None) -> T.StructType:
    """Union of the column sets of all stored seasons, number columns widened.

    Columns keep the order in which they first appear, seasons taken in
    ascending order; ``season`` comes first.
    """
    fs = fs or LakeFS(spark)
    parts = [p for found in _season_parts(spark, dataset_path(root, dataset), fs).values() for p in found]
    return _with_season(_written_schemas(spark, parts, fs))


def _with_season(written: dict[str, T.StructType]) -> T.StructType:
    return T.StructType([T.StructField(SEASON, T.IntegerType(), True), *_common_fields(written.values())])


def _read_stored(spark: SparkSession, path: str, schema: T.StructType | str, fs: LakeFS) -> DataFrame:
    """The present rows of all seasons; replaced or unfinished content is left out."""
    parts = _season_parts(spark, path, fs)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*_paths(path, parts))


def _paths(path: str, parts: dict[str, list[str]]) -> list[str]:
    """What to read for all seasons: the dataset's folder where every season folder counts whole."""
    whole = all(found == [f"{path}/{name}"] for name, found in parts.items())
    return [path] if whole else [p for found in parts.values() for p in found]


def read_dataset(
    spark: SparkSession,
    root: str,
    dataset: str,
    schema: T.StructType | None = None,
    fs: LakeFS | None = None,
) -> DataFrame:
    """Every stored row of a dataset as one table, whatever column set each season was written with.

    A column missing from a season's files reads as null for its rows; integer
    columns of different widths read as the widest, and as double where another
    season has fractions. Without stored seasons the result is empty, with
    ``schema`` when given.
    """
    fs = fs or LakeFS(spark)
    path = dataset_path(root, dataset)
    found = _season_parts(spark, path, fs)
    parts = [p for season in found.values() for p in season]
    written = _written_schemas(spark, parts, fs)
    merged = schema or _with_season(written)
    data_cols = [f.name for f in merged.fields if f.name != SEASON]
    if not parts:
        return spark.createDataFrame([], merged).select(SEASON, *data_cols)
    return _read_as(spark, _paths(path, found), merged, written, fs, path).select(SEASON, *data_cols)


def stored_seasons(spark: SparkSession, root: str, dataset: str, fs: LakeFS | None = None) -> list[int]:
    fs = fs or LakeFS(spark)
    return sorted({season for season, _ in fs.season_dirs(dataset_path(root, dataset))})


def stored_counts(spark: SparkSession, root: str, dataset: str, fs: LakeFS | None = None) -> DataFrame:
    """``season, n_rows`` per stored season, read back (only the season column is scanned)."""
    fs = fs or LakeFS(spark)
    # Only the season column is asked for, and it comes from folder names: no data column is read.
    stored = _read_stored(spark, dataset_path(root, dataset), "season int", fs)
    return stored.groupBy(SEASON).agg(F.count(F.lit(1)).alias("n_rows"))


def _put_in_place_by(spark: SparkSession, path: str, mark: str, fs: LakeFS) -> list[int]:
    """The seasons whose present version has the run's mark."""
    parts = _season_parts(spark, path, fs)
    return [season for season, name in fs.season_dirs(path) if parts[name] and fs.exists(f"{parts[name][0]}/{mark}")]


def replace_seasons(spark: SparkSession, rows: DataFrame, root: str, dataset: str, fs: LakeFS | None = None, run: str | None = None) -> list[int]:
    """Replace every season in ``rows`` in one step each, in ascending order; returns them.

    All seasons are written to a hidden folder first. A stop at any moment
    leaves each season whole, the old one or the new one, and running the same
    replacement again finishes it. Rows without a season are left out.

    ``run`` names the replacement. If it is started again under that name, with
    the same rows, only seasons that it hasn't put in place yet, or that were
    replaced by something else since, are written.
    """
    if run is not None and not re.fullmatch(r"[\w.-]+", run):
        raise ValueError(f"run name {run!r} cannot be part of a file name")
    fs = fs or LakeFS(spark)
    path = dataset_path(root, dataset)
    hidden, mark = f"{path}/_new-{uuid.uuid4().hex}", f"_run-{run}"
    done = _put_in_place_by(spark, path, mark, fs) if run else []
    missing = rows.where(F.col(SEASON).isNotNull() & ~F.col(SEASON).isin(done))
    _spread_by_season(missing, SALT_BUCKETS).write.partitionBy(SEASON).parquet(hidden)
    written = [season for season, _ in fs.season_dirs(hidden)]
    for season in written:
        if run:
            fs.touch(f"{hidden}/season={season}/{mark}")
        VersionedFolder(spark, season_path(root, dataset, season), fs).adopt(f"{hidden}/season={season}")
    seasons = sorted([*done, *written])
    for season in seasons:
        VersionedFolder(spark, season_path(root, dataset, season), fs).remove_replaced()
    fs.delete_dir(hidden)
    return seasons


def _loaded_files_path(root: str, dataset: str, season: int) -> str:
    return f"{dataset_path(root, dataset)}/_loaded-{int(season)}"


def note_loaded_files(rows: DataFrame, root: str, dataset: str, season: int) -> None:
    """Note the files behind ``rows`` as loaded, so that the season's streams pass over them."""
    rows.select(F.col("_metadata.file_path").alias("file")).distinct().write.mode("append").parquet(_loaded_files_path(root, dataset, season))


def not_loaded(rows: DataFrame, file: str, root: str, dataset: str, season: int) -> DataFrame:
    """The rows whose file, named in the column ``file``, isn't noted as loaded."""
    spark, path = rows.sparkSession, _loaded_files_path(root, dataset, season)
    if not LakeFS(spark).exists(path):
        return rows
    loaded = spark.read.schema("file string").parquet(path)
    return rows.join(loaded, rows[file] == loaded["file"], "left_anti")


def _stored_files(parts: Sequence[str], fs: LakeFS) -> list[tuple[str, int]]:
    return [f for part in parts for f in fs.data_files(part)]


def compact_dataset(spark: SparkSession, root: str, dataset: str, target_bytes: int = 128 << 20, fs: LakeFS | None = None) -> list[int]:
    """Merge the small files of every season into as few as ``target_bytes`` allows; returns the seasons changed.

    Rows stay as they are; where some files lack a column, their rows get nulls.
    Batches that a stream hasn't finished are left for it to write again, and it
    won't repeat those that were merged. Seasons without new files since they
    were last merged are left alone.
    """
    fs = fs or LakeFS(spark)
    path = dataset_path(root, dataset)

    def compact(name: str) -> bool:
        folder = VersionedFolder(spark, f"{path}/{name}", fs)
        streams = [p for p in fs.child_dirs(folder.path) if p.startswith("stream-")]
        batches = folder.batches()
        unfinished = {f"{folder.path}/{p}" for p in streams if p not in batches}
        parts = folder.parts()
        if parts == [folder.path] and streams:
            parts = [f"{folder.path}/{n}" for n in fs.names(folder.path) if not n.startswith(("_", "."))]
        parts = [p for p in parts if p not in unfinished]
        files = _stored_files(parts, fs)
        wanted = math.ceil(sum(size for _, size in files) / target_bytes)
        if len(files) <= wanted or (len(parts) == 1 and "version-" in parts[0] and fs.exists(f"{parts[0]}/{MERGED}")):
            return False
        written = _written_schemas(spark, parts, fs)
        rows = _read_as(spark, parts, T.StructType(_common_fields(written.values())), written, fs)
        folder.replace(rows.coalesce(wanted), batches)
        fs.touch(f"{folder.parts()[0]}/{MERGED}")
        folder.remove_replaced()
        return True

    seasons = fs.season_dirs(path)
    with ThreadPoolExecutor(max_workers=8) as pool:
        changed = list(pool.map(lambda s: compact(s[1]), seasons))
    return [season for (season, _), done in zip(seasons, changed) if done]


def stored_file_counts(spark: SparkSession, root: str, dataset: str, fs: LakeFS | None = None) -> DataFrame:
    """``season, n_files``: how many data files hold each stored season's present rows."""
    fs = fs or LakeFS(spark)
    parts = _season_parts(spark, dataset_path(root, dataset), fs)
    rows = [(int(name.removeprefix("season=")), len(_stored_files(found, fs))) for name, found in parts.items()]
    return spark.createDataFrame(rows, "season int, n_files long")


def purge_dataset(
    root: str, dataset: str, current_season: int, fs: LakeFS
) -> list[int]:
    """Delete every season folder of one dataset older than ``current_season``.

    Only ``season=<digits>`` folders directly under the dataset folder are
    candidates; current and future seasons, other names and other datasets
    are never touched. A missing dataset folder is simply empty. Returns the
    seasons removed.
    """
    path = dataset_path(root, dataset)
    removed = []
    for season, name in fs.season_dirs(path):
        if season < current_season:
            fs.delete_dir(os.path.join(path, name))
            removed.append(season)
    return sorted(set(removed))


def purge_history(
    spark: SparkSession,
    root: str,
    datasets: Sequence[str],
    current_season: int,
    fs: LakeFS | None = None,
) -> dict[str, list[int]]:
    """Purge all listed datasets; returns the seasons removed per dataset."""
    fs = fs or LakeFS(spark)
    return {d: purge_dataset(root, d, current_season, fs) for d in datasets}


def stored_season_counts(
    spark: SparkSession, root: str, dataset: str, seasons: Sequence[int], fs: LakeFS | None = None
) -> DataFrame:
    """``season, n_rows`` read back for each listed season, 0 where nothing is stored."""
    from seasonlake.sources.seasons import season_counts

    stored = _read_stored(spark, dataset_path(root, dataset), "season int", fs or LakeFS(spark))
    return season_counts(spark, stored, seasons)
