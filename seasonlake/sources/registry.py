"""Sources: a dataset name bound to a way of reading its rows with a season.

A :class:`Source` is what the lake loads. ``load(spark, seasons)`` returns a
DataFrame with an ``int`` column ``season``; when ``seasons`` is given the
source may push that filter into its scan (the default Parquet source does,
so row groups of other seasons are skipped by their statistics).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.keys import REGISTERED_DATASETS

SEASON = "season"

Loader = Callable[[SparkSession, "Sequence[int] | None"], DataFrame]

# Lake dataset name -> source table it is loaded from, in registry order.
DEFAULT_TABLES: dict[str, str] = {
    "rosters": "rosters",
    "weekly_stats": "player_stats",
    "depth_charts": "depth_charts",
    "draft_picks": "draft_picks",
    "injuries": "injuries",
}


@dataclass(frozen=True)
class Source:
    """A named dataset and how to read it; ``load`` returns rows with an int ``season``.

    ``paths`` names the folders or files the source reads, when known, so a
    backfill can refuse a source that lies inside the lake it purges.
    """

    name: str
    load: Loader
    paths: tuple[str, ...] = ()

    def scan(self, spark: SparkSession, seasons: Sequence[int] | None = None) -> DataFrame:
        return scan_seasons(spark, self, seasons)


def parquet_source(
    name: str, path: str, season: str | Column = SEASON, fmt: str = "parquet"
) -> Source:
    """A source reading ``path`` with Spark's ``fmt`` reader.

    ``season`` names the season column or gives an expression for it; a plain
    column name keeps the pushdown of the season filter into the scan.
    """

    def load(spark: SparkSession, seasons: Sequence[int] | None = None) -> DataFrame:
        df = spark.read.format(fmt).load(path)
        if isinstance(season, str):
            if season != SEASON:
                df = df.withColumnRenamed(season, SEASON)
            # A no-op cast for int columns, which the optimizer removes; the filter still reaches the scan.
            df = df.withColumn(SEASON, F.col(SEASON).cast("int"))
        else:
            df = df.withColumn(SEASON, season.cast("int"))
        if seasons is not None:
            df = df.where(F.col(SEASON).isin(list(seasons)))
        return df

    return Source(name, load, (path,))


def table_registry(
    tables_dir: str, tables: dict[str, str] | None = None
) -> dict[str, Source]:
    """The registered datasets read from ``{tables_dir}/{table}.parquet``, in registry order."""
    mapping = tables or DEFAULT_TABLES
    return {
        name: parquet_source(name, os.path.join(tables_dir, f"{mapping[name]}.parquet"))
        for name in mapping
    }


def scan_seasons(
    spark: SparkSession, source: Source, seasons: Sequence[int] | None
) -> DataFrame:
    """All columns of ``source`` for the listed seasons; rows with a null season are left out.

    Order and repeats in ``seasons`` do not matter. An empty result is not an error.
    """
    df = source.load(spark, None if seasons is None else sorted(set(seasons)))
    if seasons is None:
        return df.where(F.col(SEASON).isNotNull())
    return df.where(F.col(SEASON).isin(sorted(set(seasons))))


def check_registry(sources: dict[str, Source]) -> None:
    for name in sources:
        if not name or "/" in name or name.startswith((".", "_")) or "=" in name:
            raise ValueError(f"dataset name {name!r} cannot be a lake folder")


__all__ = [
    "DEFAULT_TABLES",
    "REGISTERED_DATASETS",
    "SEASON",
    "Source",
    "check_registry",
    "parquet_source",
    "scan_seasons",
    "table_registry",
]
