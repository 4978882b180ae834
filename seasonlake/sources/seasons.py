"""Season ranges, request checks and per-season row counts of sources.

Counting reads only the season column of each source (column pruning), and
aggregates map-side before the shuffle, so a season holding a third of all
rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlake.functions.requests import MAX_SEASONS
from seasonlake.sources.registry import SEASON, Source

DEFAULT_SPAN = 6


def completed_seasons(
    current_season: int,
    start: int | None = None,
    end: int | None = None,
    max_seasons: int = MAX_SEASONS,
) -> list[int]:
    """Inclusive season range, by default the six seasons before ``current_season``.

    Raises ``ValueError`` when ``start > end``, ``end >= current_season`` or the
    range holds more than ``max_seasons`` seasons. ``start == end`` is valid.
    """
    end = current_season - 1 if end is None else end
    start = current_season - DEFAULT_SPAN if start is None else start
    if start > end:
        raise ValueError(f"start season {start} is after end season {end}")
    if end >= current_season:
        raise ValueError(f"season {end} is not complete yet (current season {current_season})")
    if end - start + 1 > max_seasons:
        raise ValueError(f"a range can hold at most {max_seasons} seasons")
    return list(range(start, end + 1))


def validate_seasons(
    seasons: object, current_season: int, max_seasons: int = MAX_SEASONS
) -> list[int]:
    """Check a requested season list and return it without repeats, first occurrences in order.

    Checks run in order: a non-empty list, at most ``max_seasons`` entries, only
    integers, none at or after ``current_season``. Raises ``ValueError``.
    """
    if not isinstance(seasons, (list, tuple)) or not seasons:
        raise ValueError("name at least one season, as a list")
    if len(seasons) > max_seasons:
        raise ValueError(f"more than {max_seasons} seasons asked for: {len(seasons)}")
    if any(isinstance(s, bool) or not isinstance(s, int) for s in seasons):
        raise ValueError("every season must be a whole number")
    if any(s >= current_season for s in seasons):
        raise ValueError(
            f"only seasons before {current_season} are over and can be loaded"
        )
    return list(dict.fromkeys(seasons))


def season_list_frame(spark: SparkSession, seasons: Sequence[int]) -> DataFrame:
    """One row per season with its 0-based position in the list."""
    schema = T.StructType(
        [T.StructField("position", T.IntegerType(), False), T.StructField(SEASON, T.IntegerType(), False)]
    )
    return spark.createDataFrame(list(enumerate(seasons)), schema)


def season_counts(spark: SparkSession, df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """``season, n_rows`` for every listed season, 0 where ``df`` has none."""
    wanted = list(dict.fromkeys(seasons))
    counts = df.where(F.col(SEASON).isin(wanted)).groupBy(SEASON).agg(F.count(F.lit(1)).alias("n_rows"))
    grid = season_list_frame(spark, wanted)
    return (
        grid.join(counts, SEASON, "left")
        .select(SEASON, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "position")
        .orderBy("position")
        .drop("position")
    )


def partition_counts(spark: SparkSession, sources: dict[str, Source]) -> DataFrame:
    """``dataset, season, n_rows`` for every dataset and season that has rows."""
    parts = [
        src.load(spark, None)
        .where(F.col(SEASON).isNotNull())
        .groupBy(SEASON)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("dataset"), SEASON, "n_rows")
        for name, src in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_season_coverage(spark: SparkSession, sources: dict[str, Source]) -> DataFrame:
    """Per dataset: first and last season, seasons present, seasons missing between, rows."""
    per_season = partition_counts(spark, sources)
    return (
        per_season.groupBy("dataset")
        .agg(
            F.min(SEASON).alias("first_season"),
            F.max(SEASON).alias("last_season"),
            F.count(SEASON).cast("int").alias("n_seasons"),
            F.collect_set(SEASON).alias("_present"),
            F.sum("n_rows").cast("bigint").alias("n_rows"),
        )
        .select(
            "dataset",
            "first_season",
            "last_season",
            "n_seasons",
            F.array_sort(
                F.array_except(F.sequence("first_season", "last_season"), F.col("_present"))
            ).alias("missing"),
            "n_rows",
        )
    )
