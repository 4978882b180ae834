"""Feed-shape report: which columns carry values in each season.

One pass over the data: a non-null count per column and season, aggregated
map-side. The per-season rows that remain (one per season) are compared with
the previous season's in a window over that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlake.sources.registry import SEASON


def schema_drift_report(df: DataFrame) -> DataFrame:
    """``season, filled_columns, changed`` for every season present in ``df``.

    ``filled_columns`` are the names of columns other than ``season`` with at
    least one non-null value in that season, sorted. ``changed`` tells whether
    that set differs from the nearest earlier season's (false for the first).
    """
    cols = [c for c in df.columns if c != SEASON]
    counts = df.where(F.col(SEASON).isNotNull()).groupBy(SEASON).agg(
        *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)]
    )
    filled = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"n{i}") > 0, F.lit(c)) for i, c in enumerate(cols)]),
            lambda x: x.isNotNull(),
        )
    )
    # One row per season remains, so ordering all of them in one window is cheap.
    w = Window.orderBy(SEASON)
    per_season = counts.select(SEASON, filled.alias("filled_columns"))
    previous = F.lag("filled_columns").over(w)
    return per_season.select(
        SEASON,
        "filled_columns",
        F.coalesce(previous != F.col("filled_columns"), F.lit(False)).alias("changed"),
    )
