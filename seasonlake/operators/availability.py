"""How often players could play: weeks on a roster, weeks played and weeks missed through injury."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for team totals and unattributed lines.
NOBODY = "00-0000000"
OUT = "Out"


def player_availability(rosters: DataFrame, stats: DataFrame, injuries: DataFrame) -> DataFrame:
    """``player_id, season, n_rostered, n_played, n_out, n_missed`` for every player and season in any of the tables.

    A week counts as out if the player's latest injury report for it says so, and
    as missed if they have no statistics for it either. Everything is first
    reduced to one row per player and week, so repeated rows and corrections
    change nothing.
    """
    week = ["player_id", "season", "week"]
    latest = F.max(F.struct("date_modified", F.coalesce(F.col("report_status") == OUT, F.lit(False)).alias("out")))
    rows = [
        rosters.select(*week, F.lit(True).alias("rostered")),
        stats.select(*week, F.lit(True).alias("played")),
        injuries.withColumnRenamed("gsis_id", "player_id").groupBy(*week).agg(latest["out"].alias("out")),
    ]
    together = rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True)
    known = together.where(F.col("player_id") != NOBODY)
    per_week = known.groupBy(*week).agg(*(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("rostered", "played", "out")))
    dated = F.col("week").isNotNull()
    return per_week.groupBy("player_id", "season").agg(
        F.count_if(F.col("rostered") & dated).alias("n_rostered"),
        F.count_if(F.col("played") & dated).alias("n_played"),
        F.count_if(F.col("out") & dated).alias("n_out"),
        F.count_if(F.col("out") & ~F.col("played") & dated).alias("n_missed"),
    )
