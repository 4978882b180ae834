"""Ready-to-run reports on players. The ``*_SQL`` constants state them in plain SQL over the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seasonlake.operators.availability import player_availability
from seasonlake.streaming.ingest import newest_table, start_newest_stream
from seasonlake.workspace import fresh_folder, table_pattern

IN_PLAY_SEASON = 2026

CURRENT_INJURY_REPORTS_SQL = (
    f"WITH r AS (SELECT DISTINCT * FROM injuries WHERE season = {IN_PLAY_SEASON}), "
    "n AS (SELECT gsis_id AS id, max(date_modified) AS newest FROM r WHERE gsis_id IS NOT NULL GROUP BY gsis_id) "
    "SELECT r.* FROM r LEFT JOIN n ON r.gsis_id = n.id WHERE r.gsis_id IS NULL OR r.date_modified = n.newest"
)


def current_injury_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each player's current injury report of the season in play from the feed read as a stream; the table afterwards."""
    base = fresh_folder(spark, "current-injuries")
    feed, path = table_pattern(tables_dir, "injuries"), os.path.join(base, "reports")
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        start_newest_stream(spark, feed, path, os.path.join(base, "checkpoint"), "gsis_id", "date_modified", IN_PLAY_SEASON).awaitTermination()
    schema = spark.read.parquet(os.path.join(tables_dir, "injuries.parquet")).schema
    return newest_table(spark, path, schema, "gsis_id", "date_modified").rows()


PLAYER_AVAILABILITY_SQL = (
    "WITH i AS (SELECT gsis_id AS player_id, season, week, bool_or(coalesce(report_status = 'Out', false)) AS is_out FROM "
    "(SELECT *, rank() OVER (PARTITION BY gsis_id, season, week ORDER BY date_modified DESC) AS k FROM injuries) WHERE k = 1 GROUP BY ALL), "
    "p AS (SELECT DISTINCT player_id, season, week FROM player_stats), "
    "k AS (SELECT player_id, season FROM rosters UNION SELECT player_id, season FROM p UNION SELECT player_id, season FROM i), "
    "r AS (SELECT player_id, season, count(DISTINCT week) AS n FROM rosters GROUP BY ALL), "
    "q AS (SELECT player_id, season, count(week) AS n FROM p GROUP BY ALL), "
    "o AS (SELECT i.player_id, i.season, count(*) AS n, count_if(p.player_id IS NULL) AS missed FROM i "
    "LEFT JOIN p ON p.player_id = i.player_id AND p.season = i.season AND p.week = i.week WHERE is_out AND i.week IS NOT NULL GROUP BY ALL) "
    "SELECT k.player_id, k.season, coalesce(r.n, 0) AS n_rostered, coalesce(q.n, 0) AS n_played, coalesce(o.n, 0) AS n_out, "
    "coalesce(missed, 0) AS n_missed FROM k LEFT JOIN r ON r.player_id = k.player_id AND r.season = k.season "
    "LEFT JOIN q ON q.player_id = k.player_id AND q.season = k.season LEFT JOIN o ON o.player_id = k.player_id AND o.season = k.season "
    "WHERE k.player_id <> '00-0000000'"
)


def player_availability_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and season: weeks on a roster, played, ruled out and missed through injury."""
    return player_availability(*(spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("rosters", "player_stats", "injuries")))
