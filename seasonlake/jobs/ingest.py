"""Ready-to-run ingestion jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
table per source (``rosters``, ``player_stats``, ``depth_charts``,
``draft_picks``, ``injuries``). Jobs that write create a fresh lake (and
ledger) under the session's checkpoint folder, run, and return their report
as a DataFrame. Parameters are fixed module constants so every run of a job
means the same thing.

Each ``*_SQL`` constant states the same report in plain SQL over the source
tables (registered as views under their table names), for checking.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlake.functions.keys import REGISTERED_DATASETS
from seasonlake.operators.drift import schema_drift_report
from seasonlake.operators.fs import LakeFS
from seasonlake.operators.lake import read_dataset, season_path, stored_season_counts
from seasonlake.operators.ledger import Ledger
from seasonlake.operators.outcomes import FAILURE_SCHEMA, pair_grid, partition_outcomes
from seasonlake.plans.backfill import load_dataset, run_backfill
from seasonlake.sources.registry import DEFAULT_TABLES, scan_seasons, table_registry
from seasonlake.sources.seasons import completed_seasons, partition_counts, source_season_coverage
from seasonlake.sources.seasons import season_counts as count_by_season
from seasonlake.streaming.ingest import start_in_play_stream
from seasonlake.workspace import fresh_folder, table_pattern

# The season in progress; every earlier season is complete.
CURRENT_SEASON = 2027
# The request of the reset job: empty seasons, a gap and complete recent seasons.
BACKFILL_SEASONS = [1998, 2001, 2008, 2015, 2019, 2020, 2021, 2022, 2023, 2024, 2025, 2026]
# Seasons loaded by the single-dataset jobs.
LOAD_SEASONS = [1998, 2001, 2008, 2012, 2016, 2019, 2020, 2021, 2022, 2023, 2024, 2025, 2026]
# Seasons read by the scan job; the repeat and the order are deliberate.
SCAN_SEASONS = [2026, 2010, 2010, 2008, 2015, 2020, 2024]
# Seasons of the empty-season job (both datasets start late in this range).
SKIP_EMPTY_SEASONS = list(range(1999, 2013))
# Request of the outcome-grid job, with a repeat that is dropped.
OUTCOME_SEASONS = [2024, 2000, 2010, 2024, 1990]
# The season kept fresh by the mid-season streams.
IN_PLAY = 2026


def _sql_list(values) -> str:
    return "[" + ", ".join(str(v) for v in values) + "]"


def _counts_sql(table: str, seasons) -> str:
    return (
        f"SELECT s.season::INTEGER AS season, count(t.season)::BIGINT AS n_rows "
        f"FROM (SELECT unnest({_sql_list(dict.fromkeys(seasons))}) AS season) s "
        f"LEFT JOIN {table} t ON t.season = s.season GROUP BY s.season"
    )


_ALL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, season, count(*) AS n FROM {t} WHERE season IS NOT NULL GROUP BY season"
    for d, t in DEFAULT_TABLES.items()
)
_REGISTRY_VALUES = ", ".join(f"('{d}', {i})" for i, d in enumerate(REGISTERED_DATASETS))


def _grid_sql(seasons) -> str:
    unique = list(dict.fromkeys(seasons))
    season_rows = ", ".join(f"({s}, {i})" for i, s in enumerate(unique))
    return (
        f"SELECT d.dataset, d.d_pos, s.season, s.s_pos FROM (VALUES {_REGISTRY_VALUES}) d(dataset, d_pos), "
        f"(VALUES {season_rows}) s(season, s_pos)"
    )


def _backfill_sql(seasons) -> str:
    return (
        f"WITH c AS ({_ALL_COUNTS_SQL}), g AS ({_grid_sql(seasons)}) "
        "SELECT g.dataset, g.season::INTEGER AS season, "
        "CASE WHEN coalesce(c.n, 0) > 0 THEN 'written' ELSE 'skipped' END AS outcome, "
        "coalesce(c.n, 0)::BIGINT AS n_rows, NULL::VARCHAR AS error "
        "FROM g LEFT JOIN c ON c.dataset = g.dataset AND c.season = g.season"
    )


def _fresh_lake(spark: SparkSession, purpose: str) -> tuple[str, Ledger]:
    base = fresh_folder(spark, purpose)
    return os.path.join(base, "bronze"), Ledger(spark, os.path.join(base, "ledger"))


BRONZE_BACKFILL_SQL = _backfill_sql(BACKFILL_SEASONS)


def bronze_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reset of a fresh lake for :data:`BACKFILL_SEASONS`; one outcome row per dataset and season."""
    root, ledger = _fresh_lake(spark, "bronze-backfill")
    result = run_backfill(spark, table_registry(tables_dir), BACKFILL_SEASONS, root, CURRENT_SEASON, ledger)
    return result.pairs_frame(spark)


BACKFILL_LAST_SIX_SEASONS_SQL = (
    f"SELECT dataset, season, outcome, n_rows FROM ({_backfill_sql(completed_seasons(CURRENT_SEASON))})"
)


def backfill_last_six_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default action: reset and load the six seasons before :data:`CURRENT_SEASON`."""
    root, ledger = _fresh_lake(spark, "backfill-last-six")
    seasons = completed_seasons(CURRENT_SEASON)
    result = run_backfill(spark, table_registry(tables_dir), seasons, root, CURRENT_SEASON, ledger)
    return result.pairs_frame(spark).drop("error")


def _load_one(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    root = os.path.join(fresh_folder(spark, f"load-{dataset}"), "bronze")
    got = load_dataset(spark, table_registry(tables_dir)[dataset], LOAD_SEASONS, root, dataset)
    failed = {s: e for s, (_, e) in got.items() if e is not None}
    if failed:
        raise RuntimeError(f"loading {dataset} failed for seasons {failed}")
    return stored_season_counts(spark, root, dataset, LOAD_SEASONS)


LOAD_ROSTERS_SQL = _counts_sql("rosters", LOAD_SEASONS)
LOAD_PLAYER_STATS_SQL = _counts_sql("player_stats", LOAD_SEASONS)
LOAD_DEPTH_CHARTS_SQL = _counts_sql("depth_charts", LOAD_SEASONS)
LOAD_DRAFT_PICKS_SQL = _counts_sql("draft_picks", LOAD_SEASONS)
LOAD_INJURIES_SQL = _counts_sql("injuries", LOAD_SEASONS)


def load_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load rosters for :data:`LOAD_SEASONS` into a fresh lake; stored rows per season."""
    return _load_one(spark, tables_dir, "rosters")


def load_player_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the weekly stats feed as dataset ``weekly_stats``; stored rows per season."""
    return _load_one(spark, tables_dir, "weekly_stats")


def load_depth_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load depth charts; stored rows per season."""
    return _load_one(spark, tables_dir, "depth_charts")


def load_draft_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load draft picks; stored rows per season."""
    return _load_one(spark, tables_dir, "draft_picks")


def load_injuries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load injury reports; stored rows per season."""
    return _load_one(spark, tables_dir, "injuries")


SCAN_SEASONS_SQL = f"SELECT * FROM injuries WHERE season IN ({', '.join(map(str, SCAN_SEASONS))})"


def scan_injury_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All columns of the injuries source for :data:`SCAN_SEASONS`."""
    return scan_seasons(spark, table_registry(tables_dir)["injuries"], SCAN_SEASONS)


WRITE_PARTITIONS_SQL = (
    "SELECT season, count(*) AS n_rows, count(DISTINCT player_id) AS n_players "
    "FROM player_stats WHERE season IS NOT NULL GROUP BY season"
)


def write_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all of the weekly stats feed to a fresh lake; per stored season, rows and players."""
    from seasonlake.operators.lake import write_partitions

    root = os.path.join(fresh_folder(spark, "write-partitions"), "bronze")
    rows = scan_seasons(spark, table_registry(tables_dir)["weekly_stats"], None)
    write_partitions(rows, root, "weekly_stats")
    # The schema just written is known, so reading back needs no per-season inference.
    written = T.StructType(
        [f for f in rows.schema.fields if f.name == "season"] + [f for f in rows.schema.fields if f.name != "season"]
    )
    stored = read_dataset(spark, root, "weekly_stats", schema=written)
    return stored.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("player_id").alias("n_players")
    )


SKIP_EMPTY_SQL = (
    "WITH c AS (SELECT 'injuries' AS dataset, season, count(*) AS n FROM injuries GROUP BY season "
    "UNION ALL SELECT 'depth_charts', season, count(*) FROM depth_charts GROUP BY season), "
    "g AS (SELECT d.dataset, s.season FROM (VALUES ('injuries'), ('depth_charts')) d(dataset), "
    f"(SELECT unnest({_sql_list(SKIP_EMPTY_SEASONS)}) AS season) s) "
    "SELECT g.dataset, g.season::INTEGER AS season, coalesce(c.n, 0)::BIGINT AS n_rows, "
    "CASE WHEN coalesce(c.n, 0) > 0 THEN 'written' ELSE 'skipped' END AS outcome, "
    "coalesce(c.n, 0) > 0 AS folder_exists "
    "FROM g LEFT JOIN c ON c.dataset = g.dataset AND c.season = g.season"
)


def skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write injuries and depth charts for :data:`SKIP_EMPTY_SEASONS`; empty seasons leave no folder."""
    root = os.path.join(fresh_folder(spark, "skip-empty"), "bronze")
    sources = table_registry(tables_dir)
    fs = LakeFS(spark)
    rows = []
    for dataset in ("injuries", "depth_charts"):
        got = load_dataset(spark, sources[dataset], SKIP_EMPTY_SEASONS, root, dataset)
        for season in SKIP_EMPTY_SEASONS:
            n_rows, error = got[season]
            if error is not None:
                raise RuntimeError(f"{dataset} season={season}: {error}")
            outcome = "written" if n_rows else "skipped"
            rows.append((dataset, season, n_rows, outcome, fs.exists(season_path(root, dataset, season))))
    return spark.createDataFrame(
        rows, "dataset string, season int, n_rows bigint, outcome string, folder_exists boolean"
    )


COMPLETED_SEASONS_SQL = _counts_sql("player_stats", completed_seasons(CURRENT_SEASON))


def completed_seasons_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the weekly stats feed in each of the six seasons before :data:`CURRENT_SEASON`."""
    seasons = completed_seasons(CURRENT_SEASON)
    source = table_registry(tables_dir)["weekly_stats"]
    return count_by_season(spark, scan_seasons(spark, source, seasons), seasons)


PARTITION_COUNTS_SQL = f"SELECT dataset, season::INTEGER AS season, n::BIGINT AS n_rows FROM ({_ALL_COUNTS_SQL})"


def partition_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per registered dataset and season."""
    return partition_counts(spark, table_registry(tables_dir))


SOURCE_SEASON_COVERAGE_SQL = (
    f"WITH c AS ({_ALL_COUNTS_SQL}) "
    "SELECT dataset, min(season)::INTEGER AS first_season, max(season)::INTEGER AS last_season, "
    "count(*)::INTEGER AS n_seasons, "
    "list_filter(range(min(season), max(season) + 1), lambda x: NOT list_contains(list(season), x))::INTEGER[] AS missing, "
    "sum(n)::BIGINT AS n_rows FROM c GROUP BY dataset"
)


def source_season_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons each source can supply, and the gaps between its first and last."""
    return source_season_coverage(spark, table_registry(tables_dir))


PARTITION_OUTCOMES_SQL = (
    f"WITH c AS ({_ALL_COUNTS_SQL}), g AS ({_grid_sql(OUTCOME_SEASONS)}) "
    f"SELECT (g.d_pos * {len(dict.fromkeys(OUTCOME_SEASONS))} + g.s_pos + 1)::INTEGER AS step, "
    "g.dataset, g.season::INTEGER AS season, "
    "CASE WHEN coalesce(c.n, 0) > 0 THEN 'written' ELSE 'skipped' END AS outcome, "
    "coalesce(c.n, 0)::BIGINT AS n_rows, NULL::VARCHAR AS error, "
    "CASE WHEN coalesce(c.n, 0) > 0 THEN 'bronze/' || g.dataset || '/season=' || g.season END AS partition "
    "FROM g LEFT JOIN c ON c.dataset = g.dataset AND c.season = g.season"
)


def partition_outcomes_report(spark: SparkSession, tables_dir: str, failures: DataFrame | None = None) -> DataFrame:
    """Outcome of every dataset and season of :data:`OUTCOME_SEASONS`, from source counts.

    ``failures`` (``dataset, season, message``) marks pairs that raised.
    """
    sources = table_registry(tables_dir)
    seasons = list(dict.fromkeys(OUTCOME_SEASONS))
    counts = partition_counts(spark, sources).where(F.col("season").isin(seasons))
    failures = failures if failures is not None else spark.createDataFrame([], FAILURE_SCHEMA)
    return partition_outcomes(pair_grid(spark, list(sources), seasons), counts, failures)


def schema_drift_depth_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which depth chart columns carry values in each season, and where the set changes."""
    return schema_drift_report(scan_seasons(spark, table_registry(tables_dir)["depth_charts"], None))


def _in_play_stream(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    base = fresh_folder(spark, f"midseason-{dataset}")
    root = os.path.join(base, "bronze")
    table = DEFAULT_TABLES[dataset]
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        q = start_in_play_stream(
            spark, table_pattern(tables_dir, table), root, dataset, IN_PLAY, os.path.join(base, "checkpoint")
        )
        q.awaitTermination()
    feed = spark.read.parquet(f"{tables_dir}/{table}.parquet").schema
    return read_dataset(spark, root, dataset, feed).where(F.col("season") == IN_PLAY)


MIDSEASON_INJURIES_STREAM_SQL = f"SELECT * FROM injuries WHERE season = {IN_PLAY}"
MIDSEASON_DEPTH_CHARTS_STREAM_SQL = f"SELECT * FROM depth_charts WHERE season = {IN_PLAY}"


def midseason_injuries_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the injuries feed into the in-play season partition; the partition read back."""
    return _in_play_stream(spark, tables_dir, "injuries")


def midseason_depth_charts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the depth chart feed into the in-play season partition; the partition read back."""
    return _in_play_stream(spark, tables_dir, "depth_charts")
