"""Ready-to-run jobs over a bucket listing (``lake_objects``) and the run ledger (``job_events``).

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``lake_objects.parquet`` (one row per stored object: bucket, key, size,
last_modified, ...) and ``job_events.parquet`` (the ledger). The ``*_SQL``
constants state the same reports in plain SQL over those tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.keys import REGISTERED_DATASETS
from seasonlake.operators.ledger import ledger_lake_reconcile
from seasonlake.operators.listing import (
    lake_inventory,
    list_partitions,
    purge_pattern_audit,
    purge_plan,
    purge_survivors,
    unmanaged_objects,
)

# The season in progress in the listed lake.
CURRENT_SEASON = 2027

_NAMES = "|".join(REGISTERED_DATASETS)
# Dataset and anchored season of a key, in SQL (same rule as the library).
_PARSED_SQL = (
    "SELECT *, nullif(regexp_extract(key, '^bronze/(" + _NAMES + ")/', 1), '') AS dataset, "
    "TRY_CAST(nullif(regexp_extract(key, '^bronze/(?:" + _NAMES + ")/season=([0-9]+)/', 1), '') AS INTEGER) "
    "AS season FROM lake_objects"
)


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "lake_objects.parquet"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "job_events.parquet"))


LIST_PARTITIONS_SQL = f"SELECT bucket, key, dataset, season, size FROM ({_PARSED_SQL}) WHERE dataset IS NOT NULL"


def list_lake_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of the registered datasets with the season parsed from each key."""
    return list_partitions(_listing(spark, tables_dir))


UNMANAGED_OBJECTS_SQL = (
    f"SELECT bucket, key, size, CASE WHEN dataset IS NULL THEN 'unregistered' ELSE 'no_season' END AS reason "
    f"FROM ({_PARSED_SQL}) WHERE starts_with(key, 'bronze/') AND (dataset IS NULL OR season IS NULL)"
)


def unmanaged_lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of the raw layer no purge will remove."""
    return unmanaged_objects(_listing(spark, tables_dir))


PURGE_HISTORY_SQL = (
    f"SELECT bucket, key, size FROM ({_PARSED_SQL}) "
    f"WHERE NOT (dataset IS NOT NULL AND season IS NOT NULL AND season < {CURRENT_SEASON})"
)


def purge_history_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing after a purge before :data:`CURRENT_SEASON`: every object that stays."""
    return purge_survivors(_listing(spark, tables_dir), CURRENT_SEASON)


PURGE_PLAN_SQL = (
    f"SELECT bucket, dataset, season, count(*) AS n_objects, sum(size)::BIGINT AS n_bytes FROM ({_PARSED_SQL}) "
    f"WHERE dataset IS NOT NULL AND season < {CURRENT_SEASON} GROUP BY bucket, dataset, season"
)


def purge_plan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season folders a purge before :data:`CURRENT_SEASON` would delete; deletes nothing."""
    return purge_plan(_listing(spark, tables_dir), CURRENT_SEASON)


PURGE_PATTERN_AUDIT_SQL = (
    "WITH p AS (SELECT bucket, key, season AS season_anchored, "
    "TRY_CAST(nullif(regexp_extract(key, 'season=([0-9]+)/', 1), '') AS INTEGER) AS season_loose "
    f"FROM ({_PARSED_SQL}) WHERE dataset IS NOT NULL), "
    f"d AS (SELECT *, coalesce(season_loose < {CURRENT_SEASON}, false) AS deleted_loose, "
    f"coalesce(season_anchored < {CURRENT_SEASON}, false) AS deleted_anchored FROM p) "
    "SELECT bucket, key, season_loose, season_anchored, deleted_loose, deleted_anchored FROM d "
    "WHERE deleted_loose <> deleted_anchored"
)


def purge_pattern_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects where an unanchored season search and the anchored rule disagree."""
    return purge_pattern_audit(_listing(spark, tables_dir), CURRENT_SEASON)


LAKE_INVENTORY_SQL = (
    "SELECT bucket, dataset, season, count(*) AS n_objects, sum(size)::BIGINT AS n_bytes, "
    f"max(last_modified) AS last_modified FROM ({_PARSED_SQL}) WHERE dataset IS NOT NULL "
    "GROUP BY bucket, dataset, season"
)


def lake_inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes and last change per bucket, dataset and season."""
    return lake_inventory(_listing(spark, tables_dir))


_BUSIEST_SQL = "(SELECT bucket FROM lake_objects GROUP BY bucket ORDER BY count(*) DESC, bucket LIMIT 1)"
_ENTRY_RE = "^bronze/(" + _NAMES + ")/season=([0-9]+)/"
LEDGER_LAKE_RECONCILE_SQL = (
    "WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC, "
    "(op = 'update') DESC, event_id DESC) AS rn FROM job_events), "
    "w AS (SELECT updated_at, unnest(written) AS entry FROM ranked WHERE rn = 1), "
    f"l AS (SELECT regexp_extract(entry, '{_ENTRY_RE}', 1) AS dataset, "
    f"TRY_CAST(regexp_extract(entry, '{_ENTRY_RE}', 2) AS INTEGER) AS season, max(updated_at) AS last_written_at "
    f"FROM w WHERE regexp_matches(entry, '{_ENTRY_RE}') GROUP BY 1, 2), "
    f"k AS (SELECT DISTINCT dataset, season FROM ({_PARSED_SQL}) "
    f"WHERE bucket = {_BUSIEST_SQL} AND dataset IS NOT NULL AND season IS NOT NULL) "
    "SELECT coalesce(l.dataset, k.dataset) AS dataset, coalesce(l.season, k.season) AS season, "
    "l.dataset IS NOT NULL AS in_ledger, k.dataset IS NOT NULL AS in_lake, l.last_written_at "
    "FROM l FULL OUTER JOIN k ON l.dataset = k.dataset AND l.season = k.season"
)


def busiest_bucket(listing: DataFrame) -> str:
    """The bucket holding the most objects (ties to the smaller name)."""
    row = listing.groupBy("bucket").count().orderBy(F.desc("count"), "bucket").first()
    return row["bucket"]


def ledger_lake_reconcile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions the ledger lists as written against those the busiest bucket holds."""
    listing = _listing(spark, tables_dir)
    return ledger_lake_reconcile(_events(spark, tables_dir), listing, busiest_bucket(listing))
