"""Ready-to-run reports over the run ledger (``job_events.parquet`` in ``tables_dir``).

The ``*_SQL`` constants state the same reports in plain SQL over the
``job_events`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.keys import REGISTERED_DATASETS
from seasonlake.operators import ledger as L
from seasonlake.operators.state_table import read_run_state
from seasonlake.plans.queue import queued_runs
from seasonlake.streaming.ingest import start_run_state_stream
from seasonlake.workspace import fresh_folder, table_pattern

# A run counts as stuck when still running this many seconds after it started.
STALE_AFTER_S = 86_400

_NAMES = "|".join(REGISTERED_DATASETS)

RUN_STATE_SQL = (
    "WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC, "
    "(op = 'update') DESC, event_id DESC) AS rn FROM job_events), "
    "first_put AS (SELECT job_id, seasons, created_at, row_number() OVER (PARTITION BY job_id "
    "ORDER BY event_id) AS rn FROM job_events WHERE op = 'put') "
    "SELECT r.job_id, r.status, r.message, r.written, r.errors, p.seasons, p.created_at, r.updated_at "
    "FROM ranked r LEFT JOIN first_put p ON p.job_id = r.job_id AND p.rn = 1 WHERE r.rn = 1"
)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "job_events.parquet"))


def run_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of every run."""
    return L.run_state(_events(spark, tables_dir))


GET_RUN_SQL = (
    f"SELECT * FROM ({RUN_STATE_SQL}) WHERE job_id = "
    "(SELECT job_id FROM job_events ORDER BY event_id DESC LIMIT 1)"
)


def get_last_touched_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of the run that wrote the ledger's newest event (by ``event_id``)."""
    events = _events(spark, tables_dir)
    newest = events.orderBy(F.desc("event_id")).select("job_id").first()
    if newest is None:
        return L.run_state(events.limit(0))
    return L.get_run(events, newest["job_id"])


LATEST_RUN_SQL = (
    f"SELECT * FROM ({RUN_STATE_SQL}) WHERE created_at IS NOT NULL "
    "ORDER BY created_at DESC, job_id DESC LIMIT 1"
)


def latest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently started run, as the last refresh status."""
    return L.latest_run(_events(spark, tables_dir))


RUN_HISTORY_SQL = (
    "SELECT job_id, status, DATE '1970-01-01' + CAST(floor(created_at / 86400) AS INTEGER) AS started_on, "
    "len(list_distinct(seasons))::INTEGER AS n_seasons, len(written)::INTEGER AS n_written, "
    "len(errors)::INTEGER AS n_errors, "
    "CASE WHEN status <> 'running' THEN updated_at - created_at END AS duration_s "
    f"FROM ({RUN_STATE_SQL}) WHERE created_at IS NOT NULL"
)


def run_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every started run with outcome, size and duration."""
    return L.run_history(_events(spark, tables_dir))


STUCK_RUNS_SQL = (
    "SELECT job_id, created_at, seasons, (SELECT max(updated_at) FROM job_events) - created_at AS age_s "
    f"FROM ({RUN_STATE_SQL}) WHERE status = 'running' AND created_at IS NOT NULL "
    f"AND (SELECT max(updated_at) FROM job_events) - created_at > {STALE_AFTER_S}"
)


def stuck_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs still running :data:`STALE_AFTER_S` seconds after they started, as of the last event."""
    return L.stuck_runs(_events(spark, tables_dir), STALE_AFTER_S)


RUN_ERRORS_SQL = (
    "WITH x AS (SELECT job_id, unnest(errors) AS e, generate_subscripts(errors, 1) AS position "
    f"FROM ({RUN_STATE_SQL})), "
    f"k AS (SELECT *, regexp_matches(e, '(?s)^purge ({_NAMES}): (.*)$') AS is_purge, "
    f"regexp_matches(e, '(?s)^({_NAMES}) season=([0-9]+): (.*)$') AS is_load FROM x) "
    "SELECT job_id, position::INTEGER AS position, "
    "CASE WHEN is_purge THEN 'purge' WHEN is_load THEN 'load' ELSE 'crash' END AS kind, "
    f"CASE WHEN is_purge THEN regexp_extract(e, '(?s)^purge ({_NAMES}): (.*)$', 1) "
    f"WHEN is_load THEN regexp_extract(e, '(?s)^({_NAMES}) season=([0-9]+): (.*)$', 1) END AS dataset, "
    f"CASE WHEN is_load AND NOT is_purge THEN TRY_CAST(regexp_extract(e, '(?s)^({_NAMES}) season=([0-9]+): (.*)$', 2) "
    "AS INTEGER) END AS season, "
    f"CASE WHEN is_purge THEN regexp_extract(e, '(?s)^purge ({_NAMES}): (.*)$', 2) "
    f"WHEN is_load THEN regexp_extract(e, '(?s)^({_NAMES}) season=([0-9]+): (.*)$', 3) ELSE e END AS detail FROM k"
)


def run_errors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per error of every run, with its kind, dataset and season."""
    return L.run_errors(_events(spark, tables_dir))


_WRITTEN_RE = f"^bronze/({_NAMES})/season=([0-9]+)(/|$)"
PARTITION_LAST_WRITTEN_SQL = (
    f"WITH w AS (SELECT job_id, updated_at, unnest(written) AS entry FROM ({RUN_STATE_SQL})), "
    f"p AS (SELECT job_id, updated_at, regexp_extract(entry, '{_WRITTEN_RE}', 1) AS dataset, "
    f"TRY_CAST(regexp_extract(entry, '{_WRITTEN_RE}', 2) AS INTEGER) AS season FROM w "
    f"WHERE regexp_matches(entry, '{_WRITTEN_RE}')), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY dataset, season ORDER BY updated_at DESC, job_id DESC) AS rn, "
    "count(DISTINCT job_id) OVER (PARTITION BY dataset, season) AS n_runs FROM p) "
    "SELECT dataset, season, job_id, updated_at AS written_at, n_runs FROM r WHERE rn = 1 AND season IS NOT NULL"
)


def partition_last_written_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and season, the run that last wrote it."""
    return L.partition_last_written(_events(spark, tables_dir))


LEDGER_ANOMALIES_SQL = (
    "WITH j AS (SELECT job_id, count(*) FILTER (op = 'put') AS n_put, count(*) FILTER (op = 'update') AS n_update, "
    "min(event_id) FILTER (op = 'put') AS first_put_id, min(event_id) FILTER (op = 'update') AS first_update_id, "
    "arg_min(created_at, event_id) FILTER (op = 'put') AS first_created FROM job_events GROUP BY job_id), "
    "s AS (SELECT DISTINCT e.job_id FROM job_events e JOIN j ON e.job_id = j.job_id "
    "WHERE e.op = 'update' AND e.updated_at = j.first_created), "
    "f AS (SELECT j.job_id, n_put = 0 AS missing_start, n_update = 0 AS missing_finish, n_put > 1 AS repeated_start, "
    "coalesce(first_update_id < first_put_id, false) AS finish_first, s.job_id IS NOT NULL AS same_second "
    "FROM j LEFT JOIN s ON s.job_id = j.job_id) "
    "SELECT * FROM f WHERE missing_start OR missing_finish OR repeated_start OR finish_first OR same_second"
)


def ledger_anomalies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with an irregular ledger history."""
    return L.ledger_anomalies(_events(spark, tables_dir))


def run_duration_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate run-time percentiles of finished runs per final status."""
    return L.run_duration_quantiles(_events(spark, tables_dir))


def run_state_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain a run-state table from the ledger read as a stream; the table afterwards."""
    base = fresh_folder(spark, "run-state-stream")
    state = os.path.join(base, "state")
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        q = start_run_state_stream(
            spark, table_pattern(tables_dir, "job_events"), state, os.path.join(base, "checkpoint")
        )
        q.awaitTermination()
    return read_run_state(spark, state)


QUEUED_RUNS_SQL = (
    "WITH j AS (SELECT job_id, count(*) FILTER (op = 'update') AS n_update, "
    "arg_min(seasons, event_id) FILTER (op = 'put') AS seasons, "
    "arg_min(created_at, event_id) FILTER (op = 'put') AS created_at, "
    "count(*) FILTER (op = 'put') AS n_put FROM job_events GROUP BY job_id) "
    "SELECT job_id, seasons, created_at, coalesce(created_at < (SELECT max(created_at) FROM j WHERE n_update > 0), false) AS stopped "
    "FROM j WHERE n_update = 0 AND n_put > 0"
)


def queued_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Started runs without a finish, oldest first, and whether they stopped half way or may still wait."""
    return queued_runs(_events(spark, tables_dir))
