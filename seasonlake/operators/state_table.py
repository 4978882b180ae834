"""A stored run-state table, kept current by merging batches of ledger events.

It holds one row per run with the winning event's ordering keys next to the
record. The fold keeps the greatest and smallest ordering keys, so a batch
merged twice, or other cuts between batches, give the same table as folding the
whole ledger at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.operators.folded_table import DIRECT, FoldedTable
from seasonlake.operators.ledger import LEDGER_SCHEMA, fold_keyed, keyed_events, state_from_folded


def run_state_table(spark: SparkSession, path: str) -> FoldedTable:
    schema = fold_keyed(keyed_events(spark.createDataFrame([], LEDGER_SCHEMA))).schema
    return FoldedTable(spark, path, schema, fold_keyed, "job_id")


def merge_run_state(spark: SparkSession, state_path: str, events: DataFrame, stream: str = DIRECT, batch: int | None = None) -> None:
    """Upsert a batch of ledger events into the table at ``state_path``."""
    run_state_table(spark, state_path).add(keyed_events(events), stream, batch)


def read_run_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The stored table as run records (``job_id, status, ..., updated_at``); empty if nothing is stored."""
    return state_from_folded(run_state_table(spark, state_path).rows())


def lookup_run(spark: SparkSession, state_path: str, job_id: str) -> DataFrame:
    """One run's record from the stored table; zero rows when the run is unknown."""
    return state_from_folded(run_state_table(spark, state_path).rows(F.col("job_id") == job_id))
