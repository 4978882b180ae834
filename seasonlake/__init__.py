"""Season-partitioned raw-layer ingestion, retention and run auditing on Spark.

Main entry points:

* :func:`seasonlake.plans.backfill.run_backfill` - full historical reset of the lake;
* :func:`seasonlake.plans.backfill.load_dataset` - replace some seasons of one dataset;
* :func:`seasonlake.operators.lake.write_partitions` / :func:`read_dataset` - the storage layout;
* :class:`seasonlake.operators.ledger.Ledger` and :func:`run_state` - the run ledger;
* :mod:`seasonlake.streaming.ingest` - the in-play stream and the run-state stream;
* :mod:`seasonlake.jobs` - ready-to-run reports over a folder of tables.
"""

from seasonlake.operators.lake import read_dataset, write_partitions
from seasonlake.operators.ledger import Ledger, run_state
from seasonlake.plans.backfill import load_dataset, run_backfill
from seasonlake.sources.registry import Source, parquet_source, table_registry

__version__ = "0.1.0"

__all__ = [
    "Ledger",
    "Source",
    "load_dataset",
    "parquet_source",
    "read_dataset",
    "run_backfill",
    "run_state",
    "table_registry",
    "write_partitions",
]
