"""Where jobs keep the lakes, ledgers and checkpoints they create.

Everything a job writes lives under the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster names a folder every executor can reach. Only a local session without
one gets a fresh temporary folder; a cluster session without one is an error,
because a machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a per-application subfolder; keep job folders beside it.
        return current.rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="seasonlake-")
    log.warning("no checkpoint folder configured; using %s for this local session", local)
    sc.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of one job, under the shared checkpoint root."""
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    return os.path.join(checkpoint_root(spark), "seasonlake-runs", name)


def table_pattern(tables_dir: str, table: str) -> str:
    """A table's path for a file stream: as a pattern it fits a single file as well as a folder of part files."""
    return f"{tables_dir}/{table}.parque[t]"
