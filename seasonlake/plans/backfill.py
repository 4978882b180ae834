"""The backfill: a full historical reset of the raw layer.

1. Check the request (before anything is deleted or recorded).
2. Record a ``running`` start event in the ledger.
3. Purge every season folder older than ``current_season`` in every registered
   dataset, whatever was requested. A failed purge is recorded and that
   dataset is still loaded.
4. Load each dataset for the requested seasons: one filtered scan and one
   partitioned write per dataset (datasets run concurrently), counting rows
   per season while writing. A season without rows writes nothing. If a
   dataset's write fails it is redone season by season so the good seasons
   land and each failing season is recorded on its own.
5. Record a finish event with status, message, written partitions and errors.
   An error outside the per-dataset and per-season handling still closes the
   run as ``failed`` before it propagates.

Dataset rows never reach the driver; only counts and outcome rows (datasets
times seasons, a few dozen) do.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from seasonlake.functions.keys import DEFAULT_LAYER
from seasonlake.functions.messages import complete_message, describe_error, load_error, purge_error
from seasonlake.operators.fs import LakeFS
from seasonlake.operators.lake import purge_dataset, write_partitions
from seasonlake.operators.ledger import Ledger
from seasonlake.operators.outcomes import OUTCOME_SCHEMA
from seasonlake.sources.registry import Source, check_registry, scan_seasons
from seasonlake.sources.seasons import validate_seasons

log = logging.getLogger(__name__)


@dataclass
class Outcome:
    step: int
    phase: str
    dataset: str
    season: int | None
    outcome: str
    n_rows: int | None
    partition: str | None
    error: str | None


@dataclass
class BackfillResult:
    job_id: str
    seasons: list[int]
    status: str
    message: str
    written: list[str] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)
    outcomes: list[Outcome] = field(default_factory=list)

    def outcomes_frame(self, spark: SparkSession) -> DataFrame:
        """All outcome rows (load pairs and failed purges) as a DataFrame."""
        rows = [tuple(o.__dict__.values()) for o in self.outcomes]
        return spark.createDataFrame(rows, OUTCOME_SCHEMA)

    def pairs_frame(self, spark: SparkSession) -> DataFrame:
        """``dataset, season, outcome, n_rows, error``: one row per dataset and requested season."""
        return (
            self.outcomes_frame(spark)
            .where("phase = 'load'")
            .orderBy("step")
            .select("dataset", "season", "outcome", "n_rows", "error")
        )


def load_dataset(
    spark: SparkSession,
    source: Source,
    seasons: Sequence[int],
    root: str,
    dataset: str | None = None,
) -> dict[int, tuple[int | None, str | None]]:
    """Write the listed seasons of one source into ``{root}/{dataset}``, replacing those seasons.

    Returns ``{season: (n_rows, error)}``; ``n_rows`` is None for a season that
    failed. Other seasons of the dataset are left alone.
    """
    dataset = dataset or source.name
    seasons = list(dict.fromkeys(seasons))
    try:
        res = write_partitions(scan_seasons(spark, source, seasons), root, dataset, seasons)
        return {s: (res.per_season[s], None) for s in seasons}
    except Exception as whole:  # a bad season fails the whole write; isolate it
        log.warning("write of %s failed (%s); retrying season by season", dataset, describe_error(whole))
    out: dict[int, tuple[int | None, str | None]] = {}
    for s in seasons:
        try:
            res = write_partitions(scan_seasons(spark, source, [s]), root, dataset, [s])
            out[s] = (res.per_season[s], None)
        except Exception as e:
            log.warning("%s season=%s failed: %s", dataset, s, describe_error(e))
            out[s] = (None, describe_error(e))
    return out


def _purge_and_load(
    spark: SparkSession,
    sources: dict[str, Source],
    seasons: list[int],
    root: str,
    current_season: int,
    fs: LakeFS,
    layer: str,
    parallelism: int,
) -> list[Outcome]:
    outcomes: list[Outcome] = []
    for pos, dataset in enumerate(sources):
        try:
            purge_dataset(root, dataset, current_season, fs)
        except Exception as e:
            log.warning("purge of %s failed: %s", dataset, describe_error(e))
            outcomes.append(Outcome(pos, "purge", dataset, None, "failed", None, None, describe_error(e)))

    names = list(sources)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
        results = list(pool.map(lambda d: load_dataset(spark, sources[d], seasons, root, d), names))

    for d_pos, (dataset, per_season) in enumerate(zip(names, results)):
        for s_pos, season in enumerate(seasons):
            n_rows, error = per_season[season]
            step = d_pos * len(seasons) + s_pos + 1
            if error is not None:
                outcomes.append(Outcome(step, "load", dataset, season, "failed", None, None, error))
            elif n_rows:
                key = f"{layer}/{dataset}/season={season}"
                outcomes.append(Outcome(step, "load", dataset, season, "written", n_rows, key, None))
            else:
                outcomes.append(Outcome(step, "load", dataset, season, "skipped", 0, None, None))
    return outcomes


def check_sources_outside(sources: dict[str, Source], root: str, fs: LakeFS) -> None:
    """Refuse a source that reads from inside the lake: the purge would delete it before it is read."""
    for name, src in sources.items():
        for path in getattr(src, "paths", ()):
            if fs.is_within(path, root) or fs.is_within(root, path):
                raise ValueError(f"source {name} reads {path}, which overlaps the lake root {root}")


def summarize(outcomes: list[Outcome]) -> tuple[str, str, list[str], list[str]]:
    """Status, message, written and errors of a run, in registry then request order."""
    loads = sorted((o for o in outcomes if o.phase == "load"), key=lambda o: o.step)
    purges = sorted((o for o in outcomes if o.phase == "purge"), key=lambda o: o.step)
    written = [o.partition for o in loads if o.outcome == "written"]
    errors = [purge_error(o.dataset, o.error) for o in purges if o.outcome == "failed"]
    errors += [load_error(o.dataset, o.season, o.error) for o in loads if o.outcome == "failed"]
    status = "failed" if errors else "success"
    return status, complete_message(len(written), len(errors)), written, errors


def run_backfill(
    spark: SparkSession,
    sources: dict[str, Source],
    seasons: Sequence[int],
    root: str,
    current_season: int,
    ledger: Ledger | None = None,
    job_id: str | None = None,
    fs: LakeFS | None = None,
    layer: str = DEFAULT_LAYER,
    parallelism: int = 5,
    validated: bool = False,
    record_start: bool = True,
) -> BackfillResult:
    """Purge all history before ``current_season`` and load ``seasons`` of every source.

    ``current_season`` is fixed for the whole run. A request that fails the
    checks, or a source that reads from inside the lake, raises ``ValueError``
    before anything is deleted or recorded. One
    writer per lake root at a time. ``record_start=False`` carries out a run
    whose start event is already in the ledger under ``job_id``.
    """
    check_registry(sources)
    wanted = list(dict.fromkeys(seasons)) if validated else validate_seasons(list(seasons), current_season)
    job_id = job_id or str(uuid.uuid4())
    fs = fs or LakeFS(spark)
    check_sources_outside(sources, root, fs)
    if ledger is not None and record_start:
        ledger.record_start(job_id, list(wanted))
    started = time.time()
    try:
        outcomes = _purge_and_load(spark, sources, wanted, root, current_season, fs, layer, parallelism)
    except Exception as crash:
        if ledger is not None:
            ledger.record_finish(job_id, "failed", str(crash), [], [str(crash)])
        raise
    status, message, written, errors = summarize(outcomes)
    if ledger is not None:
        ledger.record_finish(job_id, status, message, written, errors)
    log.info("backfill %s: %s in %.1fs", job_id, message, time.time() - started)
    return BackfillResult(job_id, wanted, status, message, written, errors, outcomes)
