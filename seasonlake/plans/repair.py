"""Repair a lake: load again only the seasons that differ from their sources."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.keys import DEFAULT_LAYER
from seasonlake.functions.messages import complete_message
from seasonlake.operators.fs import LakeFS
from seasonlake.operators.lake import dataset_path, replace_seasons
from seasonlake.operators.ledger import Ledger
from seasonlake.operators.verify import verify_lake
from seasonlake.plans.backfill import check_registry, check_sources_outside
from seasonlake.sources.registry import Source, scan_seasons


def repair_lake(spark: SparkSession, sources: dict[str, Source], root: str, ledger: Ledger, layer: str = DEFAULT_LAYER) -> DataFrame:
    """Replace differing seasons whole and remove those that their source lacks.

    Returns ``dataset, season, action (kept, loaded or removed), n_rows``. The
    files of kept seasons aren't touched. The repair is on record like a backfill.
    """
    fs = LakeFS(spark)
    check_registry(sources)
    check_sources_outside(sources, root, fs)
    action = F.when(F.col("n_source") == 0, "removed").when(F.col("needs_load"), "loaded").otherwise("kept")
    found = verify_lake(spark, sources, root).select("dataset", "season", action.alias("action"), F.col("n_source").alias("n_rows")).collect()  # datasets times seasons
    job_id = str(uuid.uuid4())
    ledger.record_start(job_id, sorted({r.season for r in found if r.action != "kept"}))
    try:
        for name, source in sources.items():
            seasons = {r.season: r.action for r in found if r.dataset == name}
            loaded = [season for season, done in seasons.items() if done == "loaded"]
            if loaded:
                replace_seasons(spark, scan_seasons(spark, source, loaded), root, name, fs)
            for season, folder in fs.season_dirs(dataset_path(root, name)):
                if seasons.get(season) == "removed":
                    fs.delete_dir(f"{dataset_path(root, name)}/{folder}")
    except Exception as crash:
        ledger.record_finish(job_id, "failed", str(crash), [], [str(crash)])
        raise
    written = [f"{layer}/{r.dataset}/season={r.season}" for r in found if r.action == "loaded"]
    ledger.record_finish(job_id, "success", complete_message(len(written), 0), written, [])
    return spark.createDataFrame(found, "dataset string, season int, action string, n_rows long")
