"""Let a backfill take over the season that streams fill, while its feeds still deliver.

The backfill loads the season from every feed file that has arrived, also from
those that the streams haven't taken yet. It notes these files in the lake
before it deletes anything, and the streams pass over the noted files' rows
when they go on. So each row is stored once, however far the streams had come.

Stop the season's streams while the backfill runs; a batch that was cut off is
repeated afterwards without harm. After a backfill that stopped, run it again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.operators.fs import LakeFS
from seasonlake.operators.lake import note_loaded_files, read_dataset
from seasonlake.operators.ledger import Ledger
from seasonlake.plans.backfill import BackfillResult, run_backfill
from seasonlake.sources.registry import SEASON, Source


def hand_over_season(spark: SparkSession, feeds: dict[str, str], root: str, season: int, ledger: Ledger) -> BackfillResult:
    """Purge the datasets up to ``season``, now complete, and load it from all that their feed folders hold.

    ``feeds`` names each dataset's feed folder.
    """
    sources = {}
    for dataset, folder in feeds.items():
        arrived = spark.read.parquet(folder)  # lists the files once: later ones are left to the streams
        note_loaded_files(arrived, root, dataset, season)
        sources[dataset] = Source(dataset, lambda _, seasons, rows=arrived: rows.where(F.col(SEASON).isin(seasons)), (folder,))
    return run_backfill(spark, sources, [season], root, season + 1, ledger)


def stored_row_counts(spark: SparkSession, root: str, datasets: list[str]) -> DataFrame:
    """``dataset, season, n_rows, n_distinct``: stored rows and different ones, nulls being equal."""

    def counted(dataset: str) -> DataFrame:
        rows = read_dataset(spark, root, dataset, fs=LakeFS(spark))
        different = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
        counts = different.groupBy(SEASON).agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_distinct"))
        return counts.select(F.lit(dataset).alias("dataset"), SEASON, "n_rows", "n_distinct")

    return reduce(DataFrame.union, map(counted, datasets))
