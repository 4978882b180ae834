"""A stored table that sums up all batches it was given, at the cost of each batch alone.

``fold`` reduces rows to those that count: the newest per key, for example.
Folding folded rows again must change nothing, and neither may the order or a
repeat of rows. Then each batch can be stored as it comes, folded by itself, and
readers fold the stored parts together. When ``MERGE_AFTER`` batches have
gathered, they are merged into a new version in one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlake.operators.fs import LakeFS
from seasonlake.operators.versions import BATCH_FOLDER, VersionedFolder

MERGE_AFTER = 16
#: Names the batches that don't come from a stream.
DIRECT = "direct"


class FoldedTable:
    """The table at ``path``, its rows sorted by ``key`` so that a search for one reads little. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame], key: str):
        self.spark, self.path, self.schema, self.fold, self.key = spark, path, schema, fold, key
        self.folder = VersionedFolder(spark, path, LakeFS(spark))

    def rows(self, only: Column | None = None) -> DataFrame:
        """The folded rows; ``only`` is a condition on the key, which is applied while reading."""
        parts = self.folder.parts()
        if parts == [self.path]:
            parts = [f"{self.path}/{name}" for name in self.folder.batches()]
        stored = self.spark.read.schema(self.schema).parquet(*parts) if parts else self.spark.createDataFrame([], self.schema)
        return self.fold(stored if only is None else stored.where(only))

    def add(self, rows: DataFrame, stream: str = DIRECT, batch: int | None = None) -> None:
        """Take in a batch. A stream names itself and the batch's number, and may deliver a batch again."""
        batches = self.folder.batches()
        if batch is None:
            batch = max([self.folder.held().get(DIRECT, -1), *(n for name, n in batches.items() if f"-{DIRECT}-" in name)]) + 1
        elif self.folder.holds(stream, batch):
            return
        self.fold(rows).write.mode("overwrite").parquet(f"{self.path}/{BATCH_FOLDER.format(stream, batch)}")
        if len(batches) + 1 >= MERGE_AFTER:
            self.merge()

    def merge(self) -> None:
        """Fold all batches into a new version."""
        batches = self.folder.batches()
        if batches:
            self.folder.replace(self.rows().repartitionByRange(self.key).sortWithinPartitions(self.key), batches)
            self.folder.remove_replaced()


def newest_rows(rows: DataFrame, key: str, at: str) -> DataFrame:
    """The rows with their key's greatest ``at``, each different row once.

    Rows without a key replace nothing and all stay. A null ``at`` is older than any other.
    """
    newest = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(at).alias("_at"))
    current = rows.join(newest, (F.col(key) == F.col("_key")) & F.col(at).eqNullSafe(F.col("_at")), "left_semi")
    return current.union(rows.where(F.col(key).isNull())).distinct()
