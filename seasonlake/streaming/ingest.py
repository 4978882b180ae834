"""Streaming jobs: keep the season in play, its newest reports and the run-state table fresh.

All read a folder of Parquet files as a file stream (files in arrival
order, optionally a few per trigger) and write each micro-batch with
``foreachBatch`` in a way that can be repeated: Spark's checkpoint replays an
unfinished batch with the same input after a restart, and the batch write
replaces what an earlier attempt of that batch left, so a stop at any point
neither loses nor doubles rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seasonlake.operators.folded_table import FoldedTable, newest_rows
from seasonlake.operators.lake import not_loaded, season_path
from seasonlake.operators.ledger import LEDGER_SCHEMA
from seasonlake.operators.state_table import merge_run_state
from seasonlake.operators.versions import BATCH_FOLDER, VersionedFolder
from seasonlake.sources.registry import SEASON


#: Column for the file that a streamed row came in; never stored.
FEED_FILE = "_feed_file"


def stream_tag(checkpoint: str) -> str:
    """Short stable name of a stream: the same checkpoint always gives the same tag."""
    return hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:10]


def _file_stream(
    spark: SparkSession,
    feed_dir: str,
    schema: T.StructType,
    file_glob: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def _feed_schema(spark: SparkSession, feed_dir: str, file_glob: str | None) -> T.StructType:
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(feed_dir).schema


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_in_play_stream(
    spark: SparkSession,
    feed_dir: str,
    root: str,
    dataset: str,
    in_play: int,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    schema: T.StructType | None = None,
) -> StreamingQuery:
    """Append the rows of season ``in_play`` arriving in ``feed_dir`` to that season's partition.

    Each micro-batch lands in its own folder ``stream-<tag>-batch-<id>``
    inside ``{root}/{dataset}/season={in_play}``, the tag naming the stream
    by its checkpoint; a replayed batch overwrites its own folder, or is left
    out when that has been merged into others. Rows from files that a backfill has
    loaded are left out too. Rows of other seasons are ignored and no other partition is touched. Reading the dataset restores ``season`` from the folder. Give
    ``schema`` when the feed folder may still be empty at start.
    """
    schema = schema or _feed_schema(spark, feed_dir, file_glob)
    target = season_path(root, dataset, in_play)
    tag = stream_tag(checkpoint)
    rows = _file_stream(spark, feed_dir, schema, file_glob, max_files_per_trigger).where(
        F.col(SEASON) == in_play
    ).select("*", F.col("_metadata.file_path").alias(FEED_FILE))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if VersionedFolder(spark, target).holds(tag, batch_id):
            return
        batch = not_loaded(batch, FEED_FILE, root, dataset, in_play)
        if batch.isEmpty():
            return
        batch.drop(SEASON, FEED_FILE).write.mode("overwrite").parquet(f"{target}/{BATCH_FOLDER.format(tag, batch_id)}")

    return _start(rows, write_batch, checkpoint, available_now, interval)


def start_run_state_stream(
    spark: SparkSession,
    feed_dir: str,
    state_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Merge ledger events arriving in ``feed_dir`` into the run-state table at ``state_path``."""
    events = _file_stream(spark, feed_dir, LEDGER_SCHEMA, file_glob, max_files_per_trigger)
    tag = stream_tag(checkpoint)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_run_state(spark, state_path, batch, tag, batch_id)

    return _start(events, merge_batch, checkpoint, available_now, interval)


def newest_table(spark: SparkSession, path: str, schema: T.StructType, key: str, at: str) -> FoldedTable:
    """The stored table of each key's newest rows by ``at``; see :func:`newest_rows`."""
    return FoldedTable(spark, path, schema, lambda rows: newest_rows(rows, key, at), key)


def start_newest_stream(
    spark: SparkSession,
    feed_dir: str,
    table_path: str,
    checkpoint: str,
    key: str,
    at: str,
    in_play: int,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    schema: T.StructType | None = None,
) -> StreamingQuery:
    """Keep the newest rows of each key from season ``in_play`` in the table at ``table_path``.

    Late and repeated rows never replace newer ones, whatever the order and size of batches.
    """
    schema = schema or _feed_schema(spark, feed_dir, file_glob)
    rows = _file_stream(spark, feed_dir, schema, file_glob, max_files_per_trigger).where(F.col(SEASON) == in_play)
    table, tag = newest_table(spark, table_path, schema, key, at), stream_tag(checkpoint)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, tag, batch_id)

    return _start(rows, take_in, checkpoint, available_now, interval)
