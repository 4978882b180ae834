"""Operators over a listing of lake objects: what is stored, what a purge would remove.

A listing is a DataFrame with at least ``bucket, key, size`` (and
``last_modified`` for the inventory), one row per object, keys relative to the
bucket such as ``bronze/rosters/season=2019/part-0.parquet``. It can be an
exported bucket inventory, or :func:`lake_listing` over a lake folder.

All operators are plain projections, filters and grouped aggregates on the
listing, so they scale with the number of objects and push their filters into
the listing's scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.keys import (
    DEFAULT_LAYER,
    REGISTERED_DATASETS,
    anchored_season,
    key_dataset,
    loose_season,
)


def lake_listing(spark: SparkSession, root: str, bucket: str, layer: str = DEFAULT_LAYER) -> DataFrame:
    """List the files under a lake folder as ``bucket, key, size, last_modified``.

    Listing runs as a Spark job (the ``binaryFile`` source without its content
    column), so millions of files are listed in parallel. Keys are
    ``{layer}/`` plus the path relative to ``root``. Hidden files (names
    starting with ``_`` or ``.``) and empty files are not listed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return spark.createDataFrame(
            [], "bucket string, key string, size bigint, last_modified timestamp_ntz"
        )
    prefix = fs.makeQualified(p).toString().rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.lit(bucket).alias("bucket"),
        F.concat(F.lit(f"{layer}/"), F.expr("substring(path, {0})".format(len(prefix) + 1))).alias("key"),
        F.col("length").alias("size"),
        # UTC wall time whatever the session time zone: epoch microseconds added to the epoch.
        F.expr(
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
        ).alias("last_modified"),
    )


def in_layer(listing: DataFrame, layer: str = DEFAULT_LAYER) -> DataFrame:
    """Only the objects of one layer; the scan of the listing takes this filter."""
    return listing.where(F.col("key").startswith(f"{layer}/"))


def with_partition(
    listing: DataFrame, datasets: Sequence[str] = REGISTERED_DATASETS, layer: str = DEFAULT_LAYER
) -> DataFrame:
    """Add ``dataset`` and anchored ``season`` parsed from ``key``."""
    key = F.col("key")
    return listing.withColumn("dataset", key_dataset(key, datasets, layer)).withColumn(
        "season", anchored_season(key, datasets, layer)
    )


def list_partitions(
    listing: DataFrame, datasets: Sequence[str] = REGISTERED_DATASETS, layer: str = DEFAULT_LAYER
) -> DataFrame:
    """Objects of the registered datasets with their dataset and parsed season (null if none)."""
    return (
        with_partition(in_layer(listing, layer), datasets, layer)
        .where(F.col("dataset").isNotNull())
        .select("bucket", "key", "dataset", "season", "size")
    )


def unmanaged_objects(
    listing: DataFrame, datasets: Sequence[str] = REGISTERED_DATASETS, layer: str = DEFAULT_LAYER
) -> DataFrame:
    """Objects of the layer that no purge will ever remove, with the reason.

    ``unregistered``: the key is under no registered dataset. ``no_season``:
    it is, but has no anchored season. Keys outside the layer are left out.
    """
    parsed = with_partition(in_layer(listing, layer), datasets, layer)
    reason = F.when(F.col("dataset").isNull(), "unregistered").when(F.col("season").isNull(), "no_season")
    return parsed.select("bucket", "key", "size", reason.alias("reason")).where(F.col("reason").isNotNull())


def expired(season_col: str, current_season: int):
    return F.col(season_col).isNotNull() & (F.col(season_col) < current_season)


def purge_plan(
    listing: DataFrame,
    current_season: int,
    datasets: Sequence[str] = REGISTERED_DATASETS,
    layer: str = DEFAULT_LAYER,
) -> DataFrame:
    """Season folders a purge would delete, with object counts and bytes; deletes nothing."""
    return (
        list_partitions(listing, datasets, layer)
        .where(expired("season", current_season))
        .groupBy("bucket", "dataset", "season")
        .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("size").cast("bigint").alias("n_bytes"))
    )


def purge_survivors(
    listing: DataFrame,
    current_season: int,
    datasets: Sequence[str] = REGISTERED_DATASETS,
    layer: str = DEFAULT_LAYER,
) -> DataFrame:
    """The objects left after a purge: everything but registered seasons older than current."""
    parsed = with_partition(listing, datasets, layer)
    gone = F.col("dataset").isNotNull() & expired("season", current_season)
    return parsed.where(~gone).select("bucket", "key", "size")


def lake_inventory(
    listing: DataFrame, datasets: Sequence[str] = REGISTERED_DATASETS, layer: str = DEFAULT_LAYER
) -> DataFrame:
    """Objects, bytes and last change per bucket, registered dataset and season (null is a group)."""
    return (
        with_partition(in_layer(listing, layer), datasets, layer)
        .where(F.col("dataset").isNotNull())
        .groupBy("bucket", "dataset", "season")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.sum("size").cast("bigint").alias("n_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def purge_pattern_audit(
    listing: DataFrame,
    current_season: int,
    datasets: Sequence[str] = REGISTERED_DATASETS,
    layer: str = DEFAULT_LAYER,
) -> DataFrame:
    """Objects on which an unanchored season search and the anchored rule disagree about deletion."""
    parsed = (
        list_partitions(listing, datasets, layer)
        .withColumn("season_loose", loose_season(F.col("key")))
        .withColumnRenamed("season", "season_anchored")
    )
    deleted_loose = F.coalesce(F.col("season_loose") < current_season, F.lit(False))
    deleted_anchored = F.coalesce(F.col("season_anchored") < current_season, F.lit(False))
    return (
        parsed.select(
            "bucket",
            "key",
            "season_loose",
            "season_anchored",
            deleted_loose.alias("deleted_loose"),
            deleted_anchored.alias("deleted_anchored"),
        )
        .where(F.col("deleted_loose") != F.col("deleted_anchored"))
    )
