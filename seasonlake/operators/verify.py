"""Compare stored seasons with their sources row by row.

Both sides are first summed up by season: rows, and two sums of row hashes that
don't depend on order. Only seasons whose sums differ are compared in full, by
counting each different row on both sides. So checking a sound lake takes one
scan and no shuffle of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.operators.lake import read_dataset
from seasonlake.sources.registry import SEASON, Source, scan_seasons


def season_sums(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``season, n, sums``: equal for two tables whose seasons hold the same rows."""
    values = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*(v.isNull().cast("int").cast("string") for v in values))  # a hash skips nulls
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(SEASON).agg(F.count("*").alias("n"), F.struct(*sums).alias("sums"))


def unpaired_rows(source: DataFrame, stored: DataFrame) -> DataFrame:
    """``season, n_missing, n_extra``: source rows left over when equal rows are paired one to one, and stored ones.

    Null equals null and NaN equals NaN.
    """
    sides = source.withColumn("_side", F.lit(1)).unionByName(stored.withColumn("_side", F.lit(-1)), allowMissingColumns=True)
    left = sides.groupBy(*[f"`{c}`" for c in source.columns]).agg(F.sum("_side").alias("_left"))
    return left.groupBy(SEASON).agg(F.sum(F.greatest("_left", F.lit(0))).alias("n_missing"), F.sum(F.greatest(-F.col("_left"), F.lit(0))).alias("n_extra"))


def verify_dataset(spark: SparkSession, source: Source, root: str, dataset: str) -> DataFrame:
    """``season, n_source, n_stored, n_missing, n_extra, needs_load`` for every season in the source or the lake."""
    rows, stored = scan_seasons(spark, source, None), read_dataset(spark, root, dataset)
    for column in set(rows.columns) - set(stored.columns):
        stored = stored.withColumn(column, F.lit(None).cast(rows.schema[column].dataType))
    columns = sorted({*rows.columns, *stored.columns})
    for column in set(columns) - set(rows.columns):
        rows = rows.withColumn(column, F.lit(None).cast(stored.schema[column].dataType))
    a, b = season_sums(rows, columns), season_sums(stored, columns)
    both = a.select(SEASON, F.col("n").alias("n_source"), F.col("sums").alias("a")).join(b.select(SEASON, F.col("n").alias("n_stored"), F.col("sums").alias("b")), SEASON, "full").collect()  # a row per season
    differ = [r.season for r in both if r.a != r.b]
    counts = spark.createDataFrame([(r.season, r.n_source or 0, r.n_stored or 0) for r in both], "season int, n_source long, n_stored long")
    wanted = F.col(SEASON).isin(differ)
    unpaired = unpaired_rows(rows.where(wanted), stored.select(*rows.columns).where(wanted))
    found = counts.join(unpaired, SEASON, "left").na.fill(0, ["n_missing", "n_extra"])
    return found.withColumn("needs_load", (F.col("n_missing") > 0) | (F.col("n_extra") > 0))


def verify_lake(spark: SparkSession, sources: dict[str, Source], root: str) -> DataFrame:
    """:func:`verify_dataset` of every registered dataset. The lake isn't changed."""
    found = [verify_dataset(spark, source, root, name).select(F.lit(name).alias("dataset"), "*") for name, source in sources.items()]
    return reduce(DataFrame.unionByName, found)
