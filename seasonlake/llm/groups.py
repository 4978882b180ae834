"""Work on groups of rows inside tasks: groups of any size, split so that every two rows of a group still meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(rows: DataFrame, group: str, size: str, member: str, most: int) -> DataFrame:
    """Give rows of large groups several ``block`` numbers so that each two members share one.

    ``size`` names the column with the group's number of rows. A group of up to
    ``most`` rows is one block; a larger one is dealt into parts by the hash of
    ``member``, and there is a block for every two parts.
    """
    parts = F.ceil(F.col(size) / most).cast("int")
    own = F.pmod(F.xxhash64(member), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(own, other) * parts + F.greatest(own, other))
    return rows.withColumn("block", F.explode(F.when(parts > 1, pairs).otherwise(F.array(F.lit(0)))))


def runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Rows sorted by their first ``n_keys`` columns, as one table per run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(n_keys)]
        changed = np.zeros(batch.num_rows, bool)
        for k in keys:
            changed[1:] |= k[1:] != k[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        if held and any(held[-1].column(i)[-1].as_py() != k[0] for i, k in enumerate(keys)):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is linked with over any number of links (a, b).

    Each round every node takes the smallest label around it and then the label
    of that label, so the number of rounds grows with the logarithm of the
    longest chain. Rounds are cut by checkpoints in the session's shared folder.
    """
    links = links.where("a <> b").distinct().checkpoint()
    both = links.union(links.select("b", "a")).toDF("node", "other")
    labels = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("label")).checkpoint()
    while True:
        around = both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = labels.join(around, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jumped = lower.join(lower.select(F.col("node").alias("label"), F.col("label").alias("next")), "label", "left")
        after = jumped.select("node", "old", F.least("label", F.coalesce("next", "label")).alias("label")).checkpoint()
        labels = after.select("node", "label")
        if after.where("old <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")
