"""Mix sources to target weights along a time-varying curriculum.

1. Targets. Every source gets its share by weight of all words, but never more
   than ``max_repeats`` times its own size; what a full source can't take goes
   to the others by weight.
2. Demand. The documents of a source stand in a fixed random order, repeated as
   often as its target needs. A cumulative sum of their sizes says which words
   of the source each document supplies; the target falls inside at most one
   document, which is taken in part.
3. Curriculum. A source's weight changes over the run by its schedule. The
   integral of the schedule is the share of the target due by each moment;
   inverting it at a document's cumulative sum gives the document's training
   position in [0, 1). Sorting by position gives the training order.

Cumulative sums go over hash buckets of bounded size first and within each
bucket second, so a source with most of the rows is spread over many tasks.

Defined cases: null text has size 0; empty texts are never taken and have no
position; null is a source of its own and comes last; an empty table gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlake.llm.columns import n_words

#: Documents in one bucket of a source, about.
BUCKET_ROWS = 20_000


class Share(NamedTuple):
    """A source's weight, and its factor over the run at evenly spaced moments, linear between them."""

    weight: float
    schedule: Sequence[float] = (1.0, 1.0)


#: Sources take these in turn, in order of their names: main ones fade, small ones are saved for the end.
SHARES = (Share(5, (1.0, 1.0, 0.5)), Share(2, (1.0, 1.0, 1.0)), Share(1, (0.5, 1.0, 2.0)))


def position(due: Column, schedule: Sequence[float]) -> Column:
    """The moment in [0, 1] by which a schedule has asked for the share ``due`` of its total."""
    step = 1 / (len(schedule) - 1)
    areas = [(a + b) / 2 * step for a, b in zip(schedule, schedule[1:])]
    total, before, found = sum(areas), 0.0, None
    for k, (a, b, area) in enumerate(zip(schedule, schedule[1:], areas)):
        rest = F.greatest(due * total - before, F.lit(0.0))
        # the root of a*t + (b-a)/(2*step)*t^2 = rest, in the form that stays exact when a == b
        t = 2 * rest / (a + F.sqrt(F.greatest(F.lit(a * a) + 2 * (b - a) / step * rest, F.lit(0.0))))
        here = F.least(k * step + F.coalesce(F.nanvl(t, F.lit(0.0)), F.lit(0.0)), F.lit((k + 1) * step))
        before += area
        found = F.when(due * total < before, here) if found is None else found.when(due * total < before, here)
    return found.otherwise(F.lit(1.0))


def source_targets(sizes: DataFrame, shares: Sequence[Share] = SHARES, max_repeats: int = 3) -> DataFrame:
    """Per source, its number ``sid``, size, share and target. One row per source goes through one task."""
    names = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("fills_at", "sid")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weights = F.array(*(F.lit(float(s.weight)) for s in shares))
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("sid", F.row_number().over(names))
        .withColumn("share", (F.col("sid") - 1) % len(shares))
        .withColumn("weight", F.get(weights, F.col("share")))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
    )
    # words per unit of weight if all sources before this one are full; the largest is the true level
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = per_source.withColumn("level", left / F.sum("weight").over(onwards))
    return level.select(
        "source", "sid", "share", "source_size", "n_docs",
        F.least(F.col("most"), F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mix(docs: DataFrame, size: Column, shares: Sequence[Share] = SHARES, max_repeats: int = 3) -> DataFrame:
    """``row`` (the document as it was), size, source_size, target, taken and the sorted position of every document.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted; ``position`` is that of its first use, null if it isn't used.
    ``due`` lists the positions of all uses.
    """
    drawn = F.shiftrightunsigned(F.xxhash64("row.doc_id"), 11) / float(2**53)
    rows = docs.select(F.struct("*").alias("row"), size.cast("long").alias("size")).select(
        "row", "size", F.col("row.source").alias("source"), drawn.alias("drawn")
    )
    targets = source_targets(docs.select("source", size.cast("long").alias("size")), shares, max_repeats)
    bucket = F.floor(F.col("drawn") * F.ceil(F.col("n_docs") / BUCKET_ROWS))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).withColumn("bucket", bucket)

    light = docs.select("source", size.cast("long").alias("size"), F.struct("doc_id").alias("row")).withColumn("drawn", drawn)
    earlier = Window.partitionBy("sid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        placed(light)
        .groupBy("sid", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("sid", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("sid", "bucket").orderBy("drawn", "row.doc_id", "size")
    asked = F.round("target").cast("long")
    passes = F.coalesce(F.floor(asked / F.col("source_size")), F.lit(0))
    taken = F.col("size") * F.col("passes") + F.greatest(
        F.lit(0), F.least(F.col("size"), asked - F.col("passes") * F.col("source_size") - F.col("start"))
    )
    summed = (
        placed(rows)
        .withColumn("inner", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(bases, ["sid", "bucket"])
        .withColumn("start", F.col("base") + F.col("inner"))
        .withColumn("passes", F.when(F.col("source_size") > 0, passes).otherwise(F.lit(0)))
        .withColumn("taken", taken.cast("long"))
    )

    def moment(use: Column) -> Column:
        share_due = (use * F.col("source_size") + F.col("start")) / F.greatest(F.col("target"), F.lit(1.0))
        found = F.lit(None).cast("double")
        for k, share in reversed(list(enumerate(shares))):
            found = F.when(F.col("share") == k, position(share_due, share.schedule)).otherwise(found)
        return found

    uses = F.ceil(F.col("taken") / F.col("size")).cast("int")
    due = F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0), uses - 1), moment))
    return (
        summed.select("row", "size", "source_size", "target", "taken", due.alias("due"))
        .withColumn("position", F.get("due", F.lit(0)))
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document, in training order; unused documents come last."""
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("words"))  # texts stay where they are
    mixed = mix(sized, F.col("words")).select("row.doc_id", "size", "source_size", "target", "taken", "position")
    return mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_order(docs: DataFrame) -> DataFrame:
    """The documents as the mix uses them: left out, once or repeated, sorted by position, with their own columns.

    The one document of a source in which the target ends is used whole.
    """
    mixed = mix(docs, n_words(F.col("text"))).where("taken > 0")
    uses = mixed.select("row", F.explode("due").alias("position"))
    return uses.orderBy("position").select("row.*")
