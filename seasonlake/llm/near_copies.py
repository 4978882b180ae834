"""Join documents whose sets of word n-grams are alike (Jaccard), by adaptive multi-match prefixes.

Put the n-grams of every document in one common order, rare ones first. Two
documents that are alike must share at least one n-gram within a short prefix
of each, and at least k within prefixes k-1 longer. Prefixes that hold common
n-grams would find many candidates, so the more of them a document has, the
longer its prefix and the more shared n-grams are asked before it is verified.

1. Documents with equal sets form a class; from here on a class is one row.
2. Classes meet at the n-grams of their shortest prefixes, each with its whole
   longer prefix. N-grams that only one class has are dropped, and of those that
   the same classes have, one stands for all.
3. Classes that share enough of their prefixes are candidates. Each n-gram
   reports only links that connect its candidates, never all their pairs.
4. Connected candidates form a family. All pairs of a family are verified on
   the full sets, inside tasks, and again only connecting links are reported.
5. Connected classes form a component.

Large groups are split into blocks (see ``groups``), so no task holds one
whole. Which n-grams are common is estimated from how common their words are in
all documents, counted in a table of fixed size; it only affects the order, not
the result.

Sets are held as 64-bit hashes. Defined cases: a text with fewer than ``n``
words has its whole sequence of words as one n-gram; a null or blank text has
none and is linked with nothing, as is a row without an id; rows with one id
and different texts are judged text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlake.llm.common import COUNTER_BITS, bit_table, counter, levels, marked_in, occurrences, repeated_table
from seasonlake.llm.groups import components, paired_blocks, runs
from seasonlake.llm.word_hashes import phrases, portions, whole, word_hashes
from seasonlake.workspace import fresh_folder

#: Rows of an n-gram, and full sets of a family, that a block may hold.
PREFIX_BLOCK = 2000
SET_BLOCK = 1000

#: N-grams of the same classes travel as one with their number, in so many bits.
WEIGHT_BITS = 8
WEIGHTS = np.arange(1 << WEIGHT_BITS)
WEIGHTS[-1] = 1 << 20

#: Sets of a block that are compared with all others at once, and elements looked at together.
STRIP = 256
WIDTH = 1024


class Alike(NamedTuple):
    """Sets of word ``n``-grams are alike when 100 * shared >= ``percent`` * all."""

    n: int = 5
    percent: int = 80


def gram_sets(texts: pa.StringArray, n: int) -> Iterator[np.ndarray]:
    """The sorted set of n-grams of each text; A-Z count as a-z."""
    words, starts = word_hashes(texts, lower=True)
    grams = phrases(words, n)
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        yield np.unique(grams[a : b - n + 1]) if b - a >= n else whole(words[a:b]) if b > a else grams[:0]


def ranked_sets(texts: pa.StringArray, n: int, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sets of n-grams with how common each is likely to be: the sum of its words' levels.

    Words keep their share of a corpus as it grows, so this tells rare n-grams
    from common ones at any size, which counts of n-grams in a bounded table don't.
    """
    words, starts = word_hashes(texts, lower=True)
    grams, sums = phrases(words, n), np.cumsum([0, *common[counter(words)].astype(np.int64)])
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        if b - a >= n:
            own, at = np.unique(grams[a : b - n + 1], return_index=True)
            yield own, sums[at + a + n] - sums[at + a]
        else:
            yield whole(words[a:b]) if b > a else grams[:0], np.zeros(min(b - a, 1), np.int64)


def prefix(grams: np.ndarray, level: np.ndarray, expected_once: float, percent: int) -> tuple[np.ndarray, int, int]:
    """The first n-grams of a set, how many of them a similar document must share, and how many make up the shortest prefix.

    Half as many again as the shortest prefix has, and up to twice as many if it
    holds n-grams above the level at which one is expected to occur by chance.
    """
    needed = -(-len(grams) * percent // 100)
    order = np.lexsort((grams, level))
    shortest = len(grams) - needed + 1
    cost = int(np.maximum(level[order[:shortest]] - expected_once, 0).sum())
    extra = min(needed - 1, 2 + shortest // 2 + min(cost, shortest // 2))
    return grams[order[: shortest + extra]], 1 + extra, shortest


def shared(lists: list[np.ndarray], weights: list[np.ndarray] | None = None) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """How many elements each two of some sets have in common, a strip at a time: a few sets, themselves with all later ones, the numbers.

    An element counts by its weight. What is held grows with the sets and with
    their number, not with its square.
    """
    found, column, seen = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    weight = np.ones(len(found), np.float32)
    if weights:
        weight[column] = np.concatenate(weights)
    row, useful = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), seen[column] > 1
    row, column = row[useful], column[useful]
    order = np.argsort(column, kind="stable")
    row, column, weight = row[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1, weight[seen > 1]
    cuts = np.searchsorted(column, np.arange(0, len(weight) + WIDTH, WIDTH))
    for first in range(0, len(lists), STRIP):
        total = np.zeros((min(STRIP, len(lists) - first), len(lists) - first), np.float32)
        for at, a, b in zip(range(0, len(weight), WIDTH), cuts, cuts[1:]):
            later = row[a:b] >= first
            held = np.zeros((len(lists) - first, min(WIDTH, len(weight) - at)), np.float32)
            held[row[a:b][later] - first, column[a:b][later] - at] = 1
            total += (held[: len(total)] * weight[at : at + WIDTH]) @ held.T
        yield slice(first, first + STRIP), slice(first, None), total


def links_of(n: int, strips: Iterator[np.ndarray]) -> Iterator[tuple[int, int]]:
    """A link from the first member of each connected part to every other one.

    ``strips`` tell which members are linked, some of them against themselves
    and all later ones; none is asked for once all that are left are connected.
    """
    part, i = np.arange(n), 0
    while i < n and (part[i:] != part[i]).any():
        for linked in next(strips):
            near = np.unique(part[i:][linked[-(n - i) :]])
            if len(near) > 1 or (len(near) and near[0] != part[i]):
                joined = np.isin(part, [*near, part[i]])
                part[joined] = part[joined].min()
            i += 1
    others = np.flatnonzero(part != np.arange(n))
    yield from zip(part[others].tolist(), others.tolist())


def least_asked(size: int, percent: int) -> int:
    """What any document similar to one with so many n-grams asks for at least."""
    smallest = -(-size * percent // 100)
    needed = -(-smallest * percent // 100)
    return 1 + min(needed - 1, 2 + (smallest - needed + 1) // 2)


def meetings(of_node: DataFrame) -> DataFrame:
    """A row (gram, n, node, asked, grams) for each n-gram at which a class may first meet a similar one.

    Similar classes share nothing ahead of the n-gram at which they first meet,
    as all follow one order. So only what comes from there on is sent along, and
    nothing where that is less than any similar class asks for.
    """

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            lists = (batch[c].to_numpy(zero_copy_only=False) for c in ("entries", "places", "sizes"))
            for node, asked, fewest, entries, places, sizes in zip(*(batch[c].to_pylist() for c in ("node", "asked", "fewest")), *lists):
                order = np.argsort(places)
                entries, sizes = entries[order], sizes[order]
                ahead = np.cumsum(WEIGHTS[entries & (len(WEIGHTS) - 1)][::-1])[::-1]
                for i in np.flatnonzero((sizes > 1) & (ahead >= fewest)).tolist():
                    for column, value in zip(columns, (entries[i] >> WEIGHT_BITS, sizes[i], node, asked, entries[i:])):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["gram", "n", "node", "asked", "grams"])

    return of_node.mapInArrow(met, "gram long, n int, node long, asked int, grams array<long>")


def candidates(prefixes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all classes whose prefixes (node, asked, fewest, keys, grams) share enough n-grams.

    Classes meet at the n-grams of their shortest prefixes, the first ``keys`` of each; the others only count.
    """
    spread = prefixes.select("node", "keys", F.posexplode("grams").alias("place", "gram")).select("node", "gram", "place", (F.col("place") < F.col("keys")).alias("key"))
    members = F.bit_xor(F.xxhash64("node", "key")).alias("members")
    held_by = spread.groupBy("gram").agg(F.count("*").alias("n"), F.count_if("key").alias("n_keys"), members).where("n > 1")
    chosen = held_by.groupBy("n", "n_keys", "members").agg(F.min("gram").alias("gram"), F.count("*").alias("weight"))
    # an entry has its weight in the last bits; the greatest stands for any above
    entry = F.shiftleft(F.shiftright("gram", WEIGHT_BITS), WEIGHT_BITS).bitwiseOR(F.least("weight", F.lit((1 << WEIGHT_BITS) - 1)))
    useful = spread.join(chosen.select("gram", F.col("n_keys").cast("int").alias("n_keys"), entry.alias("entry")), "gram")
    lists = {"entries": F.col("entry"), "places": F.col("place"), "sizes": F.when(F.col("key"), F.col("n_keys")).otherwise(F.lit(0))}
    of_node = useful.groupBy("node").agg(*(F.collect_list(c).alias(name) for name, c in lists.items()))
    rows = paired_blocks(meetings(of_node.join(prefixes.select("node", "asked", "fewest"), "node")), "gram", "n", "node", PREFIX_BLOCK)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for group in runs(batches, 2):
            nodes, asked = group["node"].to_numpy(), group["asked"].to_numpy()
            entries = [np.asarray(x) for x in group["grams"].to_numpy()]
            lists, weights = [x >> WEIGHT_BITS for x in entries], [WEIGHTS[x & (len(WEIGHTS) - 1)] for x in entries]
            if len(nodes) == 2:
                first = dict(zip(lists[0].tolist(), weights[0].tolist()))
                some = [(0, 1)] if sum(first.get(g, 0) for g in lists[1].tolist()) >= asked.min() else []
            else:
                some = links_of(len(nodes), (counts >= np.minimum.outer(asked[own], asked[later]) for own, later, counts in shared(lists, weights)))
            found.update((int(nodes[i]), int(nodes[j])) for i, j in some)
            if len(found) > 100_000:
                yield _pairs(found)
                found.clear()
        yield _pairs(found)

    keyed = rows.select("gram", "block", "node", "asked", "grams").repartition("gram", "block").sortWithinPartitions("gram", "block", "node")
    return keyed.mapInArrow(linked, "a long, b long")


def _pairs(found: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def verified(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all alike classes, from (family, n, node, grams) with ``n`` classes in the family."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 2):
            nodes, lists = group["node"].to_numpy(), [np.frombuffer(g.as_py(), "<u8") for g in group["grams"]]
            sizes = np.array([len(x) for x in lists])
            # 100 * shared >= percent * (all)
            alike = (common.astype(np.int64) * (100 + percent) >= percent * np.add.outer(sizes[own], sizes[later]) for own, later, common in shared(lists))
            yield _pairs({(int(nodes[i]), int(nodes[j])) for i, j in links_of(len(nodes), alike)})

    rows = paired_blocks(sets, "family", "n", "node", SET_BLOCK).select("family", "block", "node", "grams")
    return rows.repartition("family", "block").sortWithinPartitions("family", "block", "node").mapInArrow(linked, "a long, b long")


def near_copies(docs: DataFrame, alike: Alike = Alike()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id linked with it, directly or not) of every document.

    ``version`` (a hash of the text) and ``component`` (null for empty sets)
    tell rows and components apart where ids repeat.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    counts = occurrences(docs, lambda texts: word_hashes(texts, lower=True)[0])
    common = spark.sparkContext.broadcast(levels(counts))
    # an n-gram occurs as often as there are words, times its words' shares
    expected_once = alike.n * COUNTER_BITS - float(np.log2(max(counts.sum(), 1)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes, nodes, asked, fewest, keys, grams = [], [], [], [], [], []
            for own, level in ranked_sets(batch.column(1), alike.n, common.value):
                some, least, shortest = prefix(own, level, expected_once, alike.percent) if len(own) else (own, 1, 0)
                sizes.append(len(own))
                nodes.append(whole(own).view(np.int64)[0] if len(own) else None)
                asked.append(least)
                fewest.append(least_asked(len(own), alike.percent))
                keys.append(shortest)
                grams.append(some.view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, grams)]), pa.int32()), pa.array(np.concatenate(grams) if grams else [], pa.int64()))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *(pa.array(c, pa.int32()) for c in (asked, fewest, keys)), lists, batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "asked", "fewest", "keys", "grams", "version"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            own = list(gram_sets(batch.column(3), alike.n))
            nodes = [whole(g).view(np.int64)[0] if len(g) else None for g in own]
            sets = pa.array([g.astype("<u8").tobytes() for g in own], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(nodes, pa.int64()), sets], ["family", "n", "node", "found", "grams"])

    folder, schema = fresh_folder(spark, "near-copies"), "doc_id long, n_shingles long, node long, asked int, fewest int, keys int, grams array<long>, version long"
    docs.mapInArrow(described, schema).write.parquet(folder)
    known = spark.read.schema(schema).parquet(folder)
    linkable = known.where("node IS NOT NULL AND doc_id IS NOT NULL")
    classes = linkable.groupBy("node")
    repeated = spark.sparkContext.broadcast(repeated_table(linkable.select(F.explode("grams").alias("gram"))))

    def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.asarray(g) for g in batch["grams"].to_numpy(zero_copy_only=False)]
            useful = [marked_in(g.view(np.uint64), repeated.value) for g in lists]
            keys = [int(u[:k].sum()) for u, k in zip(useful, batch["keys"].to_pylist())]
            some = [i for i, k in enumerate(keys) if k]
            grams = pa.array([lists[i][useful[i]] for i in some], pa.list_(pa.int64()))
            at = pa.array(some, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c].take(at) for c in ("node", "asked", "fewest")), pa.array([keys[i] for i in some], pa.int32()), grams], ["node", "asked", "fewest", "keys", "grams"])

    thin = linkable.select("node", "asked", "fewest", "keys", "grams").mapInArrow(thinned, "node long, asked int, fewest int, keys int, grams array<long>")
    prefixes = thin.groupBy("node").agg(*(F.first(c).alias(c) for c in ("asked", "fewest", "keys", "grams")))
    families = components(candidates(prefixes))
    members = families.join(families.groupBy("component").agg(F.count("*").alias("n")), "component").join(
        classes.agg(F.min("doc_id").alias("doc_id")), "node"
    )
    wanted = spark.sparkContext.broadcast(bit_table(members.select(F.xxhash64("doc_id"))))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked_in(batch["place"].to_numpy().view(np.uint64), wanted.value))).select(["doc_id", "text"])

    # most documents have no candidates; their texts needn't travel
    read = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("place")).mapInArrow(likely, "doc_id long, text string")
    texts = members.join(read, "doc_id").select(F.col("component").alias("family"), "n", "node", "text")
    sets = texts.mapInArrow(full_sets, "family long, n long, node long, found long, grams binary").where("node = found")
    joined = components(verified(sets, alike.percent))
    firsts = classes.agg(F.min("doc_id").alias("first")).join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = firsts.join(smallest, "component").select("node", "component", "component_id")
    labelled = known.select("doc_id", "n_shingles", "node", "version").join(ids, "node", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id, "version", "component")


def one_of_each(docs: DataFrame, alike: Alike = Alike()) -> DataFrame:
    """Only the first document of every group of near copies, equal rows included; texts without words all stay."""
    found = near_copies(docs, alike)
    firsts = found.groupBy(F.coalesce("component", F.xxhash64("doc_id", "version"))).agg(F.min(F.struct("doc_id", "version")).alias("first"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"))
    same = F.col("id").eqNullSafe(F.col("first.doc_id")) & (rows["version"] == F.col("first.version"))
    repeats = Window.partitionBy("id", "version").orderBy("id")
    kept = rows.join(firsts.select("first"), same, "left_semi").withColumn("nth", F.row_number().over(repeats))
    return kept.where("nth = 1").select("row.*")
