"""Pack tokenized documents into training sequences of fixed capacity, wasting as little as possible.

Large items, above a third of the capacity, fit at most twice into a sequence:
each is matched with the largest other one that still fits beside it. Smaller
items then go, longest first, where they leave the smallest gap.

Only lengths matter for that, so the plan is made from the number of items of
each length, which is bounded by the capacity however large the corpus is.
Each item then finds its place from its rank among the items of its length.

Documents longer than a sequence are cut into full pieces; the first piece is
the shorter one. Defined cases: a null or empty text is just its end token;
repeated rows are packed as often as they occur; an empty table gives none.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlake.llm.tokens import TOGETHER, encoder
from seasonlake.llm.word_hashes import portions
from seasonlake.workspace import fresh_folder

CAPACITY = 2048


class Bins(NamedTuple):
    """``count`` sequences filled alike: the lengths in them, each with how often it stands there."""

    count: int
    filled: tuple[tuple[int, int], ...]


class Open:
    """Sequences under construction, by the room they have left."""

    def __init__(self, capacity: int) -> None:
        self.by_gap: dict[int, list[Bins]] = defaultdict(list)
        self.gaps = np.zeros(capacity + 1, bool)

    def add(self, gap: int, bins: Bins) -> None:
        self.by_gap[gap].append(bins)
        self.gaps[gap] = True

    def take(self, least: int) -> tuple[int, Bins] | None:
        """Some sequences with the smallest gap that is no smaller than ``least``."""
        at = int(self.gaps[least:].argmax()) + least if least < len(self.gaps) else least
        if at >= len(self.gaps) or not self.gaps[at]:
            return None
        bins = self.by_gap[at].pop()
        self.gaps[at] = bool(self.by_gap[at])
        return at, bins


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Bins]:
    """Sequences for so many items of each length."""
    left = dict(counts)
    sequences = Open(capacity)
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            mate = next((m for m in large if left[m] > (m == length) and m + length <= capacity), None)
            if mate is None:
                sequences.add(capacity - length, Bins(left[length], ((length, 1),)))
                left[length] = 0
            elif mate == length:
                pairs = left[length] // 2
                sequences.add(capacity - 2 * length, Bins(pairs, ((length, 2),)))
                left[length] -= 2 * pairs
            else:
                pairs = min(left[length], left[mate])
                sequences.add(capacity - length - mate, Bins(pairs, ((length, 1), (mate, 1))))
                left[length] -= pairs
                left[mate] -= pairs
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        rest = left[length]
        while rest:
            gap, bins = sequences.take(length) or (capacity, Bins(-(-rest // (capacity // length)), ()))
            each = min(gap // length, rest)
            full = min(bins.count, rest // each)
            sequences.add(gap - each * length, Bins(full, (*bins.filled, (length, each))))
            if full < bins.count:
                sequences.add(gap, Bins(bins.count - full, bins.filled))
            rest -= full * each
    return [b for group in sequences.by_gap.values() for b in group if b.filled]


class Places(NamedTuple):
    """Where the items of one length go: runs of ranks, the sequence and offset each run begins at, items per sequence."""

    ranks: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    each: np.ndarray


def places(packed: list[Bins], sequence: int = 0) -> dict[int, Places]:
    """Where items go if sequences are numbered from ``sequence``."""
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    for bins in packed:
        offset = 0
        for length, each in bins.filled:
            runs[length].append((used[length], sequence, offset, each))
            used[length] += bins.count * each
            offset += length * each
        sequence += bins.count
    return {length: Places(*np.array(r, np.int64).T) for length, r in runs.items()}


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``n`` tokens."""
    first = n % capacity or capacity
    ends = range(first, n + 1, capacity)
    return [(max(0, e - capacity) if e > first else 0, capacity if e > first else first) for e in ends]


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, stretch int, part int, rank long"


def pack(docs: DataFrame, tokenizer: str, end_id: int, blanks_count: bool = True, capacity: int = CAPACITY, stretch: Column | None = None) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Documents that should stay in an order are packed by ``stretch``, a number
    from 0 to at most some dozens: sequences hold documents of one stretch, and
    those of earlier stretches have smaller numbers.
    """
    spark = docs.sparkSession
    end = struct.pack("<I", end_id)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        with encoder(tokenizer, blanks_count) as ids_of:
            for batch in portions(batches, characters=TOGETHER):
                rows = []
                for doc_id, ids, own in zip(batch.column(0).to_pylist(), ids_of.encode_all(batch["text"]), batch.column(2).to_pylist()):
                    ids += end
                    for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), own, part, seen[own, length]))
                        seen[own, length] += 1
                if rows:
                    columns = zip(*rows)
                    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
                    names = [f.split()[0] for f in PIECE.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    # ranks only hold for the run that counted them, so the pieces are stored before anything is derived from them
    folder = fresh_folder(spark, "pieces")
    docs.select(F.col("doc_id").cast("long"), "text", (F.lit(0) if stretch is None else stretch).cast("int").alias("stretch")).mapInArrow(encoded, PIECE).write.parquet(folder)
    pieces = spark.read.schema(PIECE).parquet(folder)
    per_part = pieces.groupBy("stretch", "length", "part").count()
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for row in per_part.groupBy("stretch", "length").agg(F.sum("count").alias("n")).collect():  # at most ``capacity`` rows a stretch
        counts[row["stretch"]][row["length"]] = row["n"]
    found, sequences = {}, 0
    for own in sorted(counts):
        packed = pack_lengths(counts[own], capacity)
        found |= {(own, length): p for length, p in places(packed, sequences).items()}
        sequences += sum(bins.count for bins in packed)
    where = spark.sparkContext.broadcast(found)
    earlier = Window.partitionBy("stretch", "length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("stretch", "length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches, lengths, ranks = (batch.column(c).to_numpy() for c in ("stretch", "length", "rank"))
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            kinds = stretches.astype(np.int64) * (capacity + 1) + lengths
            order = np.argsort(kinds, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(kinds[order])) + 1):
                if len(own):
                    length = int(lengths[own[0]])
                    p = where.value[int(stretches[own[0]]), length]
                    run = np.searchsorted(p.ranks, ranks[own], "right") - 1
                    nth = ranks[own] - p.ranks[run]
                    sequence[own] = p.sequences[run] + nth // p.each[run]
                    offset[own] = p.offsets[run] + nth % p.each[run] * length
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ranked = pieces.join(bases, ["stretch", "length", "part"]).withColumn("rank", F.col("rank") + F.col("base"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "stretch", "rank").mapInArrow(placed, schema)
