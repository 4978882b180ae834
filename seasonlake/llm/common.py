"""Which phrases are common in a corpus, and which occur more than once, in tables of fixed size over all documents.

Both are safe to act on: a phrase taken for more common than it is only costs
time, and one that occurs twice is never taken for one that doesn't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.llm.word_hashes import portions

#: Counters, each for the phrases with so many equal first bits; 4 bytes each while counting, 1 when sent to tasks.
COUNTER_BITS = 20
#: The table of repeated phrases has 2 to this power bits: 16 MB.
TABLE_BITS = 27
#: Parts in which tables are put together.
RANGES = 64


def counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def commonness(docs: DataFrame, grams_of: Callable[[pa.StringArray], np.ndarray]) -> np.ndarray:
    """For each counter, how far its phrases (hashed by ``grams_of``) are above the average, in steps of a doubling; fixed size."""
    return levels(occurrences(docs, grams_of))


def levels(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts / max(counts.mean(), 1) + 1).round().astype(np.uint8)


def occurrences(docs: DataFrame, grams_of: Callable[[pa.StringArray], np.ndarray]) -> np.ndarray:
    """How many phrases each counter has."""
    width = (1 << COUNTER_BITS) // RANGES

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in portions(batches):
            total += np.bincount(counter(grams_of(batch["text"])), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"range": pa.array(range(RANGES), pa.int32()), "counts": [total[k * width : (k + 1) * width].astype("<u4").tobytes() for k in range(RANGES)]})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[k] = total.get(k, 0) + np.frombuffer(counts.as_py(), "<u4").astype("<i8")
        if total:
            yield pa.RecordBatch.from_pydict({"range": pa.array(total, pa.int32()), "counts": [t.tobytes() for t in total.values()]})

    schema = "range int, counts binary"
    rows = docs.select("text").mapInArrow(counted, schema).repartition("range").mapInArrow(summed, schema).collect()  # RANGES rows
    return np.concatenate([np.frombuffer(r["counts"], "<i8") for r in sorted(rows)]) if rows else np.zeros(1 << COUNTER_BITS)


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def repeated_table(hashes: DataFrame) -> np.ndarray:
    """A table that marks the hashes found in more than one row."""
    hash_ = hashes.columns[0]
    return bit_table(hashes.groupBy(hash_).agg(F.count("*").alias("n")).where("n > 1").select(hash_))


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A packed bit for each place of the table: whether any of the hashes falls there."""
    width = (1 << TABLE_BITS) // RANGES

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            place = _place(batch.column(0).to_numpy().view(np.uint64))
            for k in np.unique(place // width).tolist():
                tables.setdefault(k, np.zeros(width, bool))[place[place // width == k] % width] = True
        for k, bits in tables.items():
            yield pa.RecordBatch.from_pydict({"range": pa.array([k], pa.int32()), "bits": [np.packbits(bits).tobytes()]})

    ranges = hashes.repartition(F.shiftrightunsigned(hashes.columns[0], 65 - RANGES.bit_length())).mapInArrow(marked, "range int, bits binary")
    table = np.zeros((RANGES, width // 8), np.uint8)
    for row in ranges.collect():  # RANGES rows
        table[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def marked_in(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each hash may be one that the table marks; a few others pass too, more as the table fills."""
    place = _place(hashes)
    return ((table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1).astype(bool)
