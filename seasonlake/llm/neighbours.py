"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Every vector is scaled to length one, turned by one random rotation and kept
as the signs of its components, a bit each, plus one scalar that corrects the
inner product estimated from them. After a random rotation the error of the
estimate has a known spread, so a vector whose estimate, with ``WIDTH`` spreads
on top, stays below scores already found can't be among the nearest. Only the
others are reranked on their original values.

Queries and vectors meet block by block: each block of queries goes to every
group of vector blocks, each pair of blocks returns its best, and those are
merged. Blocks have a bounded size, so memory doesn't depend on the table. The
copies of the queries only pass between tasks: a broadcast would bring all of
them to the driver at once.

Defined cases: vectors that are null, empty or zero, or hold a null or
non-finite component, take no part; vectors are only compared with those of
their own dimension; of rows with the same id the one with the smallest vector
counts; ties go to the smaller id; with fewer than ``k`` candidates all return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spreads of the estimate's error that a reranked vector may be off.
WIDTH = 3.0
#: Bytes of original vectors in a block, about, and queries in one.
BLOCK_BYTES = 4 << 20
QUERY_BYTES = 256 << 10
SEED = 7


@cache
def rotation(dimension: int) -> np.ndarray:
    """The same random orthogonal matrix on every machine."""
    turned, scale = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimension, dimension)))
    return (turned * np.sign(np.diag(scale))).astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated unit vector, and its inner product with those signs at length one."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit.astype(np.float32) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.float32(vectors.shape[1]) ** 0.5


def estimates(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of every query (rows) and coded vector (columns), and the spread of its error per vector."""
    dimension = queries.shape[1]
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    turned = unit.astype(np.float32) @ rotation(dimension)
    spread = np.sqrt(np.maximum(1 - fit**2, 0)) / fit / max(dimension - 1, 1) ** 0.5
    return turned @ signs.T / (np.float32(dimension) ** 0.5 * fit), spread


def nearest(query_ids, queries, ids, vectors, codes, fit, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest vectors of one block: id of the query, ids and scores."""
    guess, spread = estimates(codes, fit, queries)
    lengths = np.linalg.norm(vectors, axis=1)
    few = min(4 * k, len(ids))

    def score(which: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", vectors[which], query) / (lengths[which] * np.linalg.norm(query))

    for query_id, query, row in zip(query_ids, queries, guess):
        first = np.argpartition(-row, few - 1)[:few]
        first = first[ids[first] != query_id]
        least = np.sort(score(first, query))[-k] if len(first) >= k else -np.inf
        chosen = np.flatnonzero((row + WIDTH * spread >= least) & (ids != query_id))
        scores = score(chosen, query)
        best = np.lexsort((ids[chosen], -scores))[:k]
        yield query_id, ids[chosen[best]], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _blocks(rows: DataFrame, size: int, codes: bool) -> DataFrame:
    """Rows (id, vector) in blocks of one dimension, each numbered within its task."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            dimensions = lists.value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                own = np.flatnonzero(dimensions == dimension)
                vectors = lists.take(pa.array(own)).flatten().to_numpy().reshape(-1, dimension)
                step = max(1, size // (8 * int(dimension)))
                for at in range(0, len(own), step):
                    some = np.ascontiguousarray(vectors[at : at + step], "<f8")
                    bits, fit = encode(some) if codes else (np.zeros(0, np.uint8), np.zeros(0, np.float32))
                    values = {"dimension": [int(dimension)], "number": [part + n], "ids": [ids[own[at : at + step]].tobytes()], "vectors": [some.tobytes()]}
                    yield pa.RecordBatch.from_pydict(values | {"codes": [bits.tobytes()], "fit": [fit.tobytes()]}, schema)
                    n += 1

    schema = pa.schema(
        {"dimension": pa.int32(), "number": pa.int32(), "ids": pa.binary(), "vectors": pa.binary(), "codes": pa.binary(), "fit": pa.binary()}
    )
    return rows.mapInArrow(blocks, "dimension int, number int, ids binary, vectors binary, codes binary, fit binary")


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) to each row that is a query."""
    rows = (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = _blocks(rows, BLOCK_BYTES, True).withColumn("slot", F.col("number") % tasks)
    asked = _blocks(rows.where(is_query), QUERY_BYTES, False).select(
        "dimension", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("slot")
    )

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                d = pair["dimension"]
                array = lambda name, kind, width=0: np.frombuffer(pair[name], kind).reshape((-1, width) if width else -1)
                found = list(
                    nearest(
                        array("query_ids", "<i8"), array("queries", "<f8", d), array("ids", "<i8"), array("vectors", "<f8", d),
                        array("codes", np.uint8, -(-d // 8)), array("fit", "<f4"), k,
                    )
                )
                sizes = [len(ids) for _, ids, _ in found]
                yield pa.RecordBatch.from_pydict(
                    {"query_id": np.repeat([q for q, _, _ in found], sizes), "vec_id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([s for _, _, s in found])}
                )

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        data.join(asked.hint("merge"), ["dimension", "slot"])
        .select("dimension", "query_ids", "queries", "ids", "vectors", "codes", "fit")
        .mapInArrow(scored, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
