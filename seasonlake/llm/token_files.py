"""Token ids of a corpus in binary files, in document order, with an offset index beside each file.

``write`` sorts documents by id, encodes each whole text, ends it with
``end_id`` and writes one framed record per document (see ``frames``). A
record holds the document's id and its tokens, two bytes each where the
vocabulary allows, else four. The index is a table of its own with a row per
record (file, byte offset, length), so a shuffled epoch can fetch any record
by one ranged read (``fetch``) without scanning the files.

Defined cases: a null or empty text has only the end token; documents with a
null id come first; repeated ids keep all their records; an empty table gives
no records.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonlake.llm.files import opened, written
from seasonlake.llm.frames import framed, unframed
from seasonlake.llm.tokens import TOGETHER, encoder
from seasonlake.llm.word_hashes import portions

#: Before the tokens: whether there is an id, bytes per token, the id.
HEAD = struct.Struct("<?B6xq")
INDEX = "part int, file string, doc_id long, offset long, bytes long, n_tokens long"


def record(doc_id: int | None, ids: bytes, width: int) -> bytes:
    tokens = np.frombuffer(ids, "<u4").astype("<u2").tobytes() if width == 2 else ids
    return HEAD.pack(doc_id is not None, width, doc_id or 0) + tokens


def parsed(data: bytes) -> tuple[int | None, np.ndarray]:
    """The document's id and its tokens as unsigned 32-bit numbers."""
    known, width, doc_id = HEAD.unpack_from(data)
    return (doc_id if known else None), np.frombuffer(data, f"<u{width}", offset=HEAD.size).astype("<u4")


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, blanks_count: bool = False) -> DataFrame:
    """Write the token files of ``docs`` under ``folder`` and return their index."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, end, at = f"tokens-{part:06d}.tfrecord", struct.pack("<I", end_id), 0
        with encoder(tokenizer, blanks_count) as ids_of, written(f"{folder}/{name}") as out:
            width = 2 if max(ids_of.vocabulary, end_id + 1) <= 1 << 16 else 4
            for batch in portions(batches, characters=TOGETHER):
                ids = [x + end for x in ids_of.encode_all(batch["text"])]
                records = framed([record(d, x, width) for d, x in zip(batch["doc_id"].to_pylist(), ids)])
                sizes = np.array([len(r) for r in records])
                out.write(b"".join(records))
                offsets = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part] * len(ids), pa.int32()), "file": [name] * len(ids), "doc_id": batch["doc_id"],
                     "offset": offsets, "bytes": sizes, "n_tokens": np.array([len(x) // 4 for x in ids])}
                )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoded, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files: doc_id, start (tokens of all records before it), n_tokens and the CRC-32 of its 32-bit ids."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with opened(f"{folder}/{name}") as file:
                    for payloads in unframed(file):
                        found = [parsed(p) for p in payloads]
                        sizes = np.array([len(ids) for _, ids in found], np.int64)
                        yield pa.RecordBatch.from_pydict(
                            {"doc_id": pa.array([d for d, _ in found], pa.int64()), "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                             "ids_crc32": pa.array([zlib.crc32(ids) for _, ids in found], pa.int64())}
                        )
                        start += int(sizes.sum())

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def fetch(folder: str, file: str, offset: int, size: int) -> tuple[int | None, np.ndarray]:
    """One record by its index entry."""
    from io import BytesIO

    with opened(f"{folder}/{file}") as source:
        source.seek(offset)
        data = source.read(size)
    (payload,) = next(unframed(BytesIO(data)))
    return parsed(payload)
