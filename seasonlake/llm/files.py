"""Binary files that tasks write to and read from a folder shared by all machines."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filesystem(path: str):
    """The file system and the path on it; takes plain paths and the schemes that Arrow knows."""
    from pyarrow import fs

    if re.match(r"[a-z][a-z0-9+.-]+:", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


@contextmanager
def written(path: str) -> Iterator[BinaryIO]:
    """A new file that appears under its name only when complete, so a lost or repeated task leaves no half file there.

    What a lost task leaves is a draft whose name starts with a dot: Spark's readers pass over it.
    """
    store, place = filesystem(path)
    folder, _, name = place.rpartition("/")
    store.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(draft, compression=None) as out:
        yield out
    store.move(draft, place)


def opened(path: str):
    """A file to read from its start."""
    store, place = filesystem(path)
    return store.open_input_file(place)


def stretches(docs: DataFrame, most: int = 64, least_rows: int = 200) -> tuple[DataFrame, Column]:
    """Divide rows read from files into equal stretches by their order in the files.

    Returns the rows with a column for the number of their stretch, and that
    column. A stretch has ``least_rows`` rows or more. Takes a table as it is read.
    """
    name, place = "_stretch_file", F.col("_metadata.row_index")
    placed = docs.select("*", F.col("_metadata.file_name").alias(name), place.alias("_stretch_row"))
    counts = sorted(placed.groupBy(name).count().collect(), key=lambda r: (len(r[0].split("-")[1]) if "-" in r[0] else 0, r[0]))  # a row per file
    total, starts = 0, []
    for _, n in counts:
        starts.append(total)
        total += n
    number = max(1, min(most, total // least_rows))
    # an Arrow table needs no Python workers of its own to become a DataFrame
    first = pa.table({name: pa.array([file for file, _ in counts], pa.string()), "_stretch_start": pa.array(starts, pa.int64())})
    offsets = F.broadcast(docs.sparkSession.createDataFrame(first))
    return placed.join(offsets, name), F.floor((F.col("_stretch_start") + F.col("_stretch_row")) * number / max(total, 1))
