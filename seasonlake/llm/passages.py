"""Remove passages that a corpus holds already, found with compressed full-text indexes.

Every window of ``WINDOW`` words whose words also start earlier (in a document
with a smaller id, or before in the same one) goes; the first copy stays.

1. Anchors. Each window is named by its rarest short phrase, so equal windows
   have equal names. Neighbouring windows mostly share theirs; the words they
   cover together are a segment.
2. Segments whose anchor occurs once in the corpus can't repeat and are dropped.
   A bit table of fixed size remembers which anchors repeat; when it gets full
   at very large scale, more segments than needed go on, but none is missed.
3. Segments with equal names meet in one task, oldest first. They are indexed
   in shards of bounded size and streamed through their index: a backward search
   finds the windows that begin alike, and all but the oldest of them go.
4. Crowded anchors get longer names and are dealt over ``SALTS`` groups. What
   stays in each group, at most one copy of every window, meets once more.
5. The covered words are removed from the whole texts.

Words are compared as 32-bit hashes within a name. Defined cases: a null
text has no words; texts shorter than a window stay; a document without an id
comes first, as in any ascending order; documents with equal ids are ordered
by their texts' hashes; rows equal in both are one document and fare alike.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.llm.columns import WORD
from seasonlake.llm.common import bit_table, commonness, counter, marked_in
from seasonlake.llm.fm_index import SEPARATOR, FMIndex
from seasonlake.llm.word_hashes import phrases, portions, scrambled, word_hashes
from seasonlake.workspace import fresh_folder

WINDOW = 20
#: Words in an anchor, and in the phrase added to the names of crowded ones.
ANCHOR, LONGER = 5, 12
#: An anchor with more segments than this is crowded.
CROWDED = 1000
#: Groups over which the segments of a crowded anchor are dealt.
SALTS = 256
#: Windows in a segment of a crowded anchor, at most.
LONGEST = 64
#: Words taken into one index, about.
SHARD_WORDS = 1_000_000


class Segments(NamedTuple):
    """Runs of windows that share a name: text and first window of each, number of windows, name, whether it is crowded; and all words."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    name: np.ndarray
    crowded: np.ndarray
    first: np.ndarray
    words: np.ndarray


def segments(texts: pa.StringArray, common: np.ndarray, marks: np.ndarray | None = None) -> Segments:
    """The segments of all texts. ``marks`` tells crowded anchors; without it none counts as crowded."""
    words, bounds = word_hashes(texts)
    if len(words) < WINDOW:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none.view(np.uint64), none.astype(bool), none, words)
    grams = phrases(words, ANCHOR)
    order = (common[counter(grams)].astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
    n = len(words) - WINDOW + 1
    chosen, least = np.arange(n), order[:n].copy()
    for k in range(1, WINDOW - ANCHOR + 1):  # the leftmost of the rarest phrases of each window
        lower = order[k : k + n] < least
        chosen[lower] = np.flatnonzero(lower) + k
        least = np.minimum(least, order[k : k + n])
    text = np.searchsorted(bounds, np.arange(n), "right") - 1
    inside = np.arange(n) + WINDOW <= bounds[text + 1]
    name, run = grams[chosen], chosen.view(np.uint64)
    crowded = np.zeros(n, bool) if marks is None else marked_in(~name, marks)
    if crowded.any():
        longer = phrases(words, LONGER)
        least = np.minimum.reduce([longer[k : k + n] for k in range(WINDOW - LONGER + 1)])
        name = np.where(crowded, scrambled(name + least), name)
        run = np.where(crowded, name, run)  # a phrase repeated over and over is one long run
    new = np.ones(n, bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    new |= (np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))) % LONGEST == 0
    first = np.flatnonzero(new & inside)
    ends = np.append(np.flatnonzero(new | ~inside), n)
    last = ends[np.searchsorted(ends, first, "right")]
    return Segments(text[first], first - bounds[text[first]], last - first, name[first], crowded[first], first, words)


def anchor_marks(docs: DataFrame, common) -> np.ndarray:
    """A table that marks the anchors of two segments or more, and the complements of crowded ones."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_pydict({"anchor": segments(batch["text"], common.value).name.view(np.int64)})

    counts = docs.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    crowded = F.when(F.col("n") > CROWDED, F.array("anchor", F.bitwise_not("anchor")))
    return bit_table(counts.select(F.explode(F.coalesce(crowded, F.array("anchor"))).alias("mark")))


def places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of several runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def later_windows(words: pa.Array, age: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of segments, oldest first, whether its words also start earlier; its segment and its place there.

    Segments of equal ``age`` are one. Equal segments are indexed once.
    """
    contents = words.dictionary_encode()
    content = contents.indices.to_numpy()
    distinct = contents.dictionary
    bounds = np.frombuffer(distinct.buffers()[1], np.int32)[distinct.offset : distinct.offset + len(distinct) + 1] // 4
    sizes = np.diff(bounds)
    codes = np.unique(np.frombuffer(distinct.buffers()[2], "<u4")[bounds[0] : bounds[-1]], return_inverse=True)[1]
    text = np.full(len(codes) + len(sizes), SEPARATOR, np.int64)
    text[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = codes + 1

    counts = sizes - WINDOW + 1
    place = places(counts)
    low, high = FMIndex(text).search(np.lib.stride_tricks.sliding_window_view(text, WINDOW)[np.repeat(bounds[:-1] - bounds[0] + np.arange(len(sizes)), counts) + place])
    longest = int(counts.max())
    oldest = np.repeat(age[np.unique(content, return_index=True)[1]], counts) * longest + place
    alike = np.flatnonzero(high - low > 1)  # windows found in more than one place: the same range means the same words
    order = alike[np.lexsort((oldest[alike], low[alike]))]
    group = np.flatnonzero(np.diff(low[order], prepend=-1))
    oldest[order] = np.repeat(oldest[order[group]], np.diff(group, append=len(order)))

    own = counts[content]
    segment, at = np.repeat(np.arange(len(content)), own), places(own)
    return oldest[np.repeat((np.cumsum(counts) - counts)[content], own) + at] < age[segment] * longest + at, segment, at


SEGMENT = "name long, crowded boolean, id long, version long, start long, words binary"


def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream segments, sorted by name and age, through the indexes of their shards.

    Yields word ranges that start earlier too (low, high), and each crowded
    segment (with its words) that has a window not found before.
    """
    waiting: list[pa.RecordBatch] = []
    size = known = 0
    for batch in chain(batches, [None]):
        if batch is not None:
            if batch.num_rows:
                waiting.append(batch)
                size += batch["words"].nbytes
            if size < SHARD_WORDS * 4:
                continue
        if not waiting:
            continue
        shard = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        name, crowded = shard["name"].to_numpy(), shard["crowded"].to_numpy(zero_copy_only=False)
        key = np.stack([name, *(shard[c].to_numpy() for c in ("id", "version", "start"))])
        age = np.cumsum(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
        alone = np.append(True, name[1:] != name[:-1]) & np.append(name[1:] != name[:-1], True)
        use = np.flatnonzero(~alone | crowded)
        fresh = np.ones(len(name), bool)
        if len(use):
            later, segment, at = later_windows(shard["words"].take(pa.array(use)), age[use])
            fresh[use] = np.bincount(segment, ~later, len(use)) > 0
            edge = np.append(at[1:] == 0, True)
            begin = np.flatnonzero(later & ((at == 0) | ~np.append(False, later[:-1])))
            end = np.flatnonzero(later & (edge | ~np.append(later[1:], False)))
            row = use[segment[begin]]
            new = row >= known
            row, begin, end = row[new], begin[new], end[new]
            start = key[3][row]
            yield _found(id=key[1][row], version=key[2][row], low=start + at[begin], high=start + at[end] + WINDOW)
        left = shard.filter(pa.array(fresh & crowded & (np.arange(len(name)) >= known)))
        if left.num_rows:
            yield _found(**{c: left[c] for c in left.schema.names if c != "crowded"})
        kept = shard.filter(pa.array(fresh & (name == name[-1])))
        waiting, size, known = [kept] if kept.num_rows else [], 0, kept.num_rows
        if batch is None:
            return


FOUND = pa.schema([(c, pa.int64()) for c in ("name", "id", "version", "start", "low", "high")] + [("words", pa.binary())])


def _found(**columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in FOUND], schema=FOUND)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Word ranges (id, version, low, high) to remove, for documents (id, version, text) in the order of id and version."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(commonness(docs, lambda texts: phrases(word_hashes(texts)[0], ANCHOR)))
    marks = spark.sparkContext.broadcast(anchor_marks(docs, common))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            s = segments(batch["text"], common.value, marks.value)
            use = np.flatnonzero(s.crowded | marked_in(s.name, marks.value))
            sizes = s.windows[use] + WINDOW - 1
            codes = (s.words[np.repeat(s.first[use], sizes) + places(sizes)] >> np.uint64(32)).astype("<u4")
            ends = pa.array(np.append(0, np.cumsum(sizes)) * 4, pa.int32())
            words = pa.Array.from_buffers(pa.binary(), len(use), [None, ends.buffers()[1], pa.py_buffer(codes)])
            of = pa.array(s.text[use])
            columns = [pa.array(s.name[use].view(np.int64)), pa.array(s.crowded[use]), batch["id"].take(of), batch["version"].take(of), pa.array(s.start[use]), words]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SEGMENT.split(", ")])

    def search(rows: DataFrame, *keys) -> DataFrame:
        together = rows.repartition("name", *keys).sortWithinPartitions("name", "id", "version", "start")
        return together.mapInArrow(searched, "name long, id long, version long, start long, low long, high long, words binary")

    salt = F.when(F.col("crowded"), F.pmod(F.xxhash64("id", "start"), F.lit(SALTS)))
    folder = fresh_folder(spark, "repeated-passages")  # read twice
    search(docs.select("id", "version", "text").mapInArrow(cut, SEGMENT), salt).write.parquet(folder)
    found = spark.read.parquet(folder)
    left = found.where("words IS NOT NULL").select("name", F.lit(True).alias("crowded"), "id", "version", "start", "words")
    return found.union(search(left)).where("words IS NULL").select("id", "version", "low", "high")


def cut_out(text: str, ranges: list[tuple[int, int]]) -> tuple[int, str]:
    """Number of words removed, and the text without them."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    parts, removed, at, done = [], 0, 0, 0
    for low, high in sorted(ranges):
        if high > done:
            low = max(low, done)
            parts.append(text[at : spans[low][0]] if low >= done else "")
            removed, done, at = removed + high - low, high, spans[high - 1][1]
    return removed, "".join([*parts, text[at:]])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (the document as it was), n_words, n_removed, text (what is left) and kept_sha256 (of the kept words joined by one space)."""
    first_of_all = F.lit(-(2**63))
    keyed = docs.select(
        F.struct("*").alias("row"), "text", F.coalesce(F.col("doc_id").cast("long"), first_of_all).alias("id"), F.xxhash64("text").alias("version")
    )
    ranges = repeated_ranges(keyed.select("id", "version", "text"))
    by_document = ranges.groupBy("id", "version").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = re.compile(WORD).findall
        for batch in portions(batches):
            rows = []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
                removed, left = cut_out(text, [(r["low"], r["high"]) for r in ranges]) if ranges else (0, text)
                words = words_of(left or "")
                rows.append((len(words) + removed, removed, left, hashlib.sha256(" ".join(words).encode()).hexdigest()))
            n_words, n_removed, texts, digests = zip(*rows)
            columns = [batch["row"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_removed", "text", "kept_sha256"])

    slim = keyed.withColumn("row", F.col("row").dropFields("text")) if len(docs.columns) > 1 else keyed
    schema = f"row {slim.schema['row'].dataType.simpleString()}, n_words long, n_removed long, text string, kept_sha256 string"
    return slim.join(by_document, ["id", "version"], "left").select("row", "text", "ranges").mapInArrow(cut, schema)


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, in their own columns; those with nothing left go."""
    cut = without_repeats(docs).where("n_removed < n_words OR n_words = 0")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
