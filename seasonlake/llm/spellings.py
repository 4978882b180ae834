"""Group the spelling variants of words: frequent words one edit apart, each led to the form most write.

Two words one edit apart (a letter inserted, deleted or replaced) have letter
counts at a squared distance of at most two, and lengths that differ by one at
most. So the words are put in blocks by length, and a matrix product of the
letter counts of two blocks gives the distances of all their pairs at once; only
pairs within two are compared letter by letter.

To keep the products small, the alphabet is dealt into three parts. One edit
touches at most two letters, so near words agree in at least one part, and only
words that agree in one are multiplied. Large groups are cut into blocks for
several tasks.

Defined cases: a null or empty text has no words; repeated rows count each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.llm.columns import lowered
from seasonlake.llm.groups import paired_blocks, runs

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of a near one that is so many times as frequent.
TIMES = 5
#: Words of one group that a task multiplies with each other, at most, and with how many at once.
GROUP, BLOCK = 8192, 1024

#: Letters: a to z and U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
_letter = np.zeros(0x100, np.int64)
_letter[LETTERS] = np.arange(len(LETTERS))
PARTS = 3
#: Letters in the order in which they are dealt to the parts, common ones first, so that each part has its share of any word.
_common = [*map(ord, "etaoinsrhldcumfpgwybvkxjqz"), *range(0xC0, 0x100)]
_part = np.zeros(len(LETTERS), np.int64)
_part[_letter[_common]] = np.arange(len(LETTERS)) % PARTS
_weight = np.random.default_rng(7).integers(1, 1 << 63, len(LETTERS), dtype=np.int64)


def frequent_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words of letters in all texts; A-Z are lowered."""
    runs_of_letters = F.regexp_extract_all(lowered(F.coalesce("text", F.lit(""))), F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select(F.explode(runs_of_letters).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _codes(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def part_keys(words: DataFrame) -> DataFrame:
    """Each word once for each part of the alphabet, with a ``key`` for its letters from that part."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["word"].to_pylist()
            sizes = np.array([len(t) for t in texts], np.int64)
            letter = _letter[np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")]
            row = np.repeat(np.arange(len(texts)), sizes)
            for part in range(PARTS):
                key = np.full(len(texts), part, np.int64)
                mine = _part[letter] == part
                np.add.at(key, row[mine], _weight[letter[mine]])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(sizes.astype(np.int32)), batch["word"], batch["n"]], names=["key", "length", "word", "n"])

    return words.mapInArrow(keyed, "key long, length int, word string, n long")


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by exactly one edit; ``b`` has as many letters or one more."""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :n], axis=1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= n


def near_in_block(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in a list of words, sorted by length, whose words are one edit apart."""
    lengths = np.array([len(w) for w in words])
    cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), len(words)]
    blocks = {int(lengths[a]): (a, _codes(words[a:b])) for a, b in pairwise(cuts)}
    counts = {}
    for size, (_, codes) in blocks.items():
        table = np.zeros((len(codes), len(LETTERS)), np.float32)
        np.add.at(table, (np.repeat(np.arange(len(codes)), size), _letter[codes].ravel()), 1)
        counts[size] = table, (table * table).sum(1)
    for size, (at, codes) in blocks.items():
        for other in (size, size + 1):
            if other not in blocks:
                continue
            there, others = blocks[other]
            for i in range(0, len(codes), BLOCK):
                rows, squares = (x[i : i + BLOCK] for x in counts[size])
                for j in range(i if other == size else 0, len(others), BLOCK):
                    columns, others_squares = (x[j : j + BLOCK] for x in counts[other])
                    a, b = np.nonzero(squares[:, None] + others_squares - 2 * (rows @ columns.T) <= 2)
                    a, b = a + i, b + j
                    if other == size:
                        a, b = a[a < b], b[a < b]
                    step = max(1, (1 << 22) // size)
                    for k in range(0, len(a), step):
                        x, y = a[k : k + step], b[k : k + step]
                        near = one_edit(codes[x], others[y])
                        yield x[near] + at, y[near] + there


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each word one edit apart: ``word, n, near, near_n``. Takes distinct words with their counts."""
    keyed = part_keys(words)
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    grouped = paired_blocks(keyed.join(sizes, "key"), "key", "members", "word", GROUP // 2).select("key", "block", "length", "word", "n")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 2):
            names, n = group["word"].to_pylist(), group["n"].to_numpy()
            for a, b in near_in_block(names):
                a, b = np.concatenate([a, b]), np.concatenate([b, a])
                if len(a):
                    yield pa.RecordBatch.from_pydict({"word": [names[i] for i in a], "n": n[a], "near": [names[i] for i in b], "near_n": n[b]})

    keys = ["key", "block"]
    found = grouped.repartition(*keys).sortWithinPartitions(*keys, "length").mapInArrow(compared, "word string, n long, near string, near_n long")
    return found.distinct()  # near words may agree in several parts


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of every frequent word in the ``text`` of documents.

    ``form`` is the most frequent near word (ties: the first by code points) if
    it has at least ``times`` the word's count, and ``root`` what following the
    forms leads to, the word itself if it has none.
    """
    words = frequent_words(docs, min_letters, min_count).checkpoint()
    most = words.agg(F.max("n")).first()[0]
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    variant = -F.col("best.col1") >= F.col("n") * times
    forms = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(variant, F.col("best.near")).alias("form"),
        F.when(variant, -F.col("best.col1")).alias("form_n"),
    )
    found = forms.withColumn("root", F.coalesce("form", "word")).checkpoint()
    # counts grow by ``times`` with each form, which bounds the steps to a root; every round doubles those taken
    steps = math.log((most or min_count) / min_count, times)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = found.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(onward, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next").checkpoint()
    return found
