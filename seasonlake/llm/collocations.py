"""Find the phrases of each language whose words keep company, by counting all phrases in suffix trees.

Every word starts a suffix of up to four words that ends with its piece of
text (pieces end at punctuation and line breaks). The suffixes of a language
form a tree cut at that depth, and a phrase occurs as often as suffixes pass
through its node. The tree is built in parts that fit in memory:

- suffixes are grouped by their first word; a word that too many suffixes
  begin with is split by its second word, and so on, until each group is
  within ``GROUP_BYTES``;
- tasks send each group's suffixes, equal ones of a batch counted together;
- each group is sorted by words into a subtree, whose leaf totals, added up
  over the range below a node, give the counts of all its phrases.

A phrase is scored by its count against those of its two parts, at the cut
where it scores lowest. Words are told apart by 64-bit hashes within a group.

Defined cases: a null text has no words; a null language is ``und``; repeated
rows count each time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlake.llm.groups import runs
from seasonlake.llm.word_hashes import PHRASE_STEP, powers, scrambled, word_hashes

DEPTH = 4
#: Suffixes held at once while a subtree is built, in bytes of their text.
GROUP_BYTES = 48 << 20
#: Text read at once, in bytes.
PORTION = 1 << 20

PIECE_END = re.compile(b"[.,;:!?\n\x0b\x0c\r]")

#: What becomes of each byte: A-Z lowered, a tab is a space, and the marks that end a piece are line breaks.
_plain = np.arange(256, dtype=np.uint8)
_plain[ord("A") : ord("Z") + 1] += 32
_plain[ord("\t")] = ord(" ")
_plain[list(b".,;:!?\n\x0b\x0c\r")] = ord("\n")


@dataclass(frozen=True)
class Rules:
    """Phrases of at least ``least`` occurrences count; one inside a longer phrase goes if that has ``inside_percent`` of its occurrences."""

    least: int = 30
    inside_percent: int = 80
    most: int = 2000


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str]]]:
    """Texts and their languages, about ``PORTION`` bytes at a time; longer texts are cut where a piece ends."""
    texts: list[bytes] = []
    langs: list[str] = []
    held = 0
    for batch in batches:
        for text, lang in zip(batch["text"].cast(pa.large_binary()), batch["lang"]):
            text, lang, at = text.as_py(), lang.as_py(), 0
            while at < len(text):
                end = PIECE_END.search(text, at + PORTION - held)
                to = end.end() if end and end.end() > at else len(text)
                texts.append(text[at:to])
                langs.append(lang)
                held, at = held + to - at, to
                if held >= PORTION:
                    yield texts, langs
                    texts, langs, held = [], [], 0
    if texts:
        yield texts, langs


class Suffixes:
    """The suffixes of some texts, one for each word."""

    def __init__(self, texts: list[bytes], langs: list[str]) -> None:
        self.langs, lang_of = np.unique(np.array(langs, object), return_inverse=True)
        self.data = _plain[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        self.starts, ends, lines, hashes = words(self.data)
        text_of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, "right")
        self.lang = lang_of[text_of]
        seeds = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in self.langs], np.uint64)
        n, factors = len(self.starts), powers(PHRASE_STEP, DEPTH + 1)[1:]
        total, length = seeds[self.lang] + hashes * factors[0], np.ones(n, np.int64)
        #: Hashes of the first 1, 2, ... words of each suffix; one that has ended keeps its last.
        self.prefixes = [scrambled(total)]
        for k in range(1, DEPTH):
            goes_on = np.flatnonzero(lines[k:] == lines[:-k])
            total[goes_on] += hashes[goes_on + k] * factors[k]
            length[goes_on] += 1
            self.prefixes.append(scrambled(total))
        #: Bytes of each suffix with the blank behind it.
        self.sizes = ends[np.arange(n) + length - 1] - self.starts + 1


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, line and hash of every word of bytes in which only spaces and line breaks are blank; the last must be a break."""
    breaks = data == ord("\n")
    edges = np.flatnonzero(np.diff(~breaks & (data != ord(" ")), prepend=False))
    text = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, len(data)])), pa.py_buffer(data)])
    return edges[::2], edges[1::2], np.cumsum(breaks)[edges[::2]], word_hashes(text)[0]


def slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the data one after another, and where each ends."""
    ends = np.cumsum(sizes)
    places = np.repeat(starts - ends + sizes, sizes)
    places += np.arange(len(places))
    return data[places], ends


def heavy_prefixes(docs: DataFrame, total: int) -> np.ndarray:
    """Sorted hashes of the prefixes that begin more than half a group's bytes of suffixes, found over all texts.

    Each portion reports the prefixes with at least half that share of it: what
    it leaves out cannot add up to more than the other half. There are at most
    12 such prefixes for each group.
    """
    share = GROUP_BYTES / 4 / total

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in portions(batches):
            found = Suffixes(texts, langs)
            least = share * found.sizes.sum()
            for prefix in found.prefixes[:-1]:
                drawer = (prefix >> np.uint64(44)).astype(np.int64)
                rows = np.flatnonzero(np.bincount(drawer, found.sizes, 1 << 20)[drawer] >= least)
                values, which = np.unique(prefix[rows], return_inverse=True)
                sizes = np.bincount(which, found.sizes[rows], len(values)).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"prefix": values[sizes >= least].view(np.int64), "size": sizes[sizes >= least]})

    sums = docs.mapInArrow(counted, "prefix long, size double").groupBy("prefix").agg(F.sum("size").alias("size"))
    found = sums.where(F.col("size") >= GROUP_BYTES / 4).select("prefix").toPandas()["prefix"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def suffix_blocks(docs: DataFrame, n_groups: int, heavy: np.ndarray) -> DataFrame:
    """All suffixes by group and language, as lines of text with their counts.

    ``depth`` is the number of first words that decide the group: phrases of fewer words are spread over several groups.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for texts, langs in portions(batches):
            found = Suffixes(texts, langs)
            _, first, counts = np.unique(found.prefixes[-1], return_index=True, return_counts=True)
            if not len(first):
                continue
            prefixes = [p[first] for p in found.prefixes]
            split_up, depth = np.ones(len(first), bool), np.ones(len(first), np.int64)
            for prefix in prefixes[:-1]:
                split_up &= _among(prefix, heavy)
                depth += split_up
            group = (np.choose(depth - 1, prefixes) % np.uint64(n_groups)).astype(np.int64)
            block = (found.lang[first] * n_groups + group) * DEPTH + depth - 1
            order = np.lexsort((prefixes[1], prefixes[0], block))  # alike suffixes side by side pack better
            block, sizes = block[order], found.sizes[first[order]]
            text, ends = slices(found.data, found.starts[first[order]], sizes)
            text[ends - 1] = ord("\n")
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            columns: dict[str, list] = {name: [] for name in ("grp", "depth", "lang", "size", "suffixes", "counts")}
            for a, b in zip(cuts, cuts[1:]):
                lines = text[ends[a] - sizes[a] : ends[b - 1]]
                values = (group[order[a]], depth[order[a]], found.langs[found.lang[first[order[a]]]], len(lines), codec.compress(lines, asbytes=True), counts[order[a:b]].astype("<i4").tobytes())
                for column, value in zip(columns.values(), values):
                    column.append(value)
            types = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns.values(), types)], names=list(columns))

    return docs.mapInArrow(packed, "grp int, depth int, lang string, size long, suffixes binary, counts binary")


def subtree(lines: np.ndarray, counts: np.ndarray, wanted: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """The phrases of each length at the nodes of a subtree, with their counts.

    Takes suffixes as lines of text with the number of times each occurs;
    ``wanted`` says by depth and counts which nodes to return.
    """
    starts, ends, line, hashes = words(lines)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    place = np.arange(len(starts)) - first[line]
    levels = np.zeros((DEPTH, len(first)), np.uint64)
    levels[place, line] = hashes
    until = np.zeros((DEPTH, len(first)), np.int64)
    until[place, line] = ends
    leaves = np.lexsort(levels[::-1])
    counts, new = counts[leaves], np.zeros(len(leaves), bool)
    for depth, level in enumerate(levels, 1):
        new[0] = True
        new[1:] |= level[leaves[1:]] != level[leaves[:-1]]
        nodes = np.flatnonzero(new)
        totals = np.add.reduceat(counts, nodes)
        keep = (level[leaves[nodes]] != 0) & wanted(depth, totals)
        leaf = leaves[nodes[keep]]
        begin = starts[first[leaf]]
        text, stops = slices(lines, begin, until[depth - 1, leaf] - begin)
        offsets = np.concatenate([[0], stops]).astype(np.int64)
        yield depth, totals[keep], pa.Array.from_buffers(pa.large_string(), len(leaf), [None, pa.py_buffer(offsets), pa.py_buffer(text)])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n_words, n`` of all phrases of up to four words that occur ``least`` times or more in their language.

    The row of each language without words (``n_words`` 0) has its number of words.
    """
    docs = docs.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    total = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) * DEPTH
    n_groups = math.ceil(total / GROUP_BYTES)
    blocks = suffix_blocks(docs, n_groups, heavy_prefixes(docs, total) if n_groups > 1 else np.zeros(0, np.uint64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, 3):
            _, decides, lang = (part.column(k)[0].as_py() for k in range(3))
            lines = np.frombuffer(b"".join(pa.decompress(s.as_py(), n, "zstd", asbytes=True) for n, s in zip(part["size"].to_pylist(), part["suffixes"])), np.uint8)
            counts = np.frombuffer(b"".join(part["counts"].to_pylist()), "<i4").astype(np.int64)
            found = [(0, counts.sum(keepdims=True), pa.array([""], pa.large_string()))]
            found += subtree(lines, counts, lambda depth, n: (n >= least) | (depth < decides))
            for depth, n, phrase in found:
                phrase = pc.replace_substring_regex(phrase, " +", " ")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrase.cast(pa.string()), pa.array(np.full(len(n), depth, np.int32)), pa.array(n)], names=["lang", "phrase", "n_words", "n"])

    keys = ["grp", "depth", "lang"]
    nodes = blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(counted, "lang string, phrase string, n_words int, n long")
    return nodes.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("n_words") == 0))


def collocations(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Each language's best phrases of two to four words: ``lang, rank, phrase, a, l, r, n, score``.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, and ``n`` the
    language's words. The score is two million times a / (l + r), rounded down.
    Takes ``text`` and ``lang``.
    """
    counts = phrase_counts(docs, rules.least).checkpoint()
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    parts = F.split("phrase", " ")

    def part(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice(parts, start, size), " ")

    known = counts.where("n_words > 0")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("*", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("rest"))
    scored = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]
    )
    # decimals: the products may pass 64 bits
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)")
    lowest = scored.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = phrases.where("n_words > 2").select("lang", "n_words", "a", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size"), "phrase")
    within = within.select("lang", "a", "size", "phrase", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("start"))
    longer = within.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    inside = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * rules.inside_percent
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rules.most)
    n = counts.where("n_words = 0").select("lang", "n")
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
