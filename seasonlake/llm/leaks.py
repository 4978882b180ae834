"""Find benchmark passages in training documents by winnowing.

Ten consecutive words of a benchmark item (or all of a shorter one) are a
window; a document that holds a window's words in a row has it leaked. Each
window is marked by the least of the hashes of its runs of five words, so a
span of ten shared words always shares a mark, while neighbouring windows
mostly have the same one: about two marks per seven words are compared in
place of seven windows. Documents and items are joined on their marks, and
each hit is then extended to the whole windows around it.

Everything is built-in column functions. Only the marks and windows of the
items are sent to all tasks, and only up to ``MOST_SENT`` of them; beyond that
Spark chooses the join.

Defined cases: a null or empty text has no words and no windows; rows that are
equal in id and text are reported once each; items under one id count as one;
the windows of an item without an id count as hits but name no item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.llm.columns import let, lowered

#: Words of letters and digits: everything but the other ASCII characters, after A-Z are lowered.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Words in a hashed run. A window holds WINDOW - RUN + 1 runs.
RUN = 5
#: Marks or windows of the items that are sent to every task at most, about 16 bytes each.
MOST_SENT = 2_000_000
#: Stands for the document itself among its marks.
ITSELF = 0

_MARK = "array<struct<mark:bigint,start:int,size:int,runs:array<bigint>>>"


def words(text: Column) -> Column:
    return F.regexp_extract_all(lowered(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _upto(last: Column) -> Column:
    """The numbers from 0 to ``last``; none if that is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def winnowed(tokens: Column) -> Column:
    """The marks of a text's windows; each covers the windows from ``start`` on that share it, with the runs of words in them."""
    last = F.size(tokens) - WINDOW

    def marks(runs: Column) -> Column:
        least = F.transform(_upto(last), lambda i: F.least(*(F.get(runs, i + k) for k in range(WINDOW - RUN + 1))))
        return let(least, lambda of: let(starts(of), lambda at: F.transform(at, lambda s, i: mark(runs, of, s, F.coalesce(F.get(at, i + 1), last + 1)))))

    def starts(of: Column) -> Column:
        return F.filter(_upto(last), lambda i: (i == 0) | (F.get(of, i) != F.get(of, i - 1)))

    def mark(runs: Column, of: Column, start: Column, end: Column) -> Column:
        held = F.slice(runs, start + 1, end - start + WINDOW - RUN)
        return F.struct(F.get(of, start).alias("mark"), start.alias("start"), F.lit(WINDOW).alias("size"), held.alias("runs"))

    runs = F.transform(_upto(F.size(tokens) - RUN), lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(RUN))))
    return F.when(last >= 0, let(runs, marks)).otherwise(F.array()).cast(_MARK)


def short(tokens: Column, size: Column) -> Column:
    """Every run of ``size`` words, marked by its own hash."""

    def mark(i: Column) -> Column:
        return F.struct(F.xxhash64(F.slice(tokens, i + 1, size)).alias("mark"), i.alias("start"), size.alias("size"), F.array().cast("array<bigint>").alias("runs"))

    return F.transform(_upto(F.size(tokens) - size), mark).cast(_MARK)


def windows(mark: Column) -> Column:
    """The windows that a mark covers: the hash of each one's words, and its place."""
    extended = F.transform(
        _upto(F.size(mark.runs) - (WINDOW - RUN + 1)),
        lambda i: F.struct(F.xxhash64(F.get(mark.runs, i), F.get(mark.runs, i + RUN)).alias("window"), (mark.start + i).alias("at")),
    )
    return F.when(F.size(mark.runs) > 0, extended).otherwise(F.array(F.struct(mark.mark.alias("window"), mark.start.alias("at"))))


def _sent(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def leak_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every document its words, how many of them lie in leaked windows, and the items those are from.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``; returns
    ``doc_id, n_words, n_hit, item_ids`` with the ids sorted as strings.
    """
    of_items = items.select("item_id", let(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n"), F.when(F.size(w) >= WINDOW, winnowed(w)).when(F.size(w) > 0, short(w, F.size(w))).alias("marks"))).alias("i"))
    marked = of_items.select("item_id", "i.n", F.explode("i.marks").alias("m")).checkpoint()
    sizes = [r[0] for r in marked.where(F.col("n") < WINDOW).select("n").distinct().collect()]  # below WINDOW
    marks = marked.select("m.mark").union(marked.sparkSession.range(1).select(F.lit(ITSELF).cast("long"))).distinct().checkpoint()
    leaked = marked.select("item_id", F.explode(windows(F.col("m"))).alias("w")).groupBy("w.window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).checkpoint()

    def all_marks(w: Column) -> Column:
        itself = F.struct(F.lit(ITSELF).alias("mark"), F.lit(-1).alias("start"), F.size(w).alias("size"), F.array().cast("array<bigint>").alias("runs"))
        return F.concat(F.array(itself).cast(_MARK), winnowed(w), *(short(w, F.lit(n)) for n in sizes))

    of_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(let(words(F.col("text")), all_marks)).alias("m"))
    found = of_docs.select("doc_id", "text_hash", "m", F.col("m.mark").alias("mark")).join(_sent(marks), "mark", "left_semi")
    itself = F.col("m.start") < 0
    # a document's own row looks for no window; its text's hash spreads such rows over the tasks
    own = F.array(F.struct(F.col("text_hash").alias("window"), F.lit(-1).alias("at")))
    spread = found.select("doc_id", "text_hash", "m.size", F.explode(F.when(itself, own).otherwise(windows(F.col("m")))).alias("w"))
    hits = spread.select("doc_id", "text_hash", "size", "w.window", "w.at").join(_sent(leaked), "window", "left")
    itself = F.col("at") < 0
    hit = ~itself & F.col("items").isNotNull()
    per_doc = hits.groupBy("doc_id", "text_hash").agg(
        F.max(F.when(itself, F.col("size"))).cast("long").alias("n_words"),
        F.count_if(itself).alias("copies"),
        F.collect_set(F.when(hit, F.struct("at", "size"))).alias("spans"),
        F.collect_set(F.when(hit, F.col("items"))).alias("items"),
    )
    return per_doc.select(
        "doc_id",
        "n_words",
        covered(F.col("spans")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")


def covered(spans: Column) -> Column:
    """How many places the spans (``at``, ``size``) cover together."""

    def add(total: Column, span: Column) -> Column:
        end = span.at + span.size
        return F.struct((total.n + F.greatest(F.lit(0), end - F.greatest(total.end, span.at))).alias("n"), F.greatest(total.end, end).alias("end"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda total: total.n.cast("long"))


def without_leaks(docs: DataFrame, items: DataFrame, most_percent: int = 0) -> DataFrame:
    """The documents of which at most so many percent of the words lie in leaked windows; ``doc_id`` must be unique."""
    bad = leak_report(docs, items).where(F.col("n_hit") * 100 > F.col("n_words") * most_percent).select(F.col("doc_id").alias("bad_id"))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("bad_id")), "left_anti")
