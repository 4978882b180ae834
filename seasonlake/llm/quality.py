"""Line-first quality rules: judge each line, drop the lines that fail, reject texts that lose too much.

Everything is one column expression over the text, so a filter on it needs no
shuffle and no Python. The line rules:

- punctuation: the marks of the line are not those of prose, either because
  many words end in doubled symbols (``word***``, ``WORD!!``) or because a long
  line has no sentence punctuation at all, unless its script has none;
- navigation: much of the line is stand-alone separators (``Home | News | Shop``);
- boilerplate: a short line with a stock phrase such as a licence or cookie notice.

Blank lines always stay and count for nothing. Defined cases: a null or empty
text has no words, fails the base rules and is not kept; a text of one very
long line is judged as that line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.llm.columns import WORD, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Shares of a line's words, in percent, above which the line fails.
MAX_MARKED_PERCENT = 30
MAX_SEPARATOR_PERCENT = 20
#: Lines of this many words or more must hold some sentence punctuation.
LONG_LINE_WORDS = 30
#: Stock phrases only condemn lines up to this length; a long paragraph may mention them.
BOILERPLATE_WORDS = 40
#: A text is rejected when less than this share of its characters stays.
MIN_KEPT_PERCENT = 50

MARKED_WORD = r"[#*$%&|<>!?~^=_+]{2}(?=[\x20\x09-\x0D]|$)"
#: The separator comes first in the pattern so that the reader skips plain text quickly.
SEPARATOR = r"[|/>»·](?<![^\x20\x09-\x0D].)(?=[\x20\x09-\x0D]|$)"
#: The marks of every script; these ASCII ones don't divide sentences.
SENTENCE_MARK = r"""[\p{Po}&&[^#%&*@/\\"']]"""
#: Words of scripts that write prose without marks.
UNMARKED_WORD = r"[\p{IsThai}\p{IsLao}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Viet}][^\x20\x09-\x0D]*"
BOILERPLATE = (
    r"all rights reserved|licensed under|general public license|privacy policy|terms of (use|service)"
    r"|\b(we|(web)?sites?|pages?) (also )?uses? (\w+ )?cookies|\b(accept|allow|enable|manage|reject) (all |our |the use of )?cookies|\buse of cookies"
    r"|\bcookies? (policy|settings|preferences|notice|consent)|enable javascript|subscribe to our|©|\(c\) \d{4}|copyright \d{4}"
)


def clean_line(line: Column) -> Column:
    """Whether a line, given as ``text`` and its ``words``, passes the punctuation, navigation and boilerplate rules."""
    n, text = F.size(line.words), line.text
    marked = F.regexp_count(text, F.lit(MARKED_WORD)) * 100 > n * MAX_MARKED_PERCENT
    unpunctuated = (n >= LONG_LINE_WORDS) & ~text.rlike(SENTENCE_MARK) & (F.regexp_count(text, F.lit(UNMARKED_WORD)) * 2 < n)
    navigation = F.regexp_count(text, F.lit(SEPARATOR)) * 100 > n * MAX_SEPARATOR_PERCENT
    boilerplate = (n <= BOILERPLATE_WORDS) & F.lower(text).rlike(BOILERPLATE)
    return (n == 0) | ~(marked | unpunctuated | navigation | boilerplate)


def repeated_words(tokens: Column) -> Column:
    """Words inside any eight-word window whose words occur twice or more in the text, first occurrence included.

    Equal windows are found by their 64-bit hashes: sorting puts them side by
    side, so the cost stays near linear in the length of the text.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def twins(ranked: Column) -> Column:
        same = F.filter(ranked, lambda x, i: (x.h == F.get(ranked, i - 1).h) | (x.h == F.get(ranked, i + 1).h))
        return F.sort_array(F.transform(same, lambda x: x.i))

    def of_hashes(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(let(ranked, twins), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(repeats)

    last = F.size(tokens) - WINDOW
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(WINDOW))))
    return F.when(last > 0, let(hashes, of_hashes)).otherwise(F.lit(0).cast("long"))


def quality(text: Column) -> Column:
    """Everything the rules find in a text, as one struct.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text`` (the text
    without the lines that failed).
    """
    text = F.coalesce(text, F.lit(""))

    def measure(lines: Column) -> Column:
        full = F.transform(F.filter(lines, lambda x: F.size(x.words) > 0), lambda x: x.text)
        return let(
            F.flatten(F.transform(lines, lambda x: x.words)),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
                let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated_words(w).alias("n_repeat_words"),
                F.array_join(F.transform(F.filter(lines, clean_line), lambda x: x.text), "\n").alias("clean_text"),
            ),
        )

    def verdict(m: Column) -> Column:
        failed = (m.n_words < MIN_WORDS) | (m.n_repeat_words * 100 > m.n_words * MAX_REPEATED_PERCENT)
        remains = F.length(m.clean_text) * 100 >= F.length(text) * MIN_KEPT_PERCENT
        fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text")
        return F.struct(*(m[f].alias(f) for f in fields), failed.alias("base_failed"), (~failed & remains).alias("kept"))

    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("text"), words(x).alias("words")))
    return let(let(lines, measure), verdict)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and verdict."""
    return docs.select("doc_id", quality(F.col("text")).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words", "q.base_failed", "q.kept"
    )


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; the columns stay as they were."""
    # exploding the one verdict keeps the filter from working it out a second time
    judged = docs.select(F.struct("*").alias("row"), F.explode(F.array(quality(F.col("text")))).alias("q")).where("q.kept")
    changed = {"text": F.col("q.clean_text"), "n_chars": F.length("q.clean_text").cast("long")}
    return judged.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
