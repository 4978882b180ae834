"""The operators of this package applied to whole tables, with production parameters.

Each query is a function ``(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.llm import collocations, html_text, leaks, mixing, near_copies, neighbours, packing, passages, quality, token_counts, token_files, warc
from seasonlake.llm.tokens import tokenizer_file
from seasonlake.workspace import fresh_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return quality.quality_report(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document, in training order."""
    return mixing.mix_report(table(spark, tables_dir, "documents"))


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read every record back."""
    folder = fresh_folder(spark, "tokens")
    token_files.write(table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read(spark, folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, storing equal payloads once, and read every record back."""
    folder = fresh_folder(spark, "archives")
    warc.write(table(spark, tables_dir, "pages"), folder)
    found = warc.read(spark, folder, with_payload=False).where("damage IS NULL")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(table(spark, tables_dir, "pages"))


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return neighbours.search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined with all their near copies: word 4-grams alike by 85 percent."""
    return near_copies.near_copies(table(spark, tables_dir, "documents"), near_copies.Alike(4, 85)).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that earlier text holds."""
    cut = passages.without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_words", "n_removed", "kept_sha256")


def best_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is in the benchmark too, and a digest of the items it is from."""
    found = leaks.leak_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
