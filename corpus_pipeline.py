"""From raw documents to packed training sequences, stage by stage.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame`` over all
that the stage before it kept. Every result is stored as Parquet and read back,
so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonlake.llm.files import stretches
from seasonlake.llm.mixing import training_order
from seasonlake.llm.near_copies import one_of_each
from seasonlake.llm.packing import pack
from seasonlake.llm.passages import keep_first_passages
from seasonlake.llm.quality import keep_clean
from seasonlake.llm.tokens import tokenizer_file
from seasonlake.workspace import fresh_folder


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that are no prose, and documents that consist of little else."""
    return keep_clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return keep_first_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents by the weights of their sources, in training order."""
    return training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in sequences of equal length; the sequences keep the training order."""
    placed, stretch = stretches(docs)
    return pack(placed, tokenizer_file("byte_bpe_50k.json"), end_id=0, stretch=stretch)


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
