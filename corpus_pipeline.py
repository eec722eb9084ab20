"""From raw documents to token ids: drop bad texts, keep one of each near copy, mix, encode.

Each stage is a function of (spark, docs, tables_dir). Its result is written and read back
before the next stage starts, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimrisk.llm import byte_bpe, mixing, quality, similar_texts
from claimrisk.session import fresh_folder


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that repeat themselves or consist of symbols."""
    return quality.good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares.

    Shares are of the words, numbers and groups of symbols in all texts, which Spark counts without Python.
    """
    return mixing.draw_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts that are left; the ids come with checksums of them and of the decoded text."""
    return byte_bpe.encode_documents(docs, _rank_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = fresh_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
