"""Jobs over a folder of text tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm import (byte_bpe, captures, collocations, languages, licenses, mixing, neighbours, quality, sharding,
                           similar_texts, token_counts, token_files)
from claimrisk.session import fresh_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what reading them back gives."""
    path = fresh_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def byte_bpe_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the multilingual byte-level vocabulary and decode them again."""
    docs = _table(spark, tables_dir, "documents")
    return byte_bpe.encode_documents(docs, _tokenizer("byte_bpe_multi_50k.tiktoken")).drop("ids")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and symbol measures of every document, and whether it is fit for training."""
    return quality.quality_measures(_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_texts.similar_texts(_table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each document to enter a training mix, and the documents drawn."""
    docs = _table(spark, tables_dir, "documents")
    path = fresh_folder(spark, "document_mix")  # texts are counted once and not read again
    (docs.withColumns({"topic": mixing.topic("text"), "tokens": mixing.tokens("text")}).drop("text", "n_chars")
     .write.parquet(path))
    return mixing.mix_documents(spark.read.parquet(path), budget=mixing.BUDGET)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the merged capture index of what they hold."""
    path = fresh_folder(spark, "captures")
    captures.write_warc(_table(spark, tables_dir, "pages"), f"{path}/warc")
    index = captures.capture_index(spark, f"{path}/warc", f"{path}/runs")
    page = lambda uri: F.substring_index(uri, ":", -1).cast("long")
    return index.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"), "url_key", "captured_at", "range", "position")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = languages.fit_models(docs.where(~held_out))
    return languages.identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                             "rejected", "cross_entropy")
