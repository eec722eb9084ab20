"""Token counts of whole texts by a two-tier lookup on the map side.

Counting needs no ids, only how many tokens each piece of text has. A compact table with the
lengths of frequent words goes to every worker once; words it lacks are encoded by the
tokenizer library and kept in the worker's own cache. Texts never leave their partition.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrisk.llm.pieces import LibraryEncoder, PieceCache


def library_lengths(tokenizer_json: str) -> Callable[[list[bytes]], Iterator[tuple[bytes, int]]]:
    """A function that pairs pieces with their token counts."""
    library = LibraryEncoder(tokenizer_json)

    def lengths(pieces: list[bytes]) -> Iterator[tuple[bytes, int]]:
        pieces, _, ends = library(pieces)
        return zip(pieces, np.diff(ends, prepend=0).tolist())

    return lengths


def frequent_lengths(tokenizer_json: str) -> tuple[str, bytes]:
    """Frequent words and their token counts, as one string and one byte per word.

    Byte-pair merges are learned from the most frequent words first, so the words that are
    themselves vocabulary entries are the frequent ones. The table is therefore no larger
    than the vocabulary, whatever the corpus.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    spaced = tokenizer.decoder.decode
    words = {text[1:] for token in tokenizer.get_vocab() if token[:1] == "Ġ" and (text := spaced([token]))[:1] == " "}
    words = [w for w in words if w and not any(c.isspace() or c == "\ufffd" for c in w)]
    lengths = dict(library_lengths(tokenizer_json)([f" {w}".encode() for w in words]))
    return b"".join(lengths).decode(), bytes(lengths.values())


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str, words: str, lengths: bytes) -> PieceCache:
    """One cache per worker process, so that later tasks find it warm."""
    known = {f" {word}".encode(): n for word, n in zip(words[1:].split(" "), lengths)}
    return PieceCache(library_lengths(tokenizer_json), known)


def _lookup_table(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """What ``_counter`` takes, sent to every worker."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = json.load(f)
    if definition["pre_tokenizer"].get("type") != "ByteLevel" or definition["normalizer"]:
        raise ValueError("token counts need a byte-level tokenizer without normalizer")
    definition |= {"truncation": None, "padding": None}
    source = json.dumps(definition)
    return spark.sparkContext.broadcast((source, *frequent_lengths(source)))


def text_counter(spark: SparkSession, tokenizer_file: str) -> Callable[[str], Column]:
    """A function of a text column that gives the tokens of each text, as ``count_tokens`` counts them."""
    table = _lookup_table(spark, tokenizer_file)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(*table.value).totals(texts))

    return n_tokens


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every text: ``id_col``, n_bytes (UTF-8), n_tokens, over_limit.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the tokenizers library, read on the
    driver. Counts are those of its ``encode`` without added special tokens; a special
    token's string inside a text counts as that token. Null and empty texts have no bytes
    and no tokens. Repeated rows are counted each; an empty table gives an empty one.
    """
    table = _lookup_table(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _counter(*table.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.compute.binary_length(batch.column(1).fill_null("")).cast(pa.int64()),
                 pa.array(cache.totals(batch.column(1)))], names=["id", "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
