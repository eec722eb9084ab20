"""Token operators against the tokenizer libraries, on small and odd texts."""

import base64
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from claimrisk.llm import byte_bpe, token_counts, token_files
from claimrisk.llm.pieces import SPLIT_PATTERN, PieceCache

TEXTS = [None, "", " ", "\n", "a\n", "\na b", "  two  spaces\t\ttabs \n\n end ", "it's 1,234 – naïve café 中文 \U0001f600",
         "x <|endoftext|> y", "same text", "same text", "word " * 3000, "no-space" * 2000, "\x1c\x85　a"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def ranks(folder):
    with open(f"{folder}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        return f.read()


def test_prefix_encoding_equals_the_library(ranks):
    codec = byte_bpe.TextCodec(byte_bpe.Vocabulary.parse(ranks))
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    rng = random.Random(1)
    made = ["".join(rng.choice("aabehinorst  \n\t'é中.,1") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts = [t or "" for t in TEXTS] + made + ["a՘b", "\U0003d000"]
    for text, ids in zip(texts, codec.encode(pa.array(texts)), strict=True):
        assert ids == np.array(library.encode_ordinary(text), "<u4").tobytes(), text
        assert codec.decode(ids) == text.encode()


def test_appends_and_edits_equal_a_fresh_encoding(ranks):
    vocabulary = byte_bpe.Vocabulary.parse(ranks)
    grown = byte_bpe.PrefixEncoding(vocabulary, b"inter")
    grown.append(b"nationalisation")
    assert grown.ids() == byte_bpe.PrefixEncoding(vocabulary, b"internationalisation").ids()
    grown.replace(5, 13, b"mittent-")
    assert grown.data == b"intermittent-isation"
    assert grown.ids() == byte_bpe.PrefixEncoding(vocabulary, grown.data).ids()


def test_encoded_documents(docs, folder):
    rows = byte_bpe.encode_documents(docs, f"{folder}/byte_bpe_multi_50k.tiktoken").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = (TEXTS[r.doc_id // 3] or "").encode()
        assert r.decoded_sha256 == hashlib.sha256(text).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(r.ids).hexdigest() and r.n_tokens == len(r.ids) // 4


def test_counts_equal_the_library(docs, folder):
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for r in token_counts.count_tokens(docs, f"{folder}/byte_bpe_50k.json").collect():
        text = TEXTS[r.doc_id // 3] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 1024)


def test_pieces_have_the_ids_of_the_whole_text(folder):
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        source = f.read()
    library, rng = Tokenizer.from_str(source), random.Random(2)
    parts = ["a", "b's", "The", "quick", " ", " ", "  ", "\n", "\t", "\r\n", "é", "中", "\u00a0", "\u3000", "\x1c", "1", ".,", "<",
             "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    for text, ids in zip(texts, token_files._encoder(source).joined(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_cutting_more_text_takes_no_more_memory():
    def peak(n_texts):
        texts = pa.array(["some words that repeat " * 2_000] * n_texts)
        tracemalloc.start()
        totals = PieceCache(lambda pieces: [(p, 1) for p in pieces]).totals(texts)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert totals.tolist() == [8_000] * n_texts
        return most

    assert peak(640) < 1.5 * peak(160)


def test_packed_values_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        values = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype("<u4")
        assert (token_files.unpack(*token_files.pack(values), n) == values).all()
        ids = rng.integers(0, 50_000, n)
        assert (token_files.unpack_ids(*token_files.pack_ids(ids), n) == ids).all()


def test_token_files_hold_all_ids_in_order(spark, docs, folder, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/ids", f"{folder}/byte_bpe_50k.json", partitions=3)
    library, start = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), 0
    for r in token_files.read_token_files(spark, f"{scratch_dir}/ids", with_ids=True).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[r.doc_id // 3] or "", add_special_tokens=False).ids + [0]
        data = np.array(ids, "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (start, len(ids), zlib.crc32(data), data)
        start += len(ids)


def test_empty_tables(spark, docs, folder, scratch_dir):
    none = docs.limit(0)
    assert byte_bpe.encode_documents(none, f"{folder}/byte_bpe_multi_50k.tiktoken").count() == 0
    assert token_counts.count_tokens(none, f"{folder}/byte_bpe_50k.json").count() == 0
    token_files.write_token_files(none, f"{scratch_dir}/none", f"{folder}/byte_bpe_50k.json")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
