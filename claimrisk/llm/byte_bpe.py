"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string the encoder stores the one token that ends its encoding.
The encoding of the whole string is read off by walking back from the end. Because each
entry depends only on earlier ones, bytes can be appended without looking at the old text
again, and an edit only recomputes the entries behind it.

A prefix's last token is the only vocabulary entry ending there that may follow the last
token of what is left in front of it. Two tokens may stand side by side when merging their
bytes together would not have joined anything across their border.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.pieces import SPLIT_PATTERN, PieceCache, then_release

_matches = regex.compile(SPLIT_PATTERN).findall

NEVER = 1 << 60

# Answers about token pairs, and encoded words, kept during a task.
PAIR_ENTRIES = 500_000
MATCH_ENTRIES = 200_000


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The content of a rank file: one base64 token and its rank per line."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """Token ranks with, for each token, the two parts it was merged from."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        parts = {rank: self._parts(token) for token, rank in ranks.items()}
        # Tokens that no sequence of merges produces only stand for a whole word.
        self.reachable = {token: rank for token, rank in ranks.items() if len(token) == 1 or parts[rank]}
        self.right_edge = {rank: self._edge(rank, parts, 1) for rank in self.reachable.values()}
        self.left_edge = {rank: self._edge(rank, parts, 0) for rank in self.reachable.values()}
        self.pairs: dict[int, bool] = {}  # what may_follow has found so far, by left << 32 | right

    @classmethod
    def parse(cls, rank_file: bytes) -> Vocabulary:
        return cls(read_ranks(rank_file))

    def _parts(self, token: bytes) -> tuple[int, int] | None:
        """The last merge that makes ``token`` from its bytes."""
        pieces = [token[i:i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            joined = [self.ranks.get(a + b, NEVER) for a, b in zip(pieces, pieces[1:])]
            at = joined.index(min(joined))
            if joined[at] == NEVER:
                return None
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        return (self.ranks[pieces[0]], self.ranks[pieces[1]]) if len(pieces) == 2 else None

    @staticmethod
    def _edge(rank: int, parts: dict, side: int) -> list[tuple[int, int]]:
        """(token, rank of the merge that takes it up) along one edge of the token's merge tree."""
        edge, taken = [], NEVER
        while True:
            edge.append((rank, taken))
            if not parts.get(rank):
                return edge
            taken, rank = rank, parts[rank][side]

    def may_follow(self, left: int, right: int) -> bool:
        """True when merging the bytes of both tokens together leaves exactly these two."""
        if len(self.pairs) >= PAIR_ENTRIES:
            self.pairs.clear()
        self.pairs[left << 32 | right] = apart = self._stay_apart(left, right)
        return apart

    def _stay_apart(self, left: int, right: int) -> bool:
        ranks, tokens = self.ranks, self.tokens
        for a, a_taken in self.right_edge[left]:
            for b, b_taken in self.left_edge[right]:
                across = ranks.get(tokens[a] + tokens[b], NEVER)
                # Of equal merges the leftmost comes first: a's own is further left, b's further right.
                if across < a_taken and across <= b_taken and across < NEVER:
                    return False
        return True


class PrefixEncoding:
    """The encoding of a growing or edited byte string (one match of the split pattern)."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data = vocabulary, b""
        self._last: list[int] = []  # of each prefix, from one byte on
        self.append(data)

    def append(self, more: bytes) -> None:
        start, self.data = len(self.data), self.data + more
        data, last, known = self.data, self._last, self.vocabulary.reachable
        pairs, follows, longest = self.vocabulary.pairs, self.vocabulary.may_follow, self.vocabulary.longest
        for end in range(start + 1, len(data) + 1):
            for begin in range(end - 1, max(-1, end - longest - 1), -1):  # most last tokens are short
                token = known.get(data[begin:end])
                if token is None:
                    continue
                if begin:
                    left = last[begin - 1]
                    fits = pairs.get(left << 32 | token)
                    if not (follows(left, token) if fits is None else fits):
                        continue
                last.append(token)
                break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``data[start:end]``; prefixes that end before ``start`` keep their entries."""
        tail = self.data[end:]
        self.data, self._last = self.data[:start], self._last[:start]
        self.append(new + tail)

    def ids(self) -> list[int]:
        whole = self.vocabulary.ranks.get(self.data)
        if whole is not None:
            return [whole]
        out, end = [], len(self.data)
        while end:
            out.append(self._last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


@functools.lru_cache(maxsize=1)
def _newer_letters() -> dict[int, str]:
    """Letters of later Unicode versions than tiktoken's, mapped to a character it treats alike.

    The regex library counts them as letters already; tiktoken still splits them off as
    symbols. They are found by asking tiktoken whether "a" and the character stay together.
    """
    letters = [c for c in regex.findall(r"\p{L}", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
               if unicodedata.category(c) == "Cn"]
    ranks = {bytes([i]): i for i in range(256)} | {("a" + c).encode(): 256 + i for i, c in enumerate(letters)}
    probe = tiktoken.Encoding("probe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return {ord(c): "\u0378" for c in letters if len(probe.encode_ordinary("a" + c)) > 1}


def split_text(text: str) -> list[str]:
    """The matches of the split pattern, as tiktoken finds them."""
    if text.isascii():
        return _matches(text)
    out, at = [], 0
    for match in _matches(text.translate(_newer_letters())):
        out.append(text[at:at + len(match)])
        at += len(match)
    return out


class TextCodec:
    """Whole texts to little-endian 32-bit ids and back."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._pieces = PieceCache(self._encode_pieces)
        # Packed ids of matches. A word comes with and without punctuation, in different pieces.
        self._tokens = {token: struct.pack("<I", rank) for token, rank in self.vocabulary.ranks.items()}
        self._words = dict(self._tokens)

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        matches = [[match.encode() for match in split_text(piece.decode())] for piece in pieces]
        if len(self._words) > MATCH_ENTRIES + len(self._tokens):
            self._words = dict(self._tokens)
        words = self._words
        # In sorted order a word shares its first bytes with the one before it, and their entries stay.
        encoding = PrefixEncoding(self.vocabulary)
        for word in sorted({m for found in matches for m in found if m not in words}):
            same = len(os.path.commonprefix((encoding.data, word)))
            encoding.replace(same, len(encoding.data), word[same:])
            ids = encoding.ids()
            words[word] = struct.pack(f"<{len(ids)}I", *ids)
        return ((piece, b"".join(map(words.__getitem__, found))) for piece, found in zip(pieces, matches))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text; a null one has none."""
        return self._pieces.joined(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def text_counter(spark: SparkSession, rank_file: str) -> Callable[[str], Column]:
    """A function of a text column that gives the tokens of each text, as many as ``encode_documents`` finds.

    Counting leaves words to tiktoken, which needs far less memory than a ``Vocabulary``.
    """
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks.value), special_tokens={})
        cache = PieceCache(lambda pieces: [(p, len(encoding.encode_ordinary(p.decode()))) for p in pieces])
        for texts in batches:
            yield pa.array(cache.totals(texts))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return then_release(count(batches))

    return n_tokens


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns ``id_col``, ids (binary: little-endian unsigned 32-bit), n_tokens, ids_sha256,
    decoded_sha256 (lower-case hex). A null or empty text has no tokens. Repeated rows give
    repeated rows; an empty table gives an empty one; other columns are left out.
    ``rank_file`` is read on the driver. No shuffle takes place.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TextCodec(Vocabulary.parse(ranks.value))
        for batch in batches:
            encoded, decoded = [], []
            for ids in codec.encode(batch.column(1)):
                encoded.append(ids)
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(encoded, pa.binary()), pa.array([len(x) // 4 for x in encoded], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in encoded], pa.string()),
                 pa.array(decoded, pa.string())],
                names=[id_col, "ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_col, text_col).mapInArrow(
        lambda batches: then_release(run(batches)),
        f"`{id_col}` {id_type}, ids binary, n_tokens long, ids_sha256 string, decoded_sha256 string")
