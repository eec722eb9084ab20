"""Cutting text into pieces that a byte-level BPE tokenizer encodes independently.

The tokenizers here split text with the pattern below before merging bytes, and a white-space
character before a word always starts a new match. Text can therefore be cut there, each
distinct piece encoded once, and the results joined: exactly the tokens of the whole text.
"""

from __future__ import annotations

import ctypes
import gc
import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimrisk.llm.words import WHITE_SPACE, TextBlock, text_blocks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries per generation of a cache; two are kept. Pieces of more bytes than KEPT_BYTES are rare and
# never kept, so memory stays bounded.
CACHE_ENTRIES = 350_000
KEPT_BYTES = 64

# Bytes of text cut at once: the more, the fewer lookups of words that repeat, but the more memory in a task.
BLOCK_BYTES = 4 << 20

# Words joined to one text for the tokenizers library.
CALL_WORDS = 500

# Bytes that surely start a word. Some white space beyond ASCII starts with C2, E1, E2 or E3, and
# special tokens with "<"; there the text stays whole, which is right as well.
_WORD_START = np.ones(256, bool)
_WORD_START[:0x21] = False
_WORD_START[[ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def cut(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """The pieces (bytes) of a block of texts, and the first piece of each text (one more at the end)."""
    data = np.append(block.data, np.uint8(0x20))
    before = WHITE_SPACE[data]
    before[:-1] &= _WORD_START[data[1:]]
    before[block.offsets[1:] - 1] = False  # a text's last byte has no word behind it
    starts = before.copy()
    starts[1:] |= before[:-1] & (data[:-1] != 0x20)  # only a space is taken into the word behind it
    starts[block.offsets] = True
    starts[-1] = True
    bounds = np.flatnonzero(starts)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces, np.searchsorted(bounds, block.offsets)


def then_release(results: Iterator[Any]) -> Iterator[Any]:
    """Pass on the results of a task, then give the memory of its caches back to the system.

    Worker processes outlive their tasks, and what they hold on to is missing in the work that follows.
    """
    yield from results
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


class PieceCache:
    """What an encoder returns for each piece, computed once per distinct piece.

    ``encode`` takes distinct pieces and returns pairs of a piece and its result. When the cache
    is full a new generation begins. Pieces still found in the last one move over, so frequent
    words are never encoded again and rare ones are forgotten.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[tuple[bytes, Any]]], known: dict | None = None) -> None:
        self._encode, self._known = encode, known or {}
        self._cache, self._last = dict(self._known), {}

    def _results(self, pieces: list[bytes]) -> list:
        if len(self._cache) > CACHE_ENTRIES + len(self._known):
            self._cache, self._last = dict(self._known), self._cache
        cache, last = self._cache, self._last
        missing = [p for p in pieces if p not in cache]
        cache.update((p, last[p]) for p in missing if p in last)
        cache.update(self._encode([p for p in missing if p not in last]))
        results = [cache[p] for p in pieces]
        for p in missing:
            if len(p) > KEPT_BYTES:
                del cache[p]
        return results

    def blocks(self, texts: pa.Array) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """For each block of texts: the results of its distinct pieces, which of them every piece
        has, and the first piece of each text (one more at the end)."""
        for block in text_blocks(texts, BLOCK_BYTES):
            pieces, first = cut(block)
            coded = pieces.dictionary_encode()
            yield self._results(coded.dictionary.to_pylist()), coded.indices.to_numpy(), first

    def joined(self, texts: pa.Array) -> Iterator[bytes]:
        """For each text the results of its pieces (bytes), one after the other."""
        for results, pieces, first in self.blocks(texts):
            parts = pa.array(results, pa.large_binary()).take(pa.array(pieces))
            ends = np.append(0, np.cumsum(pa.compute.binary_length(parts).to_numpy()))[first].tolist()
            data = memoryview(parts.buffers()[2] or b"")
            yield from (bytes(data[a:b]) for a, b in zip(ends, ends[1:]))

    def totals(self, texts: pa.Array) -> np.ndarray:
        """For each text the sum of the results of its pieces (numbers)."""
        totals = [np.zeros(0, np.int64)]
        for results, pieces, first in self.blocks(texts):
            before = np.append(0, np.cumsum(np.array(results, np.int64)[pieces]))
            totals.append(np.diff(before[first]))
        return np.concatenate(totals)


class LibraryEncoder:
    """Token ids of many pieces from one call of the tokenizers library.

    A call costs more than a short word does. Words with a space before them are therefore encoded
    as one text, and its ids are divided by the number of bytes that each token stands for.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        sizes = {i: len(token) for token, i in self._tokenizer.get_vocab().items()}  # one character per byte
        sizes |= {i: len(t.content.encode()) for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._sizes = np.zeros(max(sizes) + 1, np.int64)
        self._sizes[list(sizes)] = list(sizes.values())

    def __call__(self, pieces: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The pieces in another order, all their ids, and where each piece's ids end."""
        words, others = [], []
        for p in pieces:
            (words if p[:1] == b" " and len(p) > 1 and _WORD_START[p[1]] else others).append(p)
        texts = [p.decode() for p in others]
        texts += [b"".join(words[i:i + CALL_WORDS]).decode() for i in range(0, len(words), CALL_WORDS)]
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(e.ids for e in encoded), "<u4")
        ordered = others + words
        ends = np.cumsum([len(p) for p in ordered], dtype=np.int64)
        return ordered, ids, np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1
