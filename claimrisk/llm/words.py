"""Vectorised word splitting and hashing over the UTF-8 bytes of many texts at once.

An Arrow string column already holds its texts back to back in one buffer, so a block of
texts is split into words and hashed with a handful of numpy passes instead of one Python
call per word. Separators are ASCII bytes, which never occur inside a multi-byte UTF-8
character, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes to bound the temporary arrays.
BLOCK_BYTES = 4 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64, as products of two short series."""
    series = lambda b, k: np.multiply.accumulate(np.append(np.uint64(1), np.full(k - 1, b, np.uint64)))
    width = 1 << (n.bit_length() + 1) // 2
    return np.multiply.outer(series(pow(base, width, 1 << 64), -(-n // width) or 1), series(base, width)).ravel()[:n]


@dataclass
class TextBlock:
    """The bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # position of the first text in the column

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte span of each, and the first word of each text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts. Null texts count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        end = min(n, max(at + 1, end))
        yield TextBlock(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], at)
        at = end


def split_words(block: TextBlock, separators: np.ndarray) -> Words:
    """Maximal runs of bytes that are not separators; a word never crosses two texts."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~separators[block.data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # Where one text ends in a word and the next starts with one, the word is cut.
    edges = block.offsets[1:-1]
    cut = edges[inside[edges] & inside[edges + 1]]
    begins[cut] = stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word: equal words have equal hashes wherever they stand."""
    return span_hashes(data, words.starts, words.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over the block."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = powers(_BASE, len(data))
    values *= _BYTE_VALUES[data]
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` consecutive values (in order)."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + hashes[j:j + n]
    return mix(out)
