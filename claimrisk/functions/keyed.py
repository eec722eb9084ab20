"""Reproducible random numbers derived from keys instead of a random stream.

A draw depends only on (seed, tag, keys), never on partitioning or task order, so a
split, a sample or a simulated loss is the same on any cluster size and can be
recomputed instead of stored. The digest is MD5 over the text ``seed:tag:k1:k2...``
(keys in decimal). The first 13 hex digits read as an integer i give
u1 = (i + 0.5) / 2^52; digits 14-26 give u2 the same way. Both lie strictly inside
(0, 1). The standard normal is z = sqrt(-2 ln u1) * cos(2 pi u2) (Box-Muller).
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_TWO_POW_52 = float(2 ** 52)


def _digest(seed: int, tag: str, keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(tag)] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                              for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def _unit(hex_digits: Column) -> Column:
    return (F.conv(hex_digits, 16, 10).cast("long").cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_52)


def keyed_uniform(tag: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """u1 of the keyed digest: a uniform in (0, 1) fixed by seed, tag and keys."""
    return _unit(F.substring(_digest(seed, tag, keys), 1, 13))


def keyed_uniform_pair(tag: str, *keys, seed: int = DEFAULT_SEED) -> tuple[Column, Column]:
    h = _digest(seed, tag, keys)
    return _unit(F.substring(h, 1, 13)), _unit(F.substring(h, 14, 13))


def normal_from_digest(digest: Column) -> Column:
    u1 = _unit(F.substring(digest, 1, 13))
    u2 = _unit(F.substring(digest, 14, 13))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_normal(tag: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """A standard normal draw fixed by seed, tag and keys (Box-Muller over the digest)."""
    return normal_from_digest(_digest(seed, tag, keys))


class SeriesOfNormals:
    """``keyed_normal(tag, t, key)`` for t = 1 to ``n`` at once, for one key after another.

    The digests of all t are computed together in numpy, which takes a fraction of the time of as many
    expressions. Only texts of more than one MD5 block are digested one by one.
    """

    _SHIFTS = np.repeat([[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]], 4, 0).ravel().tolist()
    _SINES = [np.uint32(int(abs(math.sin(i + 1)) * 2 ** 32)) for i in range(64)]
    _START = [np.uint32(x) for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)]

    def __init__(self, tag: str, n: int, seed: int = DEFAULT_SEED) -> None:
        self.texts = [f"{seed}:{tag}:{t}".encode() for t in range(1, n + 1)]
        lengths = np.array([len(t) for t in self.texts], int)
        self.lengths = [(int(x), np.searchsorted(lengths, [x, x + 1])) for x in np.unique(lengths)]
        self.words = np.array(self.texts, "S64").view("<u4").reshape(-1, 16).T

    def __call__(self, key: str | None) -> np.ndarray:
        """The normals of a key as text; as in ``keyed_normal``, NULL adds nothing to the digested text."""
        end = b"" if key is None else b":" + key.encode()
        if self.texts and len(self.texts[-1]) + len(end) > 55:
            digests = b"".join(hashlib.md5(t + end).digest() for t in self.texts)
            words = np.frombuffer(digests, ">u4").reshape(-1, 4).T.astype(np.uint64)
        else:
            words = [x.byteswap().astype(np.uint64) for x in self._digests(end)]
        u1 = ((words[0] << 20 | words[1] >> 12).astype(float) + 0.5) / _TWO_POW_52
        u2 = (((words[1] & 0xFFF) << 40 | words[2] << 8 | words[3] >> 24).astype(float) + 0.5) / _TWO_POW_52
        return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * math.pi * u2)

    def _digests(self, end: bytes) -> list[np.ndarray]:
        """The four words of the MD5 digests of all texts, each followed by ``end``."""
        message = np.array(self.words, order="C")
        for length, (first, stop) in self.lengths:
            size = length + len(end)
            tail = (bytes(length) + end + b"\x80").ljust(56, b"\0") + (8 * size).to_bytes(8, "little")
            message[:, first:stop] |= np.frombuffer(tail, "<u4")[:, None]
        filled = message.any(1)
        a, b, c, d = (np.full(message.shape[1], x) for x in self._START)
        mixed, turned = np.empty_like(a), np.empty_like(a)
        for i, (shift, sine) in enumerate(zip(self._SHIFTS, self._SINES)):
            if i < 16:
                word = i
                np.bitwise_xor(c, d, out=mixed)
                mixed &= b
                mixed ^= d
            elif i < 32:
                word = (5 * i + 1) % 16
                np.bitwise_xor(b, c, out=mixed)
                mixed &= d
                mixed ^= c
            elif i < 48:
                word = (3 * i + 5) % 16
                np.bitwise_xor(b, c, out=mixed)
                mixed ^= d
            else:
                word = 7 * i % 16
                np.invert(d, out=mixed)
                mixed |= b
                mixed ^= c
            a += mixed
            a += sine
            if filled[word]:
                a += message[word]
            np.right_shift(a, np.uint32(32 - shift), out=turned)
            a <<= np.uint32(shift)
            a |= turned
            a += b
            a, b, c, d = d, a, b, c
        return [x + start for x, start in zip((a, b, c, d), self._START)]


def keyed_uniform_sql(tag: str, *keys: str, seed: int = DEFAULT_SEED) -> str:
    """The same uniform as DuckDB SQL text, for reference queries."""
    text = " || ':' || ".join([f"'{seed}:{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"((CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)"


def keyed_normal_sql(tag: str, *keys: str, seed: int = DEFAULT_SEED) -> str:
    text = " || ':' || ".join([f"'{seed}:{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    u1 = f"((CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)"
    u2 = f"((CAST(('0x' || substr(md5({text}), 14, 13)) AS BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)"
    return f"(sqrt(-2.0 * ln({u1})) * cos(2.0 * pi() * {u2}))"
