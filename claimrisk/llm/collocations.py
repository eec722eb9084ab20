"""Phrases whose words stand together more often than their parts suggest.

Every run of one to four words gets a Rabin-Karp fingerprint from one prefix polynomial over the
words of a block. Fingerprints are counted in three passes, each of which only looks at runs whose
parts were frequent in the pass before, so rare runs, nearly all there are, hardly enter a shuffle.
Those that do are packed: a task adds up its fingerprints, cuts them into parts by their first bits
and sends three bytes and a small count for each.
A last pass turns the frequent ones into text: within a block each fingerprint points at its first
occurrence, the other occurrences are compared with it word by word, and what is finally counted
are phrases, not fingerprints. A collision can therefore cost time, but never changes a count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm.tables import small_side
from claimrisk.llm.words import LOWER, TextBlock, Words, mix, powers, split_words, text_blocks, word_hashes
from claimrisk.session import ensure_checkpoint_dir

MAX_WORDS = 4
MISSING_LANG = "und"
# Size of the filter of frequent fingerprints that every task receives: 2**27 bits are 16 MB. A
# fuller filter lets more rare runs into the shuffle, where their exact counts remove them.
FILTER_BITS = 27
# A fingerprint's length: shorter ones take less room in a shuffle, but more rare runs share one.
FINGERPRINT_BITS = 36
# Bits that are left of a fingerprint within its part: three bytes. There are 4,096 parts, each added up at once.
PACKED_BITS = 24
# Fingerprints that a task gathers before it adds them up and sends them.
GATHERED = 1 << 22
# Bytes of text handled at once, and bytes of words compared at once.
BLOCK_BYTES = 2 << 20
COMPARED_BYTES = 1 << 18

_PIECE_BREAK = np.zeros(256, bool)
_PIECE_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SEPARATOR = _PIECE_BREAK.copy()
_SEPARATOR[list(b" \t")] = True

_BASE = 0xD6E8FEB86659FD93  # odd, so that its powers can be inverted modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


class Runs:
    """The word runs of a block of texts, with a fingerprint for each length and start."""

    def __init__(self, block: TextBlock, lang_salt: np.ndarray) -> None:
        self.data = LOWER[block.data]
        self.words = split_words(TextBlock(self.data, block.offsets, block.first), _SEPARATOR)
        n = len(self.words.starts)
        self.text = np.repeat(np.arange(len(block)), np.diff(self.words.first))
        # Words of one piece share a number: breaks before them plus texts before them.
        self._piece = np.searchsorted(np.flatnonzero(_PIECE_BREAK[self.data]), self.words.starts) + self.text
        self._salt = lang_salt[self.text]
        self.hashes = word_hashes(self.data, self.words)
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * powers(_BASE, n), out=self._prefix[1:])
        self._down = powers(_INVERSE, n)

    def starts(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words that stay within one piece."""
        last = max(0, len(self._piece) - size + 1)
        return np.flatnonzero(self._piece[:last] == self._piece[size - 1:])

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Equal for equal runs of one language, wherever they stand."""
        value = (self._prefix[starts + size] - self._prefix[starts]) * self._down[starts]
        return mix(value + self._salt[starts] + np.uint64(size)) >> np.uint64(64 - FINGERPRINT_BITS)

    def supported(self, size: int, frequent: Filter) -> np.ndarray:
        """Starts of the runs whose parts of one word less (two words for longer runs) are all frequent."""
        starts, part = self.starts(size), min(size - 1, 2)
        for at in range(size - part + 1):
            if len(starts) and part:
                starts = starts[frequent.has(self.fingerprints(starts + at, part))]
        return starts


class Filter:
    """A set of fingerprints in a bitmap of fixed size. It may hold more than was put in, never less."""

    def __init__(self, bits: int) -> None:
        self.cells = np.zeros(1 << (bits - 6), np.uint64)

    def add(self, counts: DataFrame) -> None:
        """Put in the column ``fingerprint``, gathered as at most one number per cell."""
        place = F.col("fingerprint").bitwiseAND(F.lit(len(self.cells) * 64 - 1))
        cells = counts.groupBy(F.shiftright(place, 6).alias("cell")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")).alias("bits")).toArrow()
        self.cells[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().view(np.uint64)

    def has(self, fingerprints: np.ndarray) -> np.ndarray:
        place = fingerprints & np.uint64(len(self.cells) * 64 - 1)
        return (self.cells[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, np.ndarray, list[str]]]:
    """Runs of each block of texts, the language of each text as a number, and their names."""
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names],
                         np.uint64)
        for block in text_blocks(batch.column(0), BLOCK_BYTES):
            lang = codes[block.first:block.first + len(block)]
            yield Runs(block, salts[lang]), lang, names


def add_up(values: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order with the sums of their counts, which stop at ``most``."""
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    sums = np.minimum(np.add.reduceat(counts[order], first, dtype=np.int64), most)
    return values[first], sums.astype(np.min_scalar_type(most))


def pack(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the sorted fingerprints, with the rest of their bits and their counts."""
    parts, first = np.unique(fingerprints >> np.uint64(PACKED_BITS), return_index=True)
    cuts = np.append(first, len(fingerprints))
    rest = np.ascontiguousarray(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PACKED_BITS // 8])
    cells = [pa.Array.from_buffers(pa.binary(), len(parts), [
        None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(x)])
        for x, width in ((rest, rest.shape[1]), (counts, counts.itemsize))]
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *cells], names=["part", "rest", "counts"])


def unpack(rest: bytes) -> np.ndarray:
    """What ``pack`` kept of each fingerprint, as numbers."""
    packed = np.frombuffer(rest, np.uint8).reshape(-1, PACKED_BITS // 8)
    return np.pad(packed, ((0, 0), (0, 4 - packed.shape[1]))).view("<u4").ravel()


def _count_fingerprints(texts: DataFrame, sizes: Sequence[int], frequent: Filter, min_count: int,
                        with_words: bool = False) -> DataFrame:
    """(fingerprint) of runs of the given sizes found ``min_count`` times or more.

    ``with_words`` adds the single words that frequent pairs consist of."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent.cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Filter(6)
        known.cells = shared.value
        gathered, n = [], 0
        for runs, _, _ in _blocks(batches):
            found = [runs.fingerprints(runs.supported(size, known), size) for size in sizes]
            if with_words:
                pairs = runs.starts(2)
                pairs = pairs[known.has(runs.fingerprints(pairs, 2))]
                found += [runs.fingerprints(pairs, 1), runs.fingerprints(pairs + 1, 1)]
            values = np.concatenate(found)
            gathered.append(add_up(values, np.ones(len(values), np.uint8), min_count))
            n += len(gathered[-1][0])
            if n >= GATHERED:
                yield pack(*add_up(*map(np.concatenate, zip(*gathered)), min_count))
                gathered, n = [], 0
        if n:
            yield pack(*add_up(*map(np.concatenate, zip(*gathered)), min_count))

    def often(part: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rest, counts = (b"".join(rows[c].to_pylist()) for c in ("rest", "counts"))
        values, sums = add_up(unpack(rest), np.frombuffer(counts, np.min_scalar_type(min_count)), min_count)
        return pa.table({"fingerprint": values[sums >= min_count].astype(np.int64) + (part[0].as_py() << PACKED_BITS)})

    return (texts.mapInArrow(run, "part int, rest binary, counts binary").groupBy("part")
            .applyInArrow(often, "fingerprint long"))


def exact_words(data: np.ndarray, words: Words, hashes: np.ndarray) -> np.ndarray:
    """A number for each word, equal only for words of equal text.

    Words of equal hash are compared with the first of them byte by byte; any that differ are
    told apart by their text.
    """
    _, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
    length, like = words.ends - words.starts, first[ids]
    differs = length != length[like]
    compared = np.flatnonzero(~differs & (like != np.arange(len(ids))))
    cuts = np.flatnonzero(np.diff(np.cumsum(length[compared]) // COMPARED_BYTES)) + 1
    for same in np.split(compared, cuts) if len(compared) else ():
        begins = np.concatenate([[0], np.cumsum(length[same])])
        step = np.arange(begins[-1]) - np.repeat(begins[:-1], length[same])
        unlike = data[np.repeat(words.starts[same], length[same]) + step] != data[
            np.repeat(words.starts[like[same]], length[same]) + step]
        differs[same] = np.add.reduceat(unlike, begins[:-1]) > 0
    others: dict[bytes, int] = {}
    for i in np.flatnonzero(differs):
        ids[i] = others.setdefault(data[words.starts[i]:words.ends[i]].tobytes(), len(first) + len(others))
    return ids


def _phrases(texts: DataFrame, frequent: Filter) -> DataFrame:
    """(lang, phrase, size, a): exact counts of all runs whose fingerprint is in the filter.

    Size 0 with an empty phrase counts all words of the language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent.cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Filter(6)
        known.cells = shared.value
        for runs, lang, names in _blocks(batches):
            words, data = runs.words, runs.data.tobytes()
            ids = exact_words(runs.data, words, runs.hashes)
            span, lang_of_word = int(ids.max(initial=0)) + 1, lang[runs.text]
            totals = np.bincount(lang_of_word, minlength=len(names))
            out = [(names[i], "", int(totals[i])) for i in np.flatnonzero(totals)]
            for size in range(1, MAX_WORDS + 1):
                starts = runs.starts(size)
                starts = starts[known.has(runs.fingerprints(starts, size))]
                key, bound = lang_of_word[starts].astype(np.int64), len(names)
                for at in range(size):
                    if bound * span >= 1 << 62:  # renumber, so that the next word fits in
                        key, bound = np.unique(key, return_inverse=True)[1], len(starts)
                    key, bound = key * span + ids[starts + at], bound * span
                _, pointer, counts = np.unique(key, return_index=True, return_counts=True)
                for i, n in zip(starts[pointer].tolist(), counts.tolist()):
                    phrase = b" ".join(data[words.starts[j]:words.ends[j]] for j in range(i, i + size))
                    out.append((names[lang_of_word[i]], phrase.decode("utf-8", "replace"), n))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 3, (pa.string(), pa.string(), pa.int64()))],
                names=["lang", "phrase", "n"])

    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return (texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("a")).select("lang", "phrase", size.alias("size"), "a"))


def frequent_phrases(docs: DataFrame, min_count: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, size, a): every run of two to four words found ``min_count`` times or more in a
    language, their single words, and the number of all words as size 0 with an empty phrase."""
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit(MISSING_LANG)).alias("lang"))
    words, frequent = Filter(FILTER_BITS), Filter(FILTER_BITS)
    words.add(_count_fingerprints(texts, (1,), words, min_count))
    frequent.add(_count_fingerprints(texts, (2,), words, min_count))
    frequent.add(_count_fingerprints(texts, (3, 4), frequent, min_count, with_words=True))
    return _phrases(texts, frequent).where((F.col("a") >= min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, min_count: int = 30, per_lang: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are split at ``.,;:!?`` and line breaks; phrases are two to four words of one piece, with
    A-Z in lower case, found ``a >= min_count`` times. Of all ways to cut a phrase in two, the one
    with the lowest score floor(2000000 * a / (l + r)) counts, the earliest of equals; l and r say
    how often its parts occur, n how many words the language has. A phrase is left out if a longer
    one that holds it occurs at least 80 % as often. Ranks go by score, then a, then phrase.

    A null language is 'und', a null text empty; repeated rows count as often as they occur. Other
    columns don't matter, and a table without such phrases gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = frequent_phrases(docs, min_count, text_col, lang_col).checkpoint()
    phrases = counted.where("size >= 2")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: part(i, k))))
    longer = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    kept = (phrases.join(small_side(longer), ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (100 * F.col("within") < 80 * F.col("a"))))

    cuts = kept.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("head"), part(k + 1, F.col("size") - k).alias("tail")))).alias("cut"))
    parts = small_side(counted.where("size between 1 and 3"))
    cuts = (cuts.select("lang", "phrase", "a", "cut.*")
            .join(parts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
            .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
            .withColumn("score", F.expr("2000000 * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    totals = F.broadcast(counted.where("size = 0").select("lang", F.col("a").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r").withColumn("rank", rank)
            .where(F.col("rank") <= per_lang).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
