"""Rule-based text quality: repetition coverage and symbol noise.

Word windows of several lengths get rolling 64-bit hashes; a window that occurs twice or
more in its text is a repetition, and the share of the text's characters under such windows
tells boilerplate and looping text from prose. Lines are treated alike. All texts of a block
are handled at once in numpy; nothing is compared across texts and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.words import (WHITE_SPACE, TextBlock, Words, mix, span_hashes, split_words, text_blocks,
                                 window_hashes, word_hashes)

# Words in the windows behind n_repeat_words.
BASE_WINDOW = 5
# Largest share of a text's word characters that may lie in windows of so many words which the
# text has had before. First occurrences don't count: they are what remains of it.
REPEATED_WINDOW_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest shares of repeated lines, and of characters in them.
REPEATED_LINE_SHARE = 0.30
REPEATED_LINE_CHARS = 0.20
# Most symbols per word.
SYMBOLS_PER_WORD = 0.10

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LINE_BREAK = np.zeros(256, bool)
_LINE_BREAK[ord("\n")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = tuple(f"repeated_{n}" for n in REPEATED_WINDOW_SHARE) + ("dup_lines", "dup_line_chars")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | again, again


def _per_text(block: TextBlock, positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Count (or sum the weights of) byte positions within each text."""
    sums = np.arange(len(positions) + 1) if weights is None else np.concatenate([[0], np.cumsum(weights)])
    return np.diff(sums[np.searchsorted(positions, block.offsets)])


def _covered(windows: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie under a window of ``size`` words that starts at one of ``windows``."""
    steps = np.bincount(windows, minlength=n + 1) - np.bincount(windows + size, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """The measures of every text of a block."""
    data, words = block.data, split_words(block, WHITE_SPACE)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
    word_chars = chars[words.ends] - chars[words.starts]
    n_words, total_chars = np.diff(words.first), _per_text(block, words.starts, word_chars)
    out = {"n_words": n_words, "word_chars": total_chars, "n_symbols": _per_text(block, np.flatnonzero(_SYMBOLS[data]))}

    text_of_word = np.repeat(np.arange(len(block), dtype=np.uint64), n_words)
    salt = mix(text_of_word * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    hashes = word_hashes(data, words)
    candidates: np.ndarray | None = None
    for size in REPEATED_WINDOW_SHARE:
        windows = np.arange(max(0, len(hashes) - size + 1)) if candidates is None else candidates
        windows = windows[windows + size <= len(hashes)]
        windows = windows[text_of_word[windows] == text_of_word[windows + size - 1]]
        keys = window_hashes(hashes, size)[windows] ^ salt[windows] if len(windows) else np.zeros(0, np.uint64)
        repeated, again = _repeats(keys)
        if size == BASE_WINDOW:
            out["n_repeat_words"] = _per_text(block, words.starts, _covered(windows[repeated], size, len(hashes)))
        redundant = _covered(windows[again], size, len(hashes)) * word_chars
        out[f"repeated_{size}"] = _per_text(block, words.starts, redundant) / np.maximum(total_chars, 1)
        candidates = windows[repeated]  # a longer window can only repeat where this one does

    lines = split_words(block, _LINE_BREAK)
    filled = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    lines = Words(lines.starts[filled], lines.ends[filled], np.zeros(0, int))
    text_of_line = (np.searchsorted(block.offsets, lines.starts, side="right") - 1).astype(np.uint64)
    keys = span_hashes(data, lines.starts, lines.ends) ^ mix(text_of_line * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    again = _repeats(keys)[1]
    line_chars = chars[lines.ends] - chars[lines.starts]
    out["n_dup_lines"] = _per_text(block, lines.starts, again)
    out["dup_lines"] = out["n_dup_lines"] / np.maximum(_per_text(block, lines.starts), 1)
    out["dup_line_chars"] = (_per_text(block, lines.starts, again * line_chars)
                             / np.maximum(_per_text(block, lines.starts, line_chars), 1))
    return out


def _measured(docs: DataFrame, text_col: str, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` as kept_0, kept_1, ... with all measures and verdicts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found = measure(block)
                columns = [c.slice(block.first, len(block)) for c in batch.columns[1:]]
                columns += [pa.array(found[m].astype(np.int64)) for m in MEASURES]
                columns += [pa.array(found[s].astype(float)) for s in SHARES]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [f"kept_{i}" for i in range(len(keep))] + [*MEASURES, *SHARES]
    schema = ", ".join([f"kept_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
                       + [f"{m} long" for m in MEASURES] + [f"{s} double" for s in SHARES])
    measured = docs.select(F.col(text_col).alias("text"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
                           ).mapInArrow(run, schema)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    passes = ~failed & (F.col("n_symbols") <= SYMBOLS_PER_WORD * F.col("n_words"))
    for size, limit in REPEATED_WINDOW_SHARE.items():
        passes &= F.col(f"repeated_{size}") <= limit
    passes &= (F.col("dup_lines") <= REPEATED_LINE_SHARE) & (F.col("dup_line_chars") <= REPEATED_LINE_CHARS)
    return measured.withColumns({"base_failed": failed, "kept": passes})


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of every text, with ``base_failed`` and ``kept``.

    Measures: n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier one), n_repeat_words (words in 5-word windows that occur twice or
    more), the share of characters under second and later occurrences of windows of 5 to 10
    words, and the shares of repeated lines and of characters in them. ``base_failed`` marks
    texts of fewer than 10 words or with over a fifth of their words repeated; ``kept`` texts
    also stay below every limit of this module.

    A null or empty text has zeros everywhere and fails. Repeated rows stay. An empty table
    gives an empty one. Other columns are left out.
    """
    return _measured(docs, text_col, (id_col,)).select(F.col("kept_0").alias(id_col), *MEASURES, *SHARES,
                                                       "base_failed", "kept")


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with all their columns whatever their names."""
    passed = _measured(docs, text_col, tuple(docs.columns)).where("kept")
    return passed.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(docs.columns)])
