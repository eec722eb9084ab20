"""License notices in texts: exact phrases, and short notices with a few typing errors.

A notice with at most k errors, cut into k + 1 pieces, has at least one piece without an
error. Those pieces are looked up exactly, which is fast and rules out nearly all texts; only
around a hit does the regex library match the whole notice with a bounded number of edits.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from claimrisk.llm.words import LOWER, TextBlock, Words, split_words, text_blocks, word_hashes

# Phrases whose exact occurrences are counted, and the license each stands for.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# ASCII characters other than digits and lower-case letters part words.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Notice:
    """A notice found with up to ``errors`` edits; the words in ``exact`` must be spelled right,
    because another license differs just there."""

    label: str
    text: str
    exact: tuple[str, ...]
    errors: int = 2

    def seeds(self) -> list[str]:
        """The notice cut between words into errors + 1 pieces of similar length."""
        gaps = [i for i, c in enumerate(self.text) if c == " "]
        even = (len(self.text) * i / (self.errors + 1) for i in range(1, self.errors + 1))
        cuts = [0, *(min(gaps, key=lambda g, e=e: abs(g - e)) for e in even), len(self.text)]
        return [self.text[a:b].strip() for a, b in zip(cuts, cuts[1:])]

    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?<![0-9a-z])(?:{regex.escape(self.text, literal_spaces=True)}){{e<={self.errors}}}(?![0-9a-z])",
                             regex.BESTMATCH)


NOTICES = (
    Notice("mit", "released under the mit license", ("mit",)),
    Notice("mit", "licensed under the mit license", ("mit",)),
    Notice("apache-2", "under the apache license version 2", ("apache", "2")),
    Notice("gpl", "under the gnu general public license", ("gnu", "general")),
    Notice("cc-by-nc", "licensed under cc by nc", ("cc", "by", "nc")),
    Notice("all-rights-reserved", "all rights reserved", (), errors=1),
    # The exact phrases themselves, whatever stands before them.
    Notice("mit", "under the mit license", ("mit",)),
    Notice("apache-2", "apache license version 2", ("apache", "2")),
    Notice("cc-by-nc", "cc by nc", ("nc",), errors=1),
)


class _Search:
    """Candidate search and verification for a set of notices."""

    def __init__(self, notices: tuple[Notice, ...]) -> None:
        self._notices = [(n, n.pattern(), regex.compile("|".join(map(regex.escape, n.seeds())))) for n in notices]
        # A seed's longest word tells most texts apart with a plain substring search.
        self._words = [{max(seed.split(" "), key=len) for seed in n.seeds()} for n in notices]
        self._exact = [[regex.compile(rf"{w}(?<![0-9a-z]{w})(?![0-9a-z])") for w in n.exact] for n in notices]

    def find(self, text: str) -> list[tuple[str, int, int, int, float]]:
        """(label, start, end, edits, edits per character) of every notice in a lower-cased text, by position.

        Of notices with the same label that overlap, the one that starts first counts. Notices are
        looked for among the words alone, whatever stands between them."""
        found, plain = [], None
        for (notice, pattern, seeds), words, exact in zip(self._notices, self._words, self._exact):
            if not any(w in text for w in words) or not all(w.search(text) for w in exact):
                continue
            if plain is None:
                words_at = [m.span() for m in _WORD.finditer(text)]
                plain = " ".join(text[a:b] for a, b in words_at)
                plain_at = list(itertools.accumulate((b - a + 1 for a, b in words_at), initial=0))
            reach, done = 2 * len(notice.text), 0
            for hit in seeds.finditer(plain):
                if hit.start() < done:
                    continue
                match = pattern.search(plain, max(done, hit.start() - reach), hit.end() + reach)
                if match and set(notice.exact) <= set(match.group().split(" ")):
                    edits, done = sum(match.fuzzy_counts), match.end()
                    first, last = (bisect.bisect_right(plain_at, p) - 1 for p in (match.start(), done - 1))
                    found.append((notice.label, words_at[first][0] + match.start() - plain_at[first],
                                  min(words_at[last][1], words_at[last][0] + done - plain_at[last]), edits,
                                  edits / len(notice.text)))
        apart, ends = [], {}
        for f in sorted(found, key=lambda f: (f[1], -f[2])):
            if f[1] >= ends.get(f[0], 0):
                apart.append(f)
                ends[f[0]] = f[2]
        return apart


def _phrase_places(hashes: np.ndarray, words: Words, phrase: str) -> np.ndarray:
    """The words at which ``phrase`` starts, within one text."""
    block = next(text_blocks(pa.array([phrase])))
    wanted = word_hashes(block.data, split_words(block, SEPARATORS))
    at = np.flatnonzero(hashes[:max(0, len(hashes) - len(wanted) + 1)] == wanted[0])
    for j in range(1, len(wanted)):
        at = at[hashes[at + j] == wanted[j]]
    text_of = lambda w: np.searchsorted(words.first, w, side="right")
    return at[text_of(at) == text_of(at + len(wanted) - 1)]


def _base(block: TextBlock, phrases: dict[str, str]) -> tuple[np.ndarray, list[list[int]], list[set[str]]]:
    """Words per text, places of phrases (word positions) and their labels."""
    words = split_words(block, SEPARATORS)
    hashes = word_hashes(block.data, words)
    places: list[list[int]] = [[] for _ in range(len(block))]
    labels: list[set[str]] = [set() for _ in range(len(block))]
    for phrase, label in phrases.items():
        for at in _phrase_places(hashes, words, phrase).tolist():
            text = int(np.searchsorted(words.first, at, side="right")) - 1
            places[text].append(at - int(words.first[text]))
            labels[text].add(label)
    return np.diff(words.first), places, labels


_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())]))


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of every text.

    Returns ``id_col``, n_words, n_base (exact places of ``phrases``), first_word and last_word
    (their smallest and largest position, null without any), base_labels, labels (with those of
    the tolerant search; sorted and comma-joined), score (1 for an exact phrase or notice, less
    for edits, 0 without a label) and spans (label, start, end in characters, edits). Null and
    empty texts have no words and no labels. Repeated rows stay; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(notices)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                block.data = LOWER[block.data]
                n_words, places, base = _base(block, phrases)
                whole, cuts = block.data.tobytes(), block.offsets.tolist()
                spans = [search.find(whole[a:b].decode()) for a, b in zip(cuts, cuts[1:])]
                score = [1.0 if b else max((1 - s[4] for s in f), default=0.0)
                         for b, f in zip(base, spans)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(n_words, pa.int64()),
                    pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base], pa.string()),
                    pa.array([",".join(sorted(b | {s[0] for s in f})) for b, f in zip(base, spans)], pa.string()),
                    pa.array(score, pa.float64()),
                    pa.array([[dict(zip(("label", "start", "end", "edits"), s)) for s in f] for f in spans], _SPANS),
                ], names=[id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double, spans array<struct<label:string,start:long,end:long,edits:long>>")
