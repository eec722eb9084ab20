"""Mined phrases against a plain count over the same small, made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from claimrisk.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase string"


def _expected(rows, min_count, per_lang):
    found, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                found.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    phrases = {k: a for k, a in found.items() if len(k[1]) > 1 and a >= min_count}
    out = []
    for (lang, p), a in phrases.items():
        longer = [b for (other, q), b in phrases.items() if other == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if any(100 * b >= 80 * a for b in longer):
            continue
        score, k = min((2000000 * a // (found[lang, p[:k]] + found[lang, p[k:]]), k) for k in range(1, len(p)))
        out.append((lang, " ".join(p), a, found[lang, p[:k]], found[lang, p[k:]], totals[lang], score))
    ranked = []
    for lang in totals:
        mine = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(r[0], i, *r[1:]) for i, r in enumerate(mine[:per_lang], start=1)]
    return sorted(ranked)


def _rows():
    rng = random.Random(8)
    vocabulary = ["new", "York", "CITY", "é", "中文", "red|tape", "of", "the", "a-b", "x"]
    rows = [(1, None, None, "clash"), (2, "", "en", "clash"), (3, " \t.,", "en", None), (4, "alone", None, None),
            (5, "very long " * 3000, "de", None)]
    for i in range(300):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\t", " ", " ", ". ", ",", "\n", "!"])
                       for _ in range(rng.randint(1, 40)))
        rows.append((10 + i, text + " New York city of the", rng.choice(["en", "en", "de", None]), "clash"))
    return rows + rows[10:30]


@pytest.mark.parametrize("per_lang", [2000, 5])
def test_phrases_equal_a_plain_count(spark, per_lang):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in C.collocations(docs, min_count=30, per_lang=per_lang).collect())
    want = _expected(rows, 30, per_lang)
    assert want and got == want


def test_a_full_filter_and_colliding_words_change_nothing(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    monkeypatch.setattr(C, "FILTER_BITS", 6)
    assert sorted(tuple(r) for r in C.collocations(docs).collect()) == _expected(rows, 30, 2000)


def test_words_of_equal_hash_are_told_apart():
    data = np.frombuffer(b"ab cd ab abc cd", np.uint8)
    words = C.Words(np.array([0, 3, 6, 9, 13]), np.array([2, 5, 8, 12, 15]), np.array([0, 5]))
    ids = C.exact_words(data, words, np.zeros(5, np.uint64)).tolist()
    assert ids[0] == ids[2] and ids[1] == ids[4] and len(set(ids)) == 3


def test_fingerprints_are_sent_in_four_bytes_each():
    values = np.random.default_rng(3).integers(0, 1 << C.FINGERPRINT_BITS, 400_000, dtype=np.uint64)
    values = np.concatenate([values, values[:1000]])
    found, counts = C.add_up(values, np.ones(len(values), np.uint8), 30)
    want = np.unique(values, return_counts=True)
    assert (found == want[0]).all() and (counts == want[1]).all()
    rows = C.pack(found, counts)
    assert rows.nbytes < 4.2 * len(found)
    again = [(part << C.PACKED_BITS) + C.unpack(rest).astype(np.int64)
             for part, rest in zip(rows["part"].to_pylist(), rows["rest"].to_pylist())]
    assert (np.concatenate(again) == found).all() and b"".join(rows["counts"].to_pylist()) == counts.tobytes()


@pytest.mark.parametrize("min_count", [30, 300])
def test_runs_are_counted_over_all_tasks(spark, monkeypatch, min_count):
    monkeypatch.setattr(C, "GATHERED", 1)
    rows = [(i, "red tape" if i % 2 else "blue tape", "en", None) for i in range(1, 2 * min_count)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {(r.phrase, r.a) for r in C.frequent_phrases(docs, min_count).where("size > 0").collect()}
    assert got == {("red tape", min_count), ("red", min_count), ("tape", 2 * min_count - 1)}


def test_no_rows(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
